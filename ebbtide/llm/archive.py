"""A content-addressed WARC archive of web pages.

Payload bytes are stored once under their SHA-256; the exact header of every record is stored apart. A join puts the
records together again, and each payload is checked against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32_HEX, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    digest = F.sha1(payload)
    fours = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*fours), BASE32_HEX, BASE32)


def _header(date: str) -> Column:
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    optional = lambda when, text: F.when(when, text).otherwise("")
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        line("WARC-Date", F.lit(date)),
        optional(F.col("url").isNotNull(), line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        optional(revisit, F.concat(line("WARC-Refers-To", record(F.col("refers_to"))), F.lit(f"WARC-Profile: {PROFILE}\r\n"))),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")), F.lit("\r\n"))


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write pages (page_id, url, html) as the tables headers and payloads in a new folder.

    The payload is the html in UTF-8, or nothing for a null. Of equal payloads of at least ``min_bytes`` bytes, the page
    with the smallest id is a response and the others revisit it; rows that repeat this page are responses as well.
    A page without an id can only be a revisit, or a response if no other page has its payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    kept = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    short = kept.select("page_id", "url", "digest", sha1_base32(F.col("payload")).alias("sha1"),
                        F.octet_length("payload").alias("bytes"))
    owners = short.groupBy("digest").agg(F.min("page_id").alias("owner"))
    first = F.col("page_id").eqNullSafe(F.col("owner")) | (F.col("bytes") < min_bytes)
    headers = short.join(owners, "digest").withColumn("refers_to", F.when(~first, F.col("owner")))
    headers.select("page_id", "digest", _header(date).alias("header")).write.parquet(f"{folder}/headers")
    # A digest has one owner, so repeats fall under the keys of the join and payloads are shuffled only once.
    name = lambda page: F.coalesce(F.col(page).cast("string"), F.lit("")).alias("holder")
    (kept.select(name("page_id"), "digest", "payload").join(owners.select(name("owner"), "digest"), ["holder", "digest"])
     .dropDuplicates(["holder", "digest"]).select("digest", "payload").write.parquet(f"{folder}/payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page_id, header, record_type, refers_to and payload (that of the response for a revisit).

    Reading a payload that does not match its digest fails.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    records = spark.read.parquet(f"{folder}/headers").join(payloads.select("digest", sound.alias("payload")), "digest")
    refers = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?[0-9]+)>", 1)
    return records.select("page_id", "header", F.regexp_extract("header", r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
                          F.when(refers != "", refers).cast("long").alias("refers_to"), "payload")


def export_warc(records: DataFrame, folder: str) -> None:
    """Write the records of ``read_archive`` as standard WARC files compressed with gzip."""
    body = F.when(F.col("record_type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    whole = F.concat(F.col("header").cast("binary"), body).cast("string")
    records.select(whole.alias("value")).write.option("lineSep", "\r\n\r\n").text(folder, compression="gzip")
