"""Jobs over a folder of corpus tables: documents, labels, pages and benchmark, each a Parquet table.

Each job takes (spark, data_dir), works on every row and whole texts, and returns one row per document or page unless it
says otherwise.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm import (
    archive,
    collocations,
    decontamination,
    fingerprints,
    language,
    lines,
    mixture,
    near_duplicates,
    packing,
    pii,
    quality,
    resampling,
    toxicity,
)
from ebbtide.llm.sampling import fold
from ebbtide.llm.tables import saved
from ebbtide.session import run_folder

GOOD_FROM = 0.3
TOXIC_FROM = 0.7
SOURCE_WEIGHTS = (3, 1, 2)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is of good quality, from its text and length; a fifth of the labels is held out."""
    docs, held_out = _table(spark, data_dir, "documents"), fold("doc_id", 5) == 0
    model = quality.train(docs.where(~held_out), _table(spark, data_dir, "labels"), numbers=["n_chars"])
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality.quality_score(model, numbers=["n_chars"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Trained on two thirds of the labelled documents."""
    return toxicity.train(docs.where(fold("doc_id", 3) != 1), _table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is toxic; a third of the labels is held out."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model(spark, docs, data_dir)
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because others repeat them, and the digest of what stays."""
    kept = lines.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after a round trip through a new content-addressed archive."""
    folder = run_folder(spark, "archive")
    archive.write_archive(_table(spark, data_dir, "pages"), folder)
    return archive.read_archive(spark, folder).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        archive.sha1_base32(F.col("payload")).alias("payload_digest"), "record_type", "refers_to")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a fifth of the known ones is held out."""
    docs, held_out = _table(spark, data_dir, "documents"), fold("doc_id", 5) == 0
    model = language.train(docs.select("doc_id", "text", "lang").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def source_weights(sources: DataFrame) -> DataFrame:
    """sources with the column weight: 3, 1, 2 and again, in the order of their names, a null name last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), rank % len(SOURCE_WEIGHTS)))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document, in words."""
    mixed = mixture.mix(_table(spark, data_dir, "documents"), source_weights)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each benchmark item that a document holds, also with other numbers, names or units."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digest of the plain identifiers in each document, and all spans with the disguised ones."""
    found = _table(spark, data_dir, "documents").select("doc_id", pii.find_personal_data().alias("found"))
    found = found.select("doc_id", "found.plain", "found.disguised")

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                     s["end"].cast("string"))), ",")

    def placed(spans):
        order = F.array(*map(F.lit, pii.KINDS))
        keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("rank"),
                                                      s["end"], s["kind"]))
        return F.array_sort(keyed)
    def count(kind):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(text(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
                        text(placed(F.concat("plain", "disguised"))).alias("spans"))


EDITED = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
          "near_next double")


def _edited(texts: pd.Series, following: pd.Series) -> pd.DataFrame:
    rows = []
    for text, after in zip(texts, following, strict=True):
        text, after = text or "", after or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        own, other = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        rows.append((len(text), digest, own, other, fingerprints.likeness(own, other),
                     fingerprints.likeness(own, fingerprints.fingerprint(after))))
    return pd.DataFrame(rows, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
                                       "near_next"])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, that of its text with the last third replaced by the next document's beginning, and how
    alike the fingerprints are."""
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = fingerprints.with_next_text(_table(spark, data_dir, "documents"), parts)
    return pairs.select("doc_id", F.pandas_udf(_edited, EDITED)("text", "next_text").alias("found")).select("doc_id", "found.*")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of every document's tokens lies in training sequences of equal length.

    ``tokenizer`` is a tokenizer file, by default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.tokenize(_table(spark, data_dir, "documents"), path, capacity)
    pieces = saved(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"),
                   run_folder(spark, "packing"), "pieces")
    placed = packing.place(pieces, capacity, [F.col(c) for c in ("doc_id", "start", "length", "ids_crc32")])
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document's words look like those of the benchmark, and the tenth drawn by it."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"),
                               run_folder(spark, "resampling"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"), run_folder(spark, "collocations"))
