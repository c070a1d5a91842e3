"""Removal of lines that many documents repeat, such as menus, notices and licences.

Lines are exploded, normalised and hashed; the documents that hold each hash are counted, and every
document is put together again from the positions that stay. Only hashes and positions are shuffled until
the last join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_chars: int = 20,
                        min_docs: int = 3) -> DataFrame:
    """docs with the repeated lines taken out of ``text``, plus n_lines and n_dropped (longs).

    Lines are equal if they are after stripping white space and lowering A-Z. A line of at least ``min_chars``
    characters held by ``min_docs`` documents stays only in the one with the greatest key, there as often as it
    occurs. Other lines stay as they are. A null or empty text is one empty line and becomes an empty text. Rows
    of equal key count as one document; rows without a key are not counted and keep no repeated line.
    Columns named like the two results are replaced.
    """
    lines_of = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    marked = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"),
                         F.posexplode(lines_of).alias("place", "line"))
    line = lower_ascii(F.btrim("line", F.lit(WHITE)))
    hashed = (marked.select("doc", "version", "place", line.alias("line"))
              .where(F.char_length("line") >= min_chars)
              .select("doc", "version", "place", F.xxhash64("line").alias("h1"),
                      F.xxhash64(F.lit(1), "line").alias("h2")))
    repeated = (hashed.groupBy("h1", "h2").agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper"))
                .where(F.col("docs") >= min_docs).select("h1", "h2", "keeper"))
    gone = (hashed.join(repeated, ["h1", "h2"]).where(~F.col("doc").eqNullSafe(F.col("keeper")))
            .groupBy("doc", "version").agg(F.collect_set("place").alias("gone")))
    rows = docs.drop("n_lines", "n_dropped").alias("docs")
    joined = rows.join(gone.alias("found"), F.col(f"docs.{key}").eqNullSafe(F.col("found.doc"))
                       & (F.xxhash64(F.col(f"docs.{text}")) == F.col("found.version")), "left")
    lines = F.split(F.coalesce(F.col(f"docs.{text}"), F.lit("")), "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("found.gone"))
    kept = (F.when(F.col("found.gone").isNull(), F.coalesce(F.col(f"docs.{text}"), F.lit("")))
            .otherwise(F.array_join(F.transform(stay, lambda place: F.get(lines, place)), "\n")))
    return joined.select(*(kept.alias(text) if name == text else F.col(f"docs.`{name}`") for name in rows.columns),
                         F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce(F.size("found.gone"), F.lit(0)).cast("long").alias("n_dropped"))
