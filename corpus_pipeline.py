"""A training corpus from raw documents: clean, deduplicate, decontaminate and mix.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and returns what stays of docs; all but the last return
the columns of docs. ``run`` applies them to the table documents, storing the result of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import decontamination, jobs, lines, mixture, near_duplicates, toxicity
from ebbtide.llm.tables import saved
from ebbtide.session import run_folder


def _narrow(docs: DataFrame, *used: str) -> DataFrame:
    """docs with the used columns, and the others in the struct ``row``, safe from the names that a stage adds."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in used]
    return docs.select(*used, F.struct(*others or [F.lit(None)]).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below the limit. A null text counts as empty; repeated rows are judged alike."""
    model = jobs.toxicity_model(spark, docs, data_dir)
    return docs.where(toxicity.toxicity_score(model) < jobs.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that others repeat; n_chars follows the text.

    A null text becomes an empty one. Repeated rows count as one document and keep the same lines.
    """
    kept = lines.drop_repeated_lines(_narrow(docs, "doc_id", "text"))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*(new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least doc_id of each group of near-duplicates; documents without words all stay.

    Repeated rows of that document stay too, and so do rows without a doc_id.
    """
    groups = near_duplicates.near_duplicates(docs)
    later = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Rows without a text or a doc_id stay."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the mix takes, with the number of copies to train on in the column copies, which replaces one of that name.

    Documents without words are not taken. Of repeated rows all stay, with the least copies of any. A null source is one of
    its own.
    """
    taken = mixture.mix(docs, jobs.source_weights).where(F.col("copies") > 0)
    taken = taken.groupBy(F.col("doc_id").alias("taken_id")).agg(F.min("copies").alias("copies"))
    rows = _narrow(docs, "doc_id").join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    others = [name for name in docs.columns if name not in ("doc_id", "copies")]
    return rows.select("doc_id", *(F.col(f"row.`{name}`") for name in others), "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, data_dir), folder, f"stage-{number}")
    return docs
