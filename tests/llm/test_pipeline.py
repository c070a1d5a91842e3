"""What each stage of the corpus pipeline keeps, with columns named like those the stages use."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.conftest import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, of string, n_lines string, copies string"
ITEM = "Which of the seven rivers flows through both the northern valley and the old harbour town?"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents whose insults and benchmark question are made up, with labels for most of them."""
    rng, folder = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: " ".join(prose(rng, 60)) for i in range(300)}
    for i in range(0, 300, 3):
        texts[i] += " grobnak grobnakish " + " ".join(prose(rng, 5))
    labels = [(i, 1, int(i % 3 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(i, text, "xx", f"s{i % 2}", len(text), "of", "lines", "copies") for i, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return folder


def documents(spark, texts):
    rows = [(key, text, None, None if key == 2 else "s", len(text or ""), "of", "lines", "copies") for key, text in texts]
    return spark.createDataFrame(rows, COLUMNS)


def kept(frame):
    rows = frame.collect()
    assert all(row["of"] == "of" and row["n_lines"] == "lines" for row in rows)
    return sorted(((row["doc_id"], row["text"]) for row in rows), key=str)


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = documents(spark, [(1000, None), (1001, ""), (None, "ka lo mi")])
    found = pipeline.drop_toxic(spark, docs.unionByName(odd), folder)
    assert found.columns == docs.columns
    ids = {row["doc_id"] for row in found.collect()}
    assert {1000, 1001, None} <= ids and sum(i % 3 == 0 for i in range(300) if i in ids) <= 3
    assert sum(i % 3 > 0 for i in range(300) if i in ids) >= 195


def test_repeated_lines_go(spark, folder):
    line = "This line stands in every document."
    docs = documents(spark, [(1, f"a\n{line}"), (2, f"{line}\nb"), (3, f"c\n{line}"), (3, f"c\n{line}"), (4, None), (None, "d")])
    found = pipeline.drop_repeated_lines(spark, docs, folder)
    assert found.columns == docs.columns
    assert kept(found) == sorted([(1, "a"), (2, "b"), (3, f"c\n{line}"), (3, f"c\n{line}"), (4, ""), (None, "d")], key=str)
    assert all(row["n_chars"] == len(row["text"]) and row["copies"] == "copies" for row in found.collect())


def test_one_near_duplicate_stays(spark, folder):
    words = prose(random.Random(1), 100)
    copy = " ".join(words[:-1] + ["other"])
    texts = [(5, " ".join(words)), (3, copy), (3, copy), (7, "alone in this text"), (8, None), (9, None)]
    found = pipeline.drop_near_duplicates(spark, documents(spark, texts), folder)
    assert kept(found) == sorted([(3, copy), (3, copy), (7, "alone in this text"), (8, None), (9, None)], key=str)


def test_benchmark_leaks_go(spark, folder):
    texts = [(1, f"Some words. {ITEM} And more."), (2, "Which river is long?"), (3, None), (None, "x")]
    found = pipeline.drop_leaks(spark, documents(spark, texts), folder)
    assert kept(found) == sorted(texts[1:], key=str)


def test_the_mix_takes_documents_with_words(spark, folder):
    docs = documents(spark, [(1, "a b c"), (2, "d e"), (3, "f g h i"), (3, "f g h i"), (4, None), (5, " ")])
    found = pipeline.mix_sources(spark, docs, folder)
    assert sorted(found.columns) == sorted(docs.columns)
    assert {row["doc_id"]: row["copies"] >= 1 for row in found.collect()} == {1: True, 2: True, 3: True}


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=lambda stage: stage.__name__)
def test_no_documents_give_none(spark, folder, stage):
    docs = documents(spark, [(1, "a")]).where(F.lit(False))
    assert stage(spark, docs, folder).count() == 0
