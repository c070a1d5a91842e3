"""Phrases against a plain count, and the compact counters on their own."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import collocations
from ebbtide.llm.ngram_counts import Filter, together

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, longest, top, inside):
    counts, result = defaultdict(Counter), set()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        candidates = {phrase: n for phrase, n in f.items() if len(phrase) > 1 and n >= least}
        found = []
        for phrase, a in candidates.items():
            if any(len(other) > len(phrase) and 100 * n >= inside * a
                   and any(other[i:i + len(phrase)] == phrase for i in range(len(other))) for other, n in candidates.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        result |= {(lang, rank, phrase.decode(), -a, left, right, n, -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)}
    return result


@pytest.fixture(scope="module")
def texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(5)
    words = ["New", "york", "CITY", "hall", "é", "the", "of", "😀", "x-y", "a\x1cb", "\x85"]
    rows = [(None, None), ("en", ""), ("en", "?!"), ("en", "city \t hall\n" * 40)]
    for lang in ("en", "de", None):
        for _ in range(40):
            parts = ["".join(rng.choice([" ", " ", " ", "\t", ", ", "\n", "."]) + word
                             for word in rng.choices(words, [9, 8, 7, 4, 3, 9, 5, 1, 1, 1, 1], k=60))]
            rows.append((lang, "".join(parts)))
    return rows


@pytest.mark.parametrize("longest", [2, 3])
def test_phrases_equal_plain_version(spark, texts, scratch_dir, longest):
    docs = spark.createDataFrame(texts, "lang string, text string").withColumn("word", F.lit(1)).repartition(4)
    found = collocations.collocations(docs, scratch_dir, least=5, longest=longest, top=30)
    assert set(map(tuple, found.collect())) == plain(texts, 5, longest, 30, 50)


def test_phrases_cross_the_blocks_of_a_text(spark, scratch_dir):
    text = " ".join(f"w{i % 7} w{i % 5}" for i in range(700_000))
    docs = spark.createDataFrame([("en", text)], "lang string, text string")
    found = collocations.collocations(docs, scratch_dir, top=50)
    assert docs.count() == 1 and spark.read.parquet(f"{scratch_dir}/blocks").count() > 1
    assert set(map(tuple, found.collect())) == plain([("en", text)], 10, 3, 50, 50)


def test_no_texts_have_no_phrases(spark, scratch_dir):
    docs = spark.createDataFrame([("en", None), (None, "")], "lang string, text string")
    assert collocations.collocations(docs, f"{scratch_dir}/a").count() == 0
    assert collocations.collocations(docs.limit(0), f"{scratch_dir}/b").count() == 0


def test_filters_are_lossless_and_merge():
    rng = np.random.default_rng(1)
    grams = np.unique(rng.integers(0, 2**32, (5000, 3)) >> rng.integers(0, 31, (5000, 1)), axis=0)
    counts = rng.integers(1, 9, len(grams))
    made = Filter.of(*grams.T, counts)
    parts = [Filter.unpacked(*part.packed()) for _, part in made.split(7)]
    assert 1 < len(parts) <= 7
    merged = together([*parts, made])
    found = zip(*(column.tolist() for column in (*merged.words(), merged.counts)), strict=True)
    assert sorted(found) == [(*gram, 2 * n) for gram, n in zip(grams.tolist(), counts.tolist(), strict=True)]
