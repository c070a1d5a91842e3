"""Importance resampling against a plain version of its definition."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from ebbtide.llm import resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text: str | None, runs: int) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in range(1, runs + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, percent, buckets, runs, least_words):
    def bucket(feature):
        return crc32(feature.encode()) % buckets
    corpus, wanted = (Counter(bucket(f) for text in texts for f in features(text, runs))
                      for texts in ([text for _, text in rows], target))
    total, goal = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (total + buckets) / ((corpus[b] + 1) * (goal + buckets))))
            for b in range(buckets)]
    found, eligible = {}, []
    for key, text in rows:
        own = features(text, runs)
        weight = sum(gain[bucket(f)] for f in own)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[key] = [len(own), weight, score, None]
        if len(features(text, 1)) >= least_words:
            eligible.append((-score, key))
    for rank, (_, key) in enumerate(sorted(eligible)[:percent * len(eligible) // 100], 1):
        found[key][3] = rank
    return found


@pytest.mark.parametrize("runs", [1, 3])
def test_resampling_equals_plain_version(spark, documents, corpus, scratch_dir, runs):
    target = [None, "", "KA lo mi; ne ru", "sta-tor ve é ß " * 20, "word word"]
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    found = resampling.resample(documents, wanted, scratch_dir, percent=30, buckets=500, runs=runs)
    expected = plain(corpus, target, 30, 500, runs, 20)
    assert {row["doc_id"]: [row["n_features"], row["weight"], row["score"], row["rank"]] for row in found.collect()} == expected


def test_runs_cross_the_parts_of_a_long_text(monkeypatch):
    text = "One two, three FOUR five six seven"
    whole = sorted(h for _, part in resampling.hashes(text, 3) for h in part)
    monkeypatch.setattr(resampling, "PART", 5)
    parts = list(resampling.hashes(text, 3))
    assert len(parts) > 2 and sorted(h for _, part in parts for h in part) == whole
    assert whole == sorted(crc32(f.encode()) for f in features(text, 3))


def test_resampling_of_odd_tables(spark, scratch_dir):
    rows = [(1, "a " * 30, "x"), (1, "a " * 30, "x"), (None, "a " * 30, "y"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = resampling.resample(docs, docs.select("text"), f"{scratch_dir}/a", percent=100).collect()
    assert sorted(row["rank"] for row in found if row["rank"]) == [1, 2, 3] and len(found) == 4
    assert resampling.resample(docs.limit(0), docs.select("text"), f"{scratch_dir}/b").count() == 0
