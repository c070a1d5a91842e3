"""Choosing documents that look like a target corpus, by importance resampling over hashed n-grams.

Documents and target texts are counted in the same hash buckets. A bucket's gain is the log ratio of its shares in the two,
and a document's weight the sum of the gains of its n-grams. Gumbel noise turns the highest weights into a random draw.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.sequence import running_over_ranges, sorted_ranges

# Bytes of UTF-8 text with A-Z in lower case and a space for every other ASCII character that is no letter or digit.
WORD_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))
PART = 1 << 20


def hashes(text: str | None, runs: int) -> Iterator[tuple[int, list[int]]]:
    """For parts of a text, the number of words and the crc32 of every run of 1 to ``runs`` words, joined by a space.

    A null text has no words. Long texts are divided between words; runs may cross the parts.
    """
    data = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)
    start, last = 0, []
    while start < len(data):
        end = data.find(b" ", start + PART) if len(data) - start > PART else -1
        end = len(data) if end < 0 else end
        words, known = last + data[start:end].split(), len(last)
        seeds = list(map(crc32, words))
        found = seeds[known:]
        for size in range(2, runs + 1):
            seeds = [crc32(word, crc32(b" ", seed)) for word, seed in zip(words[size - 1:], seeds)]
            found += seeds[max(known - size + 1, 0):]
        yield len(words) - known, found
        start, last = end, words[max(len(words) - runs + 1, 0):]


def bucket_counts(texts: DataFrame, buckets: int, runs: int = 1) -> np.ndarray:
    """How many n-grams of the column text fall into each bucket, over all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                for _, found in hashes(text, runs):
                    counts.update((np.array(found, np.int64) % buckets).tolist())
        yield pd.DataFrame({"bucket": list(counts.keys()), "n": list(counts.values())}, dtype="int64")

    counts = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    more, less = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * more / ((s + 1.0) * less)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(gain: np.ndarray, runs: int = 1) -> Column:
    """Of the column text: a struct of n_words, n_features (its n-grams) and weight (the sum of their gains)."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weight(texts: pd.Series) -> pd.DataFrame:
        rows = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(rows, texts, strict=True):
            for words, found in hashes(text, runs):
                row += (words, len(found), gain[np.array(found, np.int64) % len(gain)].sum())
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weight("text")


def noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a digest of the seed and the key (null: empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, folder: str, percent: int = 10, buckets: int = 10_000, runs: int = 1,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Every document with n_features, weight, score and, if it is drawn, its rank from 1 (else null).

    ``percent`` of the documents with at least ``least_words`` words are drawn: the highest scores, equal ones by doc_id.
    docs and target have the column text; n-grams are runs of 1 to ``runs`` words. A null text has no words and weight 0.
    Repeated rows count each time and have equal scores. Intermediate tables go to ``folder``. Other columns are left out.
    """
    gain = gains(bucket_counts(docs, buckets, runs), bucket_counts(target, buckets, runs))
    scored = (docs.select("doc_id", weigh(gain, runs).alias("found")).select("doc_id", "found.*")
              .withColumn("score", F.col("weight") + noise("doc_id", seed))
              .withColumn("short", F.col("n_words") < least_words))
    order = [F.col("short"), F.col("score").desc(), F.col("doc_id")]
    ranged = sorted_ranges(scored, order, f"{folder}/scores")
    drawn = percent * ranged.where(~F.col("short")).count() // 100
    placed = running_over_ranges(ranged, order, F.lit(1).cast("long"), "position")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))
