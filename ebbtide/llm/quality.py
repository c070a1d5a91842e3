"""Quality scores from a factorisation machine over words, structure and metadata.

Every word occurrence (hashed), every structure statistic and every metadata column is a feature with
a weight and a short vector; the inner products of the vectors model all pairs of features. The sum over
pairs needs no pairs: it is half the difference between the squared sum and the sum of squares, so
scoring takes time linear in the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.codes import pieces, word_hashes, words
from ebbtide.llm.sampling import adam, fitted, labelled_texts

BITS = 16
FACTORS = 4
# Shares of the characters that are: letters, capitals, digits, white space, line ends, ! ? |, other signs; then
# the share of words that repeat the word before, and the logarithms of the words' number and mean length.
STRUCTURE = 10


@dataclass
class QualityModel:
    weights: np.ndarray  # per feature: its weight, then its vector; words first, then structure and metadata
    bias: float
    centre: np.ndarray
    spread: np.ndarray

    def score(self, texts, numbers: np.ndarray) -> np.ndarray:
        sums, squares, counts, structure = _summaries(texts, self.weights)
        return _sigmoid(self._logits(sums, squares, counts, _dense(structure, numbers)))

    def _logits(self, sums, squares, counts, dense) -> np.ndarray:
        share = 1 / np.maximum(counts, 1)[:, None]
        scaled = np.clip((dense - self.centre) / self.spread, -4, 4)
        own = self.weights[1 << BITS:]
        sums = sums * share + scaled @ own
        squares = squares * share ** 2 + scaled ** 2 @ own[:, 1:] ** 2
        return self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


def _dense(structure: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Structure and metadata side by side; a missing number counts as 0, and its absence is a feature."""
    missing = ~np.isfinite(numbers)
    known = np.where(missing, 0, numbers)
    return np.hstack([structure, np.sign(known) * np.log1p(np.abs(known)), missing])


def _occurrences(texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece: its rows, words before each, each word's bucket, and counts of kinds of characters."""
    for piece in pieces(texts):
        starts, ends, before = words(piece)
        codes = piece.codes
        upper = (codes >= 65) & (codes <= 90)
        kinds = [upper | ((codes >= 97) & (codes <= 122)) | (codes >= 170), upper, (codes >= 48) & (codes <= 57),
                 piece.is_space(), codes == 10, (codes == 33) | (codes == 63) | (codes == 124)]
        kinds = np.stack([np.add.reduceat(kind, piece.starts, dtype=np.int64) for kind in kinds], 1)
        sizes = np.diff(np.append(piece.starts, len(codes)))
        buckets = (word_hashes(piece, starts, ends) >> np.uint64(64 - BITS)).astype(np.int32)
        repeats = np.append(0, np.cumsum(np.append(False, buckets[1:] == buckets[:-1])))
        repeats = repeats[before[1:]] - repeats[np.minimum(before[:-1] + 1, before[1:])]
        yield piece.rows, before, buckets, np.hstack([kinds, repeats[:, None], sizes[:, None]])


def _structure(kinds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sizes = np.maximum(kinds[:, -1:], 1)
    signs = sizes[:, 0] - kinds[:, 0] - kinds[:, 2] - kinds[:, 3] - kinds[:, 5]
    letters = kinds[:, 0] / np.maximum(counts, 1)
    return np.hstack([kinds[:, :-2] / sizes, (signs / sizes[:, 0])[:, None], kinds[:, -2:-1] / np.maximum(counts, 1)[:, None],
                      np.log1p(counts)[:, None], np.log1p(letters)[:, None]])


def _summaries(texts, weights: np.ndarray):
    """Per text: sums of its words' weights and vectors, sums of the vectors' squares, word count, structure."""
    sums, squares = np.zeros((len(texts), FACTORS + 1)), np.zeros((len(texts), FACTORS))
    counts, kinds = np.zeros(len(texts)), np.zeros((len(texts), 8))
    for rows, before, buckets, kind in _occurrences(texts):
        np.add.at(kinds, rows, kind)
        np.add.at(counts, rows, np.diff(before))
        some = np.flatnonzero(np.diff(before))
        if len(some):
            found = weights[buckets]
            np.add.at(sums, rows[some], np.add.reduceat(found, before[some], axis=0))
            np.add.at(squares, rows[some], np.add.reduceat(found[:, 1:] ** 2, before[some], axis=0))
    return sums, squares, counts, _structure(kinds, counts)


def fit(rows: list, numbers: list[str] = (), epochs: int = 12, batch: int = 128, rate: float = 0.02,
        seed: int = 5) -> QualityModel:
    """Train on rows with text, label (1 for good) and the named numbers, by mini-batches.

    Without rows of both labels every score is 0.5.
    """
    target = np.array([row["label"] for row in rows], float)
    texts = [row["text"] for row in rows]
    given = np.array([[row[n] if row[n] is not None else np.nan for n in numbers] for row in rows], float)
    random = np.random.default_rng(seed)
    weights = np.zeros(((1 << BITS) + STRUCTURE + 2 * len(numbers), FACTORS + 1))
    if len(set(target)) < 2:
        return QualityModel(weights, 0.0, np.zeros(weights.shape[0] - (1 << BITS)), np.ones(weights.shape[0] - (1 << BITS)))
    weights[:, 1:] = random.normal(0, 0.05, (len(weights), FACTORS))
    dense = _dense(_summaries(texts, weights)[3], given.reshape(len(rows), len(numbers)))
    model = QualityModel(weights, 0.0, dense.mean(0), dense.std(0) + 1e-3)
    scaled = np.clip((dense - model.centre) / model.spread, -4, 4)
    bags: list[list[np.ndarray]] = [[] for _ in rows]
    for owners, before, buckets, _ in _occurrences(texts):
        for owner, start, end in zip(owners, before[:-1], before[1:], strict=True):
            bags[owner].append(buckets[start:end])
    bags = [np.concatenate(bag) for bag in bags]
    bias, states = np.zeros(1), [{}, {}]
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(len(rows)), -(-len(rows) // batch)):
            buckets = np.concatenate([bags[i] for i in chosen])
            counts = np.array([len(bags[i]) for i in chosen])
            text = np.repeat(np.arange(len(chosen)), counts)
            share = (1 / np.maximum(counts, 1))[text]
            found, own, dense = weights[buckets], weights[1 << BITS:], scaled[chosen]
            sums = np.stack([np.bincount(text, share * c, len(chosen)) for c in found.T], 1) + dense @ own
            squares = np.stack([np.bincount(text, (share * c) ** 2, len(chosen)) for c in found.T[1:]], 1)
            squares += dense ** 2 @ own[:, 1:] ** 2
            logits = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1)
            error = (_sigmoid(logits) - target[chosen]) / len(chosen)
            pull = np.empty_like(weights)
            scale = error[text] * share
            pull[:1 << BITS, 0] = np.bincount(buckets, scale, 1 << BITS)
            pull[1 << BITS:, 0] = error @ dense
            for k in range(1, FACTORS + 1):
                pull[:1 << BITS, k] = np.bincount(buckets, scale * (sums[text, k] - share * found[:, k]), 1 << BITS)
                pull[1 << BITS:, k] = (error * sums[:, k]) @ dense - error @ dense ** 2 * own[:, k]
            pull[1 << BITS:] += 1e-3 * own
            adam(weights, pull, states[0], rate)
            adam(bias, np.array([error.sum()]), states[1], rate)
    model.bias, model.weights = float(bias[0]), weights.astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", numbers: list[str] = (), rows_per_label: int = 1500,
          chars_per_label: int = 4_000_000) -> QualityModel:
    """Fit on a sample of docs (doc_id, text, numbers) bounded by rows and characters for each label of labels (doc_id, label)."""
    sample = labelled_texts(docs, label, rows_per_label, chars_per_label, numbers, labels)
    return fitted(sample, lambda rows: fit(rows, numbers))


def quality_score(model: QualityModel, text: str = "text", numbers: list[str] = ()) -> Column:
    """Column: the quality of a whole text with its metadata, 0 to 1. Null counts as an empty text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for texts, *given in batches:
            known = np.stack(given, 1).astype(float) if given else np.zeros((len(texts), 0))
            yield pd.Series(model.score(texts, known))
    return score(F.col(text), *(F.col(n).cast("double") for n in numbers))
