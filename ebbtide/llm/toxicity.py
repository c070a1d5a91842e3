"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is read in passages of a few words. The embeddings of a passage's character n-grams are
averaged and go through a linear softmax; a text is as toxic as its worst passage, so one insult in
a long text counts. A misspelling or an inflected form shares most n-grams with the word it comes
from. Embeddings and softmax are trained together: only a text's worst passages carry its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.codes import pieces, words
from ebbtide.llm.sampling import adam, fitted, labelled_texts
from ebbtide.llm.subwords import ngrams

SIZES = (3, 4, 5)
BITS = 17
DIMENSIONS = 6
PASSAGE_WORDS = 6


@dataclass
class ToxicityModel:
    """The softmax applied to each n-gram's embedding (as one number), and the bias."""

    evidence: np.ndarray
    bias: float

    def score(self, texts) -> np.ndarray:
        """For each text, the probability that its worst passage is toxic; an empty text has the bias alone."""
        worst = np.full(len(texts), -np.inf)
        for rows, bags, buckets, count in _passages(texts):
            sizes = np.bincount(bags, minlength=count)
            sums = np.bincount(bags, weights=self.evidence[buckets], minlength=count)
            np.maximum.at(worst, rows, sums / np.maximum(sizes, 1))
        return _sigmoid(np.where(np.isinf(worst), 0, worst) + self.bias)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


def _passages(texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each piece: the row of each passage, passage and bucket of each n-gram, number of passages."""
    for piece in pieces((text or "").lower() for text in texts):
        starts, _, before = words(piece)
        if not len(starts):
            continue
        per_text = -(-np.diff(before) // PASSAGE_WORDS)
        first = np.cumsum(per_text) - per_text
        text = np.repeat(np.arange(len(per_text)), np.diff(before))
        passage = first[text] + (np.arange(len(starts)) - before[text]) // PASSAGE_WORDS
        buckets, places = ngrams(piece, SIZES, BITS)
        word = np.zeros(len(piece.codes) + 1, np.int32)
        word[starts] = 1
        word = np.cumsum(word)[places + 1] - 1
        yield np.repeat(piece.rows, per_text), passage[word], buckets, int(per_text.sum())


def fit(rows: list, steps: int = 60, rounds: int = 3, seed: int = 7) -> ToxicityModel:
    """Train on rows with text and label (1 for toxic).

    First a few random passages of each text have its label. In each further round, only the worst one
    of a toxic text and the worst four of another do, out of all its passages. Without texts of both labels, every score is 0.5 or below.
    """
    labels = np.array([row["label"] for row in rows], float)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(1 << BITS), 0.0)
    owner, parts, sizes_of, count = [], [], [], 0  # n-grams stay in parts, to need little memory at once
    for rows_of, bags, buckets, passages in _passages([row["text"] for row in rows]):
        owner.append(rows_of)
        parts.append((count, bags.astype(np.min_scalar_type(passages)), buckets))
        sizes_of.append(np.bincount(bags, minlength=passages))
        count += passages
    owner, size = np.concatenate(owner), np.maximum(np.concatenate(sizes_of), 1)
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (1 << BITS, DIMENSIONS))
    direction, bias = random.normal(0, 1, DIMENSIONS), np.zeros(1)
    states: list[dict] = [{}, {}, {}]
    used = np.flatnonzero(random.random(count) < 8 / np.bincount(owner)[owner])
    weights = _balanced(labels[owner[used]])
    for turn in range(rounds + 1):
        keep = np.zeros(count, bool)
        keep[used] = True
        place = np.cumsum(keep, dtype=np.int32) - 1
        chosen = [keep[first:][bags] for first, bags, _ in parts]
        bags = np.concatenate([place[first:][bags[some]] for (first, bags, _), some in zip(parts, chosen, strict=True)])
        buckets = np.concatenate([found[some] for (_, _, found), some in zip(parts, chosen, strict=True)])
        sizes, target = size[used], labels[owner[used]]
        for _ in range(steps if turn else steps // 2):
            evidence = embeddings @ direction
            logits = np.bincount(bags, weights=evidence[buckets], minlength=len(used)) / sizes + bias
            error = (_sigmoid(logits) - target) * weights
            pull = np.bincount(buckets, weights=(error / sizes)[bags], minlength=1 << BITS)
            turned = embeddings.T @ pull
            adam(embeddings, pull[:, None] * direction, states[0], 0.05)
            adam(direction, turned, states[1], 0.05)
            adam(bias, np.array([error.sum()]), states[2], 0.05)
        evidence = embeddings @ direction
        value = np.concatenate([np.bincount(bags, weights=evidence[found], minlength=len(sizes))
                                for (_, bags, found), sizes in zip(parts, sizes_of, strict=True)]) / size
        order = np.lexsort((-value, owner))
        rank = np.arange(count) - np.searchsorted(owner[order], owner[order])
        toxic = labels[owner[order]] == 1
        used = np.sort(order[rank < np.where(toxic, 1, 4)])
        weights = _balanced(labels[owner[used]])
    return ToxicityModel(evidence.astype(np.float32), float(bias[0]))


def _balanced(labels: np.ndarray) -> np.ndarray:
    toxic = max(labels.sum(), 1)
    return np.where(labels == 1, 0.5 / toxic, 0.5 / max(len(labels) - toxic, 1))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_label: int = 2500,
          chars_per_label: int = 4_500_000) -> ToxicityModel:
    """Fit on a sample of docs (doc_id, text) bounded by rows and characters for each label of labels (doc_id, label)."""
    return fitted(labelled_texts(docs, label, rows_per_label, chars_per_label, labels=labels), fit)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Column: the toxicity of a whole text, 0 to 1. Null counts as an empty text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(batch))
    return score(F.col(text))
