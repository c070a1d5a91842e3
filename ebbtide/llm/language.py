"""Language identification from averaged subword embeddings with a linear softmax.

The embeddings of a text's character n-grams are averaged and scored by a linear softmax, trained by
stochastic gradient descent. A part of the sample is kept back to calibrate: a temperature makes the
scores match the share of right answers, and a threshold marks predictions too uncertain to accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.codes import pieces
from ebbtide.llm.sampling import fitted, labelled_texts
from ebbtide.llm.subwords import ngrams

SIZES = (2, 3)
BITS = 15
DIMENSIONS = 12
UNDETERMINED = "und"
RESULT = "lang_pred string, score double, accepted boolean"


@dataclass
class LanguageModel:
    languages: list[str]
    evidence: np.ndarray  # bucket x language: embeddings times softmax weights
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts) -> np.ndarray:
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for rows, counts, evidence in _averages(texts, self.evidence):
            np.add.at(sums, rows, evidence)
            np.add.at(sizes, rows, counts)
        return sums / np.maximum(sizes, 1)[:, None] + self.bias

    def predict(self, texts) -> pd.DataFrame:
        texts = list(texts)
        lettered = np.array([any(map(str.isalpha, text or "")) for text in texts], bool)
        if not self.languages:
            lettered[:] = False
        answers, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if lettered.any():
            share = _softmax(self.logits(texts) / self.temperature)
            answers[lettered] = np.array(self.languages, object)[share.argmax(1)][lettered]
            scores[lettered] = share.max(1)[lettered]
        return pd.DataFrame({"lang_pred": answers, "score": scores,
                             "accepted": lettered & (scores >= self.threshold)})


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def _averages(texts, evidence: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece: its rows, their n-gram counts, and the sums of their n-grams' evidence."""
    for piece in pieces((text or "").lower() for text in texts):
        sums = np.zeros((len(piece.rows), evidence.shape[1]))
        counts = np.zeros(len(piece.rows), np.int64)
        for size in SIZES:
            buckets, places = ngrams(piece, (size,), BITS)
            bounds = np.append(np.searchsorted(places, piece.starts - 1), len(places))
            some = np.flatnonzero(np.diff(bounds))
            if len(some):
                sums[some] += np.add.reduceat(evidence[buckets], bounds[some], axis=0)
            counts += np.diff(bounds)
        yield piece.rows, counts, sums


def fit(rows: list, epochs: int = 6, batch: int = 64, rate: float = 20.0, accuracy: float = 0.99,
        seed: int = 11) -> LanguageModel:
    """Train on rows with text and label; without any row, every text stays undetermined.

    Every fifth row of each language calibrates. ``accuracy`` is the share of right answers wanted among accepted ones.
    """
    languages = sorted({row["label"] for row in rows})
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0))
    target = np.array([languages.index(row["label"]) for row in rows])
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (1 << BITS, DIMENSIONS))
    weights, bias = random.normal(0, 0.5, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    bags = []
    for row in rows:
        buckets = np.concatenate([ngrams(piece, SIZES, BITS)[0] for piece in pieces([row["text"].lower()])])
        kept, counts = np.unique(buckets, return_counts=True)
        bags.append((kept, counts / max(counts.sum(), 1)))
    of_language = np.argsort(np.argsort(target, kind="stable")) - np.searchsorted(np.sort(target), target)
    checked = of_language % 5 == 4
    learned = np.flatnonzero(~checked)
    for epoch in range(epochs):
        for chosen in np.array_split(random.permutation(learned), -(-len(learned) // batch)):
            buckets = np.concatenate([bags[i][0] for i in chosen])
            shares = np.concatenate([bags[i][1] for i in chosen])
            text = np.repeat(np.arange(len(chosen)), [len(bags[i][0]) for i in chosen])
            mean = np.zeros((len(chosen), DIMENSIONS))
            parts = embeddings[buckets] * shares[:, None]
            for column in range(DIMENSIONS):
                mean[:, column] = np.bincount(text, weights=parts[:, column], minlength=len(chosen))
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error *= rate * (1 - epoch / epochs) / len(chosen)
            back = error @ weights.T
            weights -= mean.T @ error / 10
            bias -= error.sum(0) / 100
            np.subtract.at(embeddings, buckets, back[text] * shares[:, None])
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias)
    return _calibrated(model, [rows[i] for i in np.flatnonzero(checked)], target[checked], accuracy)


def _calibrated(model: LanguageModel, rows: list, target: np.ndarray, accuracy: float) -> LanguageModel:
    if not rows:
        return model
    logits, every = model.logits([row["text"] for row in rows]), np.arange(len(rows))
    loss = {t: -np.log(_softmax(logits / t)[every, target] + 1e-12).mean() for t in np.geomspace(0.5, 10, 31)}
    model.temperature = float(min(loss, key=loss.get))
    share = _softmax(logits / model.temperature)
    order = np.argsort(-share.max(1))
    right = np.cumsum((share.argmax(1) == target)[order]) / (every + 1)
    enough = np.flatnonzero(right >= accuracy)
    model.threshold = float(share.max(1)[order[enough[-1]]]) if len(enough) else 1.0
    return model


def train(docs: DataFrame, label: str = "lang", rows_per_label: int = 1500,
          chars_per_label: int = 3_000_000) -> LanguageModel:
    """Fit on a sample of docs (doc_id, text, label) bounded by rows and characters for each language."""
    return fitted(labelled_texts(docs, label, rows_per_label, chars_per_label), fit)


def identify(model: LanguageModel, text: str = "text") -> Column:
    """Column of structs: lang_pred, score (0 to 1) and accepted, from a whole text.

    A null text, or one without any letter, is "und" with score 0 and not accepted.
    """
    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield model.predict(batch)
    return predict(F.col(text))
