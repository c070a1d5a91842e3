"""Bounded samples of labelled texts for fitting models on the driver."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column | str, folds: int) -> Column:
    """A stable fold number from the text form of a key."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string")) % folds


def labelled_texts(docs: DataFrame, label: str, rows_per_label: int, chars_per_label: int, numbers: list[str] = (),
                   labels: DataFrame | None = None) -> DataFrame:
    """Rows (text, label, *numbers, order) of at most ``rows_per_label`` documents a label.

    docs has doc_id and text, and the label too unless ``labels`` gives it by doc_id. Documents come in the order of a hash
    of their id while their texts add up to at most ``chars_per_label`` characters; texts longer than a twentieth of that come
    last. A label always gets one text, if need be its shortest. Repeated ids count once. Rows without a text, an
    id or a label are not used. Only lengths are shuffled; texts come whole.
    """
    sized = docs.where(F.col("doc_id").isNotNull() & (F.length("text") > 0)).withColumn("size", F.length("text"))
    order = F.xxhash64(F.lit(17), "doc_id").alias("order")
    if labels is None:
        known = sized.select("doc_id", "size", order, F.col(label).alias("label"))
    else:
        known = sized.select("doc_id", "size", order).join(labels.select("doc_id", F.col(label).alias("label")), "doc_id")
    known = known.where(F.col("label").isNotNull())
    # Three times the rows wanted have a hash below the limit of their label, so only these are compared.
    counts = known.groupBy("label").agg(F.approx_count_distinct("doc_id", 0.02)).collect()
    limits = [(name, int(min(3 * rows_per_label / max(count, 1), 1.0) * (2**64 - 2**12)) - 2**63) for name, count in counts]
    kind = known.schema["label"].dataType.simpleString()
    limits = F.broadcast(docs.sparkSession.createDataFrame(limits, f"label {kind}, limit long"))
    found = (known.join(limits, "label").where(F.col("order") <= F.col("limit"))
             .groupBy("label", "order", "doc_id").agg(F.min("size").alias("size")).collect())

    chosen, rows, chars = [], Counter(), Counter()
    for name, _, key, size in sorted(found, key=lambda row: (row["size"] > chars_per_label // 20, row["order"], row["doc_id"])):
        if rows[name] < rows_per_label and chars[name] + size <= chars_per_label:
            chosen.append((key, size, name))
            rows[name] += 1
            chars[name] += size
    for name in {row["label"] for row in found} - set(rows):
        size, _, key = min((row["size"], row["order"], row["doc_id"]) for row in found if row["label"] == name)
        chosen.append((key, size, name))
    keys = docs.sparkSession.createDataFrame(
        chosen, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, size int, label {kind}")
    texts = (sized.select("doc_id", "size", "text", order, *(F.col(n).cast("double") for n in numbers))
             .join(F.broadcast(keys), ["doc_id", "size"]))
    return (texts.groupBy("doc_id", "size", "label", "order").agg(F.min(F.struct("text", *numbers)).alias("row"))
            .select("row.*", "label", "order"))


def fitted(sample: DataFrame, fit: Callable[[list[dict]], object]) -> object:
    """The model that ``fit`` makes of the rows of a bounded sample, in their stable order.

    One task trains it, so the driver holds neither texts nor training data, and a lost executor only repeats the task.
    """
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches for row in batch.to_dict("records")]
        rows.sort(key=lambda row: (row["order"], row["text"], str(row["label"])))
        yield pd.DataFrame({"model": [pickle.dumps(fit(rows))]})

    trained = sample.coalesce(1).mapInPandas(train, "model binary").first()
    return pickle.loads(trained["model"]) if trained else fit([])  # a sample known to be empty has no task


def adam(values: np.ndarray, gradient: np.ndarray, state: dict, rate: float) -> None:
    """One step of Adam, in place."""
    state["n"] = n = state.get("n", 0) + 1
    mean = state.setdefault("mean", np.zeros_like(values))
    square = state.setdefault("square", np.zeros_like(values))
    step = gradient - mean
    mean += np.multiply(step, 0.1, out=step)
    np.multiply(gradient, gradient, out=step)
    square += np.multiply(np.subtract(step, square, out=step), 0.01, out=step)
    np.sqrt(np.divide(square, 1 - 0.99 ** n, out=step), out=step)
    np.divide(mean, np.add(step, 1e-8, out=step), out=step)
    values -= np.multiply(step, rate / (1 - 0.9 ** n), out=step)
