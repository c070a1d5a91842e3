"""Mixing sources to target weights by subset sums over document lengths.

Documents are counted by source and exact length. For each source, bounded-knapsack dynamic programming over
these counts finds how many documents of each length meet the budget; a seeded order then says which. Every document
is taken once before any is taken twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = 1 << 18  # the part of a budget, in words, that is met by dynamic programming
CROWD = 20_000  # documents ranked in one task at most, on average


def word_count(text: Column | str) -> Column:
    """Number of words between white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add target to rows (source, source_size, weight), one a source.

    Together the sources get ``share`` times all sizes, by weight. No target is above ``most`` times its source's
    size; what is above goes to the others by weight.
    """
    limit = most * F.col("source_size")
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = share * F.sum("source_size").over(everything)
    before = F.coalesce(F.sum(limit).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    # What a unit of weight gets rises while the sources before are full, and falls beyond them.
    return (sources.withColumn("unit", (budget - before) / weights)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("unit").over(everything)).cast("double"))
            .drop("unit"))


def _spread(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Take the same share of the items of all sizes, rare ones too: at most the budget, by less than the largest size below it.

    Sizes descend. Rounding is carried on from size to size, so sizes with one item each get their share together.
    """
    ends = np.cumsum(counts) * max(budget, 0) // max(int(sizes @ counts), 1)
    return np.diff(ends, prepend=0)


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of the ``counts`` items of each size to take so that they add up to the budget, or just below.

    All sizes give about the same share of their items.
    """
    if budget >= int(sizes @ counts):
        return counts.copy()
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    taken = np.zeros_like(counts)
    taken[order] = _spread(sizes[order], counts[order], budget - EXACT)
    left = budget - int(sizes @ taken)
    for i in order:
        if left <= EXACT:
            break
        more = min(int(counts[i] - taken[i]), -(-(left - EXACT) // int(sizes[i])), left // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    top = min(left, EXACT)
    # A sum is made of the first lots that reach it: those of an even share, then single items, small ones first.
    free = counts - taken
    even = np.zeros_like(counts)
    even[order] = _spread(sizes[order], free[order], top)
    lots = [lot for i in order for lot in _lots(i, int(even[i]))]
    lots += sorted((lot for i in order[::-1] for lot in _lots(i, min(int(free[i] - even[i]), top // int(sizes[i])))),
                   key=lambda lot: lot[1])
    made_by = np.full(top + 1, -1, np.int64)
    reached = np.zeros(top + 1, bool)
    reached[0] = True
    high = 0
    for number, (i, lot) in enumerate(lots):
        if reached[top]:
            break
        weight = lot * int(sizes[i])
        if weight <= top:
            high = min(high + weight, top)
            new = np.flatnonzero(reached[:high + 1 - weight] & ~reached[weight:high + 1]) + weight
            reached[new], made_by[new] = True, number
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, lot = lots[made_by[at]]
        taken[i] += lot
        at -= lot * int(sizes[i])
    return taken


def _lots(item: int, count: int) -> list[tuple[int, int]]:
    """Lots (item, number) of 1, 2, 4 and so on, and a rest, whose sums are all numbers up to count."""
    lots, lot = [], 1
    while count > 0:
        lots.append((item, min(lot, count)))
        count, lot = count - lot, lot * 2
    return lots


def _plan(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source, per size: copies that every document gets, and how many documents get one more.

    The copies of two documents with words differ by one at most.
    """
    sizes, docs = lengths["size"].to_numpy(np.int64), lengths["docs"].to_numpy(np.int64)
    whole, rest = divmod(round(lengths["target"].iloc[0]), max(int(sizes @ docs), 1))
    taken = np.where(sizes > 0, whole * docs + fit_counts(sizes, docs, rest), 0)
    return lengths.drop(columns="target").assign(copies=taken // docs, more=taken % docs)


def mix(docs: DataFrame, weigh, share: float = 1.5, most: float = 2.0, seed: int = 3) -> DataFrame:
    """One narrow row per row of docs (doc_id, text, source): what the mix takes of it.

    ``weigh`` adds a positive column weight to a DataFrame with one row a source (source, source_size). Returns doc_id,
    source, size in words, source_size, target, copies and taken (size times copies). A null source is a
    source of its own; a document without words is taken 0 times. The result depends only
    on the rows and the seed. Rows of equal doc_id are separate documents.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("docs"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    goals = targets(weigh(sources), share, most).select(F.col("source").alias("of"), "source_size", "target")
    same = F.col("source").eqNullSafe(F.col("of"))
    plan = (lengths.join(goals.select("of", "target"), same).drop("of").groupBy("source")
            .applyInPandas(_plan, "source string, size long, docs long, copies int, more long"))
    # Large groups of equal length are ranked in parts, each with its share of the documents to choose.
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("docs") / CROWD))
    keys = ["source", "size"]
    rows = sized.join(plan.select(*(F.col(k).alias(f"of_{k}") for k in keys), "docs", "copies", "more"),
                      F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size")))
    rows = rows.select("doc_id", *keys, "copies", "more", part.alias("part"))
    parts = rows.groupBy(*keys, "part").agg(F.count("*").alias("held"), F.first("more").alias("all_more"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = parts.select(*(F.col(k).alias(f"of_{k}") for k in keys), F.col("part").alias("of_part"),
                         (F.col("all_more") - F.coalesce(F.sum("held").over(earlier), F.lit(0))).alias("quota"))
    ranked = rows.withColumn("rank", F.row_number().over(
        Window.partitionBy(*keys, "part").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")))
    ranked = ranked.join(quota, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size"))
                         & (F.col("part") == F.col("of_part")))
    copies = F.col("copies") + (F.col("rank") <= F.col("quota")).cast("int")
    return (ranked.select("doc_id", *keys, copies.alias("copies")).join(goals, same)
            .select("doc_id", *keys, "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))

