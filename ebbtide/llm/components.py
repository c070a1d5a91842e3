"""Connected components of a graph too large for one machine, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.tables import saved


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of links (a, b); a component is named by its smallest node.

    Every round hangs the neighbours of a node under the smallest of them, until nothing changes. A node's neighbours
    are only ever aggregated or joined, never held together. ``folder`` gets a table for each round.
    """
    trees = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    trees, before, turn = saved(trees.distinct(), folder, "links"), None, 0
    while True:
        state = trees.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return trees.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                trees.select("b", "b")).distinct()
        before, turn = state, turn + 1
        both = trees.union(trees.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("least").alias("b")))).alias("link")).select("link.a", "link.b")
        trees = saved(small.where(F.col("a") != F.col("b")).distinct(), folder, f"round-{turn}")
