"""Running totals and row numbers that stay parallel when one key holds most of the rows.

A plain ``sum(...).over(partitionBy(key).orderBy(...))`` sends every row of a
key to one task. Here each key's rows are cut into chunks by a monotone chunk
column (such as the day of the ordering time): chunk totals are summed first
(a small table), each chunk gets the total of the chunks before it as an
offset, and the running sum inside a chunk is added to it. The largest unit a
task holds is one key's chunk.

Positions and running values over a whole table, which has no key at all, work
the same way on sorted ranges of its rows: ``sorted_ranges`` stores them, and
``running_over_ranges`` adds what lies before each range to the running value
inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"


def chunked_running_sum(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[Column],
                        value: Column, out: str) -> DataFrame:
    """Add ``out`` = running sum of ``value`` per ``keys`` in ``order`` (inclusive).

    ``chunk`` must be monotone in ``order`` (rows that tie on ``order`` share a chunk).
    """
    keys = list(keys)
    tagged = df.withColumn("_chunk", chunk).withColumn("_v", value)
    totals = tagged.groupBy(*keys, "_chunk").agg(F.sum("_v").alias("_total"))
    before = (Window.partitionBy(*keys).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_chunk",
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tagged.withColumn("_run", F.sum("_v").over(inside))
            .join(offsets, [*keys, "_chunk"])
            .withColumn(out, F.col("_offset") + F.col("_run"))
            .drop("_chunk", "_v", "_run", "_offset"))


def chunked_row_number(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[Column],
                       out: str) -> DataFrame:
    """Add ``out`` = 1-based position of the row within its key in ``order`` (ties broken by ``order``)."""
    return chunked_running_sum(df, keys, chunk, order, F.lit(1).cast("long"), out)


def sorted_ranges(frame: DataFrame, order: Sequence[Column], path: str) -> DataFrame:
    """frame, stored at ``path`` in ranges that follow each other in ``order``, numbered in the column ``_range``.

    Stored, because ranges are cut by a sample of the rows: a row must not change its range when a task runs again.
    """
    ranged = frame.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id())
    ranged.write.parquet(path)
    return frame.sparkSession.read.schema(ranged.schema).parquet(path)


def running_over_ranges(ranged: DataFrame, order: Sequence[Column], value: Column, out: str, total=F.sum,
                        from_end: bool = False) -> DataFrame:
    """Add ``out`` = the running ``total`` (F.sum, F.min or F.max) of ``value`` over the whole table, in ``order``.

    ``ranged`` comes from ``sorted_ranges``. With ``from_end``, ``order`` is the reverse of the order that made the ranges.
    One value a range passes through the driver; a table without rows gives none.
    """
    spark = ranged.sparkSession
    ends = ranged.groupBy(RANGE).agg(total(value).alias("end")).orderBy(RANGE, ascending=not from_end).collect()
    combine = {F.sum: lambda a, b: a + b, F.min: min, F.max: max}[total]
    before, rows = None, []
    for number, end in ends:
        rows.append((number, before))
        before = end if before is None else before if end is None else combine(before, end)
    kind = ranged.select(total(value).alias("before")).schema["before"].dataType.simpleString()
    earlier = F.broadcast(spark.createDataFrame(rows, f"{RANGE} int, _before {kind}"))
    inside = total(value).over(Window.partitionBy(RANGE).orderBy(*order)
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    join = {F.sum: lambda a, b: F.coalesce(a + b, a, b), F.min: F.least, F.max: F.greatest}[total]
    return (ranged.withColumn("_inside", inside).join(earlier, RANGE, "left")
            .withColumn(out, join(F.col("_inside"), F.col("_before"))).drop("_inside", "_before"))
