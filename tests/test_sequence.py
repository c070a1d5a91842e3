"""Running values over whole tables against plain Python versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from ebbtide.operators.sequence import running_over_ranges, sorted_ranges


def test_positions_and_later_minima_over_a_whole_table(spark, scratch_dir):
    frame = spark.range(500).select("id", (F.xxhash64("id") % 20).alias("v")).repartition(5)
    ranged = sorted_ranges(frame, [F.col("v"), F.col("id")], f"{scratch_dir}/ranges")
    assert ranged.select("_range").distinct().count() >= 1
    numbered = running_over_ranges(ranged, [F.col("v"), F.col("id")], F.lit(1), "position")
    least = running_over_ranges(numbered, [F.col("v").desc(), F.col("id").desc()], F.col("id"), "least", F.min, from_end=True)
    rows = sorted((row["v"], row["id"], row["position"], row["least"]) for row in least.collect())
    assert [row[2] for row in rows] == list(range(1, 501))
    assert [row[3] for row in rows] == [min(later[1] for later in rows[i:]) for i in range(500)]


def test_running_values_of_one_range_each_and_of_no_rows(spark, scratch_dir):
    rows = [(0, 5, 2), (0, 6, None), (1, 7, 3), (2, 8, None), (3, 9, 1)]
    ranged = spark.createDataFrame(rows, "_range int, id int, n int")
    summed = running_over_ranges(ranged, [F.col("id")], F.col("n"), "sum")
    assert {row["id"]: row["sum"] for row in summed.collect()} == {5: 2, 6: 2, 7: 5, 8: 5, 9: 6}
    empty = sorted_ranges(ranged.drop("_range").limit(0), [F.col("id")], f"{scratch_dir}/none")
    assert running_over_ranges(empty, [F.col("id")], F.col("n"), "sum").count() == 0
