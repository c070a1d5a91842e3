"""Composite queries equal the queries they are made of, row by row."""

from __future__ import annotations

from pyspark.sql import functions as F

from ebbtide.operators import performance as P
from ebbtide.plans import accounts, orders, rebalance
from tests.compare import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_account_report_columns_equal_their_sources(spark, sf001):
    report = accounts.account_report(spark, sf001)
    parts = (accounts.return_summary(spark, sf001)
             .join(accounts.risk_ratios(spark, sf001), "account_id")
             .join(accounts.drawdown_stats(spark, sf001), "account_id")
             .join(accounts.pnl_stats(spark, sf001), "account_id")
             .join(accounts.streaks(spark, sf001), "account_id")
             .join(accounts.exposure_summary(spark, sf001).select("account_id", "position_text"), "account_id"))
    assert_same_rows(rows(report), rows(parts.select(*P.ACCOUNT_REPORT_COLUMNS)), "report")


def test_daily_rebalance_matches_its_parts(spark, sf001):
    record = rebalance.daily_rebalance(spark, sf001)
    plan = rebalance.rebalance_plan(spark, sf001)
    weights = accounts.resolve_weights(spark, sf001)
    fresh = rebalance.new_tickets(spark, sf001)
    decisions = record.select("account_id", F.explode("decisions").alias("d")).select(
        "account_id", "d.symbol", "d.weight", "d.transition", "d.signal", "d.current_qty", "d.target_qty", "d.delta")
    ran = record.select("account_id")
    want = (plan.join(weights.select("account_id", "symbol", "weight"), ["account_id", "symbol"])
            .join(ran, "account_id", "left_semi")
            .select("account_id", "symbol", "weight", "transition", "signal", "current_qty", "target_qty", "delta"))
    assert_same_rows(rows(decisions), rows(want), "decisions")
    mapped = record.select("account_id", F.explode("weights").alias("symbol", "weight"))
    assert_same_rows(rows(mapped), rows(weights.join(ran, "account_id", "left_semi").select(
        "account_id", "symbol", "weight")), "weights")
    counts = fresh.groupBy("account_id").count()
    got = record.join(counts, "account_id", "left").select(
        "account_id", "n_tickets", F.coalesce("count", F.lit(0)).alias("c"))
    assert got.filter(F.col("n_tickets") != F.col("c")).count() == 0
    assert record.filter(F.col("marker_written") != (~F.col("dry_run") & ~F.col("any_failure"))).count() == 0


def test_snapshot_nests_holdings_and_open_orders(spark, sf001):
    snap = accounts.snapshot_capture(spark, sf001)
    holdings = spark.read.parquet(f"{sf001}/holdings.parquet")
    accts = spark.read.parquet(f"{sf001}/accounts.parquet")
    assert snap.count() == accts.count()
    held = holdings.groupBy("account_id").count()
    open_rows = orders.open_orders(spark, sf001).groupBy("account_id").count().withColumnRenamed("count", "o")
    check = (snap.select("account_id", F.size("positions").alias("p"), F.size("open_orders").alias("n"))
             .join(held, "account_id", "left").join(open_rows, "account_id", "left"))
    assert check.filter((F.col("p") != F.coalesce("count", F.lit(0)))
                        | (F.col("n") != F.coalesce("o", F.lit(0)))).count() == 0
    flat = snap.select("account_id", F.explode("positions").alias("x")).select("account_id", "x.symbol", "x.qty")
    want = holdings.select("account_id", "symbol",
                           F.abs(F.col("qty").try_cast("double").try_cast("long")).alias("qty"))
    assert_same_rows(rows(flat), rows(want), "positions")
    assert snap.filter(F.col("positions").isNull() | F.col("open_orders").isNull()).count() == 0
