"""Plan properties and invariants: no Python in batch plans, no single-partition windows,
input order and partitioning never change a result, and the skew-proof running sum is exact."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbtide.operators import bars as B
from ebbtide.operators import orders as O
from ebbtide.operators import performance as P
from ebbtide.operators.sequence import chunked_running_sum
from ebbtide.plans import accounts, bars, orders, rebalance, research, stages
from tests.compare import assert_same_rows

BATCH_JOBS = [
    bars.bar_ingest, bars.bar_quality, bars.bar_coverage, bars.last_two_closed_bars, bars.closed_bar_signals,
    research.trade_returns, research.split_buckets, research.edge_gate, research.strategy_stats,
    research.equity_curve, research.net_of_fee_stats, research.momentum_diagnosis, research.rolling_edge_monitor,
    research.regression_signal, research.universe_edge_screen, research.walk_forward_gate, research.edge_discovery,
    accounts.resolve_weights, accounts.validate_weights, accounts.portfolio_returns, accounts.portfolio_backtest,
    accounts.daily_equity, accounts.account_report, accounts.drawdown_series, accounts.symbol_breakdown,
    accounts.report_display, accounts.snapshot_capture,
    orders.order_history, orders.order_history_export, orders.recent_orders, orders.open_orders,
    orders.position_ledger, orders.position_reconciliation, orders.moc_fill_vs_close, orders.marked_pnl, orders.strategy_order_outcomes,
    rebalance.run_gate, rebalance.rebalance_plan, rebalance.new_tickets, rebalance.orphan_orders,
    rebalance.decision_digest, rebalance.daily_rebalance, stages.weighted_returns, stages.time_split,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_plan_runs_no_python_and_no_single_partition_window(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    executed = df_executed_plan(job(spark, sf001))
    for line in executed.splitlines():
        node = line.strip().lstrip(":+- ").strip()
        if node.startswith("Window ["):
            assert not _unpartitioned(node), f"window without a partition key: {node[:200]}"


def _unpartitioned(window_node: str) -> bool:
    """True if a window expression has no partition key.

    ``windowspecdefinition(...)`` lists partition keys first, then order keys
    (with ASC or DESC), then the frame; without keys it starts with an order
    key or the frame.
    """
    for part in window_node.split("windowspecdefinition(")[1:]:
        first = part.split(", ")[0]
        if first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first:
            return True
    return False


def test_unpartitioned_window_is_spotted():
    assert _unpartitioned("Window [row_number() windowspecdefinition(id#0L ASC NULLS FIRST, specifiedwindowframe("
                          "RowFrame)) AS r#1], [id#0L ASC NULLS FIRST]")
    assert _unpartitioned("Window [count(1) windowspecdefinition(specifiedwindowframe(RowFrame)) AS n#1]")
    assert not _unpartitioned("Window [min(x#1) windowspecdefinition(account_id#16, et_date#27, "
                              "specifiedwindowframe(RowFrame)) AS y#2], [account_id#16, et_date#27]")


def df_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled(df, n):
    return df.orderBy(F.rand(7)).repartition(n)


def test_input_order_and_partitioning_do_not_matter(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_bars.parquet")
    fetched = spark.read.parquet(f"{sf001}/broker_orders.parquet")
    snaps = spark.read.parquet(f"{sf001}/snapshots.parquet")
    pairs = [
        (B.bar_ingest(raw), B.bar_ingest(_shuffled(raw.unionByName(raw.limit(500)), 5))),
        (O.order_history(fetched), O.order_history(_shuffled(fetched, 3))),
        (P.daily_equity(snaps), P.daily_equity(_shuffled(snaps.unionByName(snaps), 4))),
    ]
    for a, b in pairs:
        assert_same_rows([tuple(r) for r in b.collect()], [tuple(r) for r in a.collect()])


def test_chunked_running_sum_equals_a_plain_window_on_a_hot_key(spark):
    # Made-up fills: one pair holds most rows, spread over many days, with ties in time.
    base = dt.datetime(2026, 1, 1, 15, 0)
    rows = [("hot", "X", f"o{i:05d}", base + dt.timedelta(hours=7 * (i // 3)), (i % 7) - 3) for i in range(3000)]
    rows += [("cold", "Y", f"p{i:03d}", base + dt.timedelta(days=i), 1) for i in range(40)]
    df = spark.createDataFrame(rows, "account_id string, symbol string, id string, created_at timestamp, q long")
    got = chunked_running_sum(df, ["account_id", "symbol"], F.to_date("created_at"),
                              [F.col("created_at"), F.col("id")], F.col("q"), "run")
    w = (Window.partitionBy("account_id", "symbol").orderBy("created_at", "id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    want = df.withColumn("run", F.sum("q").over(w))
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])


def test_slice_counts_add_up(spark, sf001):
    b = research.split_buckets(spark, sf001)
    full = b.filter("sample = 'full'").groupBy("symbol", "dir_lag_1").agg(F.sum("n_rows").alias("f"))
    parts = b.filter("sample != 'full'").groupBy("symbol", "dir_lag_1").agg(F.sum("n_rows").alias("p"))
    assert full.join(parts, ["symbol", "dir_lag_1"], "full_outer").filter("f IS NULL OR p IS NULL OR f != p").count() == 0


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, zone):
    checks = {
        "bar_ingest": lambda: bars.bar_ingest(spark, sf001).select("symbol", "et_date", "close", "versions"),
        "run_gate": lambda: rebalance.run_gate(spark, sf001).select(
            "account_id", F.unix_micros("ts").alias("t"), "dry_run", "et_date", "outcome"),
        "order_history_export": lambda: orders.order_history_export(spark, sf001),
        "strategy_order_outcomes": lambda: orders.strategy_order_outcomes(spark, sf001),
        "closed_bar_signals": lambda: bars.closed_bar_signals(spark, sf001),
        "daily_equity": lambda: accounts.daily_equity(spark, sf001),
    }
    before = {name: [tuple(r) for r in make().collect()] for name, make in checks.items()}
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = {name: [tuple(r) for r in make().collect()] for name, make in checks.items()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    for name in checks:
        assert_same_rows(after[name], before[name], name)
