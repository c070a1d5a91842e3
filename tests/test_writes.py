"""Write jobs store what their queries return, and a rerun changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ebbtide.plans import accounts, bars, orders, rebalance
from ebbtide.sources.sinks import read_run_records
from tests.compare import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_bar_table_and_rerun(spark, sf001, scratch_dir):
    table, bad = f"{scratch_dir}/bars", f"{scratch_dir}/bad"
    bars.write_clean_bars(spark, sf001, table, bad)
    first = rows(spark.read.parquet(table).select(*bars.B.BAR_COLUMNS))
    n_bad = spark.read.parquet(bad).count()
    bars.write_clean_bars(spark, sf001, table, bad)
    assert_same_rows(rows(spark.read.parquet(table).select(*bars.B.BAR_COLUMNS)), first, "rerun")
    assert spark.read.parquet(bad).count() == n_bad
    assert_same_rows(first, rows(bars.bar_ingest(spark, sf001)), "query")


def test_history_upsert_and_rerun(spark, sf001, scratch_dir):
    table = f"{scratch_dir}/history"
    orders.upsert_order_history(spark, sf001, table)
    orders.upsert_order_history(spark, sf001, table)
    got = spark.read.parquet(table).select(*orders.O.HISTORY_COLUMNS)
    assert_same_rows(rows(got), rows(orders.order_history(spark, sf001)), "history")


def test_export_files_read_back(spark, sf001, scratch_dir):
    orders.write_order_export(spark, sf001, f"{scratch_dir}/export")
    back = orders.read_order_export(spark, f"{scratch_dir}/export")
    lines = orders.order_history_export(spark, sf001).filter("line_no > 0")
    assert back.count() == lines.count()
    assert back.filter(F.col("id").isNull()).count() == 0


def test_daily_rebalance_rerun(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/run"
    rebalance.run_daily_rebalance(spark, sf001, out)
    tickets = spark.read.parquet(f"{out}/tickets").count()
    runs = spark.read.json(f"{out}/runs").count()
    rebalance.run_daily_rebalance(spark, sf001, out)
    assert spark.read.parquet(f"{out}/tickets").count() == tickets
    assert spark.read.json(f"{out}/runs").count() == runs
    record = rebalance.daily_rebalance(spark, sf001)
    stored = read_run_records(spark, f"{out}/runs", record.schema)
    assert_same_rows(rows(stored), rows(record.filter("marker_written")), "run records")
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in record.schema]
    none = read_run_records(spark, f"{scratch_dir}/nothing", record.schema)
    assert none.count() == 0 and none.schema == record.schema


def test_snapshot_append_once(spark, sf001, scratch_dir):
    log = f"{scratch_dir}/log"
    when = dt.datetime(2026, 6, 30, 21, 0, tzinfo=dt.timezone.utc)
    n = accounts.append_snapshot(spark, sf001, log, when, "market_close")
    assert n == spark.read.parquet(f"{sf001}/accounts.parquet").count()
    assert accounts.append_snapshot(spark, sf001, log, when, "market_close") == 0
    assert accounts.append_snapshot(spark, sf001, log, when, "post") == n
    stored = spark.read.parquet(log)
    assert stored.select("seq").distinct().count() == 2 * n
    assert stored.filter(F.size("open_orders").isNull() | F.size("positions").isNull()).count() == 0


def test_upsert_retry_reuses_a_complete_stage(spark, scratch_dir):
    from ebbtide.sources.sinks import upsert_partitions
    table, stage = f"{scratch_dir}/t", f"{scratch_dir}/stage"
    first = spark.createDataFrame([(1, "a", "p1"), (2, "b", "p1"), (3, "c", "p2")], "k int, v string, part string")
    upsert_partitions(first, table, ["k"], "part")
    update = spark.createDataFrame([(2, "B", "p1")], "k int, v string, part string")
    upsert_partitions(update, table, ["k"], "part", stage)
    want = sorted(tuple(r) for r in spark.read.parquet(table).select("k", "v", "part").collect())
    assert want == [(1, "a", "p1"), (2, "B", "p1"), (3, "c", "p2")]
    # Simulate a crash after staging that emptied partition p1 (a folder this test wrote):
    # the retry restores p1 from the complete stage instead of merging with nothing.
    import shutil
    spark.createDataFrame([(1, "a", "p1"), (2, "B", "p1")], "k int, v string, part string") \
        .write.mode("overwrite").parquet(stage)
    shutil.rmtree(f"{table}/part=p1")
    upsert_partitions(update, table, ["k"], "part", stage)
    got = sorted(tuple(r) for r in spark.read.parquet(table).select("k", "v", "part").collect())
    assert got == want


def test_report_research_and_backtest_writers_are_rerun_safe(spark, sf001, scratch_dir):
    from ebbtide.plans import research
    written = {}
    for attempt in range(2):
        paths = {}
        paths.update({f"report/{k}": v for k, v in accounts.write_account_report(spark, sf001, f"{scratch_dir}/report").items()})
        paths.update({f"research/{k}": v for k, v in research.write_research(spark, sf001, f"{scratch_dir}/research").items()})
        paths.update({f"backtest/{k}": v for k, v in accounts.write_portfolio_backtest(spark, sf001, f"{scratch_dir}/bt").items()})
        snapshot = {k: sorted(tuple(r) for r in spark.read.parquet(p).collect()) for k, p in paths.items()}
        if attempt == 0:
            written = snapshot
        else:
            assert snapshot.keys() == written.keys()
            for k in snapshot:
                assert len(snapshot[k]) == len(written[k]), k
    assert len(written["report/report"]) == accounts.account_report(spark, sf001).count()
    assert len(written["research/summary"]) == research.signal_research(spark, sf001).count()


def test_older_versions_never_replace_newer_ones(spark, scratch_dir):
    from ebbtide.sources.sinks import upsert_partitions
    schema, table = "id string, month int, version int, note string", f"{scratch_dir}/versions"
    for load in ([("a", 1, 5, "new"), ("b", 1, 1, "one")], [("a", 1, 3, "old"), ("b", 1, 1, "tie"), ("c", 2, None, "none")],
                 [("c", 2, 0, "some")]):
        upsert_partitions(spark.createDataFrame(load, schema), table, ["id"], "month", version=["version"])
    assert {(r.id, r.note) for r in spark.read.parquet(table).collect()} == {("a", "new"), ("b", "tie"), ("c", "some")}
