"""Each stream equals its batch twin, across several micro-batches, arrival orders and a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ebbtide.operators import bars as B
from ebbtide.operators import orders as O
from ebbtide.operators import performance as P
from ebbtide.sources.tables import SCHEMAS
from ebbtide.streaming import streams as ST
from tests.compare import assert_same_rows


def split_input(spark, src: str, table: str, folder: str, parts: int, order: str) -> None:
    """Write a table as ``parts`` files in a shuffled order, so a stream sees several batches."""
    df = spark.read.schema(SCHEMAS[table]).parquet(src).withColumn("_part", F.abs(F.hash(order)) % parts)
    for p in range(parts):
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}")


def stream_of(spark, folder: str, table: str):
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def bars_input(spark, sf001, scratch_dir):
    folder = f"{scratch_dir}/raw"
    split_input(spark, f"{sf001}/raw_bars.parquet", "raw_bars", folder, 4, "seq")
    return folder


def test_bar_ingest_stream_equals_batch(spark, sf001, bars_input, scratch_dir):
    q = ST.stream_bar_ingest(stream_of(spark, bars_input, "raw_bars"), f"{scratch_dir}/bars",
                             f"{scratch_dir}/bad", f"{scratch_dir}/ck")
    ST.await_all(q)
    batch = B.bar_ingest(spark.read.parquet(f"{sf001}/raw_bars.parquet"))
    got = spark.read.parquet(f"{scratch_dir}/bars").select(*B.BAR_COLUMNS)
    assert_same_rows(rows(got), rows(batch), "bars")
    bad = spark.read.parquet(f"{scratch_dir}/bad").select("seq").distinct().count()
    assert bad == B.bad_close_versions(spark.read.parquet(f"{sf001}/raw_bars.parquet")).count()
    # A restart on the same checkpoint finds no new input and changes nothing.
    q = ST.stream_bar_ingest(stream_of(spark, bars_input, "raw_bars"), f"{scratch_dir}/bars",
                             f"{scratch_dir}/bad", f"{scratch_dir}/ck")
    ST.await_all(q)
    assert_same_rows(rows(spark.read.parquet(f"{scratch_dir}/bars").select(*B.BAR_COLUMNS)), rows(batch), "restart")


def test_signal_stream_equals_consecutive_bars(spark, sf001, bars_input, scratch_dir):
    q = ST.stream_signals(stream_of(spark, bars_input, "raw_bars"), f"{scratch_dir}/sig", f"{scratch_dir}/ck")
    ST.await_all(q)
    got = spark.read.parquet(f"{scratch_dir}/sig").select(
        "symbol", "prev_date", "prev_prev_date", "prev_prev_close", "prev_close", "log_return_lag_1", "signal")
    want = B.consecutive_bar_signals(B.bar_ingest(spark.read.parquet(f"{sf001}/raw_bars.parquet"))).select(
        "symbol", "prev_date", "prev_prev_date", "prev_prev_close", "prev_close", "log_return_lag_1", "signal")
    assert_same_rows(rows(got), rows(want), "signals")


def test_order_history_stream_equals_batch(spark, sf001, scratch_dir):
    folder = f"{scratch_dir}/orders"
    split_input(spark, f"{sf001}/broker_orders.parquet", "broker_orders", folder, 3, "fetched_at")
    q = ST.stream_order_history(stream_of(spark, folder, "broker_orders"), f"{scratch_dir}/hist", f"{scratch_dir}/ck")
    ST.await_all(q)
    got = spark.read.parquet(f"{scratch_dir}/hist").select(*O.HISTORY_COLUMNS)
    want = O.order_history(spark.read.parquet(f"{sf001}/broker_orders.parquet"))
    assert_same_rows(rows(got), rows(want), "history")


def test_daily_equity_and_log_streams(spark, sf001, scratch_dir):
    folder = f"{scratch_dir}/snaps"
    split_input(spark, f"{sf001}/snapshots.parquet", "snapshots", folder, 3, "et_date")
    q = ST.stream_daily_equity(stream_of(spark, folder, "snapshots"), f"{scratch_dir}/daily", f"{scratch_dir}/ck1")
    ST.await_all(q)
    want = P.daily_equity(spark.read.parquet(f"{sf001}/snapshots.parquet"))
    got = spark.read.parquet(f"{scratch_dir}/daily").select(*want.columns)
    assert_same_rows(rows(got), rows(want), "daily equity")
    q = ST.stream_snapshot_log(stream_of(spark, folder, "snapshots"), f"{scratch_dir}/log", f"{scratch_dir}/ck2")
    ST.await_all(q)
    log = spark.read.parquet(f"{scratch_dir}/log")
    source = spark.read.parquet(f"{sf001}/snapshots.parquet")
    assert log.count() == source.select("seq").distinct().count() == log.select("seq").distinct().count()


def test_ticket_stream_lets_each_key_through_once(spark, sf001, scratch_dir):
    acks = spark.read.parquet(f"{sf001}/order_acks.parquet")
    q = ST.stream_tickets(ST.read_stream(spark, f"{sf001}/order_acks.parquet", "order_acks"),
                          f"{scratch_dir}/passed", f"{scratch_dir}/ck")
    ST.await_all(q)
    got = spark.read.parquet(f"{scratch_dir}/passed")
    first = (acks.groupBy("account_id", "client_order_id")
             .agg(F.min_by(F.struct("acked_at", "id"), F.struct("acked_at", F.col("id").isNull())).alias("f"))
             .select("account_id", "client_order_id", "f.acked_at", "f.id"))
    assert_same_rows(rows(got.select("account_id", "client_order_id", "acked_at", "id")), rows(first), "tickets")


def _write_parts(spark, src, table, folder, parts, order, which):
    df = spark.read.schema(SCHEMAS[table]).parquet(src).withColumn("_part", F.abs(F.hash(order)) % parts)
    for p in which:
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}")


def test_streams_resume_after_a_stop(spark, sf001, scratch_dir):
    raw_src, orders_src = f"{sf001}/raw_bars.parquet", f"{sf001}/broker_orders.parquet"
    bars_in, orders_in = f"{scratch_dir}/raw", f"{scratch_dir}/orders"
    # First run sees half of the files; the second run, on the same checkpoints, sees the rest.
    for which in ([0, 1], [2, 3]):
        _write_parts(spark, raw_src, "raw_bars", bars_in, 4, "seq", which)
        _write_parts(spark, orders_src, "broker_orders", orders_in, 4, "fetched_at", which)
        ST.await_all(ST.stream_signals(stream_of(spark, bars_in, "raw_bars"), f"{scratch_dir}/sig",
                                       f"{scratch_dir}/ck_sig"))
        ST.await_all(ST.stream_order_history(stream_of(spark, orders_in, "broker_orders"), f"{scratch_dir}/hist",
                                             f"{scratch_dir}/ck_hist"))
    cols = ["symbol", "prev_date", "prev_prev_date", "prev_prev_close", "prev_close", "log_return_lag_1", "signal"]
    want_sig = B.consecutive_bar_signals(B.bar_ingest(spark.read.parquet(raw_src))).select(*cols)
    assert_same_rows(rows(spark.read.parquet(f"{scratch_dir}/sig").select(*cols)), rows(want_sig), "signals")
    want_hist = O.order_history(spark.read.parquet(orders_src))
    got_hist = spark.read.parquet(f"{scratch_dir}/hist").select(*O.HISTORY_COLUMNS)
    assert_same_rows(rows(got_hist), rows(want_hist), "history")


def test_ticket_stream_keeps_the_earliest_attempt_across_batches(spark, scratch_dir):
    import datetime as dt
    folder = f"{scratch_dir}/acks"
    # Made-up submission attempts: a retry acknowledged first, the earlier attempt arriving later.
    schema = SCHEMAS["order_acks"]
    late = [("a", "p-2026-06-30-X-open", None, "duplicate order", 422, dt.datetime(2026, 6, 30, 17, 40))]
    early = [("b", "p-2026-06-20-Z-open", "id-3", None, None, dt.datetime(2026, 6, 20, 17, 32)),  # ten days older
             ("a", "p-2026-06-30-X-open", "id-1", None, None, dt.datetime(2026, 6, 30, 17, 30)),
             ("a", "p-2026-06-30-Y-open", "id-2", None, None, dt.datetime(2026, 6, 30, 17, 31))]
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{folder}/part0")
    q = ST.stream_tickets(stream_of(spark, folder, "order_acks"), f"{scratch_dir}/passed", f"{scratch_dir}/ck")
    ST.await_all(q)
    spark.createDataFrame(early, schema).coalesce(1).write.parquet(f"{folder}/part1")
    spark.createDataFrame(late + early, schema).coalesce(1).write.parquet(f"{folder}/part2")
    q = ST.stream_tickets(stream_of(spark, folder, "order_acks"), f"{scratch_dir}/passed", f"{scratch_dir}/ck")
    ST.await_all(q)
    got = {(r.client_order_id, r.id, r.acked_at.minute)
           for r in spark.read.parquet(f"{scratch_dir}/passed").collect()}
    assert got == {("p-2026-06-30-X-open", "id-1", 30), ("p-2026-06-30-Y-open", "id-2", 31),
                   ("p-2026-06-20-Z-open", "id-3", 32)}


def test_ticket_stream_touches_only_the_sessions_of_a_batch(spark, scratch_dir):
    import datetime as dt
    import os
    folder, out = f"{scratch_dir}/acks", f"{scratch_dir}/passed"

    def files():
        return {f"{where}/{name}" for where, _, names in os.walk(out) for name in names if name.endswith(".parquet")}

    # Made-up submission attempts on two days, and ids without a date.
    days = [[("a", "p-2026-06-29-X-open", "id-1", None, None, dt.datetime(2026, 6, 29, 17, 30)),
             ("a", "by-hand", "id-2", None, None, dt.datetime(2026, 6, 29, 17, 30))],
            [("a", "p-2026-06-30-X-open", "id-3", None, None, dt.datetime(2026, 6, 30, 17, 30))]]
    seen = []
    for number, day in enumerate(days):
        spark.createDataFrame(day, SCHEMAS["order_acks"]).coalesce(1).write.parquet(f"{folder}/part{number}")
        ST.await_all(ST.stream_tickets(stream_of(spark, folder, "order_acks"), out, f"{scratch_dir}/ck"))
        seen.append(files())
    assert len(seen[0]) == 2 and seen[0] < seen[1]
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == ["id-1", "id-2", "id-3"]


def test_daily_equity_stream_takes_late_and_repeated_entries(spark, sf001, scratch_dir):
    folder, source = f"{scratch_dir}/snaps", f"{sf001}/snapshots.parquet"
    want = P.daily_equity(spark.read.parquet(source))
    # Entries of a date come in several loads, out of order; the second run gets the first load again.
    for which in ([2, 0], [1]):
        _write_parts(spark, source, "snapshots", folder, 3, "seq", which)
        if which == [1]:
            spark.read.parquet(f"{folder}/part0").write.parquet(f"{folder}/again")
        ST.await_all(ST.stream_daily_equity(stream_of(spark, folder, "snapshots"), f"{scratch_dir}/daily", f"{scratch_dir}/ck"))
    assert_same_rows(rows(spark.read.parquet(f"{scratch_dir}/daily").select(*want.columns)), rows(want), "daily equity")
