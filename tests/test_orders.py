"""Order history merge, position ledger, reconciliation, outcomes and the CSV export round trip."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from ebbtide.operators import orders as O
from ebbtide.plans import orders as jobs
from ebbtide.sources.sinks import write_csv_lines
from tests.helpers import by_key

FILLS = [25, 18, 0, 0, 0, -43, 66, -53, 52, -48, -17, 47, -47, -64, -1, -1]
HOLDINGS = [25, 43, 43, 43, 43, 0, 66, 13, 65, 17, 0, 47, 0, -64, -65, -66]


def test_ledger_example(spark):
    start = dt.datetime(2026, 4, 29, 19, 0)
    rows = [(f"o{i:02d}", "a", "X", start + dt.timedelta(days=i // 3, minutes=i), "buy" if f >= 0 else "sell",
             abs(f), "expired" if i in (2, 3, 4, 14) else "filled") for i, f in enumerate(FILLS)]
    history = spark.createDataFrame(rows, "id string, account_id string, symbol string, created_at timestamp, "
                                          "side string, filled_qty long, status string")
    got = O.position_ledger(history).orderBy("created_at", "id").collect()
    assert [r.signed_fill for r in got] == FILLS
    assert [r.holding_after for r in got] == HOLDINGS


def test_history_keeps_latest_fetch(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/broker_orders.parquet")
    hist = O.order_history(raw.unionByName(raw))
    assert hist.count() == raw.select("id").distinct().count()
    newest = raw.groupBy("id").agg(F.max("fetched_at").alias("m"))
    assert hist.join(newest, "id").filter(F.col("last_fetched_at") != F.col("m")).count() == 0
    assert hist.filter(F.col("side").contains(".") | (F.col("side") != F.lower("side"))).count() == 0


def test_reconciliation_matches_ledger(spark, sf001):
    ledger = jobs.position_ledger(spark, sf001)
    last = ledger.groupBy("account_id", "symbol").agg(F.max_by("holding_after", F.struct("created_at", "id")).alias("q"))
    recon = jobs.position_reconciliation(spark, sf001)
    joined = recon.join(last, ["account_id", "symbol"], "left")
    assert joined.filter(F.coalesce("q", F.lit(0)) != F.col("ledger_qty")).count() == 0
    assert recon.filter(F.col("diff") != F.col("broker_qty") - F.col("ledger_qty")).count() == 0


def test_strategy_outcomes_parse(spark):
    history = spark.createDataFrame([
        ("1", "a", "BRK-B", "p-2026-06-29-BRK-B-flip_close", 10, 10, "filled"),
        ("2", "a", "X", "p-2026-06-29-X-open", 10, 4, "expired"),
        ("3", "a", "X", "p-2026-13-40-X-open", 10, 0, "canceled"),
        ("4", "a", "X", "manual-123", 10, 0, "canceled"),
        ("5", "a", "X", "p-2026-06-29-Y-scale", 10, None, "new"),
    ], "id string, account_id string, symbol string, client_order_id string, qty long, filled_qty long, status string")
    accounts = spark.createDataFrame([("a", "p")], "account_id string, order_prefix string")
    got = by_key(O.strategy_order_outcomes(history, accounts), "id")
    assert set(got) == {"1", "2", "5"}
    assert (got["1"]["parsed_symbol"], got["1"]["action"], got["1"]["outcome"], got["1"]["symbol_matches"]) == \
        ("BRK-B", "flip_close", "filled", True)
    assert got["2"]["outcome"] == "partial" and got["5"]["outcome"] == "unfilled" and not got["5"]["symbol_matches"]


def test_price_text(spark):
    texts = {5.37: "5.37", 0.0: "", None: "", 12345678.9: "12345678.9", 0.00015: "0.00015", 66.0: "66", -2.5: "-2.5",
             0.00012345678901234567: "0.00012345678901234567", 1e20: "1" + "0" * 20, 12345678.0: "12345678",
             1.2345e-7: "0.00000012345"}
    df = spark.createDataFrame([(p,) for p in texts], "p double")
    got = [r[0] for r in df.select(O.price_text("p")).collect()]
    assert got == list(texts.values())
    assert all(float(text) == price for text, price in zip(got, texts, strict=True) if text)


def test_export_round_trip(spark, sf001, scratch_dir):
    lines = jobs.order_history_export(spark, sf001)
    header = lines.filter("line_no = 0").select("line").distinct().collect()
    assert [r.line for r in header] == [",".join(O.EXPORT_COLUMNS)]
    nums = lines.groupBy("account_id").agg(F.count("*").alias("n"), F.max("line_no").alias("m"))
    assert nums.filter(F.col("n") != F.col("m") + 1).count() == 0
    write_csv_lines(lines, scratch_dir + "/csv")
    files = glob.glob(scratch_dir + "/csv/report_date=*/account_id=*/*.txt")
    assert files
    with open(files[0], "rb") as fh:
        body = fh.read()
    assert body.count(b"\r\n") == body.count(b"\n") and body.startswith(b"created_at,")
    back = (spark.read.option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
            .schema("created_at timestamp, submitted_at timestamp, filled_at timestamp, symbol string, side string, "
                    "qty long, filled_qty long, time_in_force string, type string, status string, "
                    "limit_price double, filled_avg_price double, client_order_id string, id string")
            .csv(scratch_dir + "/csv"))
    history = O.on_universe(jobs.order_history(spark, sf001), spark.read.parquet(f"{sf001}/universe.parquet"))
    assert back.count() == history.count()
    cut = history.select("id", F.date_trunc("second", "created_at").alias("c"), "qty", "symbol")
    diff = back.select("id", F.col("created_at").alias("c"), "qty", "symbol").exceptAll(cut)
    assert diff.count() == 0


def test_a_long_export_is_written_in_parts_and_read_back_whole(spark, scratch_dir):
    def line(account, number):
        return f"2026-06-30 17:30:00,2026-06-30 17:30:00,,X,buy,{number},0,cls,market,new,,,,{account}-{number}"

    rows = [(account, number, line(account, number) if number else ",".join(O.EXPORT_COLUMNS))
            for account, count in (("busy", 2000), ("calm", 20), ("new", 0)) for number in range(count + 1)]
    lines = spark.createDataFrame(rows, "account_id string, line_no long, line string").repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # such small files would be joined again
    try:
        write_csv_lines(lines, scratch_dir + "/csv", ["account_id"], lines_per_part=100)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = {account: sorted(glob.glob(f"{scratch_dir}/csv/account_id={account}/*.txt")) for account in ("busy", "calm", "new")}
    assert len(files["busy"]) > 3 and len(files["calm"]) == len(files["new"]) == 1
    for account, names in files.items():
        text = b"".join(open(name, "rb").read() for name in names).decode()
        assert text == "".join(text + "\r\n" for key, _, text in rows if key == account)
    back = jobs.read_order_export(spark, scratch_dir + "/csv")
    assert sorted((r["id"], r["qty"]) for r in back.collect()) == sorted((f"{a}-{n}", n) for a, n, _ in rows if n)


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_per_account_matches_sort(spark, sf001, k):
    got = jobs.open_orders(spark, sf001, k=k).collect()
    history = O.on_universe(jobs.order_history(spark, sf001).filter(~F.col("status").isin(
        "filled", "canceled", "expired", "rejected")), spark.read.parquet(f"{sf001}/universe.parquet")).collect()
    want = {}
    for r in sorted(history, key=lambda r: (r.created_at, r.id), reverse=True):
        want.setdefault(r.account_id, []).append(r.id)
    assert {(r.account_id, r.id) for r in got} == {(a, i) for a, ids in want.items() for i in ids[:k]}
