"""Marked profit: the average-cost fold against a plain Python fold, and the law that ties it to cash flows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ebbtide.operators import marked as M
from ebbtide.operators import orders as O
from ebbtide.operators.bars import CLOSE, bar_ingest
from ebbtide.plans import orders as jobs

HISTORY = ("id string, account_id string, symbol string, created_at timestamp, filled_at timestamp, side string, "
           "filled_qty long, filled_avg_price double")
START = dt.date(2026, 3, 2)


def order(key, account, symbol, day, change, price, hour=18):
    at = dt.datetime.combine(START + dt.timedelta(days=day), dt.time(hour))
    return (key, account, symbol, at, None if int(key) % 3 == 0 else at, "buy" if change > 0 else "sell", abs(change), price)


def calendar(spark, days):
    rows = [(START + dt.timedelta(days=i), (START + dt.timedelta(days=i)).weekday() < 5) for i in range(days)]
    return spark.createDataFrame(rows, "et_date date, is_open boolean"), [day for day, is_open in rows if is_open]


def fold(fills):
    """Holding, average cost and realised profit after fills of (change, price), by one position and one rule at a time."""
    held, cost, realized = 0, 0.0, 0.0
    for change, price in fills:
        while change:
            if held == 0 or (held > 0) == (change > 0):
                cost = (held * cost + change * price) / (held + change)
                held, change = held + change, 0
            else:
                part = max(-held, change) if held > 0 else min(-held, change)
                realized += -part * (price - cost)
                held, change = held + part, change - part
    return held, cost if held else 0.0, realized


def test_stated_example(spark):
    history = spark.createDataFrame([order("1", "a", "X", 0, 10, 100.0), order("2", "a", "X", 0, -15, 110.0, 19),
                                     order("3", "a", "X", 0, 0, 90.0), order("4", "a", "X", 0, 7, None)], HISTORY)
    bars = spark.createDataFrame([("X", START, 108.0)], "symbol string, et_date date, close double")
    days, sessions = calendar(spark, 4)
    found = M.marked_pnl(history, bars, days).orderBy("et_date").collect()
    assert [tuple(row) for row in found] == [("a", day, 100.0, 10.0, 110.0, 1) for day in sessions]


def test_marked_profit_equals_plain_fold(spark):
    rng, span = random.Random(3), 40
    days, sessions = calendar(spark, span)
    rows = [order(f"{i:04d}", rng.choice("abc"), rng.choice("XYZ"), rng.randrange(-3, span - 5), rng.choice([-1, 1]) * rng.randint(1, 9),
                  round(rng.uniform(50, 150), 2), rng.randint(14, 20)) for i in range(600)]
    rows.append(order("9000", "late", "X", span + 3, 5, 10.0))
    closes = {(symbol, START + dt.timedelta(days=i)): rng.choice([None, rng.uniform(50, 150)])
              for symbol in "XY" for i in range(2, 30) if rng.random() < 0.7}
    bars = spark.createDataFrame([(*key, close) for key, close in closes.items()], "symbol string, et_date date, close double")

    expected = {}
    for account in "abc":
        own = sorted((row for row in rows if row[1] == account), key=lambda row: (row[3], row[0]))
        for session in sessions:
            fills = defaultdict(list)
            for _, _, symbol, at, _, side, quantity, price in own:
                if at.date() <= session:
                    fills[symbol].append((quantity if side == "buy" else -quantity, price))
            if not fills:
                continue
            realized = unrealized = law = n_open = 0
            for symbol, changes in fills.items():
                held, cost, gain = fold(changes)
                known = [day for (name, day), close in closes.items() if name == symbol and day <= session and close is not None]
                mark = closes[symbol, max(known)] if known else cost
                realized, unrealized, n_open = realized + gain, unrealized + held * (mark - cost), n_open + (held != 0)
                law += held * mark - sum(change * price for change, price in changes)
            assert law == pytest.approx(realized + unrealized, abs=1e-6)
            expected[account, session] = (realized, unrealized, realized + unrealized, n_open)
    found = M.marked_pnl(spark.createDataFrame(rows, HISTORY).repartition(7), bars, days).collect()
    assert {(row[0], row[1]) for row in found} == set(expected) and len(found) == len(expected)
    for account, session, *values in found:
        assert values == pytest.approx(expected[account, session], abs=1e-6)


def test_total_equals_marked_holdings_and_cash_on_the_tables(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/broker_orders.parquet")
    bars = spark.read.parquet(f"{sf001}/raw_bars.parquet")
    days = spark.read.parquet(f"{sf001}/market_calendar.parquet")
    end = days.agg(F.max(F.when(F.col("is_open"), F.col("et_date")))).first()[0]
    fills = O.order_history(raw, M.MARKED_FIELDS).where("filled_qty > 0 and filled_avg_price is not null")
    marks = bar_ingest(bars, CLOSE).where("close is not null").groupBy("symbol").agg(F.max_by("close", "et_date").alias("mark"))
    cash = (fills.join(marks, "symbol").groupBy("account_id")
            .agg(F.sum(O.signed_fill() * (F.col("mark") - F.col("filled_avg_price"))).alias("total")))
    expected = {row["account_id"]: row["total"] for row in cash.collect()}
    last = jobs.marked_pnl(spark, sf001).where(F.col("et_date") == end).collect()
    assert {row["account_id"]: row["total_pl"] for row in last} == pytest.approx(expected, rel=1e-9, abs=1e-4)
