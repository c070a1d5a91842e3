"""Account report metrics on the worked example, edge cases, daily equity and display strings."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ebbtide.operators import performance as P
from tests.helpers import by_key

EQUITIES = [49900, 50400, 50900, 50900, 51200, 50700, 49700, 49600, 50300]
START = dt.date(2026, 1, 1)


def readings(spark, equities, account="a", capital=50000.0, current=50500.0, step=5):
    rows = [(account, START + dt.timedelta(days=step * i), float(e), capital, current)
            for i, e in enumerate(equities)]
    return spark.createDataFrame(rows, "account_id string, et_date date, equity double, "
                                       "starting_capital double, current_equity double")


def test_worked_example(spark):
    rows = readings(spark, EQUITIES)
    m = P.report_metrics(rows).collect()[0]
    assert m.calendar_days == 40 and m.trading_days == 9 and m.has_enough_history
    assert m.total_return_pct == pytest.approx(1.0)
    assert m.annualized_return_pct == pytest.approx(9.511454, abs=1e-6)
    assert m.daily_sharpe == pytest.approx(0.087195, abs=1e-6)
    assert m.annualized_sharpe == pytest.approx(1.384178, abs=1e-6)
    assert m.sortino == pytest.approx(1.764599, abs=1e-6)
    assert m.max_drawdown_pct == pytest.approx(-3.125)
    assert m.hwm == 51200 and m.calmar == pytest.approx(3.043665, abs=1e-6)
    assert (m.total_trades, m.win_rate_pct, m.avg_win, m.largest_win, m.largest_loss, m.expectancy) == \
        (8, 50.0, 500.0, 700.0, -1000.0, 50.0)
    assert m.avg_loss == pytest.approx(-533.333333, abs=1e-6)
    assert m.profit_factor == pytest.approx(1.25) and m.win_loss_ratio == pytest.approx(0.9375)
    s = P.streaks(rows).collect()[0]
    assert (s.max_win_streak, s.max_loss_streak, s.current_streak) == (2, 3, 1)


def test_first_drawdown_and_appended_point(spark):
    rows = readings(spark, EQUITIES)
    accounts = spark.createDataFrame([("a", 50000.0, 50500.0)], "account_id string, starting_capital double, equity double")
    series = P.drawdown_series(rows, accounts, dt.date(2026, 6, 30)).orderBy("et_date").collect()
    assert series[0].drawdown_pct == pytest.approx(-0.2)
    assert series[-1].appended and series[-1].equity == 50500.0 and len(series) == 10
    assert series[0].daily_pnl is None and series[1].daily_pnl == 500.0


def test_short_history_and_single_reading(spark):
    one = P.report_metrics(readings(spark, [50000])).collect()[0]
    assert one.calendar_days == 1 and not one.has_enough_history and one.annualized_return_pct is None
    assert one.daily_sharpe is None and one.total_trades == 0 and one.profit_factor == 0.0
    span29 = P.report_metrics(readings(spark, [50000, 50100], step=29)).collect()[0]
    span30 = P.report_metrics(readings(spark, [50000, 50100, 50200], step=15)).collect()[0]
    assert not span29.has_enough_history and span29.calmar is None
    assert span30.has_enough_history and span30.annualized_return_pct is not None


def test_no_losses_gives_infinity(spark):
    m = P.report_metrics(readings(spark, [50000, 50100, 50300, 50400], step=15)).collect()[0]
    assert math.isinf(m.profit_factor) and math.isinf(m.win_loss_ratio)
    assert m.sortino == 0.0


def test_daily_equity_choice(spark):
    snaps = spark.createDataFrame([
        ("a", 1, dt.date(2026, 6, 1), "market_open", 100.0),
        ("a", 2, dt.date(2026, 6, 1), "post", 101.0),
        ("a", 3, dt.date(2026, 6, 1), "post", 102.0),
        ("a", 3, dt.date(2026, 6, 1), "post", 102.0),
        ("a", 4, dt.date(2026, 6, 1), "market_close", 103.0),
        ("a", 5, dt.date(2026, 6, 2), "pre", 110.0),
        ("a", 6, dt.date(2026, 6, 2), "market_close", 111.0),
    ], "account_id string, seq long, et_date date, label string, equity double")
    from pyspark.sql import functions as F
    snaps = snaps.withColumn("account", F.struct("equity")).drop("equity")
    got = by_key(P.daily_equity(snaps), "et_date")
    assert (got[dt.date(2026, 6, 1)]["equity"], got[dt.date(2026, 6, 1)]["n_entries"]) == (102.0, 4)
    assert (got[dt.date(2026, 6, 2)]["equity"], got[dt.date(2026, 6, 2)]["source_label"]) == (110.0, "pre")


def test_display_strings(spark):
    report = spark.createDataFrame([
        ("a", 2.675, -3.125, 0.125, 1.23456, None, float("inf"), 0.125, 2.675, -1234.5, 3),
        ("b", 0.0, None, None, None, None, 1.0, 0.0, 0.0, 1234.5, -2),
        ("c", -0.001, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0),
    ], "account_id string, total_return_pct double, annualized_return_pct double, daily_sharpe double, "
       "annualized_sharpe double, sortino double, calmar double, profit_factor double, win_loss_ratio double, "
       "total_pnl double, current_streak int")
    got = by_key(P.report_display(report), "account_id")
    a, b, c = got["a"], got["b"], got["c"]
    assert (a["total_return"], a["annualized_return"], a["daily_sharpe"]) == ("+2.67%", "-3.12%", "0.1250")
    assert (a["sortino"], a["calmar"], a["profit_factor"], a["win_loss_ratio"]) == \
        ("N/A (need >=30 days)", "inf", "0.12", "2.67")
    assert (a["total_pnl"], a["current_streak"]) == ("-$1,234.50", "3 win(s)")
    assert (b["total_return"], b["annualized_return"], b["total_pnl"], b["current_streak"]) == \
        ("+0.00%", "N/A (need >=30 days)", "+$1,234.50", "2 loss(es)")
    assert (c["total_return"], c["current_streak"]) == ("-0.00%", "—")


def test_exposure_text(spark):
    accounts = spark.createDataFrame([("flat",), ("one",), ("many",)], "account_id string")
    holdings = spark.createDataFrame([
        ("one", "X", "PositionSide.LONG", "66.0", 12.345, 800.0, 5.0),
        ("many", "X", "long", "10", 1.0, 10000.0, -1000.0),
        ("many", "Y", "short", "-5", 1.0, -2345.6, -234.5),
        ("many", "Z", "long", "3", 1.0, 0.4, 0.0),
    ], "account_id string, symbol string, side string, qty string, avg_entry_price double, "
       "market_value double, unrealized_pl double").withColumn("unrealized_plpc", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("double"))
    got = by_key(P.exposure_summary(accounts, holdings), "account_id")
    assert got["flat"]["position_text"] == "flat" and got["flat"]["gross_exposure"] == 0.0
    assert got["one"]["position_text"] == "66 X long @ $12.35"
    assert got["many"]["position_text"] == "3 positions, gross $12,346, unrealized -1,234.50"
