"""Signals, direction buckets, the reversal gate and strategy statistics on hand-computed series."""

from __future__ import annotations

import math

import pytest

from ebbtide.operators import portfolio as PF
from ebbtide.operators import signals as S
from ebbtide.operators.research import apply_long_only
from tests.helpers import bars, by_key, closes_from_returns

SIX = [100.0, 102.0, 100.0, 101.0, 99.0, 100.0]


def test_six_closes_returns_and_signals(spark):
    tr = S.trade_returns(bars(spark, {"A": SIX})).orderBy("et_date").collect()
    assert [r.signal for r in tr] == [1, 1, -1, 1, -1, 1]
    assert [r.dir_lag_1 for r in tr] == [-1, -1, 1, -1, 1, -1]
    expected = [None, 0.019803, 0.019803, 0.009950, 0.020001, 0.010050]
    for r, e in zip(tr, expected):
        if e is None:
            assert r.trade_log_return is None
        else:
            assert r.trade_log_return == pytest.approx(e, abs=1e-6)


def test_six_closes_long_only(spark):
    tr = S.trade_returns(bars(spark, {"A": SIX}), long_only=True).orderBy("et_date").collect()
    assert [r.signal for r in tr] == [1, 1, 0, 1, 0, 1]
    lo = apply_long_only(S.trade_returns(bars(spark, {"A": SIX}))).orderBy("et_date").collect()
    assert [r.signal for r in lo] == [1, 1, 0, 1, 0, 1]
    assert [r.trade_log_return for r in lo] == [r.trade_log_return for r in tr]


def test_six_closes_statistics(spark):
    b = bars(spark, {"A": SIX})
    st = S.strategy_stats(S.trade_returns(b)).collect()[0]
    assert (st.n_trades, st.win_rate) == (5, 1.0)
    assert st.compound_return == pytest.approx(0.082861, abs=1e-6)
    assert st.daily_sharpe == pytest.approx(2.945221, abs=1e-6)
    assert st.annualized_sharpe == pytest.approx(2.945221 * math.sqrt(252), abs=1e-5)
    lo = S.strategy_stats(S.trade_returns(b, long_only=True)).collect()[0]
    assert (lo.n_trades, lo.win_rate) == (5, 0.6)
    assert lo.compound_return == pytest.approx(0.040606, abs=1e-6)
    assert lo.daily_sharpe == pytest.approx(0.959565, abs=1e-6)


def test_zero_nan_and_missing_lag_count_as_a_fall(spark):
    from pyspark.sql import functions as F
    from ebbtide.functions.columns import contrarian_signal
    df = spark.createDataFrame([(0.01,), (-0.01,), (0.0,), (float("nan"),), (None,)], "lag double")
    got = [r[0] for r in df.select(contrarian_signal(F.col("lag"))).collect()]
    assert got == [-1, 1, 1, 1, 1]


def _returns_table(spark, rets):
    rows = [("A", i, r) for i, r in enumerate(rets)]
    return spark.createDataFrame(rows, "symbol string, i int, trade_log_return double")


def test_statistics_edge_cases(spark):
    st = S.strategy_stats(_returns_table(spark, [0.01] * 10)).collect()[0]
    assert st.win_rate == 1.0 and st.daily_sharpe == 0.0
    assert st.compound_return == pytest.approx(math.exp(0.1) - 1, rel=1e-12)
    mixed = S.strategy_stats(_returns_table(spark, [0.04, None, -0.02, 0.0, 0.02])).collect()[0]
    # Mean 0.01; squared distances 9, 9, 1 and 1 times 1e-4 over 3 degrees of freedom.
    assert (mixed.n_trades, mixed.win_rate) == (4, 0.5)
    assert mixed.daily_sharpe == pytest.approx(0.01 / math.sqrt(20e-4 / 3), rel=1e-12)
    empty = S.strategy_stats(_returns_table(spark, [None, None])).collect()[0]
    assert (empty.n_trades, empty.win_rate, empty.compound_return, empty.daily_sharpe) == (0, 0.0, 0.0, 0.0)


def test_bucket_means(spark):
    rows = [("A", d, 0.1 * dl, dl, r) for d, (dl, r) in enumerate(
        [(1, 0.25), (-1, -0.5), (1, -0.75), (-1, 1.0), (-1, 0.25)])]
    import datetime as dt
    df = spark.createDataFrame([(s, dt.date(2024, 1, 1) + dt.timedelta(days=d), lag, dl, r)
                                for s, d, lag, dl, r in rows],
                               "symbol string, et_date date, log_return_lag_1 double, dir_lag_1 int, log_return double")
    full = by_key(S.split_buckets(df).filter("sample = 'full'"), "dir_lag_1")
    assert full[-1]["mean_log_return"] == pytest.approx(0.25) and full[-1]["n_rows"] == 3
    assert full[1]["mean_log_return"] == pytest.approx(-0.25) and full[1]["n_rows"] == 2
    all_rows = S.split_buckets(df).collect()
    for direction in (-1, 1):
        parts = sum(r.n_rows for r in all_rows if r.dir_lag_1 == direction and r.sample != "full")
        assert parts == full[direction]["n_rows"]


def _gate(spark, rets):
    b = bars(spark, {"A": closes_from_returns(rets)})
    return S.edge_gate(S.split_buckets(S.trade_returns(b)), b).collect()[0]


def test_gate_passes_on_alternating_returns(spark):
    assert _gate(spark, [0.01, -0.01] * 50).edge_holds is True


def test_gate_fails_on_runs_of_five(spark):
    assert _gate(spark, ([0.01] * 5 + [-0.01] * 5) * 10).edge_holds is False


def test_gate_fails_with_a_missing_bucket(spark):
    assert _gate(spark, [0.01] * 40).edge_holds is False


def test_future_bars_never_change_past_rows(spark):
    short = by_key(S.trade_returns(bars(spark, {"A": SIX[:4]})), "et_date")
    long = by_key(S.trade_returns(bars(spark, {"A": SIX})), "et_date")
    for day, row in short.items():
        assert long[day] == row


def test_one_symbol_never_affects_another(spark):
    alone = by_key(S.trade_returns(bars(spark, {"A": SIX})), "et_date")
    together = S.trade_returns(bars(spark, {"A": SIX, "B": [5.0, 7.0, 3.0]}))
    assert by_key(together.filter("symbol = 'A'"), "et_date") == alone


def test_rolling_monitor_matches_brute_force(spark):
    rets = [0.01, -0.01, 0.02, 0.005, -0.003, -0.02, 0.01, 0.0, 0.015, -0.01, 0.004, -0.006]
    tr = S.trade_returns(bars(spark, {"A": closes_from_returns(rets)}))
    got = S.rolling_edge_monitor(tr, 4).orderBy("et_date").collect()
    usable = [r for r in tr.orderBy("et_date").collect()
              if r.log_return is not None and r.log_return_lag_1 is not None]
    want = []
    for i in range(3, len(usable)):
        win = usable[i - 3:i + 1]
        falls = [r.log_return for r in win if r.dir_lag_1 == -1]
        rises = [r.log_return for r in win if r.dir_lag_1 == 1]
        f = sum(falls) / len(falls) if falls else None
        r = sum(rises) / len(rises) if rises else None
        want.append((usable[i].et_date, f, r, f is not None and r is not None and f > 0 and r < 0))
    assert len(got) == len(want)
    for g, (day, f, r, alive) in zip(got, want):
        assert g.et_date == day and g.edge_alive == alive
        assert (g.mean_after_fall is None) == (f is None) and (g.mean_after_rise is None) == (r is None)
        if f is not None:
            assert g.mean_after_fall == pytest.approx(f)


def test_regression_matches_least_squares(spark):
    import numpy as np
    rets = [0.01, -0.008, 0.012, -0.004, 0.002, -0.011, 0.009, 0.001, -0.006, 0.007, -0.003, 0.005]
    tr = S.trade_returns(bars(spark, {"A": closes_from_returns(rets)}))
    got = S.regression_signal(tr).collect()[0]
    usable = [r for r in tr.orderBy("et_date").collect()
              if r.log_return is not None and r.log_return_lag_1 is not None]
    n_in = int(len(usable) * 0.75)
    x = np.array([r.log_return_lag_1 for r in usable[:n_in]])
    y = np.array([r.log_return for r in usable[:n_in]])
    slope, intercept = np.polyfit(x, y, 1)
    assert got.n_train == n_in and got.n_test == len(usable) - n_in
    assert got.slope == pytest.approx(slope, rel=1e-9)
    assert got.intercept == pytest.approx(intercept, rel=1e-9, abs=1e-15)
    trades = [(slope * r.log_return_lag_1 + intercept) * r.log_return for r in usable[n_in:]]
    assert got.oos_mean_trade == pytest.approx(sum(trades) / len(trades), rel=1e-9)


def test_net_of_fee_with_zero_fee_equals_statistics(spark):
    tr = S.trade_returns(bars(spark, {"A": SIX, "B": [10.0, 11.0, 10.5, 10.7]}))
    net = by_key(S.net_of_fee_stats(tr, 0.0), "symbol")
    gross = by_key(S.strategy_stats(tr), "symbol")
    for sym, row in gross.items():
        for k, v in row.items():
            assert net[sym][k] == pytest.approx(v)
        assert net[sym]["gross_compound_return"] == pytest.approx(row["compound_return"])


def test_walk_forward_gate_matches_brute_force(spark):
    rets = [0.01, -0.008, 0.012, -0.004, 0.002, -0.011, 0.009, 0.001, -0.006, 0.007, -0.003, 0.005,
            0.004, -0.002, 0.0, 0.006, -0.009, 0.003]
    tr = S.trade_returns(bars(spark, {"A": closes_from_returns(rets)}))
    folds = 3
    got = {r.fold: r for r in S.walk_forward_gate(tr, folds).collect()}
    usable = [r for r in tr.orderBy("et_date").collect()
              if r.log_return is not None and r.log_return_lag_1 is not None]
    n = len(usable)
    fold_of = [math.ceil((i + 1) * folds / n) for i in range(n)]
    assert set(got) == {2, 3}
    for k in (2, 3):
        train = [r for r, f in zip(usable, fold_of) if f < k]
        test = [r for r, f in zip(usable, fold_of) if f == k]

        def mean(rows, d):
            xs = [r.log_return for r in rows if r.dir_lag_1 == d]
            return sum(xs) / len(xs) if xs else None
        row = got[k]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        for value, want in ((row.in_mean_after_fall, mean(train, -1)), (row.in_mean_after_rise, mean(train, 1)),
                            (row.out_mean_after_fall, mean(test, -1)), (row.out_mean_after_rise, mean(test, 1))):
            assert (value is None) == (want is None)
            if want is not None:
                assert value == pytest.approx(want)
        wf, wr, of, orr = mean(train, -1), mean(train, 1), mean(test, -1), mean(test, 1)
        holds = None not in (wf, wr, of, orr) and wf > 0 and wr < 0 and of > 0 and orr < 0
        assert row.edge_holds == holds


def test_turnover_costs_only_changed_signals(spark):
    import datetime as dt
    closes = [100.0, 102.0, 100.0, 98.0, 97.0, 99.0]
    bars = spark.createDataFrame([("X", dt.date(2026, 1, 1) + dt.timedelta(days=i), c) for i, c in enumerate(closes)],
                                 "symbol string, et_date date, close double")
    weights = spark.createDataFrame([("a", "X", 0.5), ("b", "X", 1.0)], "account_id string, symbol string, weight double")
    accounts = spark.createDataFrame([("a", False), ("b", True)], "account_id string, long_only boolean")
    got = PF.signal_turnover(weights, S.trade_returns(bars), accounts).orderBy("account_id", "et_date").collect()
    # Signals: up by default twice, down after the rise, then up after three falls.
    assert [r.n_changed for r in got] == [0, 0, 1, 1, 0, 0] * 2
    assert [r.cost for r in got[:6]] == pytest.approx([0, 0, 0.001, 0.001, 0, 0])
    assert [r.cost for r in got[6:]] == pytest.approx([0, 0, 0.001, 0.001, 0, 0])
    assert got[2].net_log_return == pytest.approx(math.log(1 + 0.5 * (102 / 100 - 1) - 0.001))
    free = PF.signal_turnover(weights, S.trade_returns(bars), accounts, fee=0.0)
    plain = PF.portfolio_returns(weights, S.trade_returns(bars), accounts)
    both = free.join(plain, ["account_id", "et_date"]).collect()
    assert len(both) == 12 and all(r.net_log_return == pytest.approx(r.portfolio_log_return) for r in both)
