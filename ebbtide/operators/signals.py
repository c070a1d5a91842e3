"""Contrarian signal research: returns, direction buckets, the reversal gate and strategy statistics.

The strategy bets each day against the previous day's move. Every function
works on all symbols at once; windows are always partitioned by ``symbol`` and
ordered by ``et_date``, so the per-symbol series (one row per session) is the
largest unit a task ever holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import (
    EPS,
    contrarian_signal,
    guarded_sharpe,
    previous_direction,
    safe_log_ratio,
)


def by_symbol():
    return Window.partitionBy("symbol")


def series():
    """A symbol's rows in date order."""
    return Window.partitionBy("symbol").orderBy("et_date")


def running():
    """A symbol's rows from the first up to the current one."""
    return series().rowsBetween(Window.unboundedPreceding, Window.currentRow)


TRADE_RETURN_COLUMNS = ["symbol", "et_date", "close", "log_return", "log_return_lag_1",
                        "dir_lag_1", "signal", "trade_log_return"]


def trade_returns(clean_bars: DataFrame, long_only: bool | Column = False,
                  key: str = "symbol") -> DataFrame:
    """Log return, its lag, the previous direction, the signal and the strategy's log return.

    "Previous" is the previous row of the symbol, whatever the calendar gap. A
    zero or missing lagged return counts as a fall, so the signal is long. With
    ``long_only`` a short signal becomes 0 (flat). The two lags share one
    exchange and one sort.
    """
    w = Window.partitionBy(key).orderBy("et_date")
    with_return = clean_bars.withColumn("log_return", safe_log_ratio("close", F.lag("close").over(w)))
    lagged = with_return.withColumn("log_return_lag_1", F.lag("log_return").over(w))
    return lagged.select(
        *[c for c in clean_bars.columns if c not in ("log_return",)],
        "log_return",
        "log_return_lag_1",
        previous_direction("log_return_lag_1").cast("int").alias("dir_lag_1"),
        contrarian_signal("log_return_lag_1", long_only).cast("int").alias("signal"),
    ).withColumn("trade_log_return", F.col("signal") * F.col("log_return"))


def usable_returns(returns: DataFrame, split: float = 0.75) -> DataFrame:
    """Rows with both a return and a lagged return, tagged ``in`` or ``out`` of sample.

    The first floor(n * split) usable rows of a symbol (by date) are in sample.
    """
    usable = returns.filter(F.col("log_return").isNotNull() & F.col("log_return_lag_1").isNotNull())
    n = F.count(F.lit(1)).over(by_symbol())
    rn = F.row_number().over(series())
    return usable.withColumn(
        "sample",
        F.when(rn <= F.floor(n * F.lit(float(split))), F.lit("in")).otherwise(F.lit("out")))


def split_buckets(returns: DataFrame, split: float = 0.75) -> DataFrame:
    """Sum, mean and count of log returns by previous direction, for full, in and out slices.

    The in and out slices are aggregated on the symbol-partitioned series; each
    slice row then also counts toward its symbol's full sample, and a second
    aggregate on the same partitioning adds them up. One pass, no extra shuffle.
    """
    usable = usable_returns(returns, split)
    slices = usable.groupBy("symbol", "sample", "dir_lag_1").agg(
        F.sum("log_return").alias("s"), F.count(F.lit(1)).alias("n"))
    both = slices.select("symbol", "dir_lag_1", F.explode(F.array(
        F.struct(F.col("sample").alias("sample"), "s", "n"),
        F.struct(F.lit("full").alias("sample"), "s", "n"))).alias("x"))
    totals = both.groupBy("symbol", F.col("x.sample").alias("sample"), "dir_lag_1").agg(
        F.sum("x.s").alias("sum_log_return"), F.sum("x.n").alias("n_rows"))
    return totals.select("symbol", "sample", F.col("dir_lag_1").cast("int"), "sum_log_return",
                         (F.col("sum_log_return") / F.col("n_rows")).alias("mean_log_return"), "n_rows")


def _bucket_mean(sample: str, direction: int) -> Column:
    return F.max(F.when((F.col("sample") == sample) & (F.col("dir_lag_1") == direction),
                        F.col("mean_log_return")))


def edge_gate(buckets: DataFrame, symbols: DataFrame) -> DataFrame:
    """True only if, in and out of sample, returns rise after falls and fall after rises.

    ``symbols`` lists the symbols to report; one with no usable rows fails.
    """
    means = buckets.groupBy("symbol").agg(
        _bucket_mean("in", -1).alias("in_mean_after_fall"),
        _bucket_mean("in", 1).alias("in_mean_after_rise"),
        _bucket_mean("out", -1).alias("out_mean_after_fall"),
        _bucket_mean("out", 1).alias("out_mean_after_rise"),
    )
    holds = ((F.col("in_mean_after_fall") > 0) & (F.col("in_mean_after_rise") < 0)
             & (F.col("out_mean_after_fall") > 0) & (F.col("out_mean_after_rise") < 0))
    return (symbols.select("symbol").distinct().join(means, "symbol", "left")
            .select("symbol", F.coalesce(holds, F.lit(False)).alias("edge_holds"),
                    "in_mean_after_fall", "in_mean_after_rise",
                    "out_mean_after_fall", "out_mean_after_rise"))


def tag_samples(returns: DataFrame, split: float = 0.75) -> DataFrame:
    """Add ``_usable`` (return and lagged return present) and ``_in`` (among the first
    floor(n * split) usable rows of the symbol) to every row, keeping all rows."""
    usable = F.col("log_return").isNotNull() & F.col("log_return_lag_1").isNotNull()
    n_usable = F.sum(usable.cast("int")).over(by_symbol())
    rank = F.sum(usable.cast("int")).over(running())
    return returns.select("*", usable.alias("_usable"),
                          (usable & (rank <= F.floor(n_usable * F.lit(float(split))))).alias("_in"))


def slice_mean(in_sample: bool | None, direction: int) -> Column:
    """Mean log return of usable rows after a move in ``direction``, in one slice (None: full)."""
    cond = F.col("_usable") & (F.col("dir_lag_1") == direction)
    if in_sample is not None:
        cond = cond & (F.col("_in") == in_sample)
    return F.avg(F.when(cond, F.col("log_return")))


def gate_holds(in_fall: Column, in_rise: Column, out_fall: Column, out_rise: Column) -> Column:
    """Reversal in both slices: returns rise after falls and fall after rises; missing means fail."""
    return F.coalesce((in_fall > 0) & (in_rise < 0) & (out_fall > 0) & (out_rise < 0), F.lit(False))


def edge_gate_from_returns(returns: DataFrame, split: float = 0.75) -> DataFrame:
    """The reversal gate per symbol as one aggregate over the tagged returns.

    Equal to ``edge_gate`` over ``split_buckets``, without the grouping sets or
    a second pass for the symbol list: every symbol with clean bars has rows here.
    """
    per_symbol = tag_samples(returns, split).groupBy("symbol").agg(
        slice_mean(True, -1).alias("in_mean_after_fall"), slice_mean(True, 1).alias("in_mean_after_rise"),
        slice_mean(False, -1).alias("out_mean_after_fall"), slice_mean(False, 1).alias("out_mean_after_rise"))
    holds = gate_holds(F.col("in_mean_after_fall"), F.col("in_mean_after_rise"),
                       F.col("out_mean_after_fall"), F.col("out_mean_after_rise"))
    return per_symbol.select("symbol", holds.alias("edge_holds"), "in_mean_after_fall", "in_mean_after_rise",
                             "out_mean_after_fall", "out_mean_after_rise")


def momentum_from_returns(returns: DataFrame) -> DataFrame:
    """Momentum labels per symbol as one aggregate over the returns (equal to ``momentum_diagnosis``)."""
    usable = F.col("log_return").isNotNull() & F.col("log_return_lag_1").isNotNull()
    tagged = returns.withColumn("_usable", usable)
    per_symbol = tagged.groupBy("symbol").agg(
        slice_mean(None, -1).alias("mean_after_fall"), slice_mean(None, 1).alias("mean_after_rise"),
        F.count_if(F.col("_usable") & (F.col("dir_lag_1") == -1)).alias("n_after_fall"),
        F.count_if(F.col("_usable") & (F.col("dir_lag_1") == 1)).alias("n_after_rise"))
    fall, rise = F.col("mean_after_fall"), F.col("mean_after_rise")
    regime = (F.when((fall > 0) & (rise < 0), F.lit("reverting"))
              .when((fall < 0) & (rise > 0), F.lit("momentum"))
              .otherwise(F.lit("mixed")))
    return per_symbol.select("symbol", regime.alias("regime"), "mean_after_fall", "mean_after_rise",
                             "n_after_fall", "n_after_rise")


def walk_forward_gate(returns: DataFrame, folds: int = 5) -> DataFrame:
    """The reversal gate re-fitted over time: per symbol and test fold, expanding in-sample history.

    A symbol's usable rows are cut by date into ``folds`` equal-count folds
    (fold = ceil(rank * folds / n)). For test fold k (2..folds) the in-sample
    slice is every earlier fold and the out-of-sample slice is fold k. Each row
    is expanded to the at most ``folds`` tests it takes part in, so the work
    grows linearly with the rows.
    """
    if folds < 2:
        raise ValueError("folds must be >= 2")
    usable = returns.filter(F.col("log_return").isNotNull() & F.col("log_return_lag_1").isNotNull())
    n = F.count(F.lit(1)).over(by_symbol())
    rank = F.row_number().over(series())
    tagged = usable.select("symbol", "log_return", "dir_lag_1",
                           F.ceil(rank * F.lit(folds) / n).cast("int").alias("fold"))
    tests = F.sequence(F.greatest(F.col("fold"), F.lit(2)), F.lit(folds))
    roles = tagged.select("symbol", "log_return", "dir_lag_1", "fold",
                          F.explode(F.when(F.col("fold") < folds, tests)
                                    .otherwise(F.array(F.lit(folds)))).alias("test_fold"))
    roles = roles.filter(F.col("test_fold") >= F.col("fold"))
    is_in = F.col("fold") < F.col("test_fold")

    def mean(in_sample: bool, direction: int) -> Column:
        cond = (is_in if in_sample else ~is_in) & (F.col("dir_lag_1") == direction)
        return F.avg(F.when(cond, F.col("log_return")))

    per_fold = roles.groupBy("symbol", "test_fold").agg(
        F.count_if(is_in).alias("n_train"), F.count_if(~is_in).alias("n_test"),
        mean(True, -1).alias("in_mean_after_fall"), mean(True, 1).alias("in_mean_after_rise"),
        mean(False, -1).alias("out_mean_after_fall"), mean(False, 1).alias("out_mean_after_rise"))
    holds = gate_holds(F.col("in_mean_after_fall"), F.col("in_mean_after_rise"),
                       F.col("out_mean_after_fall"), F.col("out_mean_after_rise"))
    return per_fold.filter(F.col("n_test") > 0).select(
        "symbol", F.col("test_fold").alias("fold"), "n_train", "n_test", holds.alias("edge_holds"),
        "in_mean_after_fall", "in_mean_after_rise", "out_mean_after_fall", "out_mean_after_rise")


def stats_columns(trade: Column, periods: int = 252) -> list[Column]:
    """Aggregate columns of the strategy statistics over non-NULL trade returns.

    No trades gives 0 in all five; the Sharpe ratio is 0 with fewer than two
    trades or a deviation <= 1e-12.
    """
    n = F.count(trade)
    sharpe = guarded_sharpe(F.avg(trade), F.stddev_samp(trade), n)
    return [
        n.alias("n_trades"),
        F.when(n > 0, F.count_if(trade > 0) / n).otherwise(F.lit(0.0)).alias("win_rate"),
        F.when(n > 0, F.expm1(F.sum(trade))).otherwise(F.lit(0.0)).alias("compound_return"),
        sharpe.alias("daily_sharpe"),
        (sharpe * F.lit(math.sqrt(periods))).alias("annualized_sharpe"),
    ]


def strategy_stats(returns: DataFrame, periods: int = 252, key: str = "symbol") -> DataFrame:
    """Per key: trade count, win rate, compound return, daily and annualised Sharpe."""
    return (returns.groupBy(key).agg(*stats_columns(F.col("trade_log_return"), periods))
            .select(key, "n_trades", "win_rate", "compound_return", "daily_sharpe", "annualized_sharpe"))


def net_of_fee_stats(returns: DataFrame, fee: float, periods: int = 252) -> DataFrame:
    """Strategy statistics after a per-trade fee, since the signal trades every day."""
    if fee < 0:
        raise ValueError("fee must be >= 0")
    net = F.col("trade_log_return") - F.lit(float(fee))
    return (returns.groupBy("symbol")
            .agg(*stats_columns(net, periods),
                 F.when(F.count("trade_log_return") > 0, F.expm1(F.sum("trade_log_return")))
                 .otherwise(F.lit(0.0)).alias("gross_compound_return"))
            .select("symbol", "n_trades", "win_rate", "compound_return", "daily_sharpe",
                    "annualized_sharpe", "gross_compound_return"))


def equity_curve(returns: DataFrame, split: float = 0.75) -> DataFrame:
    """Cumulative strategy log return per symbol and session, with the chart's in-sample marker.

    Rows without a trade return stay NULL. ``in_sample`` covers the first
    floor(n * split) rows, warm-up rows included.
    """
    n = F.count(F.lit(1)).over(by_symbol())
    cum = F.sum("trade_log_return").over(running())
    return returns.select(
        "symbol", "et_date", "trade_log_return",
        F.when(F.col("trade_log_return").isNotNull(), cum).alias("cum_log_return"),
        (F.row_number().over(series()) <= F.floor(n * F.lit(float(split)))).alias("in_sample"),
    )


def momentum_diagnosis(buckets: DataFrame, symbols: DataFrame) -> DataFrame:
    """Label each symbol reverting, momentum or mixed from its full-sample bucket means."""
    full = buckets.filter(F.col("sample") == "full").groupBy("symbol").agg(
        F.max(F.when(F.col("dir_lag_1") == -1, F.col("mean_log_return"))).alias("mean_after_fall"),
        F.max(F.when(F.col("dir_lag_1") == 1, F.col("mean_log_return"))).alias("mean_after_rise"),
        F.max(F.when(F.col("dir_lag_1") == -1, F.col("n_rows"))).alias("n_after_fall"),
        F.max(F.when(F.col("dir_lag_1") == 1, F.col("n_rows"))).alias("n_after_rise"),
    )
    fall, rise = F.col("mean_after_fall"), F.col("mean_after_rise")
    regime = (F.when((fall > 0) & (rise < 0), F.lit("reverting"))
              .when((fall < 0) & (rise > 0), F.lit("momentum"))
              .otherwise(F.lit("mixed")))
    return (symbols.select("symbol").distinct().join(full, "symbol", "left")
            .select("symbol", regime.alias("regime"), "mean_after_fall", "mean_after_rise",
                    F.coalesce("n_after_fall", F.lit(0)).cast("long").alias("n_after_fall"),
                    F.coalesce("n_after_rise", F.lit(0)).cast("long").alias("n_after_rise")))


def rolling_edge_monitor(returns: DataFrame, window: int) -> DataFrame:
    """Per symbol and session: does the reversal pattern hold over the last ``window`` usable days?

    A bounded sliding frame over each symbol's usable rows; rows with fewer
    than ``window - 1`` usable rows before them give no output.
    """
    if window < 2:
        raise ValueError("window must be >= 2 rows")
    usable = returns.filter(F.col("log_return").isNotNull() & F.col("log_return_lag_1").isNotNull())
    frame = series().rowsBetween(-(window - 1), Window.currentRow)
    fall = F.avg(F.when(F.col("dir_lag_1") == -1, F.col("log_return"))).over(frame)
    rise = F.avg(F.when(F.col("dir_lag_1") == 1, F.col("log_return"))).over(frame)
    out = usable.select("symbol", "et_date", fall.alias("mean_after_fall"), rise.alias("mean_after_rise"),
                        F.row_number().over(series()).alias("rn"))
    alive = (F.col("mean_after_fall") > 0) & (F.col("mean_after_rise") < 0)
    return (out.filter(F.col("rn") >= window)
            .select("symbol", "et_date", "mean_after_fall", "mean_after_rise",
                    F.coalesce(alive, F.lit(False)).alias("edge_alive")))


def regression_signal(returns: DataFrame, split: float = 0.75) -> DataFrame:
    """Fit next return = a * lagged return + b in sample; score it as a continuous signal out of sample.

    The fit is a window aggregate over the symbol's in-sample rows, so fitting
    and scoring share the exchange of the split.
    """
    usable = usable_returns(returns, split)
    x, y = F.col("log_return_lag_1"), F.col("log_return")
    is_in = F.col("sample") == "in"
    xin, yin = F.when(is_in, x), F.when(is_in, y)
    n_train = F.count(xin).over(by_symbol())
    var_x = F.var_pop(xin).over(by_symbol())
    ok = (n_train >= 2) & (var_x > 0)
    fitted = usable.select(
        "symbol", "sample", x.alias("x"), y.alias("y"),
        n_train.alias("n_train"),
        F.when(ok, F.regr_slope(yin, xin).over(by_symbol())).alias("slope"),
        F.when(ok, F.regr_intercept(yin, xin).over(by_symbol())).alias("intercept"),
    )
    pred = F.col("slope") * F.col("x") + F.col("intercept")
    scored = fitted.withColumn("prediction", F.when(F.col("sample") == "out", pred))
    out = F.col("sample") == "out"
    nonzero = out & (F.col("prediction") != 0)
    hit = nonzero & (F.col("y") != 0) & (F.signum("prediction") == F.signum("y"))
    return scored.groupBy("symbol").agg(
        F.max("n_train").cast("long").alias("n_train"),
        F.first("slope", ignorenulls=True).alias("slope"),
        F.first("intercept", ignorenulls=True).alias("intercept"),
        F.count_if(out).alias("n_test"),
        F.avg(F.when(out, F.col("prediction") * F.col("y"))).alias("oos_mean_trade"),
        (F.count_if(hit) / F.nullif(F.count_if(nonzero), F.lit(0))).alias("oos_hit_rate"),
    )


__all__ = [
    "EPS", "trade_returns", "usable_returns", "split_buckets", "edge_gate", "strategy_stats",
    "net_of_fee_stats", "equity_curve", "momentum_diagnosis", "rolling_edge_monitor",
    "regression_signal", "stats_columns",
]
