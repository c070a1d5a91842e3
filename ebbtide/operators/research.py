"""The research pipeline: which series reverse in and out of sample, and what trading them earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.bars import CLOSE, bar_ingest, prune_bar_dates
from ebbtide.operators.signals import (
    equity_curve,
    gate_holds,
    slice_mean,
    split_buckets,
    stats_columns,
    tag_samples,
    trade_returns,
)


def years_before(day: dt.date, years: int) -> dt.date:
    """The same calendar day ``years`` earlier; 29 February falls back to the 28th."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def apply_long_only(returns: DataFrame) -> DataFrame:
    """Turn short signals flat: the signal becomes 0 and the trade return 0 (NULL stays NULL)."""
    short = F.col("signal") < 0
    return (returns
            .withColumn("trade_log_return",
                        F.when(short, F.col("log_return") * F.lit(0.0)).otherwise(F.col("trade_log_return")))
            .withColumn("signal", F.when(short, F.lit(0)).otherwise(F.col("signal"))))


def lookback_bars(raw_bars: DataFrame, as_of: dt.date, lookback_years: int = 5) -> DataFrame:
    """Clean bars from the same day ``lookback_years`` before ``as_of`` through ``as_of`` inclusive."""
    start = years_before(as_of, lookback_years)
    clean = bar_ingest(prune_bar_dates(raw_bars, start, as_of), CLOSE)
    return clean.filter(F.col("et_date").between(F.lit(start), F.lit(as_of)))


class Research:
    """All outputs of one research run, sharing one set of clean bars and returns."""

    def __init__(self, raw_bars: DataFrame, as_of: dt.date, lookback_years: int = 5,
                 split: float = 0.75, periods: int = 252, long_only: bool = False):
        self.bars = lookback_bars(raw_bars, as_of, lookback_years)
        self.returns = trade_returns(self.bars, False)
        self.buckets = split_buckets(self.returns, split)
        self.split = split
        self.periods = periods
        self.long_only = long_only

    @property
    def scored_returns(self) -> DataFrame:
        return apply_long_only(self.returns) if self.long_only else self.returns

    def curve(self) -> DataFrame:
        return equity_curve(self.scored_returns, self.split)

    def summary(self) -> DataFrame:
        """Per symbol: coverage, gate and statistics from one windowed pass and one aggregate.

        The gate's slice means, the statistics and the coverage are all
        aggregates of the same per-symbol series, so they share its exchange.
        The per-symbol result (one row per symbol) is checkpointed before
        ``any_pass`` is taken from it, so the pipeline runs once.
        """
        from ebbtide.session import checkpoint_root

        tagged = tag_samples(self.returns, self.split)
        if self.long_only:
            tagged = apply_long_only(tagged)
        per_symbol = tagged.groupBy("symbol").agg(
            F.count(F.lit(1)).alias("n_bars"),
            F.min("et_date").alias("first_date"),
            F.max("et_date").alias("last_date"),
            slice_mean(True, -1).alias("in_fall"), slice_mean(True, 1).alias("in_rise"),
            slice_mean(False, -1).alias("out_fall"), slice_mean(False, 1).alias("out_rise"),
            *stats_columns(F.col("trade_log_return"), self.periods),
        )
        holds = gate_holds(F.col("in_fall"), F.col("in_rise"), F.col("out_fall"), F.col("out_rise"))
        summary = per_symbol.select(
            "symbol", "n_bars", "first_date", "last_date",
            holds.alias("edge_holds"),
            "win_rate", "compound_return", "daily_sharpe", "annualized_sharpe",
            F.col("n_trades").cast("long").alias("n_trades"),
        )
        checkpoint_root(summary.sparkSession)
        summary = summary.checkpoint(eager=True)
        any_pass = summary.select(F.coalesce(F.bool_or("edge_holds"), F.lit(False))).scalar()
        return summary.withColumn("any_pass", any_pass)


def signal_research(raw_bars: DataFrame, as_of: dt.date, lookback_years: int = 5, split: float = 0.75,
                    periods: int = 252, long_only: bool = False) -> DataFrame:
    """Per symbol: bar coverage, the reversal gate, strategy statistics and whether any symbol passed.

    The gate always ignores long-only; the statistics honour it.
    """
    return Research(raw_bars, as_of, lookback_years, split, periods, long_only).summary()


def universe_edge_screen(research: DataFrame, universe: DataFrame) -> DataFrame:
    """Per configured (account, symbol): the research result and the account's passing count."""
    pairs = universe.select("account_id", "symbol").distinct()
    scored = pairs.join(research.select("symbol", "edge_holds", "n_trades", "compound_return",
                                        "annualized_sharpe"), "symbol", "left")
    scored = scored.select(
        "account_id", "symbol",
        F.coalesce("edge_holds", F.lit(False)).alias("edge_holds"),
        F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades"),
        F.coalesce("compound_return", F.lit(0.0)).alias("compound_return"),
        F.coalesce("annualized_sharpe", F.lit(0.0)).alias("annualized_sharpe"),
    )
    passing = scored.groupBy("account_id").agg(F.count_if("edge_holds").alias("passing_in_account"))
    return scored.join(passing, "account_id")
