"""Which symbols earn a positive mean return that chance cannot explain, among all that were screened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.normal import upper_tail
from ebbtide.operators.sequence import running_over_ranges, sorted_ranges
from ebbtide.operators.signals import gate_holds, slice_mean, stats_columns, tag_samples


def false_discovery_rates(tests: DataFrame, key: str, path: str) -> DataFrame:
    """Add ``q_value``: the least false discovery rate at which a row with this ``p_value`` counts as a discovery.

    For each p-value x, all rows up to x would be discoveries, and x times the number of rows of them are expected by
    chance. A row takes the least such share over all x from its own on. Positions and later minima come from sorted ranges of
    rows stored at ``path``, so no task sorts the whole table. Equal p-values get equal rates, whatever their ``key``.
    """
    order = [F.col("p_value"), F.col(key)]
    ranged = sorted_ranges(tests, order, path)
    numbered = running_over_ranges(ranged, order, F.lit(1).cast("long"), "position")
    # Among equal p-values the last position counts them all, and its share is the least.
    share = F.col("p_value") * (F.lit(ranged.count()) / F.col("position"))
    rated = running_over_ranges(numbered, [F.col("p_value").desc(), F.col(key).desc()], share, "q_value", F.min, from_end=True)
    return rated.select(*tests.columns, "q_value")


def edge_discovery(returns: DataFrame, path: str, alpha: float = 0.05, split: float = 0.75) -> DataFrame:
    """Per symbol with at least two trades: its t statistic, p-value and false discovery rate, and the reversal gate.

    ``discovered`` marks symbols whose rate is at most ``alpha``: of all symbols so marked, no larger share is expected to have
    earned its mean by luck. Statistics and gate are aggregates of the same series. ``path`` is a new folder for sorted rows.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    means = [slice_mean(True, -1), slice_mean(True, 1), slice_mean(False, -1), slice_mean(False, 1)]
    scored = tag_samples(returns, split).groupBy("symbol").agg(*stats_columns(F.col("trade_log_return")),
                                                               gate_holds(*means).alias("edge_holds"))
    t_stat = F.col("daily_sharpe") * F.sqrt(F.col("n_trades").cast("double"))
    tested = (scored.where(F.col("n_trades") >= 2).select("symbol", "n_trades", t_stat.alias("t_stat"), "edge_holds")
              .withColumn("p_value", upper_tail(F.col("t_stat"))))
    return false_discovery_rates(tested, "symbol", path).select(
        "symbol", "n_trades", "t_stat", "p_value", "q_value", (F.col("q_value") <= alpha).alias("discovered"), "edge_holds")
