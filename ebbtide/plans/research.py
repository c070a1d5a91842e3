"""Research jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import discovery as D
from ebbtide.operators import research as R
from ebbtide.operators import signals as S
from ebbtide.operators.bars import CLOSE, bar_ingest
from ebbtide.plans.bars import CLEAN_BARS_CTE
from ebbtide.session import run_folder
from ebbtide.sources.tables import Tables

AS_OF = dt.date(2026, 6, 30)


def _returns(spark: SparkSession, data_dir: str, long_only: bool = False) -> DataFrame:
    return S.trade_returns(bar_ingest(Tables(spark, data_dir).raw_bars, CLOSE), long_only)


def trade_returns(spark: SparkSession, data_dir: str, long_only: bool = False) -> DataFrame:
    """Per symbol and session: log return, lag, previous direction, signal and strategy return."""
    return _returns(spark, data_dir, long_only).select(*S.TRADE_RETURN_COLUMNS)


def split_buckets(spark: SparkSession, data_dir: str, split: float = 0.75) -> DataFrame:
    """Direction buckets of daily log returns for the full, in- and out-of-sample slices."""
    return S.split_buckets(_returns(spark, data_dir), split)


def edge_gate(spark: SparkSession, data_dir: str, split: float = 0.75) -> DataFrame:
    """Per symbol with clean bars: does the reversal hold in both slices?"""
    return S.edge_gate_from_returns(_returns(spark, data_dir), split)


def strategy_stats(spark: SparkSession, data_dir: str, long_only: bool = False,
                   periods: int = 252) -> DataFrame:
    """Per symbol: win rate, compound return, Sharpe ratios and trade count over all history."""
    return S.strategy_stats(_returns(spark, data_dir, long_only), periods)


def equity_curve(spark: SparkSession, data_dir: str, long_only: bool = False) -> DataFrame:
    """Per symbol and session: cumulative strategy log return with the in-sample marker."""
    return S.equity_curve(_returns(spark, data_dir, long_only))


def net_of_fee_stats(spark: SparkSession, data_dir: str, fee: float = 0.0005, long_only: bool = False,
                     periods: int = 252) -> DataFrame:
    """Per symbol: strategy statistics after a per-trade fee (default 5 basis points of log return)."""
    return S.net_of_fee_stats(_returns(spark, data_dir, long_only), fee, periods)


def momentum_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: reverting, momentum or mixed, from the full-sample bucket means."""
    return S.momentum_from_returns(_returns(spark, data_dir))


def rolling_edge_monitor(spark: SparkSession, data_dir: str, window: int = 60) -> DataFrame:
    """Per symbol and session: does the reversal hold over the latest ``window`` usable days?"""
    return S.rolling_edge_monitor(_returns(spark, data_dir), window)


def regression_signal(spark: SparkSession, data_dir: str, split: float = 0.75) -> DataFrame:
    """Per symbol: in-sample fit of the next return on the lagged return, scored out of sample."""
    return S.regression_signal(_returns(spark, data_dir), split)


def walk_forward_gate(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Per symbol and test fold: does the reversal hold when re-fitted on all earlier history?"""
    return S.walk_forward_gate(_returns(spark, data_dir), folds)


def edge_discovery(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Per tested symbol: is its mean trade return positive beyond what chance gives among so many symbols?"""
    return D.edge_discovery(_returns(spark, data_dir), f"{run_folder(spark, 'edge_discovery')}/tests", alpha)


def signal_research(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, lookback_years: int = 5,
                    split: float = 0.75, periods: int = 252, long_only: bool = False) -> DataFrame:
    """Per symbol: the reversal gate and strategy statistics over the lookback window."""
    return R.signal_research(Tables(spark, data_dir).raw_bars, as_of, lookback_years, split,
                             periods, long_only)


def universe_edge_screen(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per configured (account, symbol): research result and the account's passing count."""
    t = Tables(spark, data_dir)
    return R.universe_edge_screen(R.signal_research(t.raw_bars, as_of), t.universe)


def write_research(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date = AS_OF,
                   lookback_years: int = 5, split: float = 0.75, periods: int = 252,
                   long_only: bool = False) -> dict[str, str]:
    """Write the research outputs: summary, direction buckets and per-symbol equity curves.

    Each table is overwritten as a whole, so a rerun over the same input leaves
    the same files' contents. Returns the written paths by table name.
    """
    run = R.Research(Tables(spark, data_dir).raw_bars, as_of, lookback_years, split, periods, long_only)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("summary", "buckets", "curves")}
    run.summary().write.mode("overwrite").parquet(paths["summary"])
    run.buckets.write.mode("overwrite").parquet(paths["buckets"])
    run.curve().write.mode("overwrite").parquet(paths["curves"])
    return paths


# DuckDB SQL stating the same results over the input tables (registered as views by name).

def trade_returns_cte(source: str = "clean_bars") -> str:
    """CTEs ``returns`` and ``trade_returns`` over a clean-bar relation named ``source``."""
    return f"""
returns AS (
    SELECT symbol, et_date, close,
           CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS log_return
    FROM {source} WINDOW w AS (PARTITION BY symbol ORDER BY et_date)
),
trade_returns AS (
    SELECT symbol, et_date, close, log_return, log_return_lag_1,
           (CASE WHEN log_return_lag_1 > 0 THEN 1 ELSE -1 END)::INTEGER AS dir_lag_1,
           (CASE WHEN log_return_lag_1 > 0 THEN -1 ELSE 1 END)::INTEGER AS signal,
           (CASE WHEN log_return_lag_1 > 0 THEN -1 ELSE 1 END) * log_return AS trade_log_return
    FROM (SELECT *, lag(log_return) OVER (PARTITION BY symbol ORDER BY et_date) AS log_return_lag_1 FROM returns)
)"""


TRADE_RETURNS_CTE = CLEAN_BARS_CTE + "," + trade_returns_cte()

TRADE_RETURNS_SQL = f"WITH {TRADE_RETURNS_CTE}\nSELECT * FROM trade_returns"

# Usable rows split by time: the first floor(n * 0.75) per symbol are in sample.
SPLIT_BUCKETS_CTE = TRADE_RETURNS_CTE + """,
usable AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY et_date)
                        <= floor(count(*) OVER (PARTITION BY symbol) * 0.75) THEN 'in' ELSE 'out' END AS sample
    FROM trade_returns WHERE log_return IS NOT NULL AND log_return_lag_1 IS NOT NULL
),
buckets AS (
    SELECT symbol, sample, dir_lag_1, sum(log_return) AS sum_log_return, avg(log_return) AS mean_log_return,
           count(*) AS n_rows
    FROM usable GROUP BY ALL
    UNION ALL
    SELECT symbol, 'full', dir_lag_1, sum(log_return), avg(log_return), count(*)
    FROM usable GROUP BY symbol, dir_lag_1
)"""

SPLIT_BUCKETS_SQL = f"WITH {SPLIT_BUCKETS_CTE}\nSELECT * FROM buckets"

EDGE_GATE_SQL = f"""WITH {SPLIT_BUCKETS_CTE},
means AS (
    SELECT symbol,
           max(mean_log_return) FILTER (WHERE sample = 'in' AND dir_lag_1 = -1) AS in_mean_after_fall,
           max(mean_log_return) FILTER (WHERE sample = 'in' AND dir_lag_1 = 1) AS in_mean_after_rise,
           max(mean_log_return) FILTER (WHERE sample = 'out' AND dir_lag_1 = -1) AS out_mean_after_fall,
           max(mean_log_return) FILTER (WHERE sample = 'out' AND dir_lag_1 = 1) AS out_mean_after_rise
    FROM buckets GROUP BY symbol
)
SELECT s.symbol,
       coalesce(in_mean_after_fall > 0 AND in_mean_after_rise < 0
                AND out_mean_after_fall > 0 AND out_mean_after_rise < 0, false) AS edge_holds,
       in_mean_after_fall, in_mean_after_rise, out_mean_after_fall, out_mean_after_rise
FROM (SELECT DISTINCT symbol FROM clean_bars) s LEFT JOIN means USING (symbol)"""

STRATEGY_STATS_SQL = f"""WITH {TRADE_RETURNS_CTE}
SELECT symbol, count(trade_log_return) AS n_trades,
       CASE WHEN count(trade_log_return) > 0
            THEN CAST(count(*) FILTER (WHERE trade_log_return > 0) AS DOUBLE) / count(trade_log_return)
            ELSE 0.0 END AS win_rate,
       CASE WHEN count(trade_log_return) > 0 THEN exp(sum(trade_log_return)) - 1 ELSE 0.0 END AS compound_return,
       CASE WHEN count(trade_log_return) >= 2 AND stddev_samp(trade_log_return) > 1e-12
            THEN avg(trade_log_return) / stddev_samp(trade_log_return) ELSE 0.0 END AS daily_sharpe,
       CASE WHEN count(trade_log_return) >= 2 AND stddev_samp(trade_log_return) > 1e-12
            THEN avg(trade_log_return) / stddev_samp(trade_log_return) ELSE 0.0 END * sqrt(252) AS annualized_sharpe
FROM trade_returns GROUP BY symbol"""

EQUITY_CURVE_SQL = f"""WITH {TRADE_RETURNS_CTE}
SELECT symbol, et_date, trade_log_return,
       CASE WHEN trade_log_return IS NOT NULL
            THEN sum(trade_log_return) OVER (PARTITION BY symbol ORDER BY et_date
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_log_return,
       row_number() OVER (PARTITION BY symbol ORDER BY et_date)
           <= floor(count(*) OVER (PARTITION BY symbol) * 0.75) AS in_sample
FROM trade_returns"""

MOMENTUM_DIAGNOSIS_SQL = f"""WITH {SPLIT_BUCKETS_CTE},
full_means AS (
    SELECT symbol,
           max(mean_log_return) FILTER (WHERE dir_lag_1 = -1) AS mean_after_fall,
           max(mean_log_return) FILTER (WHERE dir_lag_1 = 1) AS mean_after_rise,
           max(n_rows) FILTER (WHERE dir_lag_1 = -1) AS n_after_fall,
           max(n_rows) FILTER (WHERE dir_lag_1 = 1) AS n_after_rise
    FROM buckets WHERE sample = 'full' GROUP BY symbol
)
SELECT s.symbol,
       CASE WHEN mean_after_fall > 0 AND mean_after_rise < 0 THEN 'reverting'
            WHEN mean_after_fall < 0 AND mean_after_rise > 0 THEN 'momentum' ELSE 'mixed' END AS regime,
       mean_after_fall, mean_after_rise,
       coalesce(n_after_fall, 0) AS n_after_fall, coalesce(n_after_rise, 0) AS n_after_rise
FROM (SELECT DISTINCT symbol FROM clean_bars) s LEFT JOIN full_means USING (symbol)"""


def _stats_sql(trade: str) -> str:
    """Aggregate columns of the strategy statistics over a trade-return expression."""
    n = f"count({trade})"
    sharpe = f"CASE WHEN {n} >= 2 AND stddev_samp({trade}) > 1e-12 THEN avg({trade}) / stddev_samp({trade}) ELSE 0.0 END"
    return f"""{n} AS n_trades,
       CASE WHEN {n} > 0 THEN CAST(count(*) FILTER (WHERE {trade} > 0) AS DOUBLE) / {n} ELSE 0.0 END AS win_rate,
       CASE WHEN {n} > 0 THEN exp(sum({trade})) - 1 ELSE 0.0 END AS compound_return,
       {sharpe} AS daily_sharpe,
       ({sharpe}) * sqrt(252) AS annualized_sharpe"""


# Statistics after a fee of 0.0005 (log return) per daily trade.
NET_OF_FEE_STATS_SQL = f"""WITH {TRADE_RETURNS_CTE}
SELECT symbol, {_stats_sql("(trade_log_return - 0.0005)")},
       CASE WHEN count(trade_log_return) > 0 THEN exp(sum(trade_log_return)) - 1 ELSE 0.0 END
           AS gross_compound_return
FROM trade_returns GROUP BY symbol"""

# Research over clean bars from 2021-06-30 through 2026-06-30 with split 0.75.
SIGNAL_RESEARCH_CTE = CLEAN_BARS_CTE + """,
lookback AS (SELECT * FROM clean_bars WHERE et_date BETWEEN DATE '2021-06-30' AND DATE '2026-06-30'),""" + \
    trade_returns_cte("lookback") + """,
tagged AS (
    SELECT *, usable AND rank_usable <= floor(n_usable * 0.75) AS is_in
    FROM (
        SELECT *, log_return IS NOT NULL AND log_return_lag_1 IS NOT NULL AS usable,
               sum(CASE WHEN log_return IS NOT NULL AND log_return_lag_1 IS NOT NULL THEN 1 ELSE 0 END)
                   OVER (PARTITION BY symbol ORDER BY et_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   AS rank_usable,
               sum(CASE WHEN log_return IS NOT NULL AND log_return_lag_1 IS NOT NULL THEN 1 ELSE 0 END)
                   OVER (PARTITION BY symbol) AS n_usable
        FROM trade_returns
    )
),
summary AS (
    SELECT symbol, count(*) AS n_bars, min(et_date) AS first_date, max(et_date) AS last_date,
           coalesce(avg(log_return) FILTER (WHERE usable AND is_in AND dir_lag_1 = -1) > 0
                    AND avg(log_return) FILTER (WHERE usable AND is_in AND dir_lag_1 = 1) < 0
                    AND avg(log_return) FILTER (WHERE usable AND NOT is_in AND dir_lag_1 = -1) > 0
                    AND avg(log_return) FILTER (WHERE usable AND NOT is_in AND dir_lag_1 = 1) < 0, false)
               AS edge_holds,
           """ + _stats_sql("trade_log_return") + """
    FROM tagged GROUP BY symbol
)"""

SIGNAL_RESEARCH_SQL = f"""WITH {SIGNAL_RESEARCH_CTE}
SELECT symbol, n_bars, first_date, last_date, edge_holds, win_rate, compound_return, daily_sharpe,
       annualized_sharpe, n_trades, (SELECT coalesce(bool_or(edge_holds), false) FROM summary) AS any_pass
FROM summary"""

UNIVERSE_EDGE_SCREEN_SQL = f"""WITH {SIGNAL_RESEARCH_CTE},
pairs AS (
    SELECT u.account_id, u.symbol, coalesce(s.edge_holds, false) AS edge_holds, coalesce(s.n_trades, 0) AS n_trades,
           coalesce(s.compound_return, 0.0) AS compound_return, coalesce(s.annualized_sharpe, 0.0) AS annualized_sharpe
    FROM (SELECT DISTINCT account_id, symbol FROM universe) u LEFT JOIN summary s USING (symbol)
)
SELECT *, count(*) FILTER (WHERE edge_holds) OVER (PARTITION BY account_id) AS passing_in_account FROM pairs"""

# Rolling monitor over the last 60 usable rows.
ROLLING_EDGE_MONITOR_SQL = f"""WITH {TRADE_RETURNS_CTE},
usable AS (
    SELECT * FROM trade_returns WHERE log_return IS NOT NULL AND log_return_lag_1 IS NOT NULL
),
rolled AS (
    SELECT symbol, et_date,
           avg(log_return) FILTER (WHERE dir_lag_1 = -1) OVER w AS mean_after_fall,
           avg(log_return) FILTER (WHERE dir_lag_1 = 1) OVER w AS mean_after_rise,
           row_number() OVER (PARTITION BY symbol ORDER BY et_date) AS rn
    FROM usable
    WINDOW w AS (PARTITION BY symbol ORDER BY et_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT symbol, et_date, mean_after_fall, mean_after_rise,
       coalesce(mean_after_fall > 0 AND mean_after_rise < 0, false) AS edge_alive
FROM rolled WHERE rn >= 60"""

# In-sample least-squares fit of the return on the lagged return, scored out of sample.
REGRESSION_SIGNAL_SQL = f"""WITH {SPLIT_BUCKETS_CTE},
fit AS (
    SELECT symbol, count(*) FILTER (WHERE sample = 'in') AS n_train,
           CASE WHEN count(*) FILTER (WHERE sample = 'in') >= 2
                     AND var_pop(log_return_lag_1) FILTER (WHERE sample = 'in') > 0
                THEN regr_slope(log_return, log_return_lag_1) FILTER (WHERE sample = 'in') END AS slope,
           CASE WHEN count(*) FILTER (WHERE sample = 'in') >= 2
                     AND var_pop(log_return_lag_1) FILTER (WHERE sample = 'in') > 0
                THEN regr_intercept(log_return, log_return_lag_1) FILTER (WHERE sample = 'in') END AS intercept
    FROM usable GROUP BY symbol
),
scored AS (
    SELECT u.symbol, u.sample, u.log_return, f.slope * u.log_return_lag_1 + f.intercept AS pred
    FROM usable u JOIN fit f USING (symbol)
)
SELECT f.symbol, f.n_train, f.slope, f.intercept, count(*) FILTER (WHERE s.sample = 'out') AS n_test,
       avg(s.pred * s.log_return) FILTER (WHERE s.sample = 'out') AS oos_mean_trade,
       CAST(count(*) FILTER (WHERE s.sample = 'out' AND s.pred <> 0 AND s.log_return <> 0
                                   AND sign(s.pred) = sign(s.log_return)) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE s.sample = 'out' AND s.pred <> 0), 0) AS oos_hit_rate
FROM fit f JOIN scored s USING (symbol)
GROUP BY f.symbol, f.n_train, f.slope, f.intercept"""
