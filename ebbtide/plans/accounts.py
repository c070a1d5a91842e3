"""Account jobs over a data folder: weights, portfolio, performance report and snapshots.

Each job takes (spark, data_dir) plus keyword parameters and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import orders as O
from ebbtide.operators import performance as P
from ebbtide.operators import portfolio as PF
from ebbtide.operators import signals as S
from ebbtide.operators.bars import CLOSE, bar_ingest
from ebbtide.operators.snapshots import snapshot_capture as capture
from ebbtide.plans.research import TRADE_RETURNS_CTE
from ebbtide.sources.tables import Tables

AS_OF = dt.date(2026, 6, 30)
REPORT_TIME = dt.datetime(2026, 6, 30, 22, 0, 0, tzinfo=dt.timezone.utc)


def resolve_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured (account, symbol): the target weight and the account's cash weight."""
    t = Tables(spark, data_dir)
    return PF.resolve_weights(t.universe, t.weights)


def validate_weights(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Per account: configuration violations; ``strict`` fails the job when any exists."""
    t = Tables(spark, data_dir)
    violations = PF.validate_weights(t.accounts, t.universe, t.weights)
    if strict:
        PF.assert_valid_weights(violations)
    return violations


def _portfolio(t: Tables) -> DataFrame:
    returns = S.trade_returns(bar_ingest(t.raw_bars, CLOSE))
    return PF.portfolio_returns(PF.resolve_weights(t.universe, t.weights), returns, t.accounts)


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and date: the weighted contrarian portfolio log return."""
    return _portfolio(Tables(spark, data_dir))


def signal_turnover(spark: SparkSession, data_dir: str, fee: float = 0.001) -> DataFrame:
    """Per account and date: the share of changed signals, and the portfolio return after a fee on those changes."""
    t = Tables(spark, data_dir)
    returns = S.trade_returns(bar_ingest(t.raw_bars, CLOSE))
    return PF.signal_turnover(PF.resolve_weights(t.universe, t.weights), returns, t.accounts, fee)


def portfolio_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and date: simulated portfolio equity."""
    t = Tables(spark, data_dir)
    return PF.portfolio_equity(_portfolio(t), t.accounts)


def portfolio_backtest(spark: SparkSession, data_dir: str, periods: int = 252) -> DataFrame:
    """Per account: portfolio win rate, compound return, Sharpe ratios, days and final equity."""
    t = Tables(spark, data_dir)
    return PF.portfolio_backtest(_portfolio(t), t.accounts, periods)


def write_portfolio_backtest(spark: SparkSession, data_dir: str, out_dir: str, periods: int = 252) -> dict[str, str]:
    """Write the per-account backtest summary and the portfolio equity series."""
    t = Tables(spark, data_dir)
    portfolio = _portfolio(t)
    paths = {"summary": f"{out_dir.rstrip('/')}/summary", "equity": f"{out_dir.rstrip('/')}/equity"}
    PF.portfolio_backtest(portfolio, t.accounts, periods).write.mode("overwrite").parquet(paths["summary"])
    (PF.portfolio_equity(portfolio, t.accounts)
     .write.mode("overwrite").partitionBy("account_id").parquet(paths["equity"]))
    return paths


def daily_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and New York date: one equity reading from the snapshot log."""
    return P.daily_equity(Tables(spark, data_dir).snapshots)


def _readings(t: Tables) -> DataFrame:
    return P.readings(P.daily_equity(t.snapshots), t.accounts)


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: profit, total and annualised return, reading count and span."""
    return P.report_metrics(_readings(Tables(spark, data_dir))).select(*P.RETURN_SUMMARY_COLUMNS)


def risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: daily and annualised Sharpe and the Sortino ratio of daily equity returns."""
    return P.report_metrics(_readings(Tables(spark, data_dir))).select(*P.RISK_COLUMNS)


def drawdown_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: worst drawdown, high-water mark and Calmar ratio."""
    return P.report_metrics(_readings(Tables(spark, data_dir))).select(*P.DRAWDOWN_COLUMNS)


def pnl_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: daily equity changes as trades: win rate, averages, extremes, profit factor."""
    return P.report_metrics(_readings(Tables(spark, data_dir))).select(*P.PNL_COLUMNS)


def streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: longest winning and losing runs of days and the signed current run."""
    return P.streaks(_readings(Tables(spark, data_dir)))


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: what it holds now."""
    t = Tables(spark, data_dir)
    return P.exposure_summary(t.accounts, t.holdings)


def drawdown_series(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per account and date: the equity chart series with today's equity appended."""
    t = Tables(spark, data_dir)
    return P.drawdown_series(_readings(t), t.accounts, as_of)


def symbol_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: each configured symbol with weight and holding, or holdings at weight zero."""
    t = Tables(spark, data_dir)
    return P.symbol_breakdown(PF.resolve_weights(t.universe, t.weights), t.universe, t.holdings)


def account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: the full performance report row."""
    t = Tables(spark, data_dir)
    return P.account_report(_readings(t), t.accounts, t.holdings)


def report_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: the report's display strings."""
    t = Tables(spark, data_dir)
    return P.report_display(P.account_report(_readings(t), t.accounts, t.holdings))


def write_account_report(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date = AS_OF,
                         report_time: dt.datetime = REPORT_TIME) -> dict[str, str]:
    """Write the report for ``as_of``: report rows, chart series, symbol breakdown and recent orders.

    Every table is partitioned by ``report_date``; dynamic partition overwrite
    replaces only that date, so a rerun for the same date gives the same files.
    """
    from pyspark.sql import functions as F

    t = Tables(spark, data_dir)
    rows = _readings(t)
    history = O.order_history(t.broker_orders, O.RECENT_ORDER_FIELDS)
    outputs = {
        "report": P.account_report(rows, t.accounts, t.holdings),
        "chart": P.drawdown_series(rows, t.accounts, as_of),
        "breakdown": P.symbol_breakdown(PF.resolve_weights(t.universe, t.weights), t.universe, t.holdings),
        "recent_orders": O.recent_orders(history, t.universe, report_time),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        (df.withColumn("report_date", F.lit(as_of))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("report_date").parquet(paths[name]))
    return paths


def snapshot_capture(spark: SparkSession, data_dir: str, ts: dt.datetime = REPORT_TIME,
                     label: str = "market_close") -> DataFrame:
    """Per account: a nested snapshot of balances, positions and open orders at ``ts``."""
    t = Tables(spark, data_dir)
    ranked = O.open_orders(O.open_order_history(t.broker_orders), t.universe)
    return capture(t.accounts, t.holdings, ranked, ts, label)



def append_snapshot(spark: SparkSession, data_dir: str, log: str, ts: dt.datetime = REPORT_TIME,
                    label: str = "market_close") -> int:
    """Capture a snapshot of every account and append it to the log partitioned by ``et_date``.

    A snapshot already logged for the same account, time and label is not
    appended again. New entries get log positions (``seq``) after the log's
    last one. Returns the number of entries appended.
    """
    from pyspark.sql import functions as F

    from ebbtide.session import checkpoint_root
    from ebbtide.sources.sinks import table_exists

    rows = snapshot_capture(spark, data_dir, ts, label)
    if table_exists(spark, log):
        stored = spark.read.parquet(log)
        rows = rows.join(stored.select("account_id", "ts", "label"), ["account_id", "ts", "label"], "left_anti")
        last = stored.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    else:
        last = 0
    checkpoint_root(spark)
    rows = rows.withColumn("seq", F.lit(last + 1) + F.monotonically_increasing_id()).checkpoint(eager=True)
    n = rows.count()
    if n:
        columns = ["account_id", "seq", "ts", "et_date", "label", "account", "positions", "open_orders"]
        rows.select(*columns).write.mode("append").partitionBy("et_date").parquet(log)
    return n


# DuckDB SQL stating the same results over the input tables (registered as views by name).

RESOLVE_WEIGHTS_SQL = """
WITH u AS (SELECT DISTINCT account_id, symbol FROM universe),
n AS (SELECT account_id, count(*) AS n FROM u GROUP BY account_id),
configured AS (SELECT DISTINCT account_id FROM weights),
r AS (
    SELECT u.account_id, u.symbol,
           CASE WHEN c.account_id IS NOT NULL THEN coalesce(w.weight, 0.0) ELSE 1.0 / n.n END AS weight,
           c.account_id IS NOT NULL AS explicit
    FROM u JOIN n USING (account_id)
    LEFT JOIN configured c USING (account_id)
    LEFT JOIN weights w USING (account_id, symbol)
)
SELECT r.*, 1.0 - sum(weight) OVER (PARTITION BY account_id) AS cash_weight FROM r"""

# Daily equity: the last 'post' entry of the date, else its first entry; copies count once.
DAILY_EQUITY_CTE = """
daily_equity AS (
    SELECT account_id, et_date, equity, label AS source_label, n_entries
    FROM (
        SELECT account_id, et_date, account.equity AS equity, label,
               row_number() OVER (PARTITION BY account_id, et_date
                                  ORDER BY (label = 'post') DESC,
                                           CASE WHEN label = 'post' THEN seq ELSE -seq END DESC) AS rn,
               count(*) OVER (PARTITION BY account_id, et_date) AS n_entries
        FROM (SELECT DISTINCT ON (seq) * FROM snapshots)
    ) WHERE rn = 1
)"""

DAILY_EQUITY_SQL = f"WITH {DAILY_EQUITY_CTE}\nSELECT * FROM daily_equity"

RETURN_SUMMARY_SQL = f"""WITH {DAILY_EQUITY_CTE},
r AS (
    SELECT d.account_id, a.equity AS current_equity, a.starting_capital, count(*) AS trading_days,
           CASE WHEN count(*) > 1 THEN date_diff('day', min(d.et_date), max(d.et_date)) ELSE 1 END AS calendar_days
    FROM daily_equity d JOIN accounts a USING (account_id)
    WHERE d.equity IS NOT NULL
    GROUP BY d.account_id, a.equity, a.starting_capital
)
SELECT account_id, current_equity, starting_capital, current_equity - starting_capital AS total_pnl,
       (current_equity / starting_capital - 1) * 100 AS total_return_pct, trading_days,
       CAST(calendar_days AS INTEGER) AS calendar_days, calendar_days >= 30 AS has_enough_history,
       CASE WHEN calendar_days >= 30
            THEN (pow(current_equity / starting_capital, 365.25 / calendar_days) - 1) * 100 END AS annualized_return_pct
FROM r"""

RESOLVED_WEIGHTS_CTE = f"resolved_weights AS ({RESOLVE_WEIGHTS_SQL})"

VALIDATE_WEIGHTS_SQL = """
WITH ids AS (SELECT account_id FROM accounts UNION SELECT account_id FROM universe UNION SELECT account_id FROM weights),
u AS (SELECT DISTINCT account_id, symbol FROM universe),
v AS (
    SELECT account_id, 'empty_universe' AS violation, CAST(NULL AS VARCHAR) AS symbol, CAST(NULL AS DOUBLE) AS value,
           1 AS rank
    FROM ids WHERE account_id NOT IN (SELECT account_id FROM u)
    UNION ALL
    SELECT w.account_id, 'unknown_symbol', w.symbol, w.weight, 2 FROM weights w
    WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.account_id = w.account_id AND u.symbol = w.symbol)
    UNION ALL
    SELECT account_id, 'negative_weight', symbol, weight, 3 FROM weights WHERE weight < 0
    UNION ALL
    SELECT account_id, 'sum_above_one', NULL, sum(weight), 4 FROM weights GROUP BY account_id
    HAVING sum(weight) > 1 + 1e-9
)
SELECT *, rank = min(rank) OVER (PARTITION BY account_id) AS first FROM v"""

# Portfolio: positive weights, long-only accounts flat on short days, union of dates.
PORTFOLIO_CTE = f"""{TRADE_RETURNS_CTE}, {RESOLVED_WEIGHTS_CTE},
legs AS (
    SELECT w.account_id, t.et_date, w.weight,
           CASE WHEN coalesce(a.long_only, false) AND t.signal < 0 THEN t.log_return * 0.0
                ELSE t.trade_log_return END AS trade
    FROM resolved_weights w LEFT JOIN accounts a USING (account_id) JOIN trade_returns t USING (symbol)
    WHERE w.weight > 0
),
portfolio AS (
    SELECT account_id, et_date, count(*) AS n_symbols,
           CASE WHEN sum(weight * (exp(coalesce(trade, 0.0)) - 1)) > -1
                THEN ln(1 + sum(weight * (exp(coalesce(trade, 0.0)) - 1))) END AS portfolio_log_return
    FROM legs GROUP BY account_id, et_date
)"""

PORTFOLIO_RETURNS_SQL = f"WITH {PORTFOLIO_CTE}\nSELECT * FROM portfolio"

PORTFOLIO_EQUITY_SQL = f"""WITH {PORTFOLIO_CTE}
SELECT p.account_id, p.et_date,
       coalesce(a.starting_capital, 50000.0)
       * exp(coalesce(sum(p.portfolio_log_return) OVER (PARTITION BY p.account_id ORDER BY p.et_date
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0))
           AS equity
FROM portfolio p LEFT JOIN accounts a USING (account_id)"""

PORTFOLIO_BACKTEST_SQL = f"""WITH {PORTFOLIO_CTE},
stats AS (
    SELECT account_id, count(portfolio_log_return) AS n_days,
           CASE WHEN count(portfolio_log_return) > 0
                THEN CAST(count(*) FILTER (WHERE portfolio_log_return > 0) AS DOUBLE) / count(portfolio_log_return)
                ELSE 0.0 END AS win_rate,
           CASE WHEN count(portfolio_log_return) > 0 THEN exp(sum(portfolio_log_return)) - 1 ELSE 0.0 END
               AS compound_return,
           CASE WHEN count(portfolio_log_return) >= 2 AND stddev_samp(portfolio_log_return) > 1e-12
                THEN avg(portfolio_log_return) / stddev_samp(portfolio_log_return) ELSE 0.0 END AS daily_sharpe,
           coalesce(sum(portfolio_log_return), 0.0) AS total_log
    FROM portfolio GROUP BY account_id
)
SELECT s.account_id, s.n_days, s.win_rate, s.compound_return, s.daily_sharpe, s.daily_sharpe * sqrt(252)
           AS annualized_sharpe, coalesce(a.starting_capital, 50000.0) * exp(s.total_log) AS final_equity
FROM stats s LEFT JOIN accounts a USING (account_id)"""

# Readings and their per-account series, shared by the report metrics.
EQUITY_SERIES_CTE = f"""{DAILY_EQUITY_CTE},
readings AS (
    SELECT d.account_id, d.et_date, d.equity, a.starting_capital, a.equity AS current_equity
    FROM daily_equity d JOIN accounts a USING (account_id) WHERE d.equity IS NOT NULL
),
series AS (
    SELECT *, equity - prev AS pnl,
           CASE WHEN prev > 0 AND equity > 0 THEN ln(equity / prev) END AS r,
           greatest(starting_capital, running_max) AS peak
    FROM (
        SELECT *, lag(equity) OVER (PARTITION BY account_id ORDER BY et_date) AS prev,
               max(equity) OVER (PARTITION BY account_id ORDER BY et_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
        FROM readings
    )
),
spans AS (
    SELECT account_id, any_value(starting_capital) AS cap, any_value(current_equity) AS cur,
           CASE WHEN count(*) > 1 THEN date_diff('day', min(et_date), max(et_date)) ELSE 1 END AS calendar_days
    FROM readings GROUP BY account_id
)"""

RISK_RATIOS_SQL = f"""WITH {EQUITY_SERIES_CTE},
m AS (
    SELECT account_id, count(r) AS n_returns, avg(r) AS mean_r, stddev_samp(r) AS std_r,
           count(*) FILTER (WHERE r < 0) AS n_neg, stddev_samp(r) FILTER (WHERE r < 0) AS std_neg
    FROM series GROUP BY account_id
)
SELECT m.account_id, m.n_returns,
       CASE WHEN m.n_returns >= 2 AND s.calendar_days >= 30
            THEN CASE WHEN m.std_r > 1e-12 THEN m.mean_r / m.std_r ELSE 0.0 END END AS daily_sharpe,
       CASE WHEN m.n_returns >= 2 AND s.calendar_days >= 30
            THEN CASE WHEN m.std_r > 1e-12 THEN m.mean_r / m.std_r ELSE 0.0 END * sqrt(252) END AS annualized_sharpe,
       CASE WHEN m.n_returns >= 2 AND s.calendar_days >= 30
            THEN CASE WHEN m.n_neg >= 2 AND m.std_neg > 1e-12 THEN m.mean_r / m.std_neg * sqrt(252) ELSE 0.0 END
            END AS sortino
FROM m JOIN spans s USING (account_id)"""

DRAWDOWN_STATS_SQL = f"""WITH {EQUITY_SERIES_CTE},
m AS (
    SELECT account_id, least(min((equity / peak - 1) * 100), 0.0) AS max_dd, max(peak) AS final_peak
    FROM series GROUP BY account_id
),
annual AS (
    SELECT account_id, calendar_days,
           CASE WHEN calendar_days >= 30 THEN (pow(cur / cap, 365.25 / calendar_days) - 1) * 100 END AS ann, cur
    FROM spans
)
SELECT m.account_id, m.max_dd AS max_drawdown_pct,
       CASE WHEN a.cur IS NULL THEN m.final_peak ELSE greatest(m.final_peak, a.cur) END AS hwm,
       CASE WHEN a.calendar_days >= 30 AND a.ann IS NOT NULL AND m.max_dd < -1e-12 THEN a.ann / abs(m.max_dd) END
           AS calmar
FROM m JOIN annual a USING (account_id)"""

PNL_STATS_SQL = f"""WITH {EQUITY_SERIES_CTE},
m AS (
    SELECT account_id, count(pnl) AS total_trades, count(*) FILTER (WHERE pnl > 0) AS n_wins,
           coalesce(avg(pnl) FILTER (WHERE pnl > 0), 0.0) AS avg_win,
           coalesce(avg(pnl) FILTER (WHERE pnl < 0), 0.0) AS avg_loss,
           coalesce(sum(pnl) FILTER (WHERE pnl > 0), 0.0) AS wins,
           abs(coalesce(sum(pnl) FILTER (WHERE pnl < 0), 0.0)) AS losses,
           coalesce(max(pnl), 0.0) AS largest_win, coalesce(min(pnl), 0.0) AS largest_loss,
           coalesce(avg(pnl), 0.0) AS expectancy
    FROM series GROUP BY account_id
)
SELECT account_id, total_trades,
       CASE WHEN total_trades > 0 THEN n_wins * 100.0 / total_trades ELSE 0.0 END AS win_rate_pct,
       avg_win, avg_loss, largest_win, largest_loss, expectancy,
       CASE WHEN losses > 1e-12 THEN wins / losses WHEN n_wins > 0 THEN CAST('inf' AS DOUBLE) ELSE 0.0 END
           AS profit_factor,
       CASE WHEN abs(avg_loss) > 1e-12 THEN avg_win / abs(avg_loss) WHEN avg_win > 0 THEN CAST('inf' AS DOUBLE)
            ELSE 0.0 END AS win_loss_ratio
FROM m"""

STREAKS_SQL = f"""WITH {EQUITY_SERIES_CTE},
signs AS (
    SELECT account_id, et_date, sign(pnl) AS s,
           lag(sign(pnl)) OVER (PARTITION BY account_id ORDER BY et_date) AS lag_s
    FROM series WHERE pnl IS NOT NULL
),
runs AS (
    SELECT *, sum(CASE WHEN s = lag_s THEN 0 ELSE 1 END)
                  OVER (PARTITION BY account_id ORDER BY et_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  AS run_id
    FROM signs
),
lens AS (
    SELECT account_id, run_id, any_value(s) AS s, count(*) AS len, max(et_date) AS last_day
    FROM runs GROUP BY account_id, run_id
)
SELECT a.account_id,
       CAST(coalesce(max(l.len) FILTER (WHERE l.s = 1), 0) AS INTEGER) AS max_win_streak,
       CAST(coalesce(max(l.len) FILTER (WHERE l.s = -1), 0) AS INTEGER) AS max_loss_streak,
       CAST(coalesce(arg_max(l.s * l.len, l.last_day), 0) AS INTEGER) AS current_streak
FROM (SELECT DISTINCT account_id FROM readings) a LEFT JOIN lens l USING (account_id)
GROUP BY a.account_id"""

SYMBOL_BREAKDOWN_SQL = f"""WITH {RESOLVED_WEIGHTS_CTE},
pos AS (
    SELECT account_id, symbol, lower(regexp_replace(side, '^.*\\.', '')) AS side,
           CAST(abs(trunc(TRY_CAST(qty AS DOUBLE))) AS BIGINT) AS qty, avg_entry_price, market_value, unrealized_pl
    FROM holdings
)
SELECT r.account_id, r.symbol, r.weight, coalesce(p.side, 'flat') AS side, coalesce(p.qty, 0) AS qty,
       p.avg_entry_price, p.market_value, p.unrealized_pl
FROM resolved_weights r LEFT JOIN pos p USING (account_id, symbol)
UNION ALL
SELECT p.account_id, p.symbol, 0.0, p.side, coalesce(p.qty, 0), p.avg_entry_price, p.market_value, p.unrealized_pl
FROM pos p WHERE p.account_id NOT IN (SELECT account_id FROM universe)"""

DRAWDOWN_SERIES_SQL = f"""WITH {EQUITY_SERIES_CTE},
last_reading AS (SELECT account_id, max(et_date) AS m FROM readings GROUP BY account_id),
points AS (
    SELECT account_id, et_date, equity, false AS appended, starting_capital FROM readings
    UNION ALL
    SELECT a.account_id, DATE '2026-06-30', a.equity, true, a.starting_capital
    FROM accounts a LEFT JOIN last_reading l USING (account_id)
    WHERE l.m IS NULL OR l.m < DATE '2026-06-30'
),
marked AS (
    SELECT *, greatest(starting_capital, max(equity) OVER (PARTITION BY account_id ORDER BY et_date
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS hwm,
           lag(equity) OVER (PARTITION BY account_id ORDER BY et_date) AS prev
    FROM points
)
SELECT account_id, et_date, equity, appended, hwm, (equity / hwm - 1) * 100 AS drawdown_pct,
       equity - prev AS daily_pnl, CASE WHEN prev > 0 AND equity > 0 THEN ln(equity / prev) END AS log_return
FROM marked"""
