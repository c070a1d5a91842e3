"""Account performance from the snapshot log: daily equity, return, risk, drawdown and streaks.

The snapshot log holds several entries per account and day. ``daily_equity``
reduces it to one reading per New York date; every report metric is then one
window pass over each account's readings (ordered by date) and one aggregate.
Per-account series have one row per day, so a task holds at most an account's
history, never the log.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions import display as D
from ebbtide.functions.columns import EPS, enum_text, quantity

# Minimum calendar span before returns are annualised.
MIN_DAYS_FOR_ANNUALIZATION = 30

# Trading days per year used by the account report.
REPORT_PERIODS = 252


def series():
    """An account's readings in date order."""
    return Window.partitionBy("account_id").orderBy("et_date")


def running():
    """An account's readings from the first up to the current one."""
    return series().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def daily_equity(snapshots: DataFrame) -> DataFrame:
    """One equity reading per (account, et_date): the last ``post`` entry, else the first entry.

    Entries logged twice (same ``seq``) count once. A single aggregation with
    a map-side partial step; the ordering key puts any ``post`` entry first
    and then the latest post, or the earliest entry when no post exists.
    """
    is_post = F.col("label") == "post"
    order = F.struct(is_post.alias("p"), F.when(is_post, F.col("seq")).otherwise(-F.col("seq")).alias("o"))
    picked = snapshots.groupBy("account_id", "et_date").agg(
        F.max_by(F.struct(F.col("account.equity").alias("equity"), F.col("label")), order).alias("e"),
        F.size(F.collect_set("seq")).cast("long").alias("n_entries"),
    )
    return picked.select("account_id", "et_date", F.col("e.equity").alias("equity"),
                         F.col("e.label").alias("source_label"), "n_entries")


def readings(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Non-NULL daily equity of accounts that exist, with their capital and current equity."""
    acct = accounts.select("account_id", "starting_capital", F.col("equity").alias("current_equity"))
    return (daily.filter(F.col("equity").isNotNull())
            .select("account_id", "et_date", "equity")
            .join(acct, "account_id"))


def equity_series(rows: DataFrame) -> DataFrame:
    """Per reading: previous equity, daily P&L, log return, running peak, drawdown and run id.

    A run is a stretch of days whose P&L has the same sign; a zero day forms
    its own stretch. ``run_len`` is the day's position in its run. All windows
    share the account partitioning, so none adds a shuffle.
    """
    prev = F.lag("equity").over(series())
    base = rows.select(
        "*",
        prev.alias("prev_equity"),
        (F.col("equity") - prev).alias("pnl"),
        F.when(prev > 0, F.log(F.col("equity") / prev)).alias("r"),
        F.greatest(F.col("starting_capital"), F.max("equity").over(running())).alias("peak"),
    ).withColumn("drawdown_pct", (F.col("equity") / F.col("peak") - 1) * 100)
    sign = F.signum("pnl")
    starts = F.coalesce(sign != F.lag(sign).over(series()), F.lit(True))
    in_run = Window.partitionBy("account_id", "run_id").orderBy("et_date")
    return (base.withColumn("starts_run", F.when(F.col("pnl").isNotNull() & starts, 1).otherwise(0))
            .withColumn("run_id", F.sum("starts_run").over(running()))
            .withColumn("run_sign", sign.cast("int"))
            .withColumn("run_len", F.row_number().over(in_run)))


def _metrics(points: DataFrame) -> DataFrame:
    pnl, r = F.col("pnl"), F.col("r")
    return points.groupBy("account_id", "starting_capital", "current_equity").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.min("et_date").alias("first_date"),
        F.max("et_date").alias("last_date"),
        F.count(r).alias("n_returns"),
        F.avg(r).alias("mean_r"),
        F.stddev_samp(r).alias("std_r"),
        F.count_if(r < 0).alias("n_neg"),
        F.stddev_samp(F.when(r < 0, r)).alias("std_neg"),
        F.min("drawdown_pct").alias("min_drawdown"),
        F.max("peak").alias("final_peak"),
        F.count(pnl).alias("total_trades"),
        F.count_if(pnl > 0).alias("n_wins"),
        F.avg(F.when(pnl > 0, pnl)).alias("avg_win_raw"),
        F.avg(F.when(pnl < 0, pnl)).alias("avg_loss_raw"),
        F.sum(F.when(pnl > 0, pnl)).alias("sum_wins"),
        F.sum(F.when(pnl < 0, pnl)).alias("sum_losses"),
        F.max(pnl).alias("max_pnl"),
        F.min(pnl).alias("min_pnl"),
        F.avg(pnl).alias("mean_pnl"),
        F.max(F.when(pnl.isNotNull() & (F.col("run_sign") == 1), F.col("run_len"))).alias("longest_win"),
        F.max(F.when(pnl.isNotNull() & (F.col("run_sign") == -1), F.col("run_len"))).alias("longest_loss"),
        F.max_by(F.when(pnl.isNotNull(), F.col("run_sign") * F.col("run_len")), F.col("et_date")).alias("run_now"),
    )


def report_metrics(rows: DataFrame) -> DataFrame:
    """Every per-account report figure except exposure, from one window pass and one aggregate."""
    m = _metrics(equity_series(rows))
    cur, cap = F.col("current_equity"), F.col("starting_capital")
    span = F.when(F.col("trading_days") > 1, F.datediff("last_date", "first_date")).otherwise(F.lit(1))
    ratio = F.try_divide(cur, cap)
    m = m.select("*", span.cast("int").alias("calendar_days"))
    enough = F.col("calendar_days") >= MIN_DAYS_FOR_ANNUALIZATION
    annual = F.when(enough, (F.pow(ratio, F.lit(365.25) / F.col("calendar_days")) - 1) * 100)
    sharpe = F.when(F.col("std_r") > EPS, F.col("mean_r") / F.col("std_r")).otherwise(F.lit(0.0))
    sortino = (F.when((F.col("n_neg") >= 2) & (F.col("std_neg") > EPS),
                      F.col("mean_r") / F.col("std_neg") * F.lit(math.sqrt(REPORT_PERIODS)))
               .otherwise(F.lit(0.0)))
    risky = (F.col("n_returns") >= 2) & enough
    max_dd = F.least(F.col("min_drawdown"), F.lit(0.0))
    inf = F.lit(float("inf"))
    avg_win = F.coalesce(F.col("avg_win_raw"), F.lit(0.0))
    avg_loss = F.coalesce(F.col("avg_loss_raw"), F.lit(0.0))
    losses = F.abs(F.coalesce(F.col("sum_losses"), F.lit(0.0)))
    wins = F.coalesce(F.col("sum_wins"), F.lit(0.0))
    return m.select(
        "account_id",
        cur.alias("current_equity"),
        cap.alias("starting_capital"),
        (cur - cap).alias("total_pnl"),
        ((ratio - 1) * 100).alias("total_return_pct"),
        "trading_days",
        "calendar_days",
        enough.alias("has_enough_history"),
        annual.alias("annualized_return_pct"),
        "n_returns",
        F.when(risky, sharpe).alias("daily_sharpe"),
        F.when(risky, sharpe * F.lit(math.sqrt(REPORT_PERIODS))).alias("annualized_sharpe"),
        F.when(risky, sortino).alias("sortino"),
        max_dd.alias("max_drawdown_pct"),
        F.greatest(F.col("final_peak"), cur).alias("hwm"),
        F.when(enough & annual.isNotNull() & (max_dd < -EPS), annual / F.abs(max_dd)).alias("calmar"),
        "total_trades",
        F.when(F.col("total_trades") > 0, F.col("n_wins") * 100.0 / F.col("total_trades"))
        .otherwise(F.lit(0.0)).alias("win_rate_pct"),
        avg_win.alias("avg_win"),
        avg_loss.alias("avg_loss"),
        F.coalesce(F.col("max_pnl"), F.lit(0.0)).alias("largest_win"),
        F.coalesce(F.col("min_pnl"), F.lit(0.0)).alias("largest_loss"),
        F.coalesce(F.col("mean_pnl"), F.lit(0.0)).alias("expectancy"),
        F.when(losses > EPS, wins / losses).when(F.col("n_wins") > 0, inf)
        .otherwise(F.lit(0.0)).alias("profit_factor"),
        F.when(F.abs(avg_loss) > EPS, avg_win / F.abs(avg_loss)).when(avg_win > 0, inf)
        .otherwise(F.lit(0.0)).alias("win_loss_ratio"),
        F.coalesce(F.col("longest_win"), F.lit(0)).cast("int").alias("max_win_streak"),
        F.coalesce(F.col("longest_loss"), F.lit(0)).cast("int").alias("max_loss_streak"),
        F.coalesce(F.col("run_now"), F.lit(0)).cast("int").alias("current_streak"),
    )


RETURN_SUMMARY_COLUMNS = ["account_id", "current_equity", "starting_capital", "total_pnl", "total_return_pct",
                          "trading_days", "calendar_days", "has_enough_history", "annualized_return_pct"]
RISK_COLUMNS = ["account_id", "n_returns", "daily_sharpe", "annualized_sharpe", "sortino"]
DRAWDOWN_COLUMNS = ["account_id", "max_drawdown_pct", "hwm", "calmar"]
PNL_COLUMNS = ["account_id", "total_trades", "win_rate_pct", "avg_win", "avg_loss", "largest_win",
               "largest_loss", "expectancy", "profit_factor", "win_loss_ratio"]
STREAK_COLUMNS = ["account_id", "max_win_streak", "max_loss_streak", "current_streak"]


def streaks(rows: DataFrame) -> DataFrame:
    """Longest winning run, longest losing run and the signed current run of daily P&L.

    Gaps and islands on the sign of the daily P&L: a zero day ends any run,
    and the current run is 0 when the last day is zero or there are no P&L days.
    """
    return report_metrics(rows).select(*STREAK_COLUMNS)


def drawdown_series(rows: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """The chart series per account: readings plus today's equity, with peak, drawdown, P&L and return.

    Today's point (``appended``) is added when an account has no readings or
    its last reading is before ``as_of``.
    """
    last = rows.groupBy("account_id").agg(F.max("et_date").alias("last_date"))
    today = (accounts.join(last, "account_id", "left")
             .filter(F.col("last_date").isNull() | (F.col("last_date") < F.lit(as_of)))
             .select("account_id", F.lit(as_of).alias("et_date"), F.col("equity"),
                     "starting_capital", F.col("equity").alias("current_equity"),
                     F.lit(True).alias("appended")))
    points = rows.withColumn("appended", F.lit(False)).unionByName(today)
    prev = F.lag("equity").over(series())
    hwm = F.greatest(F.col("starting_capital"), F.max("equity").over(running()))
    return points.select(
        "account_id", "et_date", "equity", "appended",
        hwm.alias("hwm"),
        ((F.col("equity") / hwm - 1) * 100).alias("drawdown_pct"),
        (F.col("equity") - prev).alias("daily_pnl"),
        F.when(prev > 0, F.log(F.col("equity") / prev)).alias("log_return"),
    )


def open_positions(holdings: DataFrame) -> DataFrame:
    """Holdings as positions: side normalised, quantity truncated and made positive."""
    return holdings.select(
        "account_id", "symbol", enum_text("side").alias("side"),
        F.abs(quantity("qty")).alias("qty"),
        "avg_entry_price", "market_value", "unrealized_pl", "unrealized_plpc")


def exposure_summary(accounts: DataFrame, holdings: DataFrame) -> DataFrame:
    """Per account: flat, its single holding, or the count with gross exposure and unrealised P&L."""
    positions = open_positions(holdings)
    single = F.concat_ws(" ", F.col("qty").cast("string"), F.col("symbol"), F.col("side"),
                         F.lit("@"), F.concat(F.lit("$"), D.fixed("avg_entry_price", 2)))
    agg = positions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs("market_value")).alias("gross"),
        F.sum("unrealized_pl").alias("upl"),
        F.max_by(single, "symbol").alias("single"),
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    gross = F.coalesce(F.col("gross"), F.lit(0.0))
    upl = F.coalesce(F.col("upl"), F.lit(0.0))
    many = F.concat(n.cast("string"), F.lit(" positions, gross $"), D.grouped(gross, 0),
                    F.lit(", unrealized "), D.signed(D.grouped(F.abs(upl), 2), upl))
    text = F.when(n == 0, F.lit("flat")).when(n == 1, F.col("single")).otherwise(many)
    return (accounts.select("account_id").join(agg, "account_id", "left")
            .select("account_id", n.cast("long").alias("n_positions"), gross.alias("gross_exposure"),
                    upl.alias("unrealized_pl"), text.alias("position_text")))


def symbol_breakdown(resolved_weights: DataFrame, universe: DataFrame, holdings: DataFrame) -> DataFrame:
    """Each configured symbol with its weight and holding (or ``flat``); unconfigured accounts list holdings."""
    positions = open_positions(holdings)
    configured = resolved_weights.select("account_id", "symbol", "weight").join(
        positions, ["account_id", "symbol"], "left")
    unconfigured = (positions.join(universe.select("account_id").distinct(), "account_id", "left_anti")
                    .withColumn("weight", F.lit(0.0)))
    rows = configured.unionByName(unconfigured)
    return rows.select("account_id", "symbol", "weight",
                       F.coalesce("side", F.lit("flat")).alias("side"),
                       F.coalesce("qty", F.lit(0)).cast("long").alias("qty"),
                       "avg_entry_price", "market_value", "unrealized_pl")


ACCOUNT_REPORT_COLUMNS = (RETURN_SUMMARY_COLUMNS + RISK_COLUMNS[1:] + DRAWDOWN_COLUMNS[1:]
                          + PNL_COLUMNS[1:] + STREAK_COLUMNS[1:] + ["position_text"])


def account_report(rows: DataFrame, accounts: DataFrame, holdings: DataFrame) -> DataFrame:
    """The full report row per account with readings: returns, risk, drawdown, P&L, streaks, exposure."""
    return (report_metrics(rows)
            .join(exposure_summary(accounts, holdings).select("account_id", "position_text"),
                  "account_id", "left")
            .select(*ACCOUNT_REPORT_COLUMNS))


def report_display(report: DataFrame) -> DataFrame:
    """The report's display strings per account."""
    return report.select(
        "account_id",
        D.signed_pct("total_return_pct").alias("total_return"),
        D.signed_pct("annualized_return_pct").alias("annualized_return"),
        D.decimals_or_missing("daily_sharpe", 4).alias("daily_sharpe"),
        D.decimals_or_missing("annualized_sharpe", 4).alias("annualized_sharpe"),
        D.decimals_or_missing("sortino", 4).alias("sortino"),
        D.ratio_text("calmar").alias("calmar"),
        D.ratio_text("profit_factor").alias("profit_factor"),
        D.ratio_text("win_loss_ratio").alias("win_loss_ratio"),
        F.when(F.col("total_pnl").isNull(), F.lit(D.MISSING_TEXT))
        .otherwise(D.signed_money("total_pnl")).alias("total_pnl"),
        D.streak_text("current_streak").alias("current_streak"),
    )
