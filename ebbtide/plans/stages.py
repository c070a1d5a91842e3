"""Each stage of the research, rebalance and report pipelines as its own table.

The pipelines compose these stages; exposing them lets a user inspect or reuse
one step (for example the decision table, or the time split) without running
the whole job. Each takes (spark, data_dir) plus keyword parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.columns import enum_text, market_date
from ebbtide.operators import bars as B
from ebbtide.operators import orders as O
from ebbtide.operators import performance as P
from ebbtide.operators import portfolio as PF
from ebbtide.operators import rebalance as RB
from ebbtide.operators import signals as S
from ebbtide.operators.research import apply_long_only
from ebbtide.plans import accounts as plan_accounts
from ebbtide.plans import orders as plan_orders
from ebbtide.plans import rebalance as plan_rebalance
from ebbtide.plans import research as plan_research
from ebbtide.session import run_folder
from ebbtide.sources.sinks import read_run_records
from ebbtide.sources.tables import Tables

AS_OF = dt.date(2026, 6, 30)


def _returns(t: Tables) -> DataFrame:
    return S.trade_returns(B.bar_ingest(t.raw_bars, B.CLOSE))


# Bars and dates.

def scan_bars(spark: SparkSession, data_dir: str, start: dt.date | None = None,
              end: dt.date | None = None, symbols: Sequence[str] | None = None) -> DataFrame:
    """Clean bars of the given symbols (default: all configured ones) between ``start`` and ``end`` (either open-ended).

    The date bounds reach the Parquet scan through ``ts``; today's partial bar is kept.
    """
    t = Tables(spark, data_dir)
    raw = t.raw_bars if symbols is None else t.raw_bars.filter(F.col("symbol").isin(list(symbols)))
    clean = B.bar_ingest(B.prune_bar_dates(raw, start, end))
    if start is not None:
        clean = clean.filter(F.col("et_date") >= F.lit(start))
    if end is not None:
        clean = clean.filter(F.col("et_date") <= F.lit(end))
    if symbols is not None:
        return clean
    return clean.join(t.universe.select("symbol").distinct(), "symbol", "left_semi")


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per symbol and New York date, the last delivered version winning."""
    return B.bar_ingest(Tables(spark, data_dir).raw_bars)


def session_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered bar version with the New York calendar date of its start."""
    return Tables(spark, data_dir).raw_bars.select("symbol", "ts", "seq", market_date("ts").alias("et_date"))


def lookback_start(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Per calendar date, the same day ``years`` earlier (29 February falls back to the 28th)."""
    cal = Tables(spark, data_dir).market_calendar
    return cal.select("et_date", F.add_months("et_date", -12 * years).alias("lookback_start"))


def closed_bars(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Clean bars with as_of - 14 days <= et_date < as_of: the bars the daily run may use."""
    lo = as_of - dt.timedelta(days=B.CLOSED_BAR_LOOKBACK_DAYS)
    clean = B.bar_ingest(B.prune_bar_dates(Tables(spark, data_dir).raw_bars, lo, as_of))
    return clean.filter((F.col("et_date") >= F.lit(lo)) & (F.col("et_date") < F.lit(as_of)))


# Signal research stages.

def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and session: ln(close / previous close), NULL on the first row."""
    return _returns(Tables(spark, data_dir)).select("symbol", "et_date", "close", "log_return")


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and session: the log return and the previous row's log return."""
    return _returns(Tables(spark, data_dir)).select("symbol", "et_date", "log_return", "log_return_lag_1")


def lag_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and session: +1 after a rise, -1 after a fall, zero or missing previous return."""
    return _returns(Tables(spark, data_dir)).select("symbol", "et_date", "log_return_lag_1", "dir_lag_1")


def contrarian_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and session: the contrarian signal, the opposite of the previous direction."""
    return _returns(Tables(spark, data_dir)).select("symbol", "et_date", "log_return_lag_1", "signal")


def long_only_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and session: the signal with shorts turned flat, and its strategy return."""
    lo = apply_long_only(_returns(Tables(spark, data_dir)))
    return lo.select("symbol", "et_date", "signal", "trade_log_return")


def drop_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-return rows that have both a return and a lagged return (the warm-up rows dropped)."""
    r = _returns(Tables(spark, data_dir))
    return r.filter(F.col("log_return").isNotNull() & F.col("log_return_lag_1").isNotNull()).select(
        *S.TRADE_RETURN_COLUMNS)


def time_split(spark: SparkSession, data_dir: str, split: float = 0.75) -> DataFrame:
    """Usable rows tagged ``in`` (the first floor(n * split) per symbol) or ``out`` of sample."""
    return S.usable_returns(_returns(Tables(spark, data_dir)), split).select(
        "symbol", "et_date", "log_return", "log_return_lag_1", "dir_lag_1", "sample")


def direction_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and previous direction: sum, mean and count of usable log returns."""
    b = S.split_buckets(_returns(Tables(spark, data_dir)))
    return b.filter(F.col("sample") == "full").drop("sample")


def backtest_summary(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per symbol: the backtest result over the five-year lookback (gate, statistics, any pass)."""
    return plan_research.signal_research(spark, data_dir, as_of)


# Portfolio stages.

def weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, positively weighted symbol and date: weight * (exp(trade return) - 1)."""
    t = Tables(spark, data_dir)
    weights = PF.resolve_weights(t.universe, t.weights).filter(F.col("weight") > 0)
    legs = (weights.select("account_id", "symbol", "weight")
            .join(t.accounts.select("account_id", "long_only"), "account_id", "left")
            .join(_returns(t).select("symbol", "et_date", "signal", "log_return", "trade_log_return"), "symbol"))
    flat = F.coalesce(F.col("long_only"), F.lit(False)) & (F.col("signal") < 0)
    trade = F.when(flat, F.col("log_return") * F.lit(0.0)).otherwise(F.col("trade_log_return"))
    return legs.select("account_id", "symbol", "et_date", "weight",
                       (F.col("weight") * F.expm1(F.coalesce(trade, F.lit(0.0)))).alias("contribution"))


def portfolio_stats(spark: SparkSession, data_dir: str, periods: int = 252) -> DataFrame:
    """Per account: strategy statistics of the portfolio return series."""
    return plan_accounts.portfolio_backtest(spark, data_dir, periods).drop("final_equity")


# Report stages.

def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.readings(P.daily_equity(t.snapshots), t.accounts)


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and reading: equity change and log return against the previous reading."""
    s = P.equity_series(_readings(spark, data_dir))
    return s.select("account_id", "et_date", "equity", F.col("pnl").alias("daily_pnl"),
                    F.col("r").alias("log_return"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: the worst drawdown of daily equity, in percent (never above 0)."""
    return plan_accounts.drawdown_stats(spark, data_dir).select("account_id", "max_drawdown_pct")


def calmar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: annualised return over the absolute worst drawdown, when there is history."""
    return plan_accounts.drawdown_stats(spark, data_dir).select("account_id", "calmar")


def extend_equity(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per account: the daily equity readings with today's equity appended when missing."""
    return plan_accounts.drawdown_series(spark, data_dir, as_of).select("account_id", "et_date", "equity",
                                                                        "appended")


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: the report metrics as display strings."""
    return plan_accounts.report_display(spark, data_dir)


def build_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: a nested snapshot of balances, positions and open orders."""
    return plan_accounts.snapshot_capture(spark, data_dir)


def normalize_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: balances as numbers, a missing portfolio value falling back to equity."""
    a = Tables(spark, data_dir).accounts
    return a.select("account_id", "equity", "cash", "buying_power",
                    F.coalesce("portfolio_value", "equity").alias("portfolio_value"))


def normalize_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings typed: side normalised, quantities truncated and positive, a missing P&L share as 0."""
    h = Tables(spark, data_dir).holdings
    pos = P.open_positions(h).withColumn("unrealized_plpc", F.coalesce("unrealized_plpc", F.lit(0.0)))
    avail = O.broker_quantity(h).select("account_id", "symbol", "qty_available")
    return pos.join(avail, ["account_id", "symbol"], "left")


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched order row typed: enums normalised, a missing fill as 0, times cut to the second."""
    o = O.normalize_orders(Tables(spark, data_dir).broker_orders)
    for c in ("created_at", "submitted_at", "filled_at"):
        o = o.withColumn(c, F.date_trunc("second", c))
    return o


def normalize_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enum spelling seen in the order history and its normalised value, with a count."""
    o = Tables(spark, data_dir).broker_orders
    fields = ["side", "status", "time_in_force", "type"]
    spellings = o.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw"))
                                             for f in fields])).alias("e")).select("e.field", "e.raw")
    return (spellings.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("value", enum_text("raw")))


# Rebalance stages.

def _plan(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return RB.rebalance_plan(plan_rebalance._inputs(Tables(spark, data_dir), as_of))


def eligibility(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per configured (account, symbol): weight, status and whether it may be shorted."""
    return plan_rebalance.rebalance_inputs(spark, data_dir, as_of).select(
        "account_id", "symbol", "weight", "status", "shortable")


def target_size(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per ready (account, symbol): max(floor(equity * 0.95 * weight / previous close), 0)."""
    return (plan_rebalance.rebalance_inputs(spark, data_dir, as_of).filter(F.col("status") == "ready")
            .select("account_id", "symbol", "weight", "prev_close", "target_abs_qty"))


def decide_transition(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per ready (account, symbol): signal, holding, size, shortability and the decision taken."""
    return (_plan(spark, data_dir, as_of).filter(F.col("status") == "ready")
            .select("account_id", "symbol", "signal", "current_qty", "target_abs_qty", "shortable",
                    "transition", "target_qty", "delta", "orders"))


def position_intent(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per planned order: its side and whether it opens or closes a position."""
    return (_plan(spark, data_dir, as_of).filter(F.col("order_side").isNotNull())
            .select("account_id", "symbol", "current_qty", "target_qty", "order_side", "order_intent"))


def inventory_gate(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per ticket: whether it is held back for lack of available shares, with the error kind."""
    t = plan_rebalance.order_tickets(spark, data_dir, as_of)
    return t.select("account_id", "symbol", "client_order_id", "side", "qty", "gated",
                    F.when(F.col("gated"), F.lit("insufficient_qty")).alias("error_kind"))


def client_order_id(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per planned order: the deterministic client id ``<prefix>-<date>-<symbol>-<action>``."""
    return plan_rebalance.order_tickets(spark, data_dir, as_of).select("account_id", "symbol", "client_order_id")


def run_summary(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per account that ran: the run record, also as one JSON document."""
    record = plan_rebalance.daily_rebalance(spark, data_dir, as_of)
    return record.withColumn("record_json", F.to_json(F.struct(*record.columns)))


# Stages that write and read back.

def append_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a market-close snapshot of every account to a new log and return the log."""
    log = run_folder(spark, "snapshot-log") + "/log"
    plan_accounts.append_snapshot(spark, data_dir, log)
    return spark.read.parquet(log)


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-account order CSVs and return the orders read back with the typed reader."""
    out = run_folder(spark, "order-export") + "/csv"
    plan_orders.write_order_export(spark, data_dir, out)
    return plan_orders.read_order_export(spark, out)


def write_run_log(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Run the day's rebalance into a new output folder and return the stored run records."""
    out = run_folder(spark, "daily-run")
    record = plan_rebalance.run_daily_rebalance(spark, data_dir, out, as_of)
    return read_run_records(spark, f"{out}/runs", record.schema)

