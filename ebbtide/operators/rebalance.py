"""The daily rebalance: when to run, what each symbol needs, and which orders go out.

Broker calls become tables: the run reads weights, equity, asset flags, closed
bars and holdings, decides one transition per (account, symbol), and emits
market-on-close tickets. Nothing here sends or cancels an order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions import display as D
from ebbtide.functions.columns import col, is_open_status, market_date
from ebbtide.operators.orders import broker_quantity

# The order window closes this many minutes before the session's close ...
WINDOW_OPEN_MINUTES = 150
# ... and opens this many minutes before it.
WINDOW_CLOSE_MINUTES = 11

# Share of equity the strategy puts to work.
POSITION_FRACTION = 0.95


def trade_window(market_calendar: DataFrame) -> DataFrame:
    """Per calendar date: the market-on-close order window, NULL when the market is closed."""
    close = F.when(F.col("is_open"), F.col("next_close"))
    return market_calendar.select(
        "et_date", "is_open",
        close.alias("close_at"),
        (close - F.expr(f"INTERVAL {WINDOW_OPEN_MINUTES} MINUTES")).alias("window_start"),
        (close - F.expr(f"INTERVAL {WINDOW_CLOSE_MINUTES} MINUTES")).alias("window_end"),
    )


def run_gate(run_attempts: DataFrame, market_calendar: DataFrame) -> DataFrame:
    """Outcome of each scheduled start: run, already_ran, market_closed, too_early or too_late.

    The first in-window, non-dry start of an account's date runs; later
    non-dry starts that day are ``already_ran``. A dry run only checks that the
    market is open. Both window ends are inclusive. The per-(account, date)
    window holds one day's starts.
    """
    # One row per calendar day: fixed size, safe to broadcast.
    windows = F.broadcast(trade_window(market_calendar))
    attempts = (run_attempts.select("account_id", "ts", "dry_run").distinct()
                .withColumn("et_date", market_date("ts"))
                .join(windows, "et_date", "left"))
    is_open = F.coalesce(F.col("is_open"), F.lit(False))
    in_window = is_open & (F.col("ts") >= F.col("window_start")) & (F.col("ts") <= F.col("window_end"))
    first_run = F.min(F.when(~F.col("dry_run") & in_window, F.col("ts"))).over(
        Window.partitionBy("account_id", "et_date"))
    outcome = (F.when(F.col("dry_run"), F.when(is_open, F.lit("run")).otherwise(F.lit("market_closed")))
               .when(F.col("ts") > first_run, F.lit("already_ran"))
               .when(~is_open, F.lit("market_closed"))
               .when(F.col("ts") < F.col("window_start"), F.lit("too_early"))
               .when(F.col("ts") > F.col("window_end"), F.lit("too_late"))
               .otherwise(F.lit("run")))
    return attempts.select("account_id", "ts", "dry_run", "et_date", outcome.alias("outcome"))


def position_state(universe: DataFrame, holdings: DataFrame) -> DataFrame:
    """Per distinct configured (account, symbol): signed holding and quantity available, 0 when not held."""
    pairs = universe.select("account_id", "symbol").distinct()
    held = broker_quantity(holdings).withColumn("held", F.lit(True))
    return (pairs.join(held, ["account_id", "symbol"], "left")
            .select("account_id", "symbol",
                    F.coalesce("held", F.lit(False)).alias("held"),
                    F.coalesce("current_qty", F.lit(0)).cast("long").alias("current_qty"),
                    F.coalesce("qty_available", F.lit(0)).cast("long").alias("qty_available")))


INPUT_COLUMNS = ["account_id", "symbol", "weight", "status", "signal", "prev_close", "current_qty",
                 "qty_available", "target_abs_qty", "shortable"]


def rebalance_inputs(resolved_weights: DataFrame, accounts: DataFrame, assets: DataFrame,
                     closed_bars: DataFrame, positions: DataFrame) -> DataFrame:
    """Eligibility, signal, holding and target size per configured (account, symbol).

    Status is the first match of ``no_allocation`` (weight <= 0),
    ``not_tradable``, ``error`` (no asset row, no account, no number as equity,
    too few closed bars, or a last bar without a close, which leaves no size)
    and ``ready``. Inputs of rows that are not ready are NULL, so one bad
    symbol never stops the others. Adds ``equity``, ``order_prefix``
    and ``error_kind`` (``unexpected`` for an error row) for later steps.
    """
    equity = F.when(~F.isnan("equity"), F.col("equity")).alias("equity")
    acct = accounts.select("account_id", equity, "long_only", "order_prefix", F.lit(True).alias("_acct"))
    flags = assets.select("symbol", "tradable", "shortable", "easy_to_borrow", F.lit(True).alias("_asset"))
    bars = closed_bars.select("symbol", "signal", "prev_close", F.col("status").alias("_bars"))
    rows = (resolved_weights.select("account_id", "symbol", "weight")
            .join(acct, "account_id", "left")
            .join(flags, "symbol", "left")
            .join(bars, "symbol", "left")
            .join(positions.select("account_id", "symbol", F.col("current_qty").alias("_cur"),
                                   F.col("qty_available").alias("_avail")),
                  ["account_id", "symbol"], "left"))
    status = (F.when(F.col("weight") <= 0, F.lit("no_allocation"))
              .when(F.col("tradable") == F.lit(False), F.lit("not_tradable"))
              .when(F.col("_asset").isNull() | F.col("_acct").isNull() | F.col("equity").isNull()
                    | (F.coalesce(F.col("_bars"), F.lit("")) != "ok") | F.col("prev_close").isNull(), F.lit("error"))
              .otherwise(F.lit("ready")))
    rows = rows.withColumn("status", status)
    size = F.try_divide(F.col("equity") * F.lit(POSITION_FRACTION) * F.col("weight"), F.col("prev_close"))
    target = F.when(size.isNotNull(), F.greatest(F.floor(size), F.lit(0)))
    shortable = F.col("shortable") & F.col("easy_to_borrow") & ~F.coalesce(F.col("long_only"), F.lit(False))
    # Values are kept raw here so later steps refer to plain columns; ``inputs_view``
    # blanks them for rows that are not ready.
    return rows.select(
        "account_id", "symbol", "weight", "status",
        F.col("signal").cast("int").alias("signal"),
        "prev_close",
        F.coalesce(F.col("_cur"), F.lit(0)).cast("long").alias("current_qty"),
        F.coalesce(F.col("_avail"), F.lit(0)).cast("long").alias("qty_available"),
        target.cast("long").alias("target_abs_qty"),
        shortable.alias("shortable"),
        "equity",
        "order_prefix",
        F.when(F.col("status") == "error", F.lit("unexpected")).alias("error_kind"),
    )


def inputs_view(inputs: DataFrame) -> DataFrame:
    """The published inputs: signal, holding and size are NULL unless the row is ready."""
    ready = F.col("status") == "ready"
    blank = {"signal", "prev_close", "current_qty", "qty_available", "target_abs_qty", "shortable"}
    return inputs.select(*[F.when(ready, F.col(c)).alias(c) if c in blank else F.col(c) for c in INPUT_COLUMNS])


# The plan's orders: a list of zero or one order per (account, symbol).
_ORDER_LIST = "array<struct<side:string,qty:bigint,action:string,intent:string>>"

PLAN_COLUMNS = ["account_id", "symbol", "transition", "signal", "current_qty", "target_qty", "delta",
                "order_side", "order_qty", "order_action", "order_intent"]


def rebalance_plan(inputs: DataFrame) -> DataFrame:
    """Today's transition, target, change and at most one order per (account, symbol).

    The decision table, first match wins (c = holding, T = signal * size):
    shortable_skip (a short signal that cannot short; sells a long),
    no_op (T = c), open (c = 0), scale to open (same side, larger),
    scale to close (same side or flat target, smaller), flip (opposite sides;
    only closes, the new side opens in a later session).
    """
    c, s = F.col("current_qty"), F.col("signal")
    t = s * F.col("target_abs_qty")
    ct = c * t
    # The matching row of the decision table, as a number, computed once.
    rule = (F.when(F.col("status") != "ready", F.lit(0))
            .when((s == -1) & ~F.col("shortable"), F.lit(1))
            .when(t == c, F.lit(2))
            .when(c == 0, F.lit(3))
            .when((ct > 0) & (F.abs(t) > F.abs(c)), F.lit(4))
            .when((ct >= 0) & (F.abs(t) < F.abs(c)), F.lit(5))
            .when(ct < 0, F.lit(6)))
    ruled = inputs.withColumn("_rule", rule).withColumn("_t", t)
    r, t = F.col("_rule"), F.col("_t")
    transition = (F.when(r == 0, F.col("status")).when(r == 1, F.lit("shortable_skip"))
                  .when(r == 2, F.lit("no_op")).when(r == 3, F.lit("open"))
                  .when(r.isin(4, 5), F.lit("scale")).when(r == 6, F.lit("flip")))
    target = F.when(r.isin(1, 6), F.lit(0)).when(r > 0, t)
    delta = F.when(r.isin(1, 6), -c).when(r == 2, F.lit(0)).when(r > 0, t - c)
    side = (F.when((r == 1) & (c > 0), F.lit("sell"))
            .when(r == 3, F.when(t > 0, F.lit("buy")).otherwise(F.lit("sell")))
            .when(r.isin(4, 5), F.when(t > c, F.lit("buy")).otherwise(F.lit("sell")))
            .when(r == 6, F.when(c > 0, F.lit("sell")).otherwise(F.lit("buy"))))
    qty = (F.when((r == 1) & (c > 0), c).when(r == 3, F.abs(t)).when(r.isin(4, 5), F.abs(t - c))
           .when(r == 6, F.abs(c)))
    action = (F.when(r == 1, F.lit("shortable_skip_close")).when(r == 6, F.lit("flip_close"))
              .otherwise(transition))
    # Rules 3 to 6 always order; rule 1 sells an existing long.
    has_order = F.when(r == 1, c > 0).otherwise(r >= 3)
    intent = F.concat(side, F.when(r.isin(3, 4), F.lit("_to_open")).otherwise(F.lit("_to_close")))
    ready = r > 0
    return ruled.select(
        *[F.when(ready, F.col(name)).alias(name) if name in ("signal", "current_qty", "qty_available",
                                                              "target_abs_qty", "shortable", "prev_close")
          else F.col(name) for name in inputs.columns],
        transition.alias("transition"),
        target.cast("long").alias("target_qty"),
        delta.cast("long").alias("delta"),
        side.alias("order_side"),
        qty.cast("long").alias("order_qty"),
        F.when(has_order, action).alias("order_action"),
        F.when(has_order, intent).alias("order_intent"),
        F.when(has_order, F.array(F.struct(side.alias("side"), qty.cast("long").alias("qty"),
                                           action.alias("action"), intent.alias("intent"))))
        .otherwise(F.array().cast(_ORDER_LIST)).alias("orders"),
    )


TICKET_COLUMNS = ["account_id", "symbol", "client_order_id", "side", "qty", "intent", "time_in_force", "type",
                  "gated"]


def client_order_id(prefix: str | Column, day: dt.date | Column, symbol: str | Column,
                    action: str | Column) -> Column:
    """``<prefix>-<yyyy-MM-dd>-<symbol>-<action>``: the same order gets the same id on every retry."""
    d = F.lit(day) if isinstance(day, dt.date) else day
    return F.concat_ws("-", col(prefix), F.date_format(d, "yyyy-MM-dd"), col(symbol), col(action))


def order_tickets(plan: DataFrame, as_of: dt.date) -> DataFrame:
    """Market-on-close tickets for planned orders; ``gated`` holds back a reducing order without shares.

    A sell on a long (or buy on a short) larger than the quantity available
    is gated: it is not sent, and its decision stands.
    """
    orders = plan.select("account_id", "symbol", "order_prefix", "current_qty", "qty_available",
                         F.explode("orders").alias("o"))
    reduces = (((F.col("o.side") == "sell") & (F.col("current_qty") > 0))
               | ((F.col("o.side") == "buy") & (F.col("current_qty") < 0)))
    gated = reduces & (F.col("qty_available") < F.col("o.qty"))
    return orders.select(
        "account_id", "symbol",
        client_order_id("order_prefix", as_of, "symbol", "o.action").alias("client_order_id"),
        F.col("o.side").alias("side"),
        F.col("o.qty").alias("qty"),
        F.col("o.intent").alias("intent"),
        F.lit("cls").alias("time_in_force"),
        F.lit("market").alias("type"),
        F.coalesce(gated, F.lit(False)).alias("gated"),
    )


def ids_of_day(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """The rows whose client order id is one of ``as_of``'s tickets, whatever the account's prefix.

    A day's run needs no other ids, and this filter reaches the scan, so joins
    with all orders or responses ever received shuffle one day of them.
    """
    return rows.filter(F.col("client_order_id").contains(f"-{as_of.isoformat()}-"))


def new_tickets(tickets: DataFrame, broker_orders: DataFrame, order_acks: DataFrame) -> DataFrame:
    """Ungated tickets whose client id the account never used, so a retried run never sends twice."""
    used = (broker_orders.select("account_id", "client_order_id")
            .unionByName(order_acks.filter(F.col("id").isNotNull()).select("account_id", "client_order_id"))
            .filter(F.col("client_order_id").isNotNull()))
    return (tickets.filter(~F.col("gated"))
            .join(used, ["account_id", "client_order_id"], "left_anti")
            .select(*[c for c in TICKET_COLUMNS if c != "gated"]))


def orphan_orders(history: DataFrame, inputs: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Open orders on traded pairs that today's run did not place; the run cancels them first.

    An order is today's when its client id starts with ``<prefix>-<as_of>``; a
    missing id, or an account without settings, makes every open order an orphan.
    """
    traded = (inputs.filter(~F.col("status").isin("no_allocation", "not_tradable"))
              .select("account_id", "symbol").distinct())
    prefixes = accounts.select("account_id", F.concat(F.col("order_prefix"), F.lit("-"),
                                                      F.lit(as_of.isoformat())).alias("today"))
    live = (history.filter(is_open_status("status"))
            .join(traded, ["account_id", "symbol"], "left_semi")
            .join(prefixes, "account_id", "left"))
    orphans = live.filter(~F.coalesce(F.col("client_order_id").startswith(F.col("today")), F.lit(False)))
    counts = orphans.groupBy("account_id", "symbol").agg(F.count(F.lit(1)).alias("n_orphans_symbol"))
    return (orphans.join(counts, ["account_id", "symbol"])
            .select("account_id", "symbol", "id", "client_order_id", "created_at", "n_orphans_symbol"))


def classify_errors(order_acks: DataFrame) -> DataFrame:
    """Each broker response: ok, duplicate (a rejection naming the client id or a duplicate),
    submission_failed (other rejections) or unexpected (faults without a status code)."""
    err = F.lower(F.col("error"))
    kind = (F.when(F.col("error").isNull(), F.lit("ok"))
            .when(F.col("status_code").isNotNull(),
                  F.when(err.contains("client_order_id") | err.contains("duplicate"), F.lit("duplicate"))
                  .otherwise(F.lit("submission_failed")))
            .otherwise(F.lit("unexpected")))
    return order_acks.select("account_id", "client_order_id", "acked_at", "id", kind.alias("kind"),
                             kind.isin("submission_failed", "unexpected").alias("retry_needed"))


def decision_digest(plan: DataFrame) -> DataFrame:
    """Display cells per (account, symbol): weight %, direction, holding change and orders."""
    skipped = F.col("transition").isin("no_allocation", "not_tradable", "error")
    direction = F.when(F.col("signal") == 1, F.lit("LONG")).otherwise(F.lit("SHORT"))
    change = F.concat(F.col("current_qty").cast("string"), F.lit(" → "), F.col("target_qty").cast("string"))
    orders = F.when(F.col("order_side").isNotNull(),
                    F.concat(F.col("order_side"), F.lit(" "), F.col("order_qty").cast("string"))
                    ).otherwise(F.lit(D.DASH))
    return plan.select(
        "account_id", "symbol",
        F.concat(D.fixed(F.col("weight") * 100, 2), F.lit("%")).alias("weight_pct"),
        F.when(skipped, F.lit(D.DASH)).otherwise(direction).alias("direction"),
        "transition",
        F.when(skipped, F.lit(D.DASH)).otherwise(change).alias("change"),
        F.when(skipped, F.lit(D.DASH)).otherwise(orders).alias("orders"),
    )


# Kinds of broker response, from harmless to worst: of responses at the same time the worst counts.
RESPONSE_KINDS = ["ok", "duplicate", "unexpected", "submission_failed"]

DECISIONS = ("array<struct<symbol:string,weight:double,transition:string,signal:int,"
             "current_qty:bigint,target_qty:bigint,delta:bigint,error_kind:string>>")


def daily_rebalance(gate: DataFrame, accounts: DataFrame, resolved_weights: DataFrame, plan: DataFrame,
                    tickets: DataFrame, acks: DataFrame, fresh_tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """The run record per account that ran on ``as_of``: equity, weights, decisions and failures.

    A decision's ``error_kind`` is ``insufficient_qty`` for a gated ticket,
    else its latest broker response kind when not ``ok`` (the worst of those
    at the same time, see ``RESPONSE_KINDS``), else ``unexpected``
    for a symbol whose inputs failed. ``marker_written`` is true when the run
    was real and nothing failed.
    """
    ran = (gate.filter((F.col("et_date") == F.lit(as_of)) & (F.col("outcome") == "run"))
           .groupBy("account_id")
           .agg(F.min_by(F.struct("ts", "dry_run"), F.struct("ts", F.col("dry_run").cast("int"))).alias("r"))
           .select("account_id", F.col("r.ts").alias("et_run_time"), F.col("r.dry_run").alias("dry_run")))
    severity = F.array_position(F.array(*map(F.lit, RESPONSE_KINDS)), F.col("kind"))
    latest_ack = (acks.groupBy("account_id", "client_order_id")
                  .agg(F.max_by("kind", F.struct("acked_at", severity)).alias("ack_kind")))
    ticket_state = (tickets.select("account_id", "symbol", "client_order_id", "gated")
                    .join(latest_ack, ["account_id", "client_order_id"], "left"))
    error_kind = (F.when(F.col("gated"), F.lit("insufficient_qty"))
                  .when(F.col("ack_kind").isNotNull() & (F.col("ack_kind") != "ok"), F.col("ack_kind"))
                  .otherwise(F.col("error_kind")))
    decisions = (plan.join(ticket_state.drop("client_order_id"), ["account_id", "symbol"], "left")
                 .select("account_id", F.struct(
                     "symbol", "weight", "transition", "signal", "current_qty", "target_qty", "delta",
                     error_kind.alias("error_kind")).alias("d"))
                 .groupBy("account_id")
                 .agg(F.sort_array(F.collect_list("d")).alias("decisions"),
                      F.bool_or(F.col("d.error_kind").isin("submission_failed", "unexpected")).alias("any_failure")))
    weights = (resolved_weights.groupBy("account_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("symbol", "weight"))).alias("weights")))
    n_new = fresh_tickets.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_tickets"))
    any_failure = F.coalesce(F.col("any_failure"), F.lit(False))
    return (ran.join(accounts.select("account_id", F.col("equity").alias("account_equity")), "account_id", "left")
            .join(weights, "account_id", "left")
            .join(decisions, "account_id", "left")
            .join(n_new, "account_id", "left")
            .select("account_id", F.lit(as_of).alias("et_run_date"), "et_run_time", "dry_run", "account_equity",
                    "weights",
                    F.coalesce("decisions", F.array().cast(DECISIONS)).alias("decisions"),
                    F.coalesce("n_tickets", F.lit(0)).cast("long").alias("n_tickets"),
                    any_failure.alias("any_failure"),
                    (~F.col("dry_run") & ~any_failure).alias("marker_written")))
