"""Daily rebalance jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators import bars as B
from ebbtide.operators import orders as O
from ebbtide.operators import portfolio as PF
from ebbtide.operators import rebalance as RB
from ebbtide.plans.accounts import RESOLVED_WEIGHTS_CTE
from ebbtide.plans.bars import LAST_TWO_CLOSED_BARS_SQL
from ebbtide.plans.orders import ORDER_HISTORY_CTE
from ebbtide.session import checkpoint_root
from ebbtide.sources.sinks import append_new, write_run_records
from ebbtide.sources.tables import Tables

AS_OF = dt.date(2026, 6, 30)


def trade_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar date: the market-on-close order window."""
    return RB.trade_window(Tables(spark, data_dir).market_calendar)


def run_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled start: run, or why it stops."""
    t = Tables(spark, data_dir)
    return RB.run_gate(t.run_attempts, t.market_calendar)


def position_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured (account, symbol): signed holding and quantity available."""
    t = Tables(spark, data_dir)
    return RB.position_state(t.universe, t.holdings)


def _inputs(t: Tables, as_of: dt.date) -> DataFrame:
    """The day's inputs, checkpointed once: plan, tickets, orphans and the run record all read them.

    The checkpoint (in the session's checkpoint folder) cuts the lineage of
    six joins, so a lost executor recomputes from the saved inputs, and later
    steps see plain columns instead of the whole eligibility expression.
    """
    recent = B.prune_bar_dates(t.raw_bars, as_of - dt.timedelta(days=B.CLOSED_BAR_LOOKBACK_DAYS), as_of)
    closed = B.last_two_closed_bars(B.bar_ingest(recent, B.CLOSE), t.universe, as_of)
    inputs = RB.rebalance_inputs(PF.resolve_weights(t.universe, t.weights), t.accounts, t.assets, closed,
                                 RB.position_state(t.universe, t.holdings))
    checkpoint_root(t.spark)
    return inputs.checkpoint(eager=True)


def rebalance_inputs(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per configured (account, symbol): eligibility, signal, holding and target size."""
    return RB.inputs_view(_inputs(Tables(spark, data_dir), as_of))


def rebalance_plan(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per configured (account, symbol): transition, target, change and at most one order."""
    return RB.rebalance_plan(_inputs(Tables(spark, data_dir), as_of)).select(*RB.PLAN_COLUMNS)


def _tickets(t: Tables, as_of: dt.date) -> DataFrame:
    return RB.order_tickets(RB.rebalance_plan(_inputs(t, as_of)), as_of)


def order_tickets(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Market-on-close tickets for today's planned orders, with gated ones flagged."""
    return _tickets(Tables(spark, data_dir), as_of).select(*RB.TICKET_COLUMNS)


def new_tickets(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Today's ungated tickets whose client id the account has not used before."""
    t = Tables(spark, data_dir)
    return RB.new_tickets(_tickets(t, as_of), RB.ids_of_day(t.broker_orders, as_of), RB.ids_of_day(t.order_acks, as_of))


def orphan_orders(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Open orders on traded pairs that today's run did not place."""
    t = Tables(spark, data_dir)
    return RB.orphan_orders(O.open_order_history(t.broker_orders), _inputs(t, as_of), t.accounts, as_of)


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker response: ok, duplicate, submission_failed or unexpected."""
    return RB.classify_errors(Tables(spark, data_dir).order_acks)


def decision_digest(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per configured (account, symbol): display cells of today's decision."""
    return RB.decision_digest(RB.rebalance_plan(_inputs(Tables(spark, data_dir), as_of)))


class DailyRun:
    """Every output of one day's rebalance, sharing one set of inputs."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF):
        t = Tables(spark, data_dir)
        self.as_of = as_of
        # The gate of one session date needs only that date's starts; the time filter reaches the scan.
        day_starts = t.run_attempts.filter(
            (F.col("ts") >= F.lit(as_of - dt.timedelta(days=1)).cast("timestamp"))
            & (F.col("ts") < F.lit(as_of + dt.timedelta(days=2)).cast("timestamp")))
        self.gate = RB.run_gate(day_starts, t.market_calendar).filter(F.col("et_date") == F.lit(as_of))
        self.weights = PF.resolve_weights(t.universe, t.weights)
        self.inputs = _inputs(t, as_of)
        self.plan = RB.rebalance_plan(self.inputs)
        self.tickets = RB.order_tickets(self.plan, as_of)
        acks = RB.ids_of_day(t.order_acks, as_of)
        self.new_tickets = RB.new_tickets(self.tickets, RB.ids_of_day(t.broker_orders, as_of), acks)
        self.orphans = RB.orphan_orders(O.open_order_history(t.broker_orders), self.inputs, t.accounts, as_of)
        self.record = RB.daily_rebalance(self.gate, t.accounts, self.weights, self.plan, self.tickets,
                                         RB.classify_errors(acks), self.new_tickets, as_of)


def daily_rebalance(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per account that ran on ``as_of``: the run record."""
    return DailyRun(spark, data_dir, as_of).record


def run_daily_rebalance(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Run the day's rebalance and store its outputs under ``out_dir``; returns the run records.

    Writes the gate outcomes, the new tickets of accounts whose gate let a real
    run through (``tickets``), the orphan cancel
    list (``cancels``) and one JSON run record per account (``runs``) when the
    run was real and nothing failed. A rerun on the same date sends no ticket
    twice and writes no second record.
    """
    run = DailyRun(spark, data_dir, as_of)
    day = F.lit(as_of).alias("et_run_date")
    root = out_dir.rstrip("/")
    (run.gate.filter(F.col("et_date") == F.lit(as_of)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("et_date").parquet(f"{root}/gate"))
    real = run.record.filter(~F.col("dry_run")).select("account_id")
    sent = run.new_tickets.join(real, "account_id", "left_semi")
    append_new(sent.select("*", day), f"{root}/tickets", ["account_id", "client_order_id"], "et_run_date")
    (run.orphans.select("*", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("et_run_date").parquet(f"{root}/cancels"))
    write_run_records(run.record, f"{root}/runs")
    return run.record


# DuckDB SQL stating the same results over the input tables (registered as views by name).

TRADE_WINDOW_SQL = """
SELECT et_date, is_open,
       CASE WHEN is_open THEN next_close END AS close_at,
       CASE WHEN is_open THEN next_close - INTERVAL 150 MINUTE END AS window_start,
       CASE WHEN is_open THEN next_close - INTERVAL 11 MINUTE END AS window_end
FROM market_calendar"""

RUN_GATE_SQL = """
WITH a AS (
    SELECT DISTINCT account_id, ts, dry_run, CAST(timezone('America/New_York', ts) AS DATE) AS et_date
    FROM run_attempts
),
w AS (
    SELECT a.*, coalesce(c.is_open, false) AS is_open,
           c.next_close - INTERVAL 150 MINUTE AS window_start, c.next_close - INTERVAL 11 MINUTE AS window_end
    FROM a LEFT JOIN market_calendar c USING (et_date)
),
f AS (
    SELECT *, min(CASE WHEN NOT dry_run AND is_open AND ts >= window_start AND ts <= window_end THEN ts END)
                  OVER (PARTITION BY account_id, et_date) AS first_run
    FROM w
)
SELECT account_id, ts, dry_run, et_date,
       CASE WHEN dry_run THEN CASE WHEN is_open THEN 'run' ELSE 'market_closed' END
            WHEN ts > first_run THEN 'already_ran'
            WHEN NOT is_open THEN 'market_closed'
            WHEN ts < window_start THEN 'too_early'
            WHEN ts > window_end THEN 'too_late'
            ELSE 'run' END AS outcome
FROM f"""

POSITION_STATE_SQL = """
WITH h AS (
    SELECT account_id, symbol,
           abs(trunc(TRY_CAST(qty AS DOUBLE)))::BIGINT AS q,
           abs(trunc(TRY_CAST(qty_available AS DOUBLE)))::BIGINT AS qa,
           lower(regexp_replace(side, '^.*\\.', '')) = 'short' AS is_short
    FROM holdings
)
SELECT u.account_id, u.symbol, h.account_id IS NOT NULL AS held,
       coalesce(CASE WHEN h.is_short THEN -h.q ELSE h.q END, 0)::BIGINT AS current_qty,
       coalesce(coalesce(h.qa, h.q), 0)::BIGINT AS qty_available
FROM (SELECT DISTINCT account_id, symbol FROM universe) u LEFT JOIN h USING (account_id, symbol)"""

CLASSIFY_ERRORS_SQL = """
SELECT account_id, client_order_id, acked_at, id,
       CASE WHEN error IS NULL THEN 'ok'
            WHEN status_code IS NOT NULL THEN
                CASE WHEN contains(lower(error), 'client_order_id') OR contains(lower(error), 'duplicate')
                     THEN 'duplicate' ELSE 'submission_failed' END
            ELSE 'unexpected' END AS kind,
       error IS NOT NULL AND NOT (status_code IS NOT NULL
           AND (contains(lower(error), 'client_order_id') OR contains(lower(error), 'duplicate'))) AS retry_needed
FROM order_acks"""

# The day's rebalance for 2026-06-30, stated once in SQL: inputs, the decision rule number,
# the plan and its tickets.
REBALANCE_CTE = f"""{RESOLVED_WEIGHTS_CTE},
closed AS ({LAST_TWO_CLOSED_BARS_SQL}),
positions AS ({POSITION_STATE_SQL}),
raw_inputs AS (
    SELECT w.account_id, w.symbol, w.weight,
           CASE WHEN w.weight <= 0 THEN 'no_allocation'
                WHEN s.tradable = false THEN 'not_tradable'
                WHEN s.symbol IS NULL OR a.account_id IS NULL OR a.equity IS NULL
                     OR CAST(a.equity AS VARCHAR) = 'nan' OR coalesce(c.status, '') <> 'ok'
                     OR c.prev_close IS NULL
                    THEN 'error'
                ELSE 'ready' END AS status,
           c.signal, c.prev_close, coalesce(p.current_qty, 0) AS current_qty,
           coalesce(p.qty_available, 0) AS qty_available,
           CAST(CASE WHEN a.equity * 0.95 * w.weight / c.prev_close IS NOT NULL AND CAST(a.equity AS VARCHAR) <> 'nan'
                     THEN greatest(floor(a.equity * 0.95 * w.weight / c.prev_close), 0) END AS BIGINT)
               AS target_abs_qty,
           s.shortable AND s.easy_to_borrow AND NOT coalesce(a.long_only, false) AS shortable,
           a.order_prefix
    FROM resolved_weights w
    LEFT JOIN accounts a USING (account_id)
    LEFT JOIN assets s USING (symbol)
    LEFT JOIN closed c USING (symbol)
    LEFT JOIN positions p USING (account_id, symbol)
),
ruled AS (
    SELECT *,
           CASE WHEN status <> 'ready' THEN 0
                WHEN signal = -1 AND NOT shortable THEN 1
                WHEN t = current_qty THEN 2
                WHEN current_qty = 0 THEN 3
                WHEN current_qty * t > 0 AND abs(t) > abs(current_qty) THEN 4
                WHEN current_qty * t >= 0 AND abs(t) < abs(current_qty) THEN 5
                WHEN current_qty * t < 0 THEN 6 END AS r
    FROM (SELECT *, signal * target_abs_qty AS t FROM raw_inputs)
),
plan AS (
    SELECT account_id, symbol, weight, status, order_prefix, r,
           CASE WHEN r = 0 THEN status WHEN r = 1 THEN 'shortable_skip' WHEN r = 2 THEN 'no_op'
                WHEN r = 3 THEN 'open' WHEN r IN (4, 5) THEN 'scale' WHEN r = 6 THEN 'flip' END AS transition,
           CASE WHEN r > 0 THEN signal END AS signal,
           CASE WHEN r > 0 THEN current_qty END AS current_qty,
           CASE WHEN r > 0 THEN qty_available END AS qty_available,
           CASE WHEN r IN (1, 6) THEN 0 WHEN r > 0 THEN t END AS target_qty,
           CASE WHEN r IN (1, 6) THEN -current_qty WHEN r = 2 THEN 0 WHEN r > 0 THEN t - current_qty END AS delta,
           CASE WHEN CASE WHEN r = 1 THEN current_qty > 0 ELSE r >= 3 END THEN
                CASE WHEN r = 1 THEN 'sell' WHEN r = 3 THEN CASE WHEN t > 0 THEN 'buy' ELSE 'sell' END
                     WHEN r IN (4, 5) THEN CASE WHEN t > current_qty THEN 'buy' ELSE 'sell' END
                     ELSE CASE WHEN current_qty > 0 THEN 'sell' ELSE 'buy' END END END AS order_side,
           CASE WHEN CASE WHEN r = 1 THEN current_qty > 0 ELSE r >= 3 END THEN
                CASE WHEN r = 1 THEN current_qty WHEN r = 3 THEN abs(t) WHEN r IN (4, 5) THEN abs(t - current_qty)
                     ELSE abs(current_qty) END END AS order_qty,
           CASE WHEN CASE WHEN r = 1 THEN current_qty > 0 ELSE r >= 3 END THEN
                CASE WHEN r = 1 THEN 'shortable_skip_close' WHEN r = 6 THEN 'flip_close' WHEN r = 3 THEN 'open'
                     ELSE 'scale' END END AS order_action,
           CASE WHEN CASE WHEN r = 1 THEN current_qty > 0 ELSE r >= 3 END THEN
                CASE WHEN r IN (3, 4) THEN '_to_open' ELSE '_to_close' END END AS intent_suffix
    FROM ruled
),
tickets AS (
    SELECT account_id, symbol,
           order_prefix || '-2026-06-30-' || symbol || '-' || order_action AS client_order_id,
           order_side AS side, order_qty AS qty, order_side || intent_suffix AS intent,
           'cls' AS time_in_force, 'market' AS type,
           coalesce(((order_side = 'sell' AND current_qty > 0) OR (order_side = 'buy' AND current_qty < 0))
                    AND qty_available < order_qty, false) AS gated
    FROM plan WHERE order_side IS NOT NULL
)"""

REBALANCE_INPUTS_SQL = f"""WITH {REBALANCE_CTE}
SELECT account_id, symbol, weight, status,
       CASE WHEN status = 'ready' THEN signal END AS signal,
       CASE WHEN status = 'ready' THEN prev_close END AS prev_close,
       CASE WHEN status = 'ready' THEN current_qty END AS current_qty,
       CASE WHEN status = 'ready' THEN qty_available END AS qty_available,
       CASE WHEN status = 'ready' THEN target_abs_qty END AS target_abs_qty,
       CASE WHEN status = 'ready' THEN shortable END AS shortable
FROM raw_inputs"""

REBALANCE_PLAN_SQL = f"""WITH {REBALANCE_CTE}
SELECT account_id, symbol, transition, signal, current_qty, target_qty, delta, order_side, order_qty, order_action,
       order_side || intent_suffix AS order_intent
FROM plan"""

ORDER_TICKETS_SQL = f"WITH {REBALANCE_CTE}\nSELECT * FROM tickets"

NEW_TICKETS_SQL = f"""WITH {REBALANCE_CTE},
used AS (
    SELECT account_id, client_order_id FROM broker_orders WHERE client_order_id IS NOT NULL
    UNION SELECT account_id, client_order_id FROM order_acks WHERE id IS NOT NULL
)
SELECT t.account_id, t.symbol, t.client_order_id, t.side, t.qty, t.intent, t.time_in_force, t.type
FROM tickets t
WHERE NOT t.gated
  AND NOT EXISTS (SELECT 1 FROM used u WHERE u.account_id = t.account_id AND u.client_order_id = t.client_order_id)"""

ORPHAN_ORDERS_SQL = f"""WITH {REBALANCE_CTE}, {ORDER_HISTORY_CTE},
traded AS (SELECT DISTINCT account_id, symbol FROM raw_inputs WHERE status NOT IN ('no_allocation', 'not_tradable')),
orphans AS (
    SELECT h.account_id, h.symbol, h.id, h.client_order_id, h.created_at
    FROM order_history h JOIN traded USING (account_id, symbol) LEFT JOIN accounts a USING (account_id)
    WHERE h.status NOT IN ('filled', 'canceled', 'expired', 'rejected')
      AND NOT coalesce(starts_with(h.client_order_id, a.order_prefix || '-2026-06-30'), false)
)
SELECT *, count(*) OVER (PARTITION BY account_id, symbol) AS n_orphans_symbol FROM orphans"""

DECISION_DIGEST_SQL = f"""WITH {REBALANCE_CTE}
SELECT account_id, symbol, printf('%.2f', weight * 100 + 0.0) || '%' AS weight_pct,
       CASE WHEN transition IN ('no_allocation', 'not_tradable', 'error') THEN '—'
            WHEN signal = 1 THEN 'LONG' ELSE 'SHORT' END AS direction,
       transition,
       CASE WHEN transition IN ('no_allocation', 'not_tradable', 'error') THEN '—'
            ELSE CAST(current_qty AS VARCHAR) || ' → ' || CAST(target_qty AS VARCHAR) END AS change,
       CASE WHEN transition IN ('no_allocation', 'not_tradable', 'error') THEN '—'
            WHEN order_side IS NOT NULL THEN order_side || ' ' || CAST(order_qty AS VARCHAR) ELSE '—' END AS orders
FROM plan"""
