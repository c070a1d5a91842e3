"""Order jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators import marked as M
from ebbtide.operators import orders as O
from ebbtide.operators.bars import CLOSE, bar_ingest
from ebbtide.plans.bars import CLEAN_BARS_CTE
from ebbtide.sources.tables import Tables

REPORT_DATE = dt.date(2026, 6, 30)
REPORT_TIME = dt.datetime(2026, 6, 30, 22, 0, 0, tzinfo=dt.timezone.utc)


def _history(t: Tables) -> DataFrame:
    return O.order_history(t.broker_orders)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per broker order, from its latest fetch."""
    return _history(Tables(spark, data_dir))


def order_history_export(spark: SparkSession, data_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Per account: the dated 14-column CSV of its orders on configured symbols, as numbered lines."""
    t = Tables(spark, data_dir)
    return O.export_lines(_history(t), t.universe, report_date)


def recent_orders(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_TIME, k: int = 50) -> DataFrame:
    """Per account: newest orders on configured symbols in the seven days before ``as_of``."""
    t = Tables(spark, data_dir)
    # An order is recent only if its latest fetch is, so some fetch of it falls in the window:
    # the ids found by a time-filtered scan (pushed to Parquet) are the only ones merged, and
    # the window is applied again to the merged rows.
    end = F.lit(as_of).cast("timestamp")
    in_window = (F.col("created_at") > end - F.expr("INTERVAL 7 DAYS")) & (F.col("created_at") <= end)
    candidates = t.broker_orders.filter(in_window).select("id").distinct()
    fetched = t.broker_orders.join(candidates, "id", "left_semi")
    return O.recent_orders(O.order_history(fetched, O.RECENT_ORDER_FIELDS), t.universe, as_of, k)


def open_orders(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Per account: up to ``k`` open orders on configured symbols, oldest first."""
    t = Tables(spark, data_dir)
    return O.open_orders(O.open_order_history(t.broker_orders), t.universe, k)


def position_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: the running holding of its (account, symbol) implied by fills."""
    return O.position_ledger(O.order_history(Tables(spark, data_dir).broker_orders, O.LEDGER_FIELDS))


def position_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (account, symbol): ledger holding vs the broker's reported holding."""
    t = Tables(spark, data_dir)
    return O.position_reconciliation(O.order_history(t.broker_orders, O.LEDGER_FIELDS), t.holdings)


def moc_fill_vs_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filled market-on-close order: fill price against the session's close."""
    t = Tables(spark, data_dir)
    return O.moc_fill_vs_close(O.order_history(t.broker_orders, O.FILL_FIELDS), bar_ingest(t.raw_bars, CLOSE))


def marked_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and open session: profit realised by fills and still open at the latest closes."""
    t = Tables(spark, data_dir)
    history = O.order_history(t.broker_orders, M.MARKED_FIELDS)
    return M.marked_pnl(history, bar_ingest(t.raw_bars, CLOSE), t.market_calendar)


def strategy_order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strategy order: session, symbol and action from its client id, and its fill outcome."""
    t = Tables(spark, data_dir)
    return O.strategy_order_outcomes(O.order_history(t.broker_orders, O.OUTCOME_FIELDS), t.accounts)



def upsert_order_history(spark: SparkSession, data_dir: str, table: str) -> None:
    """Merge the fetched order pages into the history table keyed by id, newest fetch winning.

    The table is partitioned by creation month. Older pages loaded later change
    nothing, and a rerun with the same fetches leaves the table unchanged; ``stream_order_history`` is the incremental path.
    """
    from pyspark.sql import functions as F

    from ebbtide.sources.sinks import upsert_partitions

    history = O.order_history(Tables(spark, data_dir).broker_orders)
    upsert_partitions(history.withColumn("created_month", F.trunc("created_at", "month")),
                      table, ["id"], "created_month", version=["last_fetched_at"])


def write_order_export(spark: SparkSession, data_dir: str, out_dir: str,
                       report_date: dt.date = REPORT_DATE) -> None:
    """Write each account's CRLF CSV for ``report_date`` (folders ``report_date=/account_id=``), a long one in several files."""
    from ebbtide.sources.sinks import write_csv_lines

    write_csv_lines(order_history_export(spark, data_dir, report_date), out_dir)


def read_order_export(spark: SparkSession, path: str) -> DataFrame:
    """Typed reader of the order export: empty fields are NULL, times are UTC seconds.

    Not every file begins with the header, so it is told by its text.
    """
    rows = spark.read.option("timestampFormat", "yyyy-MM-dd HH:mm:ss").schema(O.EXPORT_SCHEMA).csv(path)
    return rows.where(~(F.col("id").eqNullSafe("id") & F.col("symbol").eqNullSafe("symbol")))


# DuckDB SQL stating the same results over the input tables (registered as views by name).

# One row per order id from its latest fetch, enums normalised, missing fills as 0.
ORDER_HISTORY_CTE = """
order_history AS (
    SELECT o.id, o.account_id, o.created_at, o.submitted_at, o.filled_at, o.symbol,
           lower(regexp_replace(o.side, '^.*\\.', '')) AS side, o.qty, coalesce(o.filled_qty, 0) AS filled_qty,
           lower(regexp_replace(o.time_in_force, '^.*\\.', '')) AS time_in_force,
           lower(regexp_replace(o.type, '^.*\\.', '')) AS type,
           lower(regexp_replace(o.status, '^.*\\.', '')) AS status,
           o.limit_price, o.filled_avg_price, o.client_order_id, o.fetched_at AS last_fetched_at, f.n_fetches
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM broker_orders) o
    JOIN (SELECT id, count(DISTINCT fetched_at) AS n_fetches FROM broker_orders GROUP BY id) f USING (id)
    WHERE o.rn = 1
)"""

ORDER_HISTORY_SQL = f"WITH {ORDER_HISTORY_CTE}\nSELECT * FROM order_history"

OPEN_ORDERS_SQL = f"""WITH {ORDER_HISTORY_CTE},
live AS (
    SELECT h.* FROM order_history h
    WHERE h.status NOT IN ('filled', 'canceled', 'expired', 'rejected')
      AND EXISTS (SELECT 1 FROM universe u WHERE u.account_id = h.account_id AND u.symbol = h.symbol)
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, id DESC) AS newest FROM live
)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY created_at, id) AS INTEGER) AS rank,
       id, created_at, symbol, side, qty, filled_qty, time_in_force, status, client_order_id
FROM kept WHERE newest <= 50"""

RECENT_ORDERS_SQL = f"""WITH {ORDER_HISTORY_CTE},
recent AS (
    SELECT h.* FROM order_history h
    WHERE h.created_at > TIMESTAMPTZ '2026-06-30 22:00:00+00' - INTERVAL 7 DAY
      AND h.created_at <= TIMESTAMPTZ '2026-06-30 22:00:00+00'
      AND EXISTS (SELECT 1 FROM universe u WHERE u.account_id = h.account_id AND u.symbol = h.symbol)
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, id DESC) AS newest FROM recent
)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY created_at, id) AS INTEGER) AS rank,
       id, created_at, symbol, side, qty, filled_qty, status, filled_avg_price
FROM kept WHERE newest <= 50"""

POSITION_LEDGER_SQL = f"""WITH {ORDER_HISTORY_CTE}
SELECT account_id, symbol, id, created_at, status,
       CASE WHEN side = 'buy' THEN filled_qty ELSE -filled_qty END AS signed_fill,
       sum(CASE WHEN side = 'buy' THEN filled_qty ELSE -filled_qty END)
           OVER (PARTITION BY account_id, symbol ORDER BY created_at, id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS holding_after
FROM order_history"""

STRATEGY_ORDER_OUTCOMES_SQL = f"""WITH {ORDER_HISTORY_CTE},
own AS (
    SELECT h.*, substr(h.client_order_id, length(a.order_prefix) + 2) AS rest
    FROM order_history h JOIN accounts a USING (account_id)
    WHERE starts_with(h.client_order_id, a.order_prefix || '-')
),
parts AS (
    SELECT *, substr(rest, 1, 10) AS day, substr(rest, 11, 1) AS sep, substr(rest, 12) AS tail FROM own
),
named AS (
    SELECT *, regexp_extract(tail, '[^-]*$') AS action FROM parts
),
parsed AS (
    SELECT *, substr(tail, 1, length(tail) - length(action) - 1) AS parsed_symbol,
           TRY_CAST(day AS DATE) AS session_date
    FROM named
)
SELECT id, account_id, session_date, parsed_symbol, action, parsed_symbol = symbol AS symbol_matches, status, qty,
       filled_qty,
       CASE WHEN filled_qty = qty THEN 'filled' WHEN filled_qty > 0 AND filled_qty < qty THEN 'partial'
            ELSE 'unfilled' END AS outcome
FROM parsed
WHERE sep = '-' AND contains(tail, '-') AND length(action) > 0 AND length(parsed_symbol) > 0
  AND session_date IS NOT NULL AND strftime(session_date, '%Y-%m-%d') = day"""

MOC_FILL_VS_CLOSE_SQL = f"""WITH {ORDER_HISTORY_CTE}, {CLEAN_BARS_CTE},
fills AS (
    SELECT *, CAST(timezone('America/New_York', created_at) AS DATE) AS et_date FROM order_history
    WHERE time_in_force = 'cls' AND filled_qty > 0
)
SELECT f.id, f.account_id, f.symbol, f.et_date, f.side, f.filled_qty, f.filled_avg_price, b.close,
       f.filled_avg_price / b.close - 1 AS price_gap,
       CASE WHEN f.side = 'buy' THEN f.filled_avg_price / b.close - 1 ELSE -(f.filled_avg_price / b.close - 1) END
           AS signed_gap
FROM fills f LEFT JOIN clean_bars b ON b.symbol = f.symbol AND b.et_date = f.et_date"""

POSITION_RECONCILIATION_SQL = f"""WITH {ORDER_HISTORY_CTE},
ledger AS (
    SELECT account_id, symbol, sum(CASE WHEN side = 'buy' THEN filled_qty ELSE -filled_qty END) AS q
    FROM order_history GROUP BY ALL
),
broker AS (
    SELECT account_id, symbol,
           (CASE WHEN lower(regexp_replace(side, '^.*\\.', '')) = 'short' THEN -1 ELSE 1 END
            * abs(trunc(TRY_CAST(qty AS DOUBLE))))::BIGINT AS q
    FROM holdings
)
SELECT coalesce(l.account_id, b.account_id) AS account_id, coalesce(l.symbol, b.symbol) AS symbol,
       coalesce(l.q, 0)::BIGINT AS ledger_qty, coalesce(b.q, 0)::BIGINT AS broker_qty,
       (coalesce(b.q, 0) - coalesce(l.q, 0))::BIGINT AS diff, coalesce(b.q, 0) = coalesce(l.q, 0) AS matches
FROM ledger l FULL OUTER JOIN broker b ON l.account_id = b.account_id AND l.symbol = b.symbol"""

# The order export for 2026-06-30 as numbered CSV lines: header 0, then orders by time and id.
ORDER_HISTORY_EXPORT_SQL = f"""WITH {ORDER_HISTORY_CTE},
configured AS (
    SELECT h.* FROM order_history h
    WHERE EXISTS (SELECT 1 FROM universe u WHERE u.account_id = h.account_id AND u.symbol = h.symbol)
),
fields AS (
    SELECT account_id, created_at, id,
           [strftime(created_at, '%Y-%m-%d %H:%M:%S'), strftime(submitted_at, '%Y-%m-%d %H:%M:%S'),
            strftime(filled_at, '%Y-%m-%d %H:%M:%S'), symbol, side, CAST(qty AS VARCHAR),
            CASE WHEN filled_qty <> 0 THEN CAST(filled_qty AS VARCHAR) END, time_in_force, type, status,
            CASE WHEN limit_price IS NULL OR limit_price = 0 THEN NULL ELSE replace(CAST(limit_price AS VARCHAR) || ';', '.0;', ';').rtrim(';') END,
            CASE WHEN filled_avg_price IS NULL OR filled_avg_price = 0 THEN NULL
                 ELSE replace(CAST(filled_avg_price AS VARCHAR) || ';', '.0;', ';').rtrim(';') END,
            client_order_id, id] AS f
    FROM configured
)
SELECT account_id, DATE '2026-06-30' AS report_date,
       row_number() OVER (PARTITION BY account_id ORDER BY created_at, id) AS line_no,
       array_to_string(list_transform(f, lambda x: CASE WHEN x IS NULL THEN ''
            WHEN contains(x, ',') OR contains(x, '"') OR contains(x, chr(10)) OR contains(x, chr(13))
                THEN '"' || replace(x, '"', '""') || '"'
            ELSE x END), ',') AS line
FROM fields
UNION ALL
SELECT DISTINCT account_id, DATE '2026-06-30', 0,
       'created_at,submitted_at,filled_at,symbol,side,qty,filled_qty,time_in_force,type,status,limit_price,'
       || 'filled_avg_price,client_order_id,id'
FROM configured"""
