"""Bar jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import bars as B
from ebbtide.sources.tables import Tables

AS_OF = dt.date(2026, 6, 30)


def bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean bar per symbol and New York session date, keeping the last delivered version."""
    return B.bar_ingest(Tables(spark, data_dir).raw_bars)


def bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: a validation report of delivered bars against the market calendar."""
    t = Tables(spark, data_dir)
    return B.bar_quality(t.raw_bars, t.market_calendar)


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured symbol: number and date range of clean bars."""
    t = Tables(spark, data_dir)
    return B.bar_coverage(B.bar_ingest(t.raw_bars, ()), t.universe)


def last_two_closed_bars(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per configured symbol: the last two closed bars before ``as_of`` and the signal they give."""
    t = Tables(spark, data_dir)
    recent = B.prune_bar_dates(t.raw_bars, as_of - dt.timedelta(days=B.CLOSED_BAR_LOOKBACK_DAYS), as_of)
    return B.last_two_closed_bars(B.bar_ingest(recent, B.CLOSE), t.universe, as_of)


def closed_bar_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every symbol and open session, the signal the daily run would trade."""
    t = Tables(spark, data_dir)
    return B.closed_bar_signals(B.bar_ingest(t.raw_bars, B.CLOSE), t.market_calendar)


# DuckDB SQL stating the same results over the input tables (registered as views by name).

# Clean bars: per (symbol, New York date) the version with the greatest (ts, seq);
# unusable prices become NULL; versions counts distinct deliveries. NaN is recognised by its
# text form, which DuckDB reports the same way on every scan path.
CLEAN_BARS_CTE = """
clean_bars AS (
    SELECT v.symbol, v.et_date, v.ts, v.seq,
           CASE WHEN lower(CAST(v.open AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE v.open END AS open,
           CASE WHEN lower(CAST(v.high AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE v.high END AS high,
           CASE WHEN lower(CAST(v.low AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE v.low END AS low,
           CASE WHEN lower(CAST(v.close AS VARCHAR)) IN ('nan', '-nan') OR v.close <= 0 THEN NULL
                ELSE v.close END AS close,
           CASE WHEN lower(CAST(v.volume AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE v.volume END AS volume,
           c.versions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, et_date ORDER BY ts DESC, seq DESC) AS rn
        FROM (SELECT *, CAST(timezone('America/New_York', ts) AS DATE) AS et_date FROM raw_bars)
    ) v
    JOIN (
        SELECT symbol, CAST(timezone('America/New_York', ts) AS DATE) AS et_date,
               count(DISTINCT seq) AS versions
        FROM raw_bars GROUP BY 1, 2
    ) c USING (symbol, et_date)
    WHERE v.rn = 1
)"""

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE}\nSELECT * FROM clean_bars"

BAR_COVERAGE_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT u.symbol, coalesce(count(b.et_date), 0) AS n_bars, min(b.et_date) AS first_date,
       max(b.et_date) AS last_date, count(b.et_date) > 0 AS has_bars
FROM (SELECT DISTINCT symbol FROM universe) u
LEFT JOIN clean_bars b USING (symbol)
GROUP BY u.symbol"""

# Last two clean bars in the 14 days before 2026-06-30, and the signal they give.
LAST_TWO_CLOSED_BARS_SQL = f"""WITH {CLEAN_BARS_CTE},
recent AS (
    SELECT symbol, et_date, close,
           row_number() OVER (PARTITION BY symbol ORDER BY et_date DESC) AS rn
    FROM clean_bars
    WHERE et_date >= CAST(DATE '2026-06-30' - INTERVAL 14 DAY AS DATE) AND et_date < DATE '2026-06-30'
),
pairs AS (
    SELECT symbol,
           max(et_date) FILTER (WHERE rn = 2) AS prev_prev_date,
           max(et_date) FILTER (WHERE rn = 1) AS prev_date,
           max(close) FILTER (WHERE rn = 2) AS prev_prev_close,
           max(close) FILTER (WHERE rn = 1) AS prev_close,
           count(*) AS n
    FROM recent WHERE rn <= 2 GROUP BY symbol
),
scored AS (
    SELECT *, CASE WHEN prev_close > 0 AND prev_prev_close > 0 THEN ln(prev_close / prev_prev_close) END AS lr
    FROM pairs WHERE n = 2
)
SELECT u.symbol, s.prev_prev_date, s.prev_date, s.prev_prev_close, s.prev_close, s.lr AS log_return_lag_1,
       CASE WHEN s.symbol IS NULL THEN NULL WHEN s.lr > 0 THEN -1 ELSE 1 END::INTEGER AS signal,
       CASE WHEN s.symbol IS NULL THEN 'too_few_bars' ELSE 'ok' END AS status
FROM (SELECT DISTINCT symbol FROM universe) u LEFT JOIN scored s USING (symbol)"""


def write_clean_bars(spark: SparkSession, data_dir: str, table: str, quarantine: str) -> None:
    """Store clean bars as a table partitioned by ``et_date`` and quarantine unusable versions.

    Both writes are keyed, so a rerun over the same input leaves the tables
    unchanged, and an older version loaded later never replaces a newer one.
    """
    from ebbtide.functions.columns import market_date
    from ebbtide.sources.sinks import append_new, upsert_partitions

    raw = Tables(spark, data_dir).raw_bars
    upsert_partitions(B.bar_ingest(raw), table, ["symbol", "et_date"], "et_date", version=["ts", "seq"])
    bad = B.bad_close_versions(raw).withColumn("et_date", market_date("ts"))
    append_new(bad, quarantine, ["seq"], "et_date")

# Delivery checks per symbol: raw rows, exact repeats, versions, clean sessions, bad closes,
# open sessions without a bar between the first and last bar, and bars on closed days.
BAR_QUALITY_SQL = f"""WITH {CLEAN_BARS_CTE},
raw AS (SELECT symbol, count(*) AS n_rows, count(DISTINCT seq) AS n_versions FROM raw_bars GROUP BY symbol),
distinct_rows AS (SELECT symbol, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM raw_bars) GROUP BY symbol),
open_days AS (SELECT et_date FROM market_calendar WHERE is_open),
spans AS (
    SELECT b.symbol, min(b.et_date) AS first_date, max(b.et_date) AS last_date, count(*) AS n_sessions,
           count(*) FILTER (WHERE b.close IS NULL) AS n_bad_close,
           count(*) FILTER (WHERE o.et_date IS NULL) AS n_off_calendar
    FROM clean_bars b LEFT JOIN open_days o USING (et_date) GROUP BY b.symbol
),
missing AS (
    SELECT s.symbol, count(*) AS n_missing
    FROM spans s JOIN open_days o ON o.et_date > s.first_date AND o.et_date < s.last_date
    WHERE NOT EXISTS (SELECT 1 FROM clean_bars b WHERE b.symbol = s.symbol AND b.et_date = o.et_date)
    GROUP BY s.symbol
)
SELECT r.symbol, r.n_rows, r.n_rows - d.n_distinct AS n_repeats, r.n_versions,
       coalesce(s.n_sessions, 0) AS n_sessions, coalesce(s.n_bad_close, 0) AS n_bad_close,
       coalesce(m.n_missing, 0) AS n_missing_sessions, coalesce(s.n_off_calendar, 0) AS n_off_calendar
FROM raw r JOIN distinct_rows d USING (symbol) LEFT JOIN spans s USING (symbol) LEFT JOIN missing m USING (symbol)"""

# For every open session, the pair of consecutive clean bars that are the last two within the
# 14 days before it.
CLOSED_BAR_SIGNALS_SQL = f"""WITH {CLEAN_BARS_CTE},
pairs AS (
    SELECT symbol, et_date AS prev_date, close AS prev_close,
           lag(et_date) OVER w AS prev_prev_date, lag(close) OVER w AS prev_prev_close,
           lead(et_date) OVER w AS next_date
    FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY et_date)
),
scored AS (
    SELECT *, CASE WHEN prev_close > 0 AND prev_prev_close > 0 THEN ln(prev_close / prev_prev_close) END AS lr
    FROM pairs WHERE prev_prev_date IS NOT NULL
)
SELECT p.symbol, c.et_date, p.prev_prev_date, p.prev_date, p.prev_close, p.lr AS log_return_lag_1,
       (CASE WHEN p.lr > 0 THEN -1 ELSE 1 END)::INTEGER AS signal
FROM scored p JOIN market_calendar c
  ON c.is_open AND c.et_date > p.prev_date AND (p.next_date IS NULL OR c.et_date <= p.next_date)
 AND c.et_date <= p.prev_prev_date + 14"""
