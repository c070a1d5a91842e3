"""Clean daily bars from vendor deliveries, and lookups over them.

A vendor can deliver a session several times: a partial bar during the day, the
final bar, and late corrections. ``bar_ingest`` keeps exactly one bar per
(symbol, New York date): the version with the greatest (ts, seq).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import (
    contrarian_signal,
    market_date,
    no_nan,
    positive_or_null,
    safe_log_ratio,
)

# Paths that only use closing prices.
CLOSE = ("close",)

BAR_COLUMNS = ["symbol", "et_date", "ts", "seq", "open", "high", "low", "close", "volume", "versions"]

# How far back the daily run looks for its two closed bars.
CLOSED_BAR_LOOKBACK_DAYS = 14


def prune_bar_dates(raw_bars: DataFrame, first: dt.date | None = None,
                    last: dt.date | None = None) -> DataFrame:
    """Keep raw versions that can fall on New York dates in [first, last].

    The filter is on the stored ``ts`` (with a one-day margin for the zone
    offset), so it reaches the Parquet scan; the exact date filter is applied
    after ingest.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("ts") >= F.lit(first - dt.timedelta(days=1)).cast("timestamp"))
    if last is not None:
        cond = cond & (F.col("ts") < F.lit(last + dt.timedelta(days=2)).cast("timestamp"))
    return raw_bars.filter(cond)


PRICE_COLUMNS = ("open", "high", "low", "close", "volume")


def bar_ingest(raw_bars: DataFrame, values: tuple[str, ...] = PRICE_COLUMNS) -> DataFrame:
    """One clean bar per (symbol, et_date): the delivered version with the greatest (ts, seq).

    ``versions`` counts the distinct deliveries (``seq``) of the pair. A close
    that is NaN, zero or negative becomes NULL; NaN in the other prices or the
    volume becomes NULL. Every pair appears, including the latest partial bar
    and pairs whose close is NULL.

    One shuffle on (symbol, et_date); the map-side partial aggregate folds
    repeated deliveries before they cross the network. ``values`` names the
    price columns to carry; paths that only need closes pass ``("close",)``
    so the scan reads four columns instead of eight.
    """
    versions = raw_bars.select(
        "symbol",
        market_date("ts").alias("et_date"),
        F.struct("ts", "seq", *values).alias("v"),
    )
    best = versions.groupBy("symbol", "et_date").agg(
        F.max_by("v", F.struct(F.col("v.ts"), F.col("v.seq"))).alias("v"),
        F.size(F.collect_set("v.seq")).cast("long").alias("versions"),
    )
    cleaned = [(positive_or_null if c == "close" else no_nan)(f"v.{c}").alias(c) for c in values]
    return best.select("symbol", "et_date", F.col("v.ts").alias("ts"), F.col("v.seq").alias("seq"),
                       *cleaned, "versions")


def bad_close_versions(raw_bars: DataFrame) -> DataFrame:
    """Quarantine: delivered versions whose close is NULL, NaN, zero or negative."""
    return (raw_bars.filter(positive_or_null("close").isNull())
            .select("symbol", "ts", "seq")
            .dropDuplicates(["seq"]))


def bar_quality(raw_bars: DataFrame, market_calendar: DataFrame) -> DataFrame:
    """Per symbol: deliveries, exact repeats, unusable closes and open sessions without a bar."""
    raw_stats = raw_bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("seq").alias("n_versions"),
    )
    # The calendar has one row per calendar day: fixed size, safe to broadcast.
    open_days = F.broadcast(market_calendar.filter("is_open").select("et_date", F.lit(True).alias("open_day")))
    clean = (bar_ingest(raw_bars, CLOSE)
             .join(open_days, "et_date", "left")
             .select("symbol", "et_date", "close", F.coalesce("open_day", F.lit(False)).alias("open_day")))
    clean_stats = clean.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("close").isNull()).alias("n_bad_close"),
        F.count_if(~F.col("open_day")).alias("n_off_calendar"),
        F.count_if(F.col("open_day")).alias("n_open_bars"),
        F.min("et_date").alias("first_date"),
        F.max("et_date").alias("last_date"),
        F.min_by("open_day", "et_date").alias("first_open"),
        F.max_by("open_day", "et_date").alias("last_open"),
    )
    # Open bars strictly inside (first, last): drop the end points when they are open days.
    inside_bars = (F.col("n_open_bars")
                   - F.col("first_open").cast("long")
                   - F.when(F.col("last_date") > F.col("first_date"), F.col("last_open").cast("long")).otherwise(0))
    # Open calendar days strictly inside the span: one generated row per day of the span.
    span_days = (clean_stats
                 .filter(F.datediff("last_date", "first_date") >= 2)
                 .select("symbol", F.explode(F.sequence(F.date_add("first_date", 1),
                                                        F.date_sub("last_date", 1))).alias("et_date"))
                 .join(open_days, "et_date")
                 .groupBy("symbol").agg(F.count(F.lit(1)).alias("n_open_inside")))
    return (raw_stats
            .join(clean_stats, "symbol", "left")
            .join(span_days, "symbol", "left")
            .select(
                "symbol", "n_rows",
                (F.col("n_rows") - F.col("n_versions")).alias("n_repeats"),
                "n_versions",
                F.coalesce("n_sessions", F.lit(0)).cast("long").alias("n_sessions"),
                F.coalesce("n_bad_close", F.lit(0)).cast("long").alias("n_bad_close"),
                F.greatest(F.coalesce("n_open_inside", F.lit(0)) - F.coalesce(inside_bars, F.lit(0)),
                           F.lit(0)).cast("long").alias("n_missing_sessions"),
                F.coalesce("n_off_calendar", F.lit(0)).cast("long").alias("n_off_calendar"),
            ))


def bar_coverage(clean_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Per distinct configured symbol: clean bar count and date range; ``has_bars`` flags any."""
    symbols = universe.select("symbol").distinct()
    stats = clean_bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("et_date").alias("first_date"),
        F.max("et_date").alias("last_date"),
    )
    return (symbols.join(stats, "symbol", "left")
            .select("symbol",
                    F.coalesce("n_bars", F.lit(0)).cast("long").alias("n_bars"),
                    "first_date", "last_date",
                    (F.coalesce("n_bars", F.lit(0)) > 0).alias("has_bars")))


def last_two_closed_bars(clean_bars: DataFrame, symbols: DataFrame, as_of: dt.date) -> DataFrame:
    """Per symbol, the last two clean bars in [as_of - 14 days, as_of) and the signal they give.

    Fewer than two bars gives status ``too_few_bars`` and NULL values, so one
    symbol's gap never stops the others. At most 14 bars per symbol fall in the
    window, so collecting them per symbol is bounded.
    """
    lo = F.date_sub(F.lit(as_of), CLOSED_BAR_LOOKBACK_DAYS)
    window_bars = clean_bars.filter((F.col("et_date") >= lo) & (F.col("et_date") < F.lit(as_of)))
    top = (window_bars.groupBy("symbol")
           .agg(F.sort_array(F.collect_list(F.struct("et_date", "close")), asc=False).alias("b"))
           .filter(F.size("b") >= 2)
           .select("symbol",
                   F.col("b")[1]["et_date"].alias("prev_prev_date"),
                   F.col("b")[0]["et_date"].alias("prev_date"),
                   F.col("b")[1]["close"].alias("prev_prev_close"),
                   F.col("b")[0]["close"].alias("prev_close")))
    lr = safe_log_ratio("prev_close", "prev_prev_close")
    return (symbols.select("symbol").distinct()
            .join(top, "symbol", "left")
            .select("symbol", "prev_prev_date", "prev_date", "prev_prev_close", "prev_close",
                    F.when(F.col("prev_date").isNotNull(), lr).alias("log_return_lag_1"),
                    F.when(F.col("prev_date").isNotNull(), contrarian_signal(lr)).cast("int").alias("signal"),
                    F.when(F.col("prev_date").isNotNull(), F.lit("ok"))
                    .otherwise(F.lit("too_few_bars")).alias("status")))


def consecutive_bar_signals(clean_bars: DataFrame) -> DataFrame:
    """Each clean bar paired with the symbol's previous clean bar, and the signal the pair gives."""
    w = Window.partitionBy("symbol").orderBy("et_date")
    lr = safe_log_ratio("prev_close", "prev_prev_close")
    return (clean_bars
            .select("symbol",
                    F.col("et_date").alias("prev_date"),
                    F.col("close").alias("prev_close"),
                    F.lag("et_date").over(w).alias("prev_prev_date"),
                    F.lag("close").over(w).alias("prev_prev_close"),
                    F.lead("et_date").over(w).alias("next_date"))
            .filter(F.col("prev_prev_date").isNotNull())
            .withColumn("log_return_lag_1", lr)
            .withColumn("signal", contrarian_signal(lr).cast("int")))


def closed_bar_signals(clean_bars: DataFrame, market_calendar: DataFrame) -> DataFrame:
    """For every symbol and open session, the signal from its last two closed bars.

    A consecutive pair (b1, b2) is the run's pair for every session date in
    (b2, min(next bar, b1 + 14 days)]. Each pair is expanded to those at most
    14 dates and joined to the open sessions, so the work grows with the bars,
    never with symbols times sessions.
    """
    pairs = consecutive_bar_signals(clean_bars)
    hi = F.least(F.coalesce("next_date", F.date_add("prev_prev_date", CLOSED_BAR_LOOKBACK_DAYS)),
                 F.date_add("prev_prev_date", CLOSED_BAR_LOOKBACK_DAYS))
    lo = F.date_add("prev_date", 1)
    dates = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    open_days = F.broadcast(market_calendar.filter("is_open").select("et_date"))
    return (pairs.select("*", F.explode(dates).alias("et_date"))
            .join(open_days, "et_date")
            .select("symbol", "et_date", "prev_prev_date", "prev_date", "prev_close",
                    "log_return_lag_1", "signal"))
