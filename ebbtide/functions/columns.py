"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The trading day is the calendar date in this zone.
MARKET_ZONE = "America/New_York"

# Threshold under which a deviation or a loss sum counts as zero.
EPS = 1e-12

# Statuses after which a broker order can no longer fill.
TERMINAL_STATUSES = ("filled", "canceled", "expired", "rejected")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def market_date(ts: str | Column) -> Column:
    """New York calendar date of an instant, daylight saving included.

    The instant is turned into session wall time, then converted from the
    session zone to New York, so the result does not depend on the session
    time zone.
    """
    wall = col(ts).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(None, F.lit(MARKET_ZONE), wall))


def market_wall_time(ts: str | Column) -> Column:
    """New York wall-clock time of an instant, as a timestamp without zone."""
    return F.convert_timezone(None, F.lit(MARKET_ZONE), col(ts).cast("timestamp_ntz"))


def utc_text(ts: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant as UTC text, cut (not rounded) to the pattern's precision."""
    wall = F.convert_timezone(None, F.lit("UTC"), col(ts).cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


def enum_text(c: str | Column) -> Column:
    """``OrderSide.BUY`` -> ``buy``; plain values are only lower-cased."""
    return F.lower(F.substring_index(col(c), ".", -1))


def quantity(c: str | Column) -> Column:
    """A quantity held as text (``'66'``, ``'66.0'``, ``'-12'``) as a long, truncated toward zero.

    Text that is not a number gives NULL instead of failing the job.
    """
    return col(c).try_cast("double").try_cast("long")


def no_nan(c: str | Column) -> Column:
    """NaN becomes NULL, so it never compares greater than zero."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def positive_or_null(c: str | Column) -> Column:
    """A price that is NaN, zero or negative becomes NULL."""
    v = no_nan(c)
    return F.when(v > 0, v)


def previous_direction(lagged_return: str | Column) -> Column:
    """+1 after a rise, -1 otherwise: a zero or missing return counts as a fall."""
    return F.when(no_nan(lagged_return) > 0, F.lit(1)).otherwise(F.lit(-1))


def contrarian_signal(lagged_return: str | Column, long_only: bool | Column = False) -> Column:
    """Bet against the previous move: -1 after a rise, +1 after a fall, zero or missing.

    With ``long_only`` a short signal becomes 0 (flat).
    """
    signal = -previous_direction(lagged_return)
    lo = long_only if isinstance(long_only, Column) else F.lit(bool(long_only))
    return F.when(lo & (signal < 0), F.lit(0)).otherwise(signal)


def is_open_status(status: str | Column) -> Column:
    """True while an order can still fill (status already normalised)."""
    return ~col(status).isin(*TERMINAL_STATUSES)


def safe_log_ratio(num: str | Column, den: str | Column) -> Column:
    """ln(num / den), NULL unless both are positive."""
    n, d = col(num), col(den)
    return F.when((n > 0) & (d > 0), F.log(n / d))


def guarded_sharpe(mean: Column, std: Column, n: Column) -> Column:
    """mean / sample std; 0 with fewer than two values or a deviation <= EPS."""
    return F.when((n >= 2) & (F.coalesce(std, F.lit(0.0)) > EPS), mean / std).otherwise(F.lit(0.0))
