"""Display strings for reports, built from built-in format functions.

``format_number`` rounds the exact stored double half-to-even (2.675 gives
2.67, 0.125 gives 0.12), which is how the report's numbers are expected to
read; ``format_string`` would round the decimal text half-up instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.functions.columns import col

# Shown in place of a metric that needs more history.
MISSING_TEXT = "N/A (need >=30 days)"

# Shown for an empty cell (a zero streak, a skipped decision).
DASH = "—"


def fixed(x: str | Column, decimals: int) -> Column:
    """Fixed-point text without thousands separators; ``-0.0`` prints as ``0``."""
    return F.replace(F.format_number(col(x) + F.lit(0.0), decimals), F.lit(","), F.lit(""))


def grouped(x: str | Column, decimals: int) -> Column:
    """Fixed-point text with thousands separators."""
    return F.format_number(col(x) + F.lit(0.0), decimals)


def signed(text_of_abs: Column, x: str | Column) -> Column:
    return F.concat(F.when(col(x) < 0, F.lit("-")).otherwise(F.lit("+")), text_of_abs)


def signed_pct(x: str | Column, missing: str = MISSING_TEXT) -> Column:
    """``+1.00%``, ``-3.12%``; NULL gives the missing-value text."""
    v = col(x)
    return F.when(v.isNull(), F.lit(missing)).otherwise(
        F.concat(signed(fixed(F.abs(v), 2), v), F.lit("%")))


def decimals_or_missing(x: str | Column, decimals: int, missing: str = MISSING_TEXT) -> Column:
    v = col(x)
    return F.when(v.isNull(), F.lit(missing)).otherwise(fixed(v, decimals))


def ratio_text(x: str | Column, missing: str = MISSING_TEXT) -> Column:
    """``inf`` for +Infinity, else two decimals; NULL gives the missing-value text."""
    v = col(x)
    return (F.when(v.isNull(), F.lit(missing))
            .when(v == F.lit(float("inf")), F.lit("inf"))
            .otherwise(fixed(v, 2)))


def signed_money(x: str | Column) -> Column:
    """``+$1,234.50`` / ``-$1,234.50``."""
    v = col(x)
    return F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("+")), F.lit("$"), grouped(F.abs(v), 2))


def streak_text(n: str | Column) -> Column:
    """``—`` for 0, else ``3 win(s)`` or ``2 loss(es)``."""
    v = col(n)
    return (F.when(v == 0, F.lit(DASH))
            .when(v > 0, F.concat(F.abs(v).cast("string"), F.lit(" win(s)")))
            .otherwise(F.concat(F.abs(v).cast("string"), F.lit(" loss(es)"))))
