"""The standard normal distribution as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_tail(value: Column) -> Column:
    """The probability that a standard normal value is at least ``value``.

    Accurate to about 12 digits also far out, where 1 minus the lower tail would round to 0. Near the middle it sums the
    series of the density's integral from 0; from 3 on it uses the continued fraction of the tail.
    """
    size = F.abs(value)
    density = F.exp(-size * size / 2) / F.lit(math.sqrt(2 * math.pi))

    def add_term(done: Column, odd: Column) -> Column:
        term = done["term"] * size * size / odd
        return F.struct(term.alias("term"), (done["sum"] + term).alias("sum"))

    odds = F.array(*(F.lit(float(odd)) for odd in range(3, 103, 2)))
    series = F.aggregate(odds, F.struct(size.alias("term"), size.alias("sum")), add_term, lambda done: done["sum"])
    levels = F.array(*(F.lit(float(level)) for level in range(100, 0, -1)))
    fraction = F.aggregate(levels, size, lambda below, level: size + level / below)
    tail = F.when(size < 3, 0.5 - density * series).otherwise(density / fraction)
    return F.when(value < 0, 1 - tail).otherwise(tail)
