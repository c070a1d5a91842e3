"""Small DataFrame builders for tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession


def bars(spark: SparkSession, closes: dict[str, list[float | None]], start=dt.date(2024, 1, 1)) -> DataFrame:
    """Clean bars (symbol, et_date, close) on consecutive days from ``start``."""
    rows = [(sym, start + dt.timedelta(days=i), c) for sym, cs in closes.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "symbol string, et_date date, close double")


def closes_from_returns(returns: list[float], first: float = 100.0) -> list[float]:
    out, level = [first], first
    for r in returns:
        level *= math.exp(r)
        out.append(level)
    return out


def by_key(df: DataFrame, *keys: str) -> dict:
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}
