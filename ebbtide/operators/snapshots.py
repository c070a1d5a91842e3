"""Account snapshots: balances, positions and open orders captured at one moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import market_date, utc_text
from ebbtide.operators.performance import open_positions
from ebbtide.sources.tables import SNAPSHOT_ORDER, SNAPSHOT_POSITION

SNAPSHOT_LABELS = ("pre", "post", "market_open", "market_close")

_POSITIONS_TYPE = f"array<struct<{','.join(f'{f.name}:{f.dataType.simpleString()}' for f in SNAPSHOT_POSITION)}>>"
_ORDERS_TYPE = f"array<struct<{','.join(f'{f.name}:{f.dataType.simpleString()}' for f in SNAPSHOT_ORDER)}>>"


def snapshot_capture(accounts: DataFrame, holdings: DataFrame, open_order_rows: DataFrame,
                     ts: dt.datetime, label: str) -> DataFrame:
    """One nested snapshot per account: balances, positions by symbol, open orders by rank.

    ``open_order_rows`` are the ranked open orders (``ebbtide.operators.orders.open_orders``).
    Lists are sorted inside each account's row and are empty arrays, never NULL.
    Each account's lists are bounded by its holdings and by the open-order limit.
    """
    if label not in SNAPSHOT_LABELS:
        raise ValueError(f"label must be one of {SNAPSHOT_LABELS}")
    positions = (open_positions(holdings)
                 .select("account_id", F.struct(
                     "symbol", "side", F.col("qty").cast("long").alias("qty"), "avg_entry_price", "market_value",
                     "unrealized_pl", F.coalesce("unrealized_plpc", F.lit(0.0)).alias("unrealized_plpc")).alias("p"))
                 .groupBy("account_id").agg(F.sort_array(F.collect_list("p")).alias("positions")))
    orders = (open_order_rows
              .select("account_id", F.struct(
                  "rank", utc_text("created_at").alias("created_at"), "symbol", "side", "qty",
                  F.coalesce("filled_qty", F.lit(0).cast("long")).alias("filled_qty"),
                  "time_in_force", "status", "client_order_id").alias("o"))
              .groupBy("account_id").agg(F.sort_array(F.collect_list("o")).alias("ranked")))
    when = F.lit(ts).cast("timestamp")
    return (accounts.join(positions, "account_id", "left").join(orders, "account_id", "left")
            .select("account_id",
                    when.alias("ts"),
                    market_date(when).alias("et_date"),
                    F.lit(label).alias("label"),
                    F.struct("equity", "cash", "buying_power",
                             F.coalesce("portfolio_value", "equity").alias("portfolio_value")).alias("account"),
                    F.coalesce("positions", F.array().cast(_POSITIONS_TYPE)).alias("positions"),
                    F.coalesce(F.transform("ranked", lambda o: o.dropFields("rank")),
                               F.array().cast(_ORDERS_TYPE)).alias("open_orders")))
