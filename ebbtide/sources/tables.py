"""Declared schemas of the service's input tables and typed readers.

Reading with a declared schema means a file with a missing or retyped column
fails at the scan instead of silently changing a query's meaning, and lets the
Parquet reader prune columns and push filters without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, L, D, B, DT, I = StringType(), TimestampType(), LongType(), DoubleType(), BooleanType(), DateType(), IntegerType()

RAW_BARS = _schema(("symbol", S), ("ts", TS), ("seq", L), ("open", D), ("high", D),
                   ("low", D), ("close", D), ("volume", D))

MARKET_CALENDAR = _schema(("et_date", DT), ("is_open", B), ("next_close", TS))

ASSETS = _schema(("symbol", S), ("tradable", B), ("shortable", B), ("easy_to_borrow", B))

ACCOUNTS = _schema(("account_id", S), ("starting_capital", D), ("equity", D), ("cash", D),
                   ("buying_power", D), ("portfolio_value", D), ("long_only", B),
                   ("order_prefix", S))

UNIVERSE = _schema(("account_id", S), ("symbol", S))

WEIGHTS = _schema(("account_id", S), ("symbol", S), ("weight", D))

HOLDINGS = _schema(("account_id", S), ("symbol", S), ("side", S), ("qty", S),
                   ("qty_available", S), ("avg_entry_price", D), ("market_value", D),
                   ("unrealized_pl", D), ("unrealized_plpc", D))

BROKER_ORDERS = _schema(("id", S), ("account_id", S), ("fetched_at", TS), ("created_at", TS),
                        ("submitted_at", TS), ("filled_at", TS), ("symbol", S), ("side", S),
                        ("qty", L), ("filled_qty", L), ("time_in_force", S), ("type", S),
                        ("status", S), ("limit_price", D), ("filled_avg_price", D),
                        ("client_order_id", S))

ORDER_ACKS = _schema(("account_id", S), ("client_order_id", S), ("id", S), ("error", S),
                     ("status_code", I), ("acked_at", TS))

RUN_ATTEMPTS = _schema(("account_id", S), ("ts", TS), ("dry_run", B))

SNAPSHOT_ACCOUNT = _schema(("equity", D), ("cash", D), ("buying_power", D), ("portfolio_value", D))

SNAPSHOT_POSITION = _schema(("symbol", S), ("side", S), ("qty", L), ("avg_entry_price", D),
                            ("market_value", D), ("unrealized_pl", D), ("unrealized_plpc", D))

SNAPSHOT_ORDER = _schema(("created_at", S), ("symbol", S), ("side", S), ("qty", L),
                         ("filled_qty", L), ("time_in_force", S), ("status", S),
                         ("client_order_id", S))

SNAPSHOTS = _schema(("account_id", S), ("seq", L), ("ts", TS), ("et_date", DT), ("label", S),
                    ("account", SNAPSHOT_ACCOUNT),
                    ("positions", ArrayType(SNAPSHOT_POSITION, True)),
                    ("open_orders", ArrayType(SNAPSHOT_ORDER, True)))

SCHEMAS: dict[str, StructType] = {
    "raw_bars": RAW_BARS,
    "market_calendar": MARKET_CALENDAR,
    "assets": ASSETS,
    "accounts": ACCOUNTS,
    "universe": UNIVERSE,
    "weights": WEIGHTS,
    "holdings": HOLDINGS,
    "broker_orders": BROKER_ORDERS,
    "order_acks": ORDER_ACKS,
    "run_attempts": RUN_ATTEMPTS,
    "snapshots": SNAPSHOTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder.

    ``Tables(spark, path).raw_bars`` reads ``raw_bars`` with its declared
    schema; nothing is scanned until a query runs an action.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
