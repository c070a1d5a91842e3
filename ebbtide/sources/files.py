"""Readers of file formats other than the Parquet tables: OHLC CSV bars and JSON-array snapshot logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ebbtide.sources.tables import SNAPSHOT_ACCOUNT, SNAPSHOT_ORDER, SNAPSHOT_POSITION

# Columns of an OHLC CSV in file order (header t,T,s,i,o,h,l,c): bar date, bar time,
# symbol, bar interval, open, high, low, close.
OHLC_CSV_SCHEMA = ("bar_date date, ts timestamp, symbol string, bar_interval string, "
                   "open double, high double, low double, close double")


def read_ohlc_csv(spark: SparkSession, path: str, timestamp_format: str | None = None) -> DataFrame:
    """Read OHLC CSV files by column position, whatever the header spells.

    ``timestamp_format`` gives the pattern of the ``T`` column when it is not
    ISO 8601. Files are split and read in parallel like any CSV source.
    """
    reader = spark.read.option("header", True).option("enforceSchema", True).schema(OHLC_CSV_SCHEMA)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)


_LOG_ENTRY = (
    "array<struct<timestamp:string,et_date:string,label:string,"
    f"account:{SNAPSHOT_ACCOUNT.simpleString()},"
    f"positions:array<{SNAPSHOT_POSITION.simpleString()}>,"
    f"open_orders:array<{SNAPSHOT_ORDER.simpleString()}>>>"
)


def read_snapshot_log(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot logs stored as one JSON array per file, entries in file order.

    Each file is one account's log; the account id is the file's name without
    ``.json``, or the ``account_id=`` folder it sits in. ``seq`` is the entry's
    1-based position in its file. A text that is no time or date becomes NULL, a corrupt file gives no rows, and a missing
    path gives an empty result rather than a failed job. Files are read in
    parallel, one task per file.
    """
    empty = (spark.createDataFrame([], "value string, file string"))
    try:
        files = spark.read.text(path, wholetext=True).select("value", F.input_file_name().alias("file"))
    except AnalysisException:
        files = empty
    account = F.coalesce(
        F.nullif(F.regexp_extract("file", r"account_id=([^/]+)/", 1), F.lit("")),
        F.regexp_extract("file", r"([^/]+?)(\.json)?$", 1))
    parsed = files.select(account.alias("account_id"), F.from_json("value", _LOG_ENTRY).alias("entries"))
    rows = parsed.select("account_id", F.posexplode("entries").alias("pos", "e"))
    return rows.select(
        "account_id",
        (F.col("pos") + 1).cast("long").alias("seq"),
        F.try_to_timestamp("e.timestamp").alias("ts"),
        F.try_to_timestamp("e.et_date").cast("date").alias("et_date"),
        F.col("e.label").alias("label"),
        F.col("e.account").alias("account"),
        F.coalesce("e.positions", F.array().cast(f"array<{SNAPSHOT_POSITION.simpleString()}>")).alias("positions"),
        F.coalesce("e.open_orders", F.array().cast(f"array<{SNAPSHOT_ORDER.simpleString()}>")).alias("open_orders"),
    )
