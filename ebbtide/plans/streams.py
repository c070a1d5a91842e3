"""Streaming jobs over a data folder, run until the available input is processed.

Each job reads its input table as a file stream, keeps its state and progress
in a new folder under the session's checkpoint root, and returns the table
the stream maintains, read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators import bars as B
from ebbtide.operators.orders import HISTORY_COLUMNS
from ebbtide.session import run_folder
from ebbtide.sources.tables import SCHEMAS, table_path
from ebbtide.streaming import streams as ST

SIGNAL_COLUMNS = ["symbol", "prev_date", "prev_prev_date", "prev_prev_close", "prev_close", "log_return_lag_1",
                  "signal"]
DAILY_EQUITY_COLUMNS = ["account_id", "et_date", "equity", "source_label", "n_entries"]


def _source(spark: SparkSession, data_dir: str, table: str, max_files: int | None) -> DataFrame:
    return ST.read_stream(spark, table_path(data_dir, table), table, max_files)


def stream_bar_ingest(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the clean bar table current from the vendor bar stream; returns the table."""
    run = run_folder(spark, "bar_ingest")
    q = ST.stream_bar_ingest(_source(spark, data_dir, "raw_bars", max_files), f"{run}/bars",
                             f"{run}/quarantine", f"{run}/checkpoint")
    ST.await_all(q)
    return spark.read.parquet(f"{run}/bars").select(*B.BAR_COLUMNS)


def stream_signals(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep each symbol's signal rows current from the vendor bar stream; returns the table."""
    run = run_folder(spark, "signals")
    q = ST.stream_signals(_source(spark, data_dir, "raw_bars", max_files), f"{run}/signals", f"{run}/checkpoint")
    ST.await_all(q)
    return spark.read.parquet(f"{run}/signals").select(*SIGNAL_COLUMNS)


def stream_tickets(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Pass each order submission once per (account, client id); returns the passed attempts."""
    run = run_folder(spark, "tickets")
    q = ST.stream_tickets(_source(spark, data_dir, "order_acks", max_files), f"{run}/passed", f"{run}/checkpoint")
    ST.await_all(q)
    return spark.read.parquet(f"{run}/passed").select("account_id", "client_order_id", "acked_at", "id")


def stream_daily_equity(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the daily equity table current from the snapshot stream; returns the table."""
    run = run_folder(spark, "daily_equity")
    q = ST.stream_daily_equity(_source(spark, data_dir, "snapshots", max_files), f"{run}/daily",
                               f"{run}/checkpoint")
    ST.await_all(q)
    return spark.read.parquet(f"{run}/daily").select(*DAILY_EQUITY_COLUMNS)


def stream_order_history(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Upsert order fetches into the order history as they arrive; returns the history."""
    run = run_folder(spark, "order_history")
    q = ST.stream_order_history(_source(spark, data_dir, "broker_orders", max_files), f"{run}/history",
                                f"{run}/checkpoint")
    ST.await_all(q)
    stored = spark.read.parquet(f"{run}/history")
    # The table is partitioned by creation month; if an order's creation time ever changed
    # between fetches, its older copy would sit in another month, so keep the latest per id.
    latest = stored.groupBy("id").agg(F.max_by(F.struct(*HISTORY_COLUMNS), "last_fetched_at").alias("h"))
    return latest.select(*[F.col(f"h.{c}").alias(c) for c in HISTORY_COLUMNS])


def stream_snapshot_log(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Append snapshots to the log once each; returns the log."""
    run = run_folder(spark, "snapshot_log")
    q = ST.stream_snapshot_log(_source(spark, data_dir, "snapshots", max_files), f"{run}/log",
                               f"{run}/checkpoint")
    ST.await_all(q)
    return spark.read.parquet(f"{run}/log").select(*[f.name for f in SCHEMAS["snapshots"].fields])
