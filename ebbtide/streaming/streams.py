"""Structured Streaming jobs that keep the batch tables current as input arrives.

Each stream equals its batch twin once all input is processed:

* clean bars and order history reuse the batch aggregations on a streaming
  DataFrame (state in the checkpoint, update mode) and upsert each
  micro-batch's changed keys into a date-partitioned table;
* daily equity keeps the entries seen as a table by date in the checkpoint, and
  a micro-batch recomputes only the dates it has entries of;
* signals keep each symbol's best bar per date as state and re-emit only the
  pairs a new version changes;
* tickets let each (account, client id) through once; a micro-batch is merged
  with the stored tickets of its own sessions, so nothing is held in memory;
* the snapshot log appends only entries it does not hold yet.

Progress lives in the checkpoint folder given to each job, so a stopped job
resumes without losing or repeating input.
"""

from __future__ import annotations


from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ebbtide.functions.columns import market_date, positive_or_null
from ebbtide.operators import bars as B
from ebbtide.operators import orders as O
from ebbtide.operators import performance as P
from ebbtide.sources.sinks import append_new, replace_partitions, upsert_partitions
from ebbtide.sources.tables import SCHEMAS
from ebbtide.streaming import state_functions
from ebbtide.streaming.state_functions import SIGNAL_SCHEMA, signal_updates

# Ship the state functions by value, so Python workers need no copy of this package.
cloudpickle.register_pickle_by_value(state_functions)


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    A table stored as one ``.parquet`` file is read through a one-file glob,
    since a file stream watches a folder or a pattern.
    """
    if path.endswith(".parquet"):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _stage(checkpoint: str, batch_id: int) -> str:
    """Where a micro-batch stages its merged partitions; fixed per batch so a retry finds it."""
    return f"{checkpoint}/upsert-stage/batch={batch_id}"


def _start(df: DataFrame, name: str, checkpoint: str, mode: str, sink, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_bar_ingest(raw_bars: DataFrame, table: str, quarantine: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the clean bar table (partitioned by month of ``et_date``) current as bar versions arrive.

    The state holds each (symbol, et_date)'s best version and its set of
    delivery ids; a late version that loses to a stored one changes only
    ``versions``. Versions with an unusable close go to ``quarantine``,
    each once, however often they are delivered.
    """
    clean = B.bar_ingest(raw_bars).withColumn("et_month", F.trunc("et_date", "month"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, table, ["symbol", "et_date"], "et_month", _stage(checkpoint, batch_id),
                          ["ts", "seq"])

    bad = raw_bars.filter(positive_or_null("close").isNull()).select("symbol", "ts", "seq")

    def quarantine_sink(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.withColumn("month", F.trunc("ts", "month")), quarantine, ["seq"], "month")

    q_bad = _start(bad, "bar_quarantine", checkpoint + "/quarantine", "append", quarantine_sink, available_now)
    q = _start(clean, "clean_bars", checkpoint + "/bars", "update", sink, available_now)
    q._companions = [q_bad]
    return q


def stream_order_history(broker_orders: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Upsert order fetches into the history table (partitioned by creation month), newest fetch wins."""
    history = O.order_history(broker_orders).withColumn("created_month", F.trunc("created_at", "month"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, table, ["id"], "created_month", _stage(checkpoint, batch_id), ["last_fetched_at"])

    return _start(history, "order_history", checkpoint, "update", sink, available_now)


def stream_daily_equity(snapshots: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the one-reading-per-day equity table current as snapshots arrive.

    The entries seen lie in the checkpoint folder, each once and by date. A
    micro-batch adds its own and computes its dates anew, so it costs what those
    dates hold, however long the history. Entries may come late and in any
    order, and a replayed batch changes nothing.
    """
    entries = snapshots.select("account_id", "et_date", "seq", "label", F.struct("account.equity").alias("account"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        dates = [row["et_date"] for row in batch.select("et_date").distinct().collect()]
        if dates:
            seen = f"{checkpoint}/entries"
            append_new(batch, seen, ["seq"], "et_date")
            stored = batch.sparkSession.read.schema(batch.schema).parquet(seen).where(F.col("et_date").isin(dates))
            replace_partitions(P.daily_equity(stored), table, "et_date")

    return _start(entries, "daily_equity", checkpoint, "append", sink, available_now)


def stream_snapshot_log(snapshots: DataFrame, log: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append each snapshot to the log once, partitioned by ``et_date``.

    Each micro-batch appends only the ``seq`` values the log does not hold
    yet, checked against the log partitions the batch touches, so entries
    logged twice, late arrivals and replayed batches never add a row twice.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, log, ["seq"], "et_date")

    return _start(snapshots, "snapshot_log", checkpoint, "append", sink, available_now)


def stream_tickets(order_acks: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Let each (account, client order id) through once, however often a run is retried.

    The table keeps the earliest attempt of every key, preferring one with a
    broker id, however late it arrives. It is partitioned by the session that
    the client id names, the same for all attempts of a key, and is itself the
    memory of the keys seen: a micro-batch is merged with its own sessions only,
    and a replay adds nothing.
    """
    keys = ["account_id", "client_order_id"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        first = F.min_by(F.struct("acked_at", "id"), F.struct("acked_at", F.col("id").isNull(), "id"))
        passed = batch.groupBy(*keys).agg(first.alias("first")).select(*keys, "first.*", _ticket_session())
        upsert_partitions(passed, out, keys, "session", _stage(checkpoint, batch_id),
                          [-F.unix_micros("acked_at"), F.col("id").isNotNull()])

    return _start(order_acks.select(*keys, "acked_at", "id"), "tickets", checkpoint, "append", sink, available_now)


def _ticket_session() -> Column:
    """Column ``session``: the date in a client id; ids without one are spread over some stable groups."""
    date = F.regexp_extract("client_order_id", r"-(\d{4}-\d{2}-\d{2})-", 1)
    other = F.concat(F.lit("none-"), F.pmod(F.xxhash64("client_order_id"), F.lit(64)).cast("string"))
    return F.when(date != "", date).otherwise(other).alias("session")


_SIGNAL_STATE = StructType([StructField("bars", StringType())])


def stream_signals(raw_bars: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each symbol's next contrarian signal as bars arrive, revising rows a later version changes.

    The per-symbol state is one entry per session date (bounded by the
    symbol's history); the signal table is upserted by (symbol, prev_date).
    """
    versions = raw_bars.select("symbol", market_date("ts").alias("et_date"),
                               F.unix_micros("ts").alias("ts_us"), "seq",
                               positive_or_null("close").alias("close"))
    updates = versions.groupBy("symbol").applyInPandasWithState(
        signal_updates, SIGNAL_SCHEMA, _SIGNAL_STATE, "update", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch.withColumn("prev_month", F.trunc("prev_date", "month")), table,
                          ["symbol", "prev_date"], "prev_month", _stage(checkpoint, batch_id))

    return _start(updates, "signals", checkpoint, "update", sink, available_now)


def await_all(query: StreamingQuery) -> None:
    """Wait for a query (and any companion queries it started) to finish."""
    for companion in getattr(query, "_companions", []):
        companion.awaitTermination()
    query.awaitTermination()


__all__ = ["read_stream", "stream_bar_ingest", "stream_order_history", "stream_daily_equity",
           "stream_snapshot_log", "stream_tickets", "stream_signals", "await_all"]
