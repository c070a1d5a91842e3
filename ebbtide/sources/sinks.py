"""Table sinks: idempotent upserts, append-once logs, CSV exports and JSON run records.

Tables are Parquet folders partitioned by a date column. An upsert rewrites
only the partitions a batch touches (dynamic partition overwrite), so its cost
follows the batch, not the table, and replaying a batch writes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ebbtide.session import checkpoint_root, run_folder


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _write(rows: DataFrame, path: str, partition_col: str, mode: str) -> None:
    """Write rows by partition; a large partition is spread over several tasks and files."""
    (rows.hint("rebalance", partition_col).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Put ``rows`` in place of the partitions of the Parquet table at ``path`` that they belong to."""
    _write(rows, path, partition_col, "overwrite")


def upsert_partitions(batch: DataFrame, path: str, keys: Sequence[str], partition_col: str,
                      stage: str | None = None, version: Sequence[Column | str] = ()) -> None:
    """Insert ``batch`` rows by ``keys`` into the Parquet table at ``path``; the greater ``version`` of a key stays.

    On a tie, or without ``version`` columns, the incoming row replaces the
    stored one. Counts in a row belong to the load it came from; they are not
    added up. Only the partitions present in the batch are read and rewritten.
    A key's partition value must not change between versions of the key.

    The merged partitions are first written to ``stage`` (default: a fresh
    folder under the checkpoint root), so the overwrite never reads the files
    it replaces. With a deterministic ``stage`` per micro-batch, a batch
    retried after a crash during the overwrite reuses the complete staged rows
    instead of merging with partitions the crash may have emptied.
    """
    spark = batch.sparkSession
    if not table_exists(spark, path):
        _write(batch, path, partition_col, "overwrite")
        return
    if stage is None:
        stage = run_folder(spark, "upsert-stage")
    made_here = not _complete(spark, stage)
    if made_here:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
            if not touched:
                return
            current = (spark.read.schema(batch.schema).parquet(path)
                       .filter(F.col(partition_col).isin(touched))
                       .select(*batch.columns))
            order = F.struct(*version, "_incoming")
            both = current.withColumn("_incoming", F.lit(0)).unionByName(batch.withColumn("_incoming", F.lit(1)))
            latest = both.groupBy(*keys).agg(F.max_by(F.struct(*batch.columns), order).alias("_row"))
            latest.select("_row.*").write.mode("overwrite").parquet(stage)
        finally:
            batch.unpersist()
    _write(spark.read.schema(batch.schema).parquet(stage), path, partition_col, "overwrite")
    if made_here:
        _delete(spark, stage)


def _fs_path(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _delete(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder this process wrote."""
    fs, path = _fs_path(spark, folder)
    fs.delete(path, True)


def _complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a finished Parquet write (its success marker exists)."""
    fs, path = _fs_path(spark, folder + "/_SUCCESS")
    return bool(fs.exists(path))


def append_new(rows: DataFrame, path: str, keys: Sequence[str], partition_col: str) -> int:
    """Append the rows whose ``keys`` are not in the table yet; returns how many were appended.

    Only the table partitions the rows fall in are read for the check. A rerun
    (or a replayed batch) with the same rows appends nothing.
    """
    spark = rows.sparkSession
    fresh = rows.dropDuplicates(list(keys))
    if table_exists(spark, path):
        touched = [r[0] for r in rows.select(partition_col).distinct().collect()]
        existing = (spark.read.schema(rows.schema).parquet(path)
                    .filter(F.col(partition_col).isin(touched)).select(*keys))
        fresh = fresh.join(existing, list(keys), "left_anti")
    checkpoint_root(spark)
    fresh = fresh.checkpoint(eager=True)
    n = fresh.count()
    if n:
        _write(fresh, path, partition_col, "append")
    return n


def write_csv_lines(lines: DataFrame, path: str, partition_cols: Sequence[str] = ("report_date", "account_id"),
                    lines_per_part: int = 1_000_000) -> None:
    """Write numbered text lines as CRLF-terminated CSV, in a folder for each account and date.

    ``lines`` has the partition columns, ``line_no`` and ``line``. Up to
    ``lines_per_part`` lines of an account are one file. More may be spread over
    several tasks and files, whose names sort in the order of the lines, so only
    the first has the header.
    """
    part = F.floor(F.col("line_no") / lines_per_part)
    (lines.repartitionByRange(*partition_cols, part)
     .sortWithinPartitions(*partition_cols, "line_no")
     .select(*partition_cols, "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", "\r\n")
     .partitionBy(*partition_cols).text(path))


# Run records keep microseconds; JSON times are cut to milliseconds otherwise.
_RECORD_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_run_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored run records with the columns of ``schema``, or none where none were stored.

    The declared types keep a record's columns the same whatever it holds: the
    weights are a map, not a field for each symbol, and an error kind that no
    stored decision has is still there. Nothing is read to find the types.
    """
    try:
        return (spark.read.schema(schema).option("timestampFormat", _RECORD_TIME).json(path)
                .select(*schema.fieldNames()))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_run_records(records: DataFrame, path: str) -> int:
    """Store one JSON run record per (account, run date) when the run was real and nothing failed.

    A record already stored for the account and date is never written again,
    so a retried run adds nothing. Returns the number of records written.
    """
    spark = records.sparkSession
    done = read_run_records(spark, path, records.schema).select("account_id", "et_run_date")
    checkpoint_root(spark)
    todo = (records.filter(F.col("marker_written")).join(done, ["account_id", "et_run_date"], "left_anti")
            .checkpoint(eager=True))
    n = todo.count()
    if n:
        (todo.write.mode("append").option("timestampFormat", _RECORD_TIME).partitionBy("et_run_date").json(path))
    return n
