"""Intermediate tables in the shared folder, so that a lost executor costs no more than its own tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def saved(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """frame, written as a new table of the folder and read again."""
    path = f"{folder}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
