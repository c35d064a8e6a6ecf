"""Idempotent micro-batch tables.

A stream writes each micro-batch to its own folder ``<table>/batch_id=<n>``
with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it, and the checkpoint of the query records which
batches are done. Readers see the union of all batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Size of the waiting files that one micro-batch takes; it takes one file at least.
BATCH_BYTES = 512 * 1024 * 1024


def limit_batches(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """Micro-batches of at most ``max_files`` files, or else of ``BATCH_BYTES``.

    A batch has a fixed cost, so many small files that wait are best taken together.
    """
    if max_files is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", max_files)


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of ``table`` (an empty frame of ``schema`` before the first)."""
    try:
        return spark.read.option("basePath", table).parquet(table)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
