"""Rating files arriving in a folder, ingested as a stream.

Each micro-batch holds whole new files. Their lines are numbered, parsed,
and written as one batch of the ratings table and one batch of the
quarantine table. The query's checkpoint records which files were taken;
a restart resumes after the last committed batch, and a replayed batch
overwrites its own folders, so no line is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.sources import exports
from quarry.sources.text import located_lines, number_lines
from quarry.streaming.batches import limit_batches, read_batches, write_batch

RATING_SCHEMA = "file_name string, line_no bigint, user_id bigint, movie_id bigint, rating double"
REJECT_SCHEMA = "file_name string, line_no bigint, line string"


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None,
                     line_sep: str = "\n") -> DataFrame:
    """New files of ``folder`` as a stream of located lines (declared ``value`` schema)."""
    raw = (
        limit_batches(spark.readStream.schema("value STRING"), max_files_per_trigger)
        .option("lineSep", line_sep)
        .option("recursiveFileLookup", "true")
        .text(folder)
    )
    return located_lines(raw)


def start_rating_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once every file is taken."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = exports.parse_rating_lines(number_lines(batch, source)).persist()
        try:
            write_batch(exports.good(parsed, exports.RATING_COLUMNS), table, batch_id)
            write_batch(exports.rejects(parsed), quarantine, batch_id)
        finally:
            parsed.unpersist()

    writer = text_file_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(ingest)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_ratings(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, RATING_SCHEMA).select(*exports.RATING_COLUMNS)


def quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, REJECT_SCHEMA).select(*exports.LINE_COLUMNS)
