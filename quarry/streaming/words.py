"""Running word counts over book files arriving in a folder.

Every micro-batch writes the counts of its own lines as one batch of a
count-delta table; the current counts are the sum of all deltas per word.
Deltas are idempotent per batch, so a restart neither loses nor repeats a
file, and no unbounded streaming state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.words import count_words
from quarry.streaming.batches import read_batches, write_batch
from quarry.streaming.ratings import text_file_stream


def start_word_counts(
    spark: SparkSession,
    source: str,
    deltas: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(count_words(batch.select("line")), deltas, batch_id)

    writer = text_file_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(update)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_word_counts(spark: SparkSession, deltas: str) -> DataFrame:
    d = read_batches(spark, deltas, "word string, n bigint")
    return d.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def write_word_counts(spark: SparkSession, deltas: str, output: str) -> None:
    """Write the current counts as a table of their own."""
    current_word_counts(spark, deltas).write.mode("overwrite").parquet(output)
