"""Daily domain visits maintained from a visit log read as a stream.

Late rows are never dropped: there is no watermark. Repeated rows of a visit
are recognised against a ledger of visit ids already counted. The ledger is
partitioned by batch and day; since the copies of a visit are identical,
they fall on the same day, so each batch only reads the ledger days it
touches. New visits are counted per (url, day), joined to the static URL
table, and written as a batch of count deltas per (day, domain).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.web import webkit_timestamp
from quarry.operators.sizing import broadcast_if_small
from quarry.plans.browsing import domains
from quarry.streaming.batches import limit_batches, read_batches, write_batch

VISIT_SCHEMA = (
    "visit_id bigint, url_id bigint, profile_id bigint, visit_time bigint, "
    "from_visit bigint, transition bigint, visit_duration bigint"
)


def start_daily_domain_visits(
    spark: SparkSession,
    source: str,
    urls: DataFrame,
    ledger: str,
    deltas: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    url_domains = domains(urls)

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "visit_id", "url_id", F.to_date(webkit_timestamp(F.col("visit_time"))).alias("day")
        ).dropDuplicates(["visit_id"]).persist()
        try:
            seen = read_batches(spark, ledger, "visit_id bigint, url_id bigint, day date, batch_id int")
            if "batch_id" in seen.columns:
                # Only the ledger days this batch touches; the ledger is
                # partitioned by day, so the day join can prune its folders.
                days = broadcast_if_small(rows.select("day").distinct())
                seen = seen.where(F.col("batch_id") < batch_id).join(days, "day", "left_semi")
                new = rows.join(seen.select("visit_id", "day"), ["visit_id", "day"], "left_anti")
            else:
                new = rows
            new = new.persist()
            # Few files for each day; a day with many visits is still split.
            write_batch(new.hint("rebalance", "day"), ledger, batch_id, partition_by=["day"])
            per_url = new.groupBy("url_id", "day").agg(F.count("*").alias("visits"))
            delta = per_url.join(url_domains, "url_id").groupBy("day", "domain").agg(
                F.sum("visits").cast("bigint").alias("visits"))
            write_batch(delta, deltas, batch_id)
            new.unpersist()
        finally:
            rows.unpersist()

    stream = limit_batches(spark.readStream.schema(VISIT_SCHEMA), max_files_per_trigger).parquet(source)
    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_daily_domain_visits(spark: SparkSession, deltas: str) -> DataFrame:
    d = read_batches(spark, deltas, "day date, domain string, visits bigint")
    return d.groupBy("day", "domain").agg(F.sum("visits").cast("bigint").alias("visits"))
