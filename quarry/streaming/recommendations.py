"""A recommendations table kept current as rating files arrive.

Each micro-batch (one or more new rating files) is parsed and appended to
the ratings table. Only the users whose lists the new ratings can change
(``affected_users``) get new neighbours and new lists, over all ratings so
far. The next version of the neighbour table and of the recommendations
table is the previous one without those users, plus their new rows. Versions
are folders ``<table>/version=<batch id>``; a replayed batch rewrites its own
version, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import similarity as sim
from quarry.sources import exports
from quarry.sources.text import number_lines
from quarry.streaming.batches import read_batches, write_batch
from quarry.streaming.ratings import RATING_SCHEMA, text_file_stream

REC_SCHEMA = "user_id bigint, rank int, movie_id bigint, title string, score double"
NEIGHBOR_SCHEMA = "user_id bigint, neighbor_id bigint, weight bigint"


def _newest_version(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest version of a table, also when it has no rows; no rows before the first version."""
    files = read_batches(spark, table, schema).inputFiles()
    versions = [int(found[1]) for found in (re.search(r"/version=(\d+)/[^/]*$", f) for f in files) if found]
    versions = [v for v in versions if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_version_path(table, max(versions)))


def _version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/version={version}"


def recommendations_version(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest version of the recommendations (older than ``before`` when given)."""
    return _newest_version(spark, table, REC_SCHEMA, before)


def affected_users(r: DataFrame, fresh: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Users whose lists the ratings ``fresh``, already part of ``r``, can change.

    A similarity moves only between a user with new ratings and the raters of
    the movies these are for. All other lists that change belong to users who
    had a user with new ratings among their ``neighbors``.
    """
    changed = fresh.select("user_id").distinct()
    raters = r.join(fresh.select("movie_id").distinct(), "movie_id", "left_semi").select("user_id")
    followers = neighbors.join(
        changed.withColumnRenamed("user_id", "neighbor_id"), "neighbor_id", "left_semi").select("user_id")
    return changed.union(raters).union(followers).distinct()


def start_incremental_recommendations(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    ratings_table: str,
    neighbors_table: str,
    table: str,
    checkpoint: str,
    *,
    min_common: int = 10,
    k: int = 200,
    n: int = 30,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    def update(batch: DataFrame, batch_id: int) -> None:
        parsed = exports.parse_rating_lines(number_lines(batch, source))
        fresh = exports.good(parsed, exports.RATING_COLUMNS)
        write_batch(fresh, ratings_table, batch_id)
        so_far = read_batches(spark, ratings_table, RATING_SCHEMA + ", batch_id int").where(
            F.col("batch_id") <= batch_id)
        r = sim.mean_ratings(so_far.select(*exports.RATING_COLUMNS)).persist()
        try:
            past = _newest_version(spark, neighbors_table, NEIGHBOR_SCHEMA, before=batch_id)
            users = affected_users(r, so_far.where(F.col("batch_id") == batch_id), past).persist()
            neighbors = sim.find_neighbors(r, min_common=min_common, k=k, users=users)
            lists = sim.recommend_from(neighbors, r, movies, n=n)
            for rows, target, old in ((neighbors, neighbors_table, past),
                                      (lists, table, recommendations_version(spark, table, before=batch_id))):
                kept = old.join(users, "user_id", "left_anti")
                kept.unionByName(rows.select(*old.columns)).write.mode("overwrite").parquet(
                    _version_path(target, batch_id))
            users.unpersist()
        finally:
            r.unpersist()

    writer = text_file_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(update)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
