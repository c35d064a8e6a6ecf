"""Rating history: how long each rating was valid, so that any past moment can be restored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.sizing import work_dir
from quarry.plans.ratings import RATING_PARSE_SQL, rating_lines
from quarry.sources import exports


def timed_ratings(lines: DataFrame) -> DataFrame:
    """The good rating lines with ``rated_at``, their fourth field as unix seconds, or null without one."""
    parsed = exports.parse_rating_lines(lines).where("ok")
    return parsed.withColumn("rated_at", exports.rating_time(F.col("line"))).drop("ok")


def rating_periods(timed: DataFrame) -> DataFrame:
    """``user_id, movie_id, valid_from, valid_to, rating``: one row for each time a rating held.

    Of several lines of one moment the last counts, by file name and then line.
    They are reduced to one before the shuffle, and a line that repeats the
    rating before it starts no new period. The last period has no end.
    """
    pair = ["user_id", "movie_id"]
    moments = timed.groupBy(*pair, "rated_at").agg(F.max_by("rating", F.struct("file_name", "line_no")).alias("rating"))
    in_time = Window.partitionBy(*pair).orderBy("rated_at")
    changes = moments.withColumn("before", F.lag("rating").over(in_time)).where("before IS NULL OR before <> rating")
    return changes.select(*pair, F.col("rated_at").alias("valid_from"),
                          F.lead("rated_at").over(in_time).alias("valid_to"), "rating")


def ratings_at(periods: DataFrame, moment: int) -> DataFrame:
    """``user_id, movie_id, rating`` as they were at ``moment`` (unix seconds)."""
    valid = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return periods.where(valid).select("user_id", "movie_id", "rating")


def run_rating_history(lines: DataFrame, history: str, quarantine: str) -> None:
    """Write the periods to ``history``, and the good rating lines without a time to ``quarantine``."""
    timed = timed_ratings(lines)
    timed.where("rated_at IS NULL").select(*exports.LINE_COLUMNS).write.mode("overwrite").parquet(quarantine)
    rating_periods(timed.where("rated_at IS NOT NULL")).write.mode("overwrite").parquet(history)


def rating_history(spark: SparkSession, root: str) -> DataFrame:
    """The written history table of the rating export."""
    folder = work_dir(spark, "rating-history")
    run_rating_history(rating_lines(spark, root), f"{folder}/periods", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/periods")


# ---------------------------------------------------------- SQL of each result

RATING_HISTORY_SQL = f"""WITH {RATING_PARSE_SQL}, timed AS (
  SELECT *, trim(string_split(line, ',')[4], ' ' || chr(9) || chr(13)) AS t FROM classified WHERE ok
), moments AS (
  SELECT user_id, movie_id, CAST(t AS BIGINT) AS moment, last(rating ORDER BY file_name, line_no) AS rating
  FROM timed WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT *, lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY moment) AS before FROM moments
)
SELECT user_id, movie_id, moment AS valid_from,
       lead(moment) OVER (PARTITION BY user_id, movie_id ORDER BY moment) AS valid_to, rating
FROM changes WHERE before IS NULL OR before <> rating"""
