"""Reports on flight delays: by airport and month, by percentile, and a model over all schedule columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import effects, regression
from quarry.operators.sizing import work_dir
from quarry.plans import flights
from quarry.plans.flights import SCHEDULE_SQL

LATE_MINUTES = 15
CATEGORIES, NUMERIC = ["flight_no", "origin", "destination"], ["minute", "day"]
SKETCH_SIZE = 1024  # keeps the rank error of a quantile well below 0.01


def airport_code(name: str) -> Column:
    """Airport codes without surrounding white space, in upper case."""
    return F.upper(F.regexp_replace(name, r"^\s+|\s+$", "")).alias(name)


def on_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Flights, cancellations and punctuality by origin and month, with subtotals where either is null."""
    timed = flights.schedule_times(flights.flights(spark, root), "origin").select(
        airport_code("origin"), F.trunc("scheduled_at", "month").alias("month"), "delay")
    counts = timed.cube("origin", "month").agg(
        F.count("*").alias("flights"), F.count_if(F.col("delay").isNull()).alias("cancelled"),
        F.count_if(F.col("delay") < LATE_MINUTES).alias("on_time"), F.avg("delay").alias("mean_delay"))
    share = F.try_divide("on_time", F.col("flights") - F.col("cancelled"))
    return counts.select("origin", "month", "flights", "cancelled", "on_time", share.alias("on_time_share"), "mean_delay")


def monthly_delay_summaries(timed: DataFrame) -> DataFrame:
    """``flight_no, month, n_flights, delays``: a sketch of bounded size for each flight number and month."""
    return timed.where("delay IS NOT NULL").groupBy("flight_no", F.trunc("scheduled_at", "month").alias("month")).agg(
        F.count("*").alias("n_flights"), F.kll_sketch_agg_bigint("delay", SKETCH_SIZE).alias("delays"))


def percentiles_of_summaries(summaries: DataFrame) -> DataFrame:
    """Median and 90th percentile of each flight number over all months of ``summaries``."""
    merged = summaries.groupBy("flight_no").agg(
        F.sum("n_flights").alias("n_flights"), F.kll_merge_agg_bigint("delays", SKETCH_SIZE).alias("delays"))
    return merged.select("flight_no", "n_flights", *[
        F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).alias(name)
        for q, name in ((0.5, "median_delay"), (0.9, "p90_delay"))])


def delay_percentiles(spark: SparkSession, root: str, summaries_path: str | None = None) -> DataFrame:
    """Median and 90th percentile of each flight number's delay, from monthly summaries.

    The summaries are written first, for reports over any span of months.
    Without ``summaries_path`` they go to the checkpoint folder.
    """
    path = summaries_path or work_dir(spark, "delay-summaries")
    monthly_delay_summaries(flights.schedule_times(flights.flights(spark, root))).write.mode("overwrite").parquet(path)
    return percentiles_of_summaries(spark.read.parquet(path))


def all_columns_delay_regression(spark: SparkSession, root: str, report_path: str | None = None, penalty: float = 1.0) -> DataFrame:
    """Whole job: delay by flight number, both airports, time and date together, and predictions for the test flights.

    The folder ``report_path``, or one in the checkpoint folder, receives the
    tables ``effects`` and ``metrics``.
    """
    rows = flights.with_schedule_features(flights.model_rows(spark, root, "origin", "destination"))
    rows = rows.select("row_id", "is_train", "label", "flight_no", airport_code("origin"), airport_code("destination"),
                       (F.col("minute") / 1440).alias("minute"), (F.col("day") / 366).alias("day"))
    path = report_path or work_dir(spark, "all-columns-delay-model")
    effects.fit_effects(rows.where("is_train"), CATEGORIES, NUMERIC, "label", penalty).write.mode("overwrite").parquet(f"{path}/effects")
    scored = effects.predict_effects(spark.read.parquet(f"{path}/effects"), rows.where("NOT is_train"), CATEGORIES, NUMERIC)
    scored = scored.select("row_id", "label", "prediction")
    regression.metrics(scored).write.mode("overwrite").parquet(f"{path}/metrics")
    return scored


ON_TIME_REPORT_SQL = f"""WITH {SCHEDULE_SQL}, by_origin AS (
  SELECT upper(trim(f.origin)) AS origin, CAST(date_trunc('month', d.scheduled_at) AS DATE) AS month, d.delay
  FROM delays d JOIN (SELECT DISTINCT ON (row_id) row_id, origin FROM flights) f USING (row_id)
)
SELECT origin, month, count(*) AS flights, count(*) FILTER (delay IS NULL) AS cancelled,
       count(*) FILTER (delay < {LATE_MINUTES}) AS on_time,
       count(*) FILTER (delay < {LATE_MINUTES}) / nullif(count(delay), 0) AS on_time_share, avg(delay) AS mean_delay
FROM by_origin GROUP BY CUBE (origin, month)"""
