"""Flight schedules: timestamps, delays, a stable split and a delay model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_bucket
from quarry.functions.schedule import minutes_between, schedule_timestamp
from quarry.operators import regression
from quarry.operators.sizing import materialize, work_dir
from quarry.sources.tables import table

TRAIN_BUCKETS = 70


def flights(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "flights")


def schedule_times(f: DataFrame, *others: str) -> DataFrame:
    """One row per row id with scheduled and actual timestamps and the delay, and the columns ``others``."""
    distinct = f.dropDuplicates(["row_id"])
    timed = distinct.select(
        "row_id", "flight_no", *others,
        schedule_timestamp(F.col("date"), F.col("time")).alias("scheduled_at"),
        schedule_timestamp(F.col("actual_date"), F.col("actual_time")).alias("actual_at"),
    )
    days = F.date_diff(F.to_date("actual_at"), F.to_date("scheduled_at")).cast("int")
    timed = timed.withColumn("day_offset", days)  # null when cancelled
    return timed.withColumn("delay", minutes_between(F.col("scheduled_at"), F.col("actual_at")))


def split(rows: DataFrame) -> DataFrame:
    bucket = md5_bucket(F.col("row_id"))
    return rows.withColumn("bucket", bucket).withColumn("is_train", F.col("bucket") < TRAIN_BUCKETS)


def model_rows(spark: SparkSession, root: str, *others: str) -> DataFrame:
    """Completed flights with label = delay in minutes, the split flag and the columns ``others``.

    Written once as a table: fitting and scoring each read the rows, which
    would otherwise repeat the de-duplication shuffle and the time parsing.
    """
    t = schedule_times(flights(spark, root), *others).where(F.col("delay").isNotNull())
    rows = split(t.select("row_id", "flight_no", *others, "scheduled_at", F.col("delay").cast("double").alias("label")))
    return materialize(rows, "model-rows")


def with_schedule_features(rows: DataFrame) -> DataFrame:
    """Add ``minute`` of the scheduled day and ``day`` since the start of 2020."""
    return rows.withColumns({
        "minute": (F.hour("scheduled_at") * 60 + F.minute("scheduled_at")).cast("double"),
        "day": F.date_diff("scheduled_at", F.lit("2020-01-01").cast("date")).cast("double")})


def fit_delay_model(rows: DataFrame) -> DataFrame:
    return regression.fit(rows.where(F.col("is_train")), "flight_no", "label")


def score(model: DataFrame, rows: DataFrame) -> DataFrame:
    test = rows.where(~F.col("is_train"))
    return regression.predict(model, test, "flight_no").select("row_id", "flight_no", "label", "prediction")


# ------------------------------------------------------------------ queries

def flight_schedule_times(spark: SparkSession, root: str) -> DataFrame:
    return schedule_times(flights(spark, root)).select(
        "row_id", "flight_no", "scheduled_at", "actual_at", "day_offset")


def flight_delays(spark: SparkSession, root: str) -> DataFrame:
    return schedule_times(flights(spark, root)).select(
        "row_id", "flight_no", F.col("delay").alias("delay_minutes"))


def mean_delay_by_flight(spark: SparkSession, root: str) -> DataFrame:
    t = schedule_times(flights(spark, root)).where(F.col("delay").isNotNull())
    return t.groupBy("flight_no").agg(
        F.count("*").alias("n_flights"), F.avg("delay").alias("mean_delay"))


def flight_split(spark: SparkSession, root: str) -> DataFrame:
    ids = flights(spark, root).select("row_id").distinct()
    return split(ids).select("row_id", "bucket", "is_train")


def flight_features(spark: SparkSession, root: str) -> DataFrame:
    rows = model_rows(spark, root)
    model = fit_delay_model(rows)
    return regression.category_index(model, rows, "flight_no", "flight_index").select(
        "row_id", "is_train", "flight_no", "flight_index", "label")


def delay_model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Intercept (null flight number) and one coefficient per training flight number."""
    model = fit_delay_model(model_rows(spark, root))
    return regression.coefficients(model, "flight_no").withColumnRenamed("index", "flight_index")


def delay_predictions(spark: SparkSession, root: str) -> DataFrame:
    rows = model_rows(spark, root)
    return score(fit_delay_model(rows), rows)


def delay_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    rows = model_rows(spark, root)
    return regression.metrics(score(fit_delay_model(rows), rows))


def flight_delay_regression(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: the test metrics of the delay model."""
    return delay_model_metrics(spark, root)


def schedule_delay_regression(spark: SparkSession, root: str, predictions_path: str | None = None) -> DataFrame:
    """Whole job: delay by flight number, scheduled minute of the day and scheduled date together.

    Writes the test predictions and returns the two effects with the test
    error. Without ``predictions_path`` the table goes to the checkpoint folder.
    """
    features = ["minute", "day"]
    rows = with_schedule_features(model_rows(spark, root))
    train = rows.where("is_train")
    slopes = regression.fit_slopes(train, "flight_no", features, "label")
    trend = sum((F.lit(s) * F.col(c) for s, c in zip(slopes, features, strict=True)), F.lit(0.0))
    level = regression.fit(train.withColumn("rest", F.col("label") - trend), "flight_no", "rest")
    scored = regression.predict(level, rows.where("NOT is_train"), "flight_no").select(
        "row_id", "flight_no", "label", (F.col("prediction") + trend).alias("prediction"))
    path = predictions_path or work_dir(spark, "schedule-delay-predictions")
    scored.write.mode("overwrite").parquet(path)
    return regression.metrics(spark.read.parquet(path)).select(
        F.lit(slopes[0]).alias("minute_effect"), F.lit(slopes[1]).alias("day_effect"), "n_test", "mae", "rmse", "r2")


# --------------------------------------------------------------------- job

def run_delay_regression(spark: SparkSession, root: str, model_path: str, predictions_path: str) -> DataFrame:
    """Fit on training rows, save the model, write test predictions; return the metrics."""
    rows = model_rows(spark, root)
    model = fit_delay_model(rows)
    model.write.mode("overwrite").parquet(model_path)
    preds = score(spark.read.parquet(model_path), rows)
    preds.write.mode("overwrite").parquet(predictions_path)
    return regression.metrics(spark.read.parquet(predictions_path))


# ---------------------------------------------------------- SQL of each result

def _ts(d: str, t: str) -> str:
    return (f"TRY_CAST(make_timestamp(2000 + CAST(split_part({d}, '/', 3) AS INTEGER), "
            f"CAST(split_part({d}, '/', 2) AS INTEGER), CAST(split_part({d}, '/', 1) AS INTEGER), "
            f"CAST(split_part({t}, ':', 1) AS INTEGER), CAST(split_part({t}, ':', 2) AS INTEGER), 0) AS TIMESTAMP)")


def _date(d: str) -> str:
    return (f"make_date(2000 + CAST(split_part({d}, '/', 3) AS INTEGER), "
            f"CAST(split_part({d}, '/', 2) AS INTEGER), CAST(split_part({d}, '/', 1) AS INTEGER))")


SCHEDULE_SQL = f"""
sched AS (
  SELECT row_id, flight_no, {_ts('date', 'time')} AS scheduled_at,
         CASE WHEN actual_date IS NULL OR actual_time IS NULL THEN NULL ELSE {_ts('actual_date', 'actual_time')} END AS actual_at,
         CASE WHEN actual_date IS NULL OR actual_time IS NULL THEN NULL ELSE CAST({_date('actual_date')} - {_date('date')} AS INTEGER) END AS day_offset
  FROM (SELECT DISTINCT ON (row_id) * FROM flights)
), delays AS (
  SELECT *, datediff('minute', scheduled_at, actual_at) AS delay FROM sched
), model_rows AS (
  SELECT row_id, flight_no, CAST(delay AS DOUBLE) AS label,
         CAST(('0x' || substr(md5(CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket
  FROM delays WHERE delay IS NOT NULL
), train_means AS (
  SELECT flight_no, avg(label) AS prediction FROM model_rows WHERE bucket < 70 GROUP BY flight_no
), preds AS (
  SELECT m.row_id, m.flight_no, m.label, t.prediction
  FROM model_rows m JOIN train_means t USING (flight_no) WHERE m.bucket >= 70
)"""

FLIGHT_SCHEDULE_TIMES_SQL = f"WITH {SCHEDULE_SQL} SELECT row_id, flight_no, scheduled_at, actual_at, day_offset FROM sched"
FLIGHT_DELAYS_SQL = f"WITH {SCHEDULE_SQL} SELECT row_id, flight_no, delay AS delay_minutes FROM delays"
MEAN_DELAY_BY_FLIGHT_SQL = f"""WITH {SCHEDULE_SQL}
SELECT flight_no, count(*) AS n_flights, avg(delay) AS mean_delay FROM delays WHERE delay IS NOT NULL GROUP BY flight_no"""
FLIGHT_SPLIT_SQL = """
SELECT row_id, CAST(('0x' || substr(md5(CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket,
       ('0x' || substr(md5(CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 AS is_train
FROM (SELECT DISTINCT row_id FROM flights)"""
FLIGHT_FEATURES_SQL = f"""WITH {SCHEDULE_SQL}, idx AS (
  SELECT flight_no, CAST(row_number() OVER (ORDER BY flight_no) - 1 AS INTEGER) AS flight_index
  FROM (SELECT DISTINCT flight_no FROM model_rows WHERE bucket < 70)
)
SELECT m.row_id, m.bucket < 70 AS is_train, m.flight_no, i.flight_index, m.label
FROM model_rows m LEFT JOIN idx i USING (flight_no)"""
DELAY_PREDICTIONS_SQL = f"WITH {SCHEDULE_SQL} SELECT * FROM preds"
DELAY_MODEL_METRICS_SQL = f"""WITH {SCHEDULE_SQL}
SELECT count(*) AS n_test, avg(abs(label - prediction)) AS mae, sqrt(avg((label - prediction) ^ 2)) AS rmse,
       1 - sum((label - prediction) ^ 2) / sum((label - (SELECT avg(label) FROM preds)) ^ 2) AS r2
FROM preds"""
FLIGHT_DELAY_REGRESSION_SQL = DELAY_MODEL_METRICS_SQL
