"""Small helpers for building test inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def lines_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def ratings_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


# The four users of the worked recommendation example: (user, movie, rating).
EXAMPLE_RATINGS = [
    (1, 10, 4.0), (1, 20, 3.0),
    (2, 10, 4.0), (2, 20, 3.0), (2, 30, 5.0),
    (3, 10, 3.0), (3, 20, 4.0), (3, 30, 2.0), (3, 40, 1.0),
    (4, 40, 5.0),
]
