"""Rating and movie catalogue exports: parsing, rejects and keyed averages.

Queries read ``rating_lines`` / ``movie_lines`` tables of
``(file_name, line_no, line)``; ``ratings_from_folder`` and
``movies_from_folder`` read the same data straight from CSV folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.similarity import mean_ratings, user_history as _user_history
from quarry.sources import exports
from quarry.sources.tables import table
from quarry.sources.text import read_text_lines


def rating_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "rating_lines").select(*exports.LINE_COLUMNS)


def movie_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "movie_lines").select(*exports.LINE_COLUMNS)


def ratings_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Classified rating lines read from a folder of CSV files."""
    return exports.parse_rating_lines(read_text_lines(spark, folder))


def movies_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Classified movie lines read from a folder of CSV files."""
    return exports.parse_movie_lines(read_text_lines(spark, folder))


def parsed_ratings(spark: SparkSession, root: str) -> DataFrame:
    return exports.good(exports.parse_rating_lines(rating_lines(spark, root)), exports.RATING_COLUMNS)


def parsed_movies(spark: SparkSession, root: str) -> DataFrame:
    return exports.good(exports.parse_movie_lines(movie_lines(spark, root)), exports.MOVIE_COLUMNS)


def rating_matrix(spark: SparkSession, root: str) -> DataFrame:
    """``(user_id, movie_id, rating)``: the mean of each user's lines for a movie."""
    return mean_ratings(parsed_ratings(spark, root))


# ------------------------------------------------------------------ queries

def read_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Typed ratings: one row per good line, later fields ignored."""
    return parsed_ratings(spark, root)


def rating_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rating lines that fail to parse, with their file and line number."""
    return exports.rejects(exports.parse_rating_lines(rating_lines(spark, root)))


def read_movies(spark: SparkSession, root: str) -> DataFrame:
    """Quote-aware catalogue rows after dropping header lines."""
    return parsed_movies(spark, root)


def movie_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue lines that are neither headers nor parseable records."""
    return exports.rejects(exports.parse_movie_lines(movie_lines(spark, root)))


def drop_header_lines(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue lines with every copy of the file's header removed."""
    return exports.drop_header_lines(movie_lines(spark, root))


def rating_catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    """Good and rejected line counts of both exports, in one row.

    Each export is classified once and counted with conditional sums, so the
    two counts of an export come from a single scan.
    """
    r = exports.parse_rating_lines(rating_lines(spark, root)).select(
        F.lit(True).alias("is_rating"), "ok")
    m = exports.parse_movie_lines(movie_lines(spark, root)).select(
        F.lit(False).alias("is_rating"), "ok")

    def n(is_rating: bool, ok: bool):
        hit = (F.col("is_rating") == F.lit(is_rating)) & (F.col("ok") == F.lit(ok))
        return F.sum(hit.cast("bigint"))

    counts = r.unionByName(m).agg(
        n(True, True).alias("good_ratings"),
        n(True, False).alias("rejected_rating_lines"),
        n(False, True).alias("movies"),
        n(False, False).alias("rejected_movie_lines"),
    )
    return counts.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("good_ratings", "rejected_rating_lines", "movies", "rejected_movie_lines")]
    )


def mean_rating_by_movie(spark: SparkSession, root: str) -> DataFrame:
    """Keyed average per movie from partial sums and counts."""
    return parsed_ratings(spark, root).groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        (F.sum("rating") / F.count("*")).alias("mean_rating"),
    )


def user_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating given by each user over all of the user's good lines."""
    return parsed_ratings(spark, root).groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        (F.sum("rating") / F.count("*")).alias("mean_rating"),
    )


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's movies and mean ratings as aligned lists by movie id."""
    return _user_history(rating_matrix(spark, root))


# ---------------------------------------------------------- SQL of each result
# DuckDB statements over the same tables, registered as views by name.

_TRIM = "' ' || chr(9) || chr(13)"
_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

RATING_PARSE_SQL = f"""
parts AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS p
  FROM rating_lines WHERE line_no <> 1
), fields AS (
  SELECT file_name, line_no, line,
         trim(p[1], {_TRIM}) AS f1, trim(p[2], {_TRIM}) AS f2, trim(p[3], {_TRIM}) AS f3
  FROM parts
), typed AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(f1, {_INT}) THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f2, {_INT}) THEN TRY_CAST(f2 AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(f3, {_DEC}) THEN TRY_CAST(f3 AS DOUBLE) END AS rating
  FROM fields
), classified AS (
  SELECT *, coalesce(user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL, false) AS ok
  FROM typed
), good_ratings AS (
  SELECT file_name, line_no, user_id, movie_id, rating FROM classified WHERE ok
), matrix AS (
  SELECT user_id, movie_id, sum(rating) / count(*) AS rating
  FROM good_ratings GROUP BY user_id, movie_id
)"""

_Q = '"(?:[^"]|"")*"'
_CSV1 = f"^({_Q}|[^,]*)"
_CSV2 = f"^({_Q}|[^,]*),({_Q}|[^,]*)"
_CSV3 = f"^({_Q}|[^,]*),({_Q}|[^,]*),({_Q}|[^,]*)"


def _sql_field(pattern: str, group: int) -> str:
    return (f"CASE WHEN regexp_matches(line, '{pattern}(,|$)') "
            f"THEN regexp_extract(line, '{pattern}(,|$)', {group}) END")


def _sql_unquote(x: str) -> str:
    return (f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
            f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END")


MOVIE_PARSE_SQL = f"""
headers AS (
  SELECT file_name, any_value(line) AS header FROM movie_lines WHERE line_no = 1 GROUP BY file_name
), body AS (
  SELECT l.file_name, l.line_no, l.line FROM movie_lines l LEFT JOIN headers h USING (file_name)
  WHERE h.header IS NULL OR l.line <> h.header
), mfields AS (
  SELECT file_name, line_no, line,
         {_sql_field(_CSV1, 1)} AS f1, {_sql_field(_CSV2, 2)} AS f2, {_sql_field(_CSV3, 3)} AS f3
  FROM body
), mtyped AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(trim({_sql_unquote('f1')}), {_INT})
              THEN TRY_CAST(trim({_sql_unquote('f1')}) AS BIGINT) END AS movie_id,
         {_sql_unquote('f2')} AS title, {_sql_unquote('f3')} AS genres, f2 IS NOT NULL AS has_title
  FROM mfields
), mclassified AS (
  SELECT *, coalesce(movie_id IS NOT NULL AND has_title, false) AS ok FROM mtyped
), good_movies AS (
  SELECT file_name, line_no, movie_id, title, genres FROM mclassified WHERE ok
)"""

READ_RATINGS_SQL = f"WITH {RATING_PARSE_SQL} SELECT * FROM good_ratings"
RATING_REJECTS_SQL = f"WITH {RATING_PARSE_SQL} SELECT file_name, line_no, line FROM classified WHERE NOT ok"
READ_MOVIES_SQL = f"WITH {MOVIE_PARSE_SQL} SELECT * FROM good_movies"
MOVIE_REJECTS_SQL = f"WITH {MOVIE_PARSE_SQL} SELECT file_name, line_no, line FROM mclassified WHERE NOT ok"
DROP_HEADER_LINES_SQL = f"WITH {MOVIE_PARSE_SQL} SELECT * FROM body"
RATING_CATALOG_COUNTS_SQL = f"""WITH {RATING_PARSE_SQL}, {MOVIE_PARSE_SQL}
SELECT (SELECT count(*) FROM classified WHERE ok) AS good_ratings,
       (SELECT count(*) FROM classified WHERE NOT ok) AS rejected_rating_lines,
       (SELECT count(*) FROM mclassified WHERE ok) AS movies,
       (SELECT count(*) FROM mclassified WHERE NOT ok) AS rejected_movie_lines"""
MEAN_RATING_BY_MOVIE_SQL = f"""WITH {RATING_PARSE_SQL}
SELECT movie_id, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating
FROM good_ratings GROUP BY movie_id"""
USER_MEAN_RATING_SQL = f"""WITH {RATING_PARSE_SQL}
SELECT user_id, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating
FROM good_ratings GROUP BY user_id"""
USER_HISTORY_SQL = f"""WITH {RATING_PARSE_SQL}
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids,
       list(rating ORDER BY movie_id) AS ratings, count(*) AS n_movies
FROM matrix GROUP BY user_id"""
