"""Parsers for line-oriented exports: rating CSV, movie catalogue CSV and
headerless student records.

Each parser takes lines ``(file_name, line_no, line)`` and returns one
DataFrame with a boolean ``ok`` column, so good rows and rejects come from a
single pass: ``good(parsed)`` and ``rejects(parsed)`` split it. Every input
line that is not a header ends in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import broadcast_if_small

# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$|^[+-]?\.[0-9]+([eE][+-]?[0-9]+)?$"
# Characters trimmed around rating fields.
RATING_TRIM = " \t\r"
# Stands behind the last field of a record, to tell missing fields from empty ones.
NO_FIELD = "\u0001"

LINE_COLUMNS = ("file_name", "line_no", "line")


def good(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("ok")).select(*columns)


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("ok")).select(*LINE_COLUMNS)


def _integer(text: Column) -> Column:
    """``text`` as a 64-bit integer, or null when it is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def _trim_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


# ---------------------------------------------------------------- ratings

RATING_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating"]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Classify rating CSV lines; line 1 of each file (the header) is skipped.

    A line is good when it has at least three comma-separated fields, the
    first two (trimmed of spaces, tabs and carriage returns) are integers and
    the third is a decimal number. Later fields are ignored.
    """
    fields = F.split(F.col("line"), ",", -1)
    trim = F.lit(RATING_TRIM)
    f = [F.btrim(F.get(fields, i), trim) for i in range(3)]
    parsed = lines.where(F.col("line_no") != 1).select(
        *LINE_COLUMNS,
        _integer(f[0]).alias("user_id"),
        _integer(f[1]).alias("movie_id"),
        _decimal(f[2]).alias("rating"),
    )
    ok = (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
    )
    return parsed.withColumn("ok", ok)


def rating_time(line: Column) -> Column:
    """The fourth field of a rating line, its time in unix seconds; null when it is not an integer."""
    return _integer(F.btrim(F.get(F.split(line, ",", -1), 3), F.lit(RATING_TRIM)))


# ---------------------------------------------------------------- headers

def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop every line equal to its own file's line 1 (exact comparison).

    The header table has one row per file; it is broadcast when its measured
    size allows, so lines never move between tasks for this step.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header")
    ).dropDuplicates(["file_name"])
    headers = broadcast_if_small(headers)
    joined = lines.join(headers, "file_name", "left")
    return joined.where(
        F.col("header").isNull() | (F.col("line") != F.col("header"))
    ).select(*LINE_COLUMNS)


# ---------------------------------------------------------------- movies

MOVIE_COLUMNS = ["file_name", "line_no", "movie_id", "title", "genres"]

def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Classify movie catalogue lines after dropping header lines.

    Each line is one CSV record (quoted fields may hold commas; a doubled
    quote is one quote). Good lines have at least two fields and an integer
    first field (trimmed). ``title`` is field 2 unquoted, ``genres`` field 3
    or null when missing.
    """
    body = drop_header_lines(lines)
    record = F.from_csv(
        F.concat("line", F.lit("," + NO_FIELD)), F.lit("f1 string, f2 string, f3 string"),
        {"quote": '"', "escape": '"', "lineSep": NO_FIELD + "\n"})
    staged = body.select(*LINE_COLUMNS, record.alias("r"))

    def field(name: str) -> Column:
        value = F.coalesce(F.col(f"r.{name}"), F.lit(""))  # the parser gives null for an empty field
        return F.when(value != NO_FIELD, value)

    parsed = staged.select(
        *LINE_COLUMNS,
        _integer(_trim_space(field("f1"))).alias("movie_id"),
        field("f2").alias("title"),
        F.when(field("f2").isNotNull(), field("f3")).alias("genres"),
    )
    ok = F.col("movie_id").isNotNull() & F.col("title").isNotNull()
    return parsed.withColumn("ok", ok)


# ---------------------------------------------------------------- students

STUDENT_COLUMNS = [
    "file_name", "line_no", "student_id", "student_name", "phone_number", "gpa",
]


def parse_student_lines(lines: DataFrame) -> DataFrame:
    """Classify headerless ``id,name,phone,gpa`` lines.

    Good lines have at least four comma-separated fields, an integer id
    (trimmed) and a GPA that, trimmed, is empty (null), a decimal number or
    NaN in any case. Name and phone are kept exactly as stored.
    """
    fields = F.split(F.col("line"), ",", -1)
    gpa_text = _trim_space(F.get(fields, 3))
    gpa = (
        F.when(gpa_text == "", F.lit(None).cast("double"))
        .when(F.lower(gpa_text) == "nan", F.lit(float("nan")))
        .otherwise(_decimal(gpa_text))
    )
    gpa_ok = (gpa_text == "") | (F.lower(gpa_text) == "nan") | gpa_text.rlike(DECIMAL_PATTERN)
    parsed = lines.select(
        *LINE_COLUMNS,
        _integer(_trim_space(F.get(fields, 0))).alias("student_id"),
        F.get(fields, 1).alias("student_name"),
        F.get(fields, 2).alias("phone_number"),
        gpa.alias("gpa"),
        (F.size(fields) >= 4).alias("has_fields"),
        F.coalesce(gpa_ok, F.lit(False)).alias("gpa_ok"),
    )
    ok = F.col("has_fields") & F.col("student_id").isNotNull() & F.col("gpa_ok")
    return parsed.withColumn("ok", ok)
