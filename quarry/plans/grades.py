"""Student register: parsing, grade bands and the SQL grade report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from quarry.functions.grades import grade_of
from quarry.sources import exports
from quarry.sources.tables import table
from quarry.sources.text import read_text_lines

# Name of the view the grade report is selected from.
GRADED_VIEW = "student"
GRADE_REPORT_SELECT = (
    f"SELECT student_id, student_name, phone_number, grade FROM {GRADED_VIEW}"
)


def student_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "student_lines").select(*exports.LINE_COLUMNS)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return exports.parse_student_lines(student_lines(spark, root))


def graded(students: DataFrame) -> DataFrame:
    return students.withColumn("grade", grade_of(F.col("gpa")))


def grade_report(spark: SparkSession, students: DataFrame) -> DataFrame:
    """Register graded students as a view and select the report through SQL."""
    graded(students).createOrReplaceTempView(GRADED_VIEW)
    return spark.sql(GRADE_REPORT_SELECT)


# ------------------------------------------------------------------ queries

def read_students(spark: SparkSession, root: str) -> DataFrame:
    """Typed student rows from headerless record lines."""
    return exports.good(_parsed(spark, root), exports.STUDENT_COLUMNS)


def student_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Record lines that cannot be parsed."""
    return exports.rejects(_parsed(spark, root))


def grade_bands(spark: SparkSession, root: str) -> DataFrame:
    """Letter grade of every parsed record."""
    return graded(read_students(spark, root)).select(
        "file_name", "line_no", "student_id", "gpa", "grade"
    )


def student_grade_report(spark: SparkSession, root: str) -> DataFrame:
    """Id, name, phone and grade of every good record, selected through SQL."""
    return grade_report(spark, read_students(spark, root))


def grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Records per grade; a null grade is its own group."""
    return graded(read_students(spark, root)).groupBy("grade").agg(F.count("*").alias("n"))


# --------------------------------------------------------------------- job

def run_grade_report(spark: SparkSession, folder: str, output: str, quarantine: str) -> None:
    """Read headerless record files, quarantine bad lines, write the report."""
    parsed = exports.parse_student_lines(read_text_lines(spark, folder)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        exports.rejects(parsed).write.mode("overwrite").parquet(quarantine)
        students = exports.good(parsed, exports.STUDENT_COLUMNS)
        grade_report(spark, students).write.mode("overwrite").parquet(output)
    finally:
        parsed.unpersist()


# ---------------------------------------------------------- SQL of each result

_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_WS = r"'^\s+|\s+$'"

STUDENT_PARSE_SQL = f"""
sparts AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS p FROM student_lines
), sfields AS (
  SELECT file_name, line_no, line, len(p) AS n,
         regexp_replace(p[1], {_WS}, '', 'g') AS id_text, p[2] AS student_name, p[3] AS phone_number,
         regexp_replace(p[4], {_WS}, '', 'g') AS gpa_text
  FROM sparts
), styped AS (
  SELECT *,
         CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS student_id,
         CASE WHEN gpa_text = '' THEN NULL
              WHEN lower(gpa_text) = 'nan' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(gpa_text, {_DEC}) THEN TRY_CAST(gpa_text AS DOUBLE) END AS gpa,
         coalesce(gpa_text = '' OR lower(gpa_text) = 'nan' OR regexp_full_match(gpa_text, {_DEC}), false) AS gpa_ok
  FROM sfields
), sclassified AS (
  SELECT *, coalesce(n >= 4 AND student_id IS NOT NULL AND gpa_ok, false) AS ok FROM styped
), students AS (
  SELECT file_name, line_no, student_id, student_name, phone_number, gpa,
         CASE WHEN gpa IS NULL THEN NULL WHEN isnan(gpa) THEN 'D' WHEN gpa >= 3.6 THEN 'A'
              WHEN gpa >= 3.2 THEN 'B' WHEN gpa >= 2.8 THEN 'C' ELSE 'D' END AS grade
  FROM sclassified WHERE ok
)"""

READ_STUDENTS_SQL = f"""WITH {STUDENT_PARSE_SQL}
SELECT file_name, line_no, student_id, student_name, phone_number, gpa FROM students"""
STUDENT_REJECTS_SQL = f"WITH {STUDENT_PARSE_SQL} SELECT file_name, line_no, line FROM sclassified WHERE NOT ok"
GRADE_BANDS_SQL = f"WITH {STUDENT_PARSE_SQL} SELECT file_name, line_no, student_id, gpa, grade FROM students"
STUDENT_GRADE_REPORT_SQL = f"""WITH {STUDENT_PARSE_SQL}
SELECT student_id, student_name, phone_number, grade FROM students"""
GRADE_DISTRIBUTION_SQL = f"WITH {STUDENT_PARSE_SQL} SELECT grade, count(*) AS n FROM students GROUP BY grade"
