"""An index of book text: in which books and lines each long word occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import MIN_TOKEN_CHARS_EXCLUSIVE
from quarry.operators.sizing import work_dir
from quarry.plans.words import book_lines

# Letters, combining marks and decimal digits; all other characters part words.
WORD_CHARACTERS = r"[\p{L}\p{M}\p{Nd}]"
# Small row groups, so that looking up a word reads little beside it.
ROW_GROUP_BYTES = 1 << 20


def index_words(lines: DataFrame, min_chars_exclusive: int = MIN_TOKEN_CHARS_EXCLUSIVE) -> DataFrame:
    """``word, file_name, n, lines``: occurrences of each lower-cased word in each book, and their line numbers.

    Occurrences are first counted by line, so a word moves once for each line that holds it.
    """
    found = F.regexp_extract_all("line", F.lit(f"{WORD_CHARACTERS}{{{min_chars_exclusive + 1},}}+"), F.lit(0))
    by_line = lines.select("file_name", "line_no", F.explode(found).alias("word")).groupBy(
        F.lower("word").alias("word"), "file_name", "line_no").agg(F.count("*").alias("n"))
    return by_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list("line_no")).alias("lines"))


def write_book_index(lines: DataFrame, path: str) -> None:
    """Write the index in the order of its words. A lookup skips all files and row groups of other words."""
    (index_words(lines).repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name")
     .write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path))


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The books and lines that hold ``word``, in any case."""
    return spark.read.parquet(path).where(F.col("word") == F.lower(F.lit(word)))


def book_index(spark: SparkSession, root: str) -> DataFrame:
    """The written index of all books."""
    path = work_dir(spark, "book-index")
    write_book_index(book_lines(spark, root), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------- SQL of each result

BOOK_INDEX_SQL = r"""
WITH found AS (
  SELECT file_name, line_no, unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+')) AS word FROM book_lines
)
SELECT lower(word) AS word, file_name, count(*) AS n, list(DISTINCT line_no ORDER BY line_no) AS lines
FROM found WHERE length(word) > 5 GROUP BY 1, 2"""
