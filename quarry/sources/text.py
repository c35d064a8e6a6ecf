"""Folders of text files read as one row per line.

``spark.read.text`` gives lines but not their numbers. Line numbers are
rebuilt without moving lines between tasks: each file split is read in order
inside one task, so a line's number is its offset inside its split plus the
number of lines in the earlier splits of the same file. The per-split counts
are a tiny aggregate (one row per split) that is joined back.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.sizing import broadcast_if_small, materialize


def _folder_path(folder: str) -> str:
    parsed = urlparse(folder)
    path = parsed.path if parsed.scheme else folder
    return path.rstrip("/")


def relative_name(path_col, folder: str):
    """The part of a file's path after ``folder``."""
    pattern = re.escape(_folder_path(folder)) + "/(.*)$"
    return F.regexp_extract(path_col, pattern, 1)


def _raw_lines(spark: SparkSession, folder: str, line_sep: str) -> DataFrame:
    return (
        spark.read.schema("value STRING")
        .option("lineSep", line_sep)
        .option("recursiveFileLookup", "true")
        .text(folder)
    )


def located_lines(raw: DataFrame) -> DataFrame:
    """``path``, ``block_start`` and ``line`` of a ``value`` text scan (batch or stream)."""
    return raw.select(
        # The metadata path is URI-encoded, where a plus sign stands for itself.
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def read_text_lines(
    spark: SparkSession,
    folder: str,
    *,
    line_sep: str = "\n",
    with_line_numbers: bool = True,
) -> DataFrame:
    """Every line of every file under ``folder``.

    Columns: ``file_name`` (path relative to ``folder``), ``line_no`` (from 1
    in each file, when ``with_line_numbers``) and ``line`` (without its
    terminator; tabs, trailing spaces and empty lines are kept). Only
    ``line_sep`` ends a line, so a carriage return stays in the text.
    """
    located = located_lines(_raw_lines(spark, folder, line_sep))
    if not with_line_numbers:
        return located.select(relative_name(F.col("path"), folder).alias("file_name"), "line")
    return number_lines(located, folder)


def number_lines(located: DataFrame, folder: str) -> DataFrame:
    """Add line numbers to ``path, block_start, line`` rows read in file order.

    Each split is read in order inside one task, so the position inside a
    split comes from ``monotonically_increasing_id``; the lines of earlier
    splits of the same file come from a per-split count (one row per split).
    Lines and counts both come from one stored scan, since Spark may cut the
    files differently when it plans a second one.
    """
    located = materialize(located.withColumn("row_pos", F.monotonically_increasing_id()), "located-lines")
    blocks = located.groupBy("path", "block_start").agg(
        F.min("row_pos").alias("first_pos"), F.count("*").alias("n_lines")
    )
    by_file = Window.partitionBy("path").orderBy("block_start")
    blocks = blocks.select(
        "path",
        "block_start",
        "first_pos",
        F.coalesce(
            F.sum("n_lines").over(by_file.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("lines_before"),
    )
    # One row per file split: tiny next to the lines.
    blocks = broadcast_if_small(materialize(blocks, "line-blocks"))
    numbered = located.join(blocks, ["path", "block_start"])
    return numbered.select(
        relative_name(F.col("path"), folder).alias("file_name"),
        (F.col("lines_before") + F.col("row_pos") - F.col("first_pos") + 1).alias("line_no"),
        "line",
    )
