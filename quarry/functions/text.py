"""Tokenising text lines into long lower-cased words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate tokens; tabs and punctuation stay inside tokens.
TOKEN_SEPARATORS = "[ \r\n]"
# Tokens must be longer than this many characters (code points) to be kept.
MIN_TOKEN_CHARS_EXCLUSIVE = 5


def pieces(line: Column) -> Column:
    """Split a line at every separator; adjacent separators give empty pieces."""
    return F.split(line, TOKEN_SEPARATORS, -1)


def long_lowercase_tokens(
    lines: DataFrame,
    text_col: str = "line",
    keep: tuple[str, ...] = ("file_name", "line_no"),
    min_chars_exclusive: int = MIN_TOKEN_CHARS_EXCLUSIVE,
) -> DataFrame:
    """One row per kept piece: ``keep`` columns, ``position`` (1-based), ``token``.

    Length is counted before lower-casing, so a piece whose lower-case form
    changes length is judged by its stored form.
    """
    exploded = lines.select(
        *keep, F.posexplode(pieces(F.col(text_col))).alias("pos0", "piece")
    )
    return exploded.where(F.length("piece") > min_chars_exclusive).select(
        *keep,
        (F.col("pos0") + 1).cast("int").alias("position"),
        F.lower("piece").alias("token"),
    )


def tokens_only(lines: DataFrame, text_col: str = "line",
                min_chars_exclusive: int = MIN_TOKEN_CHARS_EXCLUSIVE) -> DataFrame:
    """Kept tokens as a single ``token`` column (no positions)."""
    exploded = lines.select(F.explode(pieces(F.col(text_col))).alias("piece"))
    return exploded.where(F.length("piece") > min_chars_exclusive).select(
        F.lower("piece").alias("token")
    )
