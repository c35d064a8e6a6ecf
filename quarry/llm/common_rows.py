"""Joins whose frequent keys are broadcast and whose other keys are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST = 500_000  # rows that are broadcast


def is_common(counts: DataFrame, most: int = MOST, n: str = "n") -> Column:
    """Condition for the highest counts in column ``n``; it holds for at most ``most`` rows.

    Rows are counted by the bit length of ``n``, of which there are 64, and
    the longest lengths that fit are taken. So nothing is sorted.
    """
    length = F.char_length(F.bin(F.col(n)))
    sizes = counts.groupBy(length.alias("length")).agg(F.count("*").alias("rows")).collect()
    least, total = 65, 0
    for row in sorted(sizes, reverse=True):
        total += row["rows"]
        if total > most:
            break
        least = row["length"]
    return length >= least


def join_counted(rows: DataFrame, counts: DataFrame, keys: list[str], most: int = MOST, n: str = "n") -> DataFrame:
    """Inner join of ``rows`` with a stored table that has one row for each key.

    ``n`` tells about how many of ``rows`` have the key. Keys with many rows
    are joined by broadcast, so that a shuffle never brings them together.
    """
    common = is_common(counts, most, n)
    first = rows.join(F.broadcast(counts.where(common)), keys, "left")
    rest = first.where(F.col(n).isNull()).select(rows.columns).join(counts.where(~common), keys)
    return first.where(F.col(n).isNotNull()).unionByName(rest)
