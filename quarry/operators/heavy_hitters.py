"""Frequent items in bounded memory, with Spark's mergeable frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k


def approx_top_items(items: DataFrame, item_col: str, k: int, eps: float) -> DataFrame:
    """Up to ``k`` items with the largest estimated counts: ``rank, item, n_estimate``.

    With N rows, each estimate is within ``eps * N`` of the exact count, and
    every item whose count beats the exact ``k``-th count by more than
    ``2 * eps * N`` is reported. A sketch of M tracked items errs by at most
    3.5 * N * 0.75 / M.
    """
    tracked = max(k, math.ceil(4 / eps))
    found = items.select(F.col(item_col).alias("item")).agg(F.expr(f"approx_top_k(item, {k}, {tracked})").alias("top"))
    best = found.select(F.inline("top")).select("item", F.col("count").alias("n_estimate"))
    return top_k(best, [F.col("n_estimate").desc(), F.col("item").desc()], k)
