"""Global and per-group top-k with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank`` column.

    ``order`` must be a total order (end it with a key) so ties are fixed.
    The limit runs as a partial top-k in every task followed by one merge of
    at most ``k`` rows per task, so no full sort or single-task shuffle of the
    input happens; the rank is numbered over the ``k`` survivors only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Per ``group``, the first ``k`` rows under ``order`` with a 1-based rank.

    ``row_number() <= k`` is planned with a partial per-group limit before the
    shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k)
