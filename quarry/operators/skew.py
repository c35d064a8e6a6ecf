"""Skew-aware equi-joins for keys that may hold a large share of all rows.

Adaptive query execution splits oversized shuffle partitions, but it judges
partitions by input bytes. A self-join on a popular key emits the square of
its rows from a small input, so the split has to be decided from row counts.
Hot keys are spread over buckets by a hash of other columns; the join then
runs over bucket pairs, so no task handles more than ``bucket_rows`` rows of
either side of any key, where ``bucket_rows`` is at most
``sqrt(rows_per_task)``: one bucket pair then emits at most
``rows_per_task`` rows.

The per-key bucket counts come from an aggregate with one row per hot key.
A key is hot only when it has more than ``rows_per_bucket`` rows, so that
table has at most ``total_rows / rows_per_bucket`` rows; it is broadcast
only after its size is measured.

Both joins emit many more rows than they read, while adaptive execution
sizes shuffle partitions by the bytes they read, so it would pack a large
output into a few tasks. One statistics job over the per-key counts gives
the exact output row count of the join (and the number of hot keys), and
both sides are repartitioned into enough tasks for ``rows_per_task``
output rows each; an explicit partition count is kept as it is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

DEFAULT_ROWS_PER_BUCKET = 20_000
# Output rows per task of a join that multiplies its input.
DEFAULT_ROWS_PER_TASK = 2_000_000


def _hot_keys(counts: DataFrame, keys: Sequence[str], rows_per_bucket: int) -> DataFrame:
    return counts.where(F.col("_n") > rows_per_bucket).select(
        *keys, F.ceil(F.col("_n") / F.lit(rows_per_bucket)).cast("int").alias("n_buckets")
    )


def hot_key_buckets(
    df: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """``keys`` plus ``n_buckets`` for every key with more than ``rows_per_bucket`` rows."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    return broadcast_if_small(_hot_keys(counts, keys, rows_per_bucket))


def bucket_rows(rows_per_bucket: int, rows_per_task: int) -> int:
    """Rows per bucket: small enough that a bucket pair emits at most ``rows_per_task`` rows."""
    return max(1, min(rows_per_bucket, math.isqrt(rows_per_task)))


def _is_hot(rows_per_bucket: int) -> Column:
    return F.when(F.col("_n") > rows_per_bucket, 1).otherwise(0)


def _hint_hot(hot: DataFrame, n_hot: int | None) -> DataFrame:
    """Broadcast the hot-key table when its measured row count allows."""
    return F.broadcast(hot) if (n_hot or 0) <= DEFAULT_BROADCAST_ROWS else hot


def output_tasks(spark, output_rows: float | None, rows_per_task: int) -> int:
    """Tasks for a join emitting ``output_rows``: at least the shuffle partition count."""
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(base, math.ceil((output_rows or 0) / rows_per_task))


def with_buckets(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach ``n_buckets`` (1 for keys that are not hot)."""
    joined = df.join(hot, list(keys), "left")
    return joined.withColumn("n_buckets", F.coalesce(F.col("n_buckets"), F.lit(1)))


def _bucket_of(spread: Column, n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(spread), n_buckets.cast("bigint")).cast("int")


def self_pairs(
    df: DataFrame,
    key: str,
    member: str,
    payload: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Every unordered pair of rows sharing ``key``, each pair once.

    ``df`` must hold at most one row per ``(key, member)``. The output has
    ``key``, ``<member>_a < <member>_b`` and each payload column with suffixes
    ``_a`` and ``_b`` taken from the matching side.

    A key with ``n`` rows is split into ``b = ceil(n / size)`` buckets by a
    hash of ``member``, with ``size = min(rows_per_bucket,
    sqrt(rows_per_task))``; bucket pair ``(p, q)`` with ``p <= q``
    is one join group. A row of bucket ``i`` is copied to the groups
    ``(i, i..b-1)`` as the first side and ``(0..i, i)`` as the second, so
    each key's rows are copied ``b + 1`` times and every pair meets in
    exactly one group.
    """
    size = bucket_rows(rows_per_bucket, rows_per_task)
    counts = df.groupBy(key).agg(F.count("*").alias("_n"))
    stats = counts.agg(
        F.sum(_is_hot(size)).alias("hot"),
        F.sum(F.col("_n") * (F.col("_n") - 1) / 2).alias("pairs"),
    ).first()
    hot = _hint_hot(_hot_keys(counts, [key], size), stats["hot"])
    tasks = output_tasks(df.sparkSession, stats["pairs"], rows_per_task)
    rows = with_buckets(df.select(key, member, *payload), hot, [key])
    rows = rows.withColumn("_bucket", _bucket_of(F.col(member), F.col("n_buckets")))
    first = rows.select(
        key,
        F.col("_bucket").alias("_p"),
        F.explode(F.sequence(F.col("_bucket"), F.col("n_buckets") - 1)).alias("_q"),
        F.col(member).alias("_m1"),
        *[F.col(c).alias(f"_1_{c}") for c in payload],
    )
    second = rows.select(
        key,
        F.explode(F.sequence(F.lit(0), F.col("_bucket"))).alias("_p"),
        F.col("_bucket").alias("_q"),
        F.col(member).alias("_m2"),
        *[F.col(c).alias(f"_2_{c}") for c in payload],
    )
    same_bucket = F.col("_p") == F.col("_q")
    cond = F.when(same_bucket, F.col("_m1") < F.col("_m2")).otherwise(
        F.col("_m1") != F.col("_m2")
    )
    group = [key, "_p", "_q"]
    joined = first.repartition(tasks, *group).join(second.repartition(tasks, *group), group)
    joined = joined.where(cond)
    one_first = F.col("_m1") < F.col("_m2")
    out = [
        F.col(key),
        F.least("_m1", "_m2").alias(f"{member}_a"),
        F.greatest("_m1", "_m2").alias(f"{member}_b"),
    ]
    for c in payload:
        out.append(F.when(one_first, F.col(f"_1_{c}")).otherwise(F.col(f"_2_{c}")).alias(f"{c}_a"))
        out.append(F.when(one_first, F.col(f"_2_{c}")).otherwise(F.col(f"_1_{c}")).alias(f"{c}_b"))
    return joined.select(*out)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_spread: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Inner equi-join on ``key`` that splits keys hot on either side.

    A key with ``l`` left and ``r`` right rows gets a grid of
    ``ceil(l / size) x ceil(r / size)`` cells, ``size`` as in
    ``bucket_rows``. Left rows are spread over the grid rows by a hash of the
    whole row and copied to every cell of their grid row; right rows are
    spread over the grid columns by a hash of ``right_spread`` and copied to
    every cell of their column. Each left-right pair of the key meets in
    exactly one cell, and a cell emits at most ``size * size`` rows. The
    hashes are deterministic, so a recomputed task rebuilds the same cells.

    The output has ``sum(l_k * r_k)`` rows over keys ``k``; the task count
    follows from it. Both sides are read once for those counts, so an
    expensive side is best passed as a stored table.
    """
    size = bucket_rows(rows_per_bucket, rows_per_task)
    r_counts = right.groupBy(key).agg(F.count("*").alias("_r"))
    l_counts = left.groupBy(key).agg(F.count("*").alias("_l"))
    per_key = r_counts.join(l_counts, key).select(
        key,
        F.ceil(F.col("_l") / F.lit(size)).cast("int").alias("_bl"),
        F.ceil(F.col("_r") / F.lit(size)).cast("int").alias("_br"),
        (F.col("_l") * F.col("_r")).alias("_rows"),
    )
    split = (F.col("_bl") > 1) | (F.col("_br") > 1)
    stats = per_key.agg(
        F.sum(F.when(split, 1).otherwise(0)).alias("hot"),
        F.sum("_rows").alias("rows"),
    ).first()
    grid = _hint_hot(per_key.where(split).select(key, "_bl", "_br"), stats["hot"])
    tasks = output_tasks(right.sparkSession, stats["rows"], rows_per_task)

    def with_grid(df: DataFrame) -> DataFrame:
        joined = df.join(grid, key, "left")
        return joined.withColumn("_bl", F.coalesce(F.col("_bl"), F.lit(1))).withColumn(
            "_br", F.coalesce(F.col("_br"), F.lit(1)))

    l_cols = left.columns
    l = with_grid(left).select(
        *l_cols,
        _bucket_of(F.xxhash64(*[F.col(c) for c in l_cols]), F.col("_bl")).alias("_i"),
        F.explode(F.sequence(F.lit(0), F.col("_br") - 1)).alias("_j"),
    )
    r = with_grid(right).select(
        *right.columns,
        F.explode(F.sequence(F.lit(0), F.col("_bl") - 1)).alias("_i"),
        _bucket_of(F.col(right_spread), F.col("_br")).alias("_j"),
    )
    group = [key, "_i", "_j"]
    joined = l.repartition(tasks, *group).join(r.repartition(tasks, *group), group)
    return joined.drop("_i", "_j")
