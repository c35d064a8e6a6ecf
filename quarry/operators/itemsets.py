"""Sets of items that often occur together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import broadcast_if_small

# Sets that a task returns together.
SETS_AT_ONCE = 100_000


def frequent_sets(rows: DataFrame, min_count: int) -> DataFrame:
    """``items``, ascending, and ``n`` for each set of items that ``min_count`` baskets hold, single items included.

    ``rows`` has each ``basket`` and ``item`` once. A set is counted at its
    rarest item, from the baskets with that item and what they hold of more
    frequent ones. Frequent items have few such companions and rare ones few
    baskets, so no item needs much memory, however long a basket is.
    """
    single = rows.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    baskets = rows.join(broadcast_if_small(single), "item").groupBy("basket").agg(
        F.sort_array(F.collect_list(F.struct("n", "item")), asc=False)["item"].alias("items"))
    by_rarest = baskets.select("items", F.posexplode("items").alias("place", "rarest")).where("place > 0").select(
        "rarest", F.slice("items", F.lit(1), F.col("place")).alias("others"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sets_of_rarest(batches, min_count)

    several = by_rarest.groupBy("rarest").applyInArrow(sets, "items array<long>, n long")
    return single.select(F.array("item").alias("items"), "n").union(several.select(F.sort_array("items"), "n"))


def _sets_of_rarest(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """All frequent sets of one rarest item and some of the ``others``, by adding one item after the other."""
    group = pa.Table.from_batches(batches)
    basket = np.repeat(np.arange(group.num_rows), pc.list_value_length(group["others"]).to_numpy())
    items, item, n = np.unique(pc.list_flatten(group["others"]).to_numpy(), return_inverse=True, return_counts=True)
    often = n >= min_count
    kept, names = often[item], items[often].tolist()
    # One bit for each basket, in whole words of 64.
    holds = np.zeros((len(names), -(-group.num_rows // 64) * 64), bool)
    holds[(np.cumsum(often) - 1)[item[kept]], basket[kept]] = True
    holds = np.packbits(holds, axis=1).view(np.uint64)
    found, counts = [], []
    waiting = [((group["rarest"][0].as_py(),), ~np.zeros(holds.shape[1], np.uint64), np.arange(len(names)))]
    while waiting:
        chosen, baskets, rest = waiting.pop()
        shared = holds[rest] & baskets
        n = np.bitwise_count(shared).sum(axis=1, dtype=np.int64)
        often = np.flatnonzero(n >= min_count)
        rest = rest[often]
        for i, (place, name) in enumerate(zip(often.tolist(), rest.tolist(), strict=True)):
            found.append((*chosen, names[name]))
            if i:
                waiting.append((found[-1], shared[place], rest[:i]))
        counts.append(n[often])
        if len(found) >= SETS_AT_ONCE or not waiting:
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64())), pa.array(np.concatenate(counts))], ["items", "n"])
            found, counts = [], []
