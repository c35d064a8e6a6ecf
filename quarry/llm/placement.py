"""Stable placement of documents on shards through a permutation-filled table.

Every shard has its own order of preference over the slots of a prime-sized
table. The shards take turns, each claiming its next free slot, until all
slots are taken: shares differ by at most one slot, and adding or removing a
shard moves little besides that shard's own slots. A key hashes to a slot, and
the broadcast table gives its shard by one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: tuple[str, ...], size: int = TABLE_SIZE) -> list[int]:
    """Index of the owning shard for each of ``size`` slots."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be unique, and there must be at least one")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime of at least the number of shards")
    at, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        at.append(int.from_bytes(digest[:8], "little") % size)
        step.append(int.from_bytes(digest[8:], "little") % (size - 1) + 1)
    slots, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while slots[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            slots[at[shard]] = shard
            free -= 1
            if not free:
                break
    return slots


def assign_shards(df: DataFrame, key: str, shards: tuple[str, ...] = SHARDS,
                  size: int = TABLE_SIZE) -> DataFrame:
    """Rows of ``df`` reduced to ``key``, with the slot and shard that the key maps to.

    Equal keys share a shard, whatever the row order or partitioning; null
    keys share one too. The broadcast table has ``size`` rows, a parameter.
    """
    spark = df.sparkSession
    rows = [(i, shards[s]) for i, s in enumerate(lookup_table(shards, size))]
    owners = F.broadcast(spark.createDataFrame(rows, "slot long, shard string"))
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size))
    return df.select(F.col(key), slot.alias("slot")).join(owners, "slot").select(key, "slot", "shard")


def write_shards(df: DataFrame, key: str, path: str, shards: tuple[str, ...] = SHARDS,
                 size: int = TABLE_SIZE, files_per_shard: int = 8) -> None:
    """Write ``df`` as one folder per shard, each dealt over several tasks and files."""
    spark = df.sparkSession
    rows = [(i, shards[s]) for i, s in enumerate(lookup_table(shards, size))]
    owners = F.broadcast(spark.createDataFrame(rows, "_slot long, _shard string"))
    placed = df.withColumn("_slot", F.pmod(F.xxhash64(F.col(key)), F.lit(size))).join(owners, "_slot")
    part = F.pmod(F.xxhash64(F.lit(1), F.col(key)), F.lit(files_per_shard))
    (placed.drop("_slot").repartition(len(shards) * files_per_shard, "_shard", part)
     .write.partitionBy("_shard").parquet(path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(table(spark, root, "documents"), "doc_id")
