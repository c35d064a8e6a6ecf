"""Near-duplicate detection by 64-bit SimHash and anchor points.

Texts whose fingerprints differ in few bits are near copies. To find such
pairs without comparing everything, a fingerprint is cut into three blocks;
among pairs that differ in at most four bits, some block differs in at most
one. In each block the codewords of the binary Golay code serve as anchors:
every 23-bit value lies within three bits of exactly one codeword, its home.
A fingerprint goes to every anchor within four bits, so it meets each
fingerprint that differs by one bit at that one's home. Members of an anchor
are compared there, and the links that keep each group connected are merged
into components.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ordered import sorted_groups
from quarry.operators.components import connected_components
from quarry.operators.sizing import materialize
from quarry.sources.tables import table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = ((0, 21), (21, 21), (42, 22))  # lowest bit and width
GOLAY = 0b110001110101  # generator polynomial of the (23, 12) code
CELL_ROWS = 20_000
SLICE = 100_000


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(width, len(words)) - 1:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    spans = zip(starts.tolist(), last, strict=False)
    while part := b"".join([digest(joined[a:b], SEED) for a, b in itertools.islice(spans, SLICE)]):
        ones += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the fingerprint ``fp`` of every row."""

    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint(x) for x in texts], dtype="int64")

    return docs.select(F.col(key), F.pandas_udf(of, "long")(F.col(text)).alias("fp"))


@functools.cache
def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """Syndrome of each 23-bit value's three bytes, and per syndrome its error patterns up to 4 bits."""
    bit = []
    for i in range(24):
        v = 1 << i
        for k in range(i, 10, -1):
            if v >> k & 1:
                v ^= GOLAY << (k - 11)
        bit.append(v)
    of_byte = np.zeros((3, 256), np.int64)
    for b, v in itertools.product(range(3), range(256)):
        for i in range(8):
            of_byte[b, v] ^= bit[8 * b + i] if v >> i & 1 else 0
    errors = np.array([sum(1 << i for i in at) for n in range(5) for at in itertools.combinations(range(23), n)])
    syndrome = of_byte[0][errors & 255] ^ of_byte[1][errors >> 8 & 255] ^ of_byte[2][errors >> 16]
    table = np.full((2048, np.bincount(syndrome).max()), -1)
    column = np.zeros(2048, int)
    for s, e in zip(syndrome, errors, strict=True):  # the first pattern has at most 3 bits: it leads home
        table[s, column[s]] = e
        column[s] += 1
    return of_byte, table


def anchors(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the fingerprint, anchor number and whether it is the home, for all anchors in reach."""
    of_byte, table = _syndromes()
    rows, numbers, homes = [], [], []
    for block, (low, width) in enumerate(BLOCKS):
        v = (fps.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
        errors = table[of_byte[0][v & 255] ^ of_byte[1][v >> 8 & 255] ^ of_byte[2][v >> 16]]
        row, column = np.nonzero(errors >= 0)
        rows.append(row)
        numbers.append((block << 23) + (v[row] ^ errors[row, column]))
        homes.append(column == 0)
    return np.concatenate(rows), np.concatenate(numbers), np.concatenate(homes)


def links_within(fps: np.ndarray, home: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links (root, member) that connect all fingerprints as their close pairs with a home member do.

    A first pass finds the fingerprints with a partner at all. These are then
    visited group by group; a visited one is never compared again, so a large
    group of near copies gives one link for each member.
    """
    values, homes = fps.view(np.uint64), np.flatnonzero(home)
    partner = np.zeros(len(values), bool)
    for at in range(0, len(homes), 64):
        own = homes[at:at + 64]
        near = np.bitwise_count(values[own][:, None] ^ values) <= max_bits
        near[np.arange(len(own)), own] = False
        partner[own] |= near.any(1)
        partner |= near.any(0)
    left = np.flatnonzero(partner)
    left = left[np.argsort(~home[left], kind="stable")]
    roots, members = [], []
    while len(left) and home[left[0]]:
        root, left = left[0], left[1:]
        front = np.array([root])
        while len(front) and len(left):
            now, front = front[:64], front[64:]
            near = (np.bitwise_count(values[now][:, None] ^ values[left]) <= max_bits).any(0)
            if near.any():
                found, left = left[near], left[~near]
                front = np.concatenate([front, found])
                roots.append(np.full(len(found), root))
                members.append(found)
    if not roots:
        return fps[:0], fps[:0]
    return fps[np.concatenate(roots)], fps[np.concatenate(members)]


def fingerprint_links(fps: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints ``fp`` that differ in at most ``MAX_BITS`` bits.

    They connect the same groups as all such pairs would. An anchor with more
    than ``cell_rows`` members is spread over a grid of cells, each comparing
    one part of its home members with one part of all members.
    """

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = pdf["fp"].to_numpy(np.int64)
            row, anchor, home = anchors(values)
            yield pd.DataFrame({"anchor": anchor, "fp": values[row], "home": home})

    members = fps.mapInPandas(reach, "anchor int, fp long, home boolean")
    # At most 3 * 4096 anchors exist, so the table of crowded ones is small.
    crowded = F.broadcast(members.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > cell_rows).select(
        "anchor", F.ceil(F.col("n") / cell_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    spread = members.join(crowded, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    as_member = spread.select("anchor", "fp", (F.col("home") & (F.col("parts") == 1)).alias("home"),
                              F.explode(every).alias("row"), part.alias("column"))
    as_home = spread.where("home and parts > 1").select(
        "anchor", "fp", "home", part.alias("row"), F.explode(every).alias("column"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in sorted_groups(batches, cell):
            a, b = links_within(pdf["fp"].to_numpy(np.int64), pdf["home"].to_numpy(bool))
            if len(a):
                yield pd.DataFrame({"a": a, "b": b})

    cell = ["anchor", "row", "column"]
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return as_member.union(as_home).repartition(tasks, *cell).sortWithinPartitions(*cell).mapInPandas(
        compare, "a long, b long").where("a <> b").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Two texts are linked when their fingerprints differ in at most four bits;
    ``component_id`` is the smallest key that links lead to. Null texts and
    texts without words have fingerprint zero and are linked like all others.
    Other columns of ``docs`` are not read; repeated rows each get a row.
    """
    marked = materialize(fingerprints(docs, key, text).withColumnRenamed(key, "k"), "fingerprints")
    fps = materialize(marked.groupBy("fp").agg(F.min("k").alias("first")), "distinct-fingerprints")
    groups = materialize(connected_components(fingerprint_links(fps.select("fp")), "a", "b"), "fingerprint-groups")
    least = groups.join(fps, groups["id"] == fps["fp"]).groupBy("component").agg(F.min("first").alias("least"))
    linked = groups.join(least, "component").select(F.col("id").alias("fp"), "least")
    named = materialize(fps.join(linked, "fp", "left").select(
        "fp", F.coalesce("least", "first").alias("component_id")), "fingerprint-components")
    return marked.join(named, "fp").select(
        F.col("k").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near copies.

    Of rows that are repeated one stays. A row without a ``doc_id`` stays when
    no other of its group has one. Different texts under one ``doc_id`` are
    documents of their own.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), "text"), "row")
    kept = materialize(groups.where("row = component_id").select(F.col("row").alias("_row")).distinct(), "kept-documents")
    # Join and removal of repeats share one key of one type, so texts are shuffled once.
    keyed = docs.withColumn("_row", row.cast(kept.schema["_row"].dataType))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, root, "documents"))
