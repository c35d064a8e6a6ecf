"""Benchmark decontamination by greedy string tiling.

Benchmark items and documents are compared as sequences of lower-cased words.
Running Karp-Rabin hashes find the word windows that a document shares with an
item. From these seeds the longest common run is marked again and again, no
word twice, until none of the minimum length is left. The share of an item
covered by such tiles shows whether a document holds it, also when its
passages come in another order or with changes between them.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table

MIN_MATCH = 5
MIN_COVERAGE = 0.5
BLOCK_CHARS = 20_000_000  # benchmark text searched for in one pass over the documents
PIECE_BYTES = 2_000_000

# ASCII letters and digits stay; other ASCII characters part words.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def words_of(text: str | None) -> bytes:
    """Lower-cased words of a text, with spaces between."""
    return (text or "").lower().encode("utf-8", "replace").translate(WORD_BYTES)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """64-bit Karp-Rabin hashes of the words of byte strings, from running sums."""

    def __init__(self) -> None:
        self.of_byte = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
        self.power = self.inverse = np.ones(0, np.uint64)

    def __call__(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first byte of each word."""
        if len(data) >= len(self.power):
            self.power = _powers(BASE, len(data) + 1)
            self.inverse = _powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        raw = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], raw != 32, [False]]).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        running = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.of_byte[raw] * self.power[: len(raw)], out=running[1:])
        h = (running[ends] - running[starts]) * self.inverse[starts]
        return (h ^ (h >> np.uint64(29))) * np.uint64(BASE), starts


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Running hash of every ``width`` successive words."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(BASE) + words[i:i + n]
    return out ^ (out >> np.uint64(31))


def tiles(pairs: list[tuple[int, int]], width: int) -> list[tuple[int, int, int]]:
    """Longest non-overlapping runs (place in item, place in document, length), longest first.

    ``pairs`` are the places where windows of ``width`` words agree. Ties go
    to the earliest place in the item, then in the document.
    """
    runs = []
    by_offset = defaultdict(list)
    for i, j in pairs:
        by_offset[j - i].append(i)
    for offset, places in by_offset.items():
        places.sort()
        first = previous = places[0]
        for i in [*places[1:], None]:
            if i is None or i != previous + 1:
                runs.append((-(previous - first + width), first, first + offset))
                first = i
            previous = i
    heapq.heapify(runs)
    item_marks: set[int] = set()
    text_marks: set[int] = set()
    out = []
    while runs:
        length, i, j = heapq.heappop(runs)
        free = [k for k in range(-length) if i + k not in item_marks and j + k not in text_marks]
        if len(free) == -length:
            out.append((i, j, -length))
            item_marks.update(range(i, i - length))
            text_marks.update(range(j, j - length))
            continue
        start = 0
        for k in range(1, len(free) + 1):  # what is left of the run, in unmarked parts
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= width:
                    heapq.heappush(runs, (start - k, i + free[start], j + free[start]))
                start = k
    return out


@dataclass(frozen=True)
class BenchmarkBlock:
    """Words and seeds of some benchmark items."""

    ids: list
    words: list[list[bytes]]
    seeds: np.ndarray  # sorted window hashes
    places: np.ndarray  # item and place of each seed
    width: int

    @classmethod
    def build(cls, items: list[tuple[object, str | None]], width: int) -> BenchmarkBlock:
        hasher = WordHasher()
        data = [words_of(text) for _, text in items]
        found = [windows(hasher(x)[0], width) for x in data]
        seeds = np.concatenate([np.zeros(0, np.uint64), *found])
        places = np.array([(i, k) for i, x in enumerate(found) for k in range(len(x))]).reshape(-1, 2)
        order = np.argsort(seeds, kind="stable")
        return cls([i for i, _ in items], [x.split() for x in data], seeds[order], places[order], width)


def _document_words(data: list[bytes], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, one after another, and the place where each text's words begin."""
    hashes, counts = [np.zeros(0, np.uint64)], np.zeros(len(data) + 1, np.int64)
    held: list[int] = []

    def flush():
        joined = b" ".join(data[i] for i in held)
        h, at = hasher(joined)
        begins = np.cumsum([0, *[len(data[i]) + 1 for i in held]])
        counts[np.array(held) + 1] = np.diff(np.searchsorted(at, begins))
        hashes.append(h)
        held.clear()

    size = 0
    for i, text in enumerate(data):
        if len(text) > PIECE_BYTES:
            if held:
                flush()
            size, at = 0, 0
            while at < len(text):
                cut = text.find(b" ", at + PIECE_BYTES)
                cut = len(text) if cut < 0 else cut
                h, _ = hasher(text[at:cut])
                hashes.append(h)
                counts[i + 1] += len(h)
                at = cut
            continue
        held.append(i)
        size += len(text)
        if size > PIECE_BYTES:
            flush()
            size = 0
    if held:
        flush()
    return np.concatenate(hashes), np.cumsum(counts)


def _matches(texts: list[str | None], block: BenchmarkBlock, hasher: WordHasher,
             common: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, item, covered words, tiles and item length for each text that shares a seed."""
    data = [words_of(x) for x in texts]
    words, begins = _document_words(data, hasher)
    hashes = windows(words, block.width)
    maybe = np.flatnonzero(common[hashes >> np.uint64(44)])
    low = np.searchsorted(block.seeds, hashes[maybe], "left")
    high = np.searchsorted(block.seeds, hashes[maybe], "right")
    owner = np.searchsorted(begins, maybe, "right") - 1
    inside = (high > low) & (maybe + block.width <= begins[owner + 1])
    pairs = defaultdict(list)
    for at, a, b, text in zip(maybe[inside], low[inside], high[inside], owner[inside], strict=True):
        for item, place in block.places[a:b]:
            pairs[int(text), int(item)].append((int(place), int(at - begins[text])))
    own, own_words = -1, []
    for (text, item), places in sorted(pairs.items()):
        if text != own:
            own, own_words = text, data[text].split()
        wanted = block.words[item]
        found = [(i, j, n) for i, j, n in tiles(places, block.width) if wanted[i:i + n] == own_words[j:j + n]]
        yield text, item, sum(n for _, _, n in found), len(found), len(wanted)


def _blocks(benchmark: DataFrame, min_match: int) -> Iterator[Broadcast]:
    """The benchmark in broadcast blocks of about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna(subset=["text"])
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()
        if rows:
            yield benchmark.sparkSession.sparkContext.broadcast(
                BenchmarkBlock.build([(r["item"], r["text"]) for r in rows], min_match))


def _searcher(block: BenchmarkBlock, min_coverage: float) -> Callable[[list[str | None]], list[tuple]]:
    """A function that lists text, item, covered words, tiles and coverage for each item held by some texts."""
    hasher, seen = WordHasher(), np.zeros(1 << 20, bool)
    seen[block.seeds >> np.uint64(44)] = True

    def search(texts: list[str | None]) -> list[tuple]:
        return [(t, block.ids[i], n, k, n / size) for t, i, n, k, size in _matches(texts, block, hasher, seen)
                if n >= min_coverage * size]

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                            min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, covered_words, tiles, coverage``.

    The benchmark is the query set: it is taken in blocks of bounded size, each
    searched for in all documents. Items of fewer than ``min_match`` words, and
    null or empty texts, match nothing. Repeated rows each give their matches;
    only ids and texts are read of either table.
    """
    columns = ["doc_id", "item_id", "covered_words", "tiles", "coverage"]
    # Ids travel as strings: pandas would turn whole numbers beside a null into floating point.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    schema = "doc_id string, item_id string, covered_words int, tiles int, coverage double"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, min_match):

        def passages(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            search = _searcher(block.value, min_coverage)
            for pdf in batches:
                names = pdf["doc_id"].tolist()
                yield pd.DataFrame([(names[t], *found) for t, *found in search(pdf["text"].tolist())], columns=columns)

        out = out.union(rows.mapInPandas(passages, schema))
    return out.withColumns({
        "doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType),
        "item_id": F.col("item_id").cast(benchmark.schema["item_id"].dataType)})


def _is_clean(block: Broadcast, min_coverage: float, text: Column) -> Column:
    """Whether a text holds no item of the block."""

    def clean(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = _searcher(block.value, min_coverage)
        for texts in parts:
            out = np.ones(len(texts), bool)
            out[[found[0] for found in search(texts.tolist())]] = False
            yield pd.Series(out)

    return F.pandas_udf(clean, "boolean")(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                      min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns.

    Every row is judged by its own text, so null and repeated ids make no
    difference, and no rows move between tasks.
    """
    for block in _blocks(benchmark, min_match):
        docs = docs.where(_is_clean(block, min_coverage, F.col("text")))
    return docs


def document_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
