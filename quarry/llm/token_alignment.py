"""Which tokens of two tokenizers cover the same text.

Every document is encoded by a byte-level vocabulary (A) and by one of pieces
(B). The start of each token is looked up among the tokens of the other side,
which gives all overlapping pairs; pairs that also end at the same byte are
links, and the links cut the document into the smallest groups of tokens that
cover the same bytes on both sides.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from quarry.llm.bpe import vocabulary_path
from quarry.llm.common_rows import MOST, join_counted
from quarry.llm.pretokens import VOCABULARY, byte_level_encoder, sections
from quarry.operators.sizing import materialize
from quarry.sources.tables import table

PIECES = "piece_bpe_32k.model"
SPACE_LETTER = "▁"  # stands for a space in pieces
BATCH_CHARS = 500_000  # characters that are aligned at once


class PieceEncoder:
    """Piece ids of texts that begin with a space, as sentencepiece gives them.

    Texts of characters with at most two bytes are encoded by tiktoken, which
    is faster. It joins bytes, not characters, so it is given the characters
    as the first merges.
    """

    def __init__(self, path: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        model, n = self.library, self.library.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        if any(SPACE_LETTER in p.lstrip(SPACE_LETTER) for p in pieces):
            raise ValueError("pieces of the vocabulary must not go beyond a word")
        self.bytes_of = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace(SPACE_LETTER, " ").encode()
                         for i, p in enumerate(pieces)]
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        letters = {c: i for i in plain if len(c := self.bytes_of[i].decode()) == 1 and len(self.bytes_of[i]) < 3}
        common = "".join(map(re.escape, letters))
        self.common = re.compile(f"[\0-\x7f{common}]*")
        merged = [i for i in plain if len(pieces[i]) > 1 and self.common.fullmatch(self.bytes_of[i].decode())]
        merged.sort(key=model.get_score, reverse=True)
        id_of = {self.bytes_of[i]: i for i in letters.values()}
        for i in [*filter(model.is_byte, range(n)), *merged]:
            id_of.setdefault(self.bytes_of[i], i)
        self.fast = tiktoken.Encoding("common", pat_str=" *[^ ]+| +", special_tokens={},
                                      mergeable_ranks={b: rank for rank, b in enumerate(id_of)})
        self.ids = np.array(list(id_of.values()), np.int32)

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of a text; null if they do not give its bytes."""
        if self.common.fullmatch(text):
            return self.ids[self.fast.encode_to_numpy(text)]
        ids = self.library.encode(text[1:], num_threads=1) if len(text) > 1 else []
        exact = b"".join(map(self.bytes_of.__getitem__, ids)) == text.encode()
        return np.array(ids, np.int32) if exact else None


class Side(NamedTuple):
    """What one tokenizer's ids stand for: their number of bytes, and how they are written inside and at the end of a group."""

    sizes: np.ndarray
    inner: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, bytes_of: dict[int, bytes], end: str) -> Side:
        n = max(bytes_of) + 1
        return cls(np.array([len(bytes_of.get(i, b"")) for i in range(n)]),
                   np.array([f"{i}," for i in range(n)], object), np.array([f"{i}{end}" for i in range(n)], object))


class Aligner:
    """Both encoders of a Python worker."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a, self.b = byte_level_encoder(path_a, specials_are_text=True), PieceEncoder(path_b)
        self.sides = Side.of(self.a.bytes_of, "|"), Side.of(dict(enumerate(self.b.bytes_of)), ";")

    def align(self, texts: list[str]) -> list[tuple[int, int, str, np.ndarray] | None]:
        """Per text that begins with a space: number of A and B tokens, its groups, and its links as id pairs."""
        pieces = [self.b.encode(x) for x in texts]
        good = [i for i, ids in enumerate(pieces) if ids is not None]
        out: list = [None] * len(texts)
        if not good:
            return out
        ids = [self.a.encode(texts[i]) for i in good], [pieces[i] for i in good]
        counts = [np.array([len(x) for x in side]) for side in ids]
        ids = [np.concatenate(side) for side in ids]
        a, b = (_tokens(name, *x) for name, x in zip("ab", zip(ids, counts, self.sides, strict=True), strict=True))
        columns = ["a", "b", "a_end", "b_end"]
        overlaps = [pd.merge_asof(x, y, on="start", by="document")[columns].to_numpy() for x, y in ((a, b), (b, a))]
        links = np.concatenate([x[x[:, 2] == x[:, 3], :2] for x in overlaps])
        links = links[np.argsort(links[:, 0], kind="stable")]
        links = links[np.diff(links[:, 0], prepend=-1) > 0]  # tokens that also start together were found twice
        written = self._written(ids, links)
        edges = [np.cumsum([0, *n]) for n in counts]
        cuts = np.searchsorted(links[:, 0], edges[0])
        pairs = ids[0][links[:, 0]].astype(np.int64) << 32 | ids[1][links[:, 1]]
        for k, i in enumerate(good):
            groups = "".join(written[edges[0][k] + edges[1][k]:edges[0][k + 1] + edges[1][k + 1]].tolist())
            out[i] = int(counts[0][k]), int(counts[1][k]), groups[:-1], pairs[cuts[k]:cuts[k + 1]]
        return out

    def _written(self, ids: list[np.ndarray], links: np.ndarray) -> np.ndarray:
        """All ids as text, group after group: first those of A, then those of B."""
        out = np.empty(len(ids[0]) + len(ids[1]), object)
        before = np.append([0], links[:-1, 1] + 1)  # B tokens before each group
        upto = links[:, 0] + 1  # A tokens up to the end of each group
        for side, own, other in ((0, links[:, 0], before), (1, links[:, 1], upto)):
            sizes = np.diff(own, prepend=-1)
            text = self.sides[side].inner[ids[side]]
            text[own] = self.sides[side].last[ids[side][own]]
            out[np.arange(len(text)) + np.repeat(other, sizes)] = text
        return out


def _tokens(name: str, ids: np.ndarray, counts: np.ndarray, side: Side) -> pd.DataFrame:
    """One row per token: its document, its place in the batch, and where its bytes start and end there."""
    ends = np.cumsum(side.sizes[ids])
    return pd.DataFrame({"document": np.repeat(np.arange(len(counts)), counts), "start": ends - side.sizes[ids],
                         f"{name}_end": ends, name: np.arange(len(ids))})


@functools.cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(path_a, path_b)


def align_tokens(docs: DataFrame, path_a: str, path_b: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the aligned tokens of a space and the text.

    New columns: ``n_a`` and ``n_b``, the numbers of tokens; ``groups``, such
    as ``a1,a2|b1;a3|b2,b3``; and ``links``, one number for each A and B token
    that end together, A's id in the upper 32 bits. A null or empty text has
    no tokens, nor has one that the pieces do not give back exactly. Strings
    of special tokens are ordinary text. Columns of ``docs`` named like new
    ones are replaced. Both files must be at their paths on every machine.
    """
    new = ["n_a", "n_b", "groups", "links"]
    others = [c for c in docs.columns if c not in (text, *new)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(path_a, path_b)
        for batch in batches:
            for at, texts in _groups(batch.column(text).to_pylist()):
                parts = [list(sections(" " + x)) if x else [] for x in texts]
                found = _aligned(both, [p for own in parts for p in own])
                rows = []
                for own in parts:
                    done = [next(found) for _ in own]
                    done = [] if None in [d and d[0] for d in done] else done
                    rows.append((sum(d[0] for d in done), sum(d[1] for d in done), ";".join(d[2] for d in done),
                                 np.concatenate([np.zeros(0, np.int64), *(d[3] for d in done)])))
                n_a, n_b, groups, links = zip(*rows, strict=True)
                ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at, len(texts)) for c in others), pa.array(n_a, pa.int64()),
                     pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(links)))], [*others, *new])

    schema = StructType([docs.schema[c] for c in others]).add("n_a", LongType()).add("n_b", LongType())
    schema = schema.add("groups", StringType()).add("links", ArrayType(LongType()))
    return docs.select(*others, text).mapInArrow(align, schema)


def _groups(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Successive texts of about ``BATCH_CHARS`` characters together, with the place of the first."""
    at = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > BATCH_CHARS or i == len(texts) - 1:
            yield at, texts[at:i + 1]
            at, size = i + 1, 0


def _aligned(both: Aligner, texts: list[str]) -> Iterator[tuple[int, int, str, np.ndarray] | None]:
    for _, group in _groups(texts):
        yield from both.align(group)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, how often it occurs in all of ``aligned``, and whether that is the most of its B id."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF)))
    return counts.select("link", "n", (F.col("n") == most).alias("is_best"))


def add_link_statistics(aligned: DataFrame, common_pairs: int = MOST) -> DataFrame:
    """``aligned`` without ``links``, with their number, how many are the best of their B id, and the sum of their counts.

    The counts of the commonest links are broadcast. Only links beyond them
    are shuffled, and none of those is frequent.
    """
    rows = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = materialize(link_counts(rows), "link-counts")
    links = join_counted(rows.select("row", F.explode("links").alias("link")), counts, ["link"], common_pairs)
    sums = links.groupBy("row").agg(
        F.count("*").alias("n_links"), F.count_if("is_best").alias("n_best"), F.sum("n").alias("count_sum"))
    return rows.drop("links", *sums.columns[1:]).join(sums, "row", "left").drop("row").fillna(0, sums.columns[1:])


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How well the tokens of two vocabularies match in every document, with a digest of its groups."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, vocabulary_path(name=VOCABULARY), vocabulary_path(name=PIECES))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = add_link_statistics(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"))
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        "groups_sha256")
