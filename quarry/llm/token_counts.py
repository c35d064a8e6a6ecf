"""Number of tokens of every text, without writing the tokens.

Most of a text consists of a few thousand frequent words. Their lengths in
tokens are looked up in a table that every task gets as a broadcast; the other
words are encoded where they occur and remembered by the Python worker. So the
words of the texts are never shuffled.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import vocabulary_path
from quarry.llm.common_rows import is_common
from quarry.llm.pretokens import VOCABULARY, ByteLevelEncoder, byte_level_encoder, pretokens
from quarry.operators.sizing import materialize
from quarry.sources.tables import table

CONTEXT_TOKENS = 512

FREQUENT = 50_000  # entries of the broadcast table, each of at most LONGEST characters
LONGEST = 40
LEAST_SHARE = 1 / 200_000  # of a task's words that a word must make up to be reported as frequent
COUNTED = 400_000  # different words that a task counts at once
REMEMBERED = 200_000  # other words whose lengths a worker keeps


class Lengths(dict):
    """Lengths in tokens of the pieces of texts: the given ones, and others as they are asked for."""

    def __init__(self, frequent: dict[str, int], encoder: ByteLevelEncoder) -> None:
        super().__init__(frequent)
        self.encoder = encoder
        self.remembered = functools.lru_cache(REMEMBERED)(self.encoded)

    def encoded(self, piece: str) -> int:
        return len(self.encoder.encode_part(piece))

    def __missing__(self, piece: str) -> int:
        return self.remembered(piece) if len(piece) <= LONGEST else self.encoded(piece)

    def of_text(self, text: str) -> int:
        return sum(1 if special else sum(map(self.__getitem__, pretokens(part)))
                   for part, special in self.encoder.parts(text))


def frequent_lengths(texts: DataFrame, path: str, most: int = FREQUENT) -> dict[str, int]:
    """Length in tokens of up to ``most`` of the words that are frequent in all of ``texts``.

    Every task counts its own words and reports those that make up a
    noticeable share of them, so the counts added up are few. Which words
    are in the table decides only how fast a length is found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, words, total = byte_level_encoder(path), Counter(), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for part, special in encoder.parts(text or ""):
                    pieces = [] if special else pretokens(part)
                    words.update(pieces)
                    total += len(pieces)
                    if len(words) > COUNTED:
                        words = Counter(dict(words.most_common(COUNTED // 4)))
        least = max(1, total * LEAST_SHARE)
        often = {w: n for w, n in words.items() if n > least and len(w) <= LONGEST}
        yield pa.RecordBatch.from_arrays(
            [pa.array(often.keys(), pa.string()), pa.array(often.values(), pa.int64())], ["word", "n"])

    reported = materialize(
        texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "frequent-words")
    words = [r["word"] for r in reported.where(is_common(reported, most)).select("word").collect()]
    return {w: len(byte_level_encoder(path).encode_part(w)) for w in words}


def count_tokens(docs: DataFrame, path: str, text: str = "text", most: int = FREQUENT) -> DataFrame:
    """``docs`` with ``n_bytes`` of the text in UTF-8 and its ``n_tokens``.

    A null text counts as empty. The strings of special tokens count as one
    token each. The tokenizer file must be at ``path`` on every machine.
    Columns of ``docs`` named like the new ones are replaced. ``most`` words
    are looked up in the broadcast table at most.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs.select(text), path, most))

    @F.pandas_udf("long")
    def length(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = Lengths(frequent.value, byte_level_encoder(path))
        for texts in parts:
            yield pd.Series(map(lengths.of_text, texts), dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": length(whole)})


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document, and whether it exceeds the context of a small model."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary_path(name=VOCABULARY)).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
