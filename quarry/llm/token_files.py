"""Compressed files of token ids.

Documents are encoded in the order of their ids and stored as Parquet files of
segments. A segment holds some successive documents: their ids and lengths,
the share of each id, and all their tokens as range-coded, checksummed blocks
(``id_coder``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import vocabulary_path
from quarry.llm.id_coder import BLOCK_IDS, decode_ids, encode_ids, id_shares
from quarry.llm.pretokens import VOCABULARY, byte_level_encoder
from quarry.operators.sizing import work_dir
from quarry.sources.tables import table

END_OF_DOCUMENT = 0
SEGMENT_IDS = 4_000_000

SEGMENT = ("part int, segment int, doc_ids array<string>, lengths array<long>, n_ids long, "
           "symbols array<int>, shares array<int>, block_lengths array<int>, block_sums array<long>, blocks array<binary>")


def write_token_files(docs: DataFrame, folder: str, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts to ``folder``, ascending by ``key``.

    Each document ends with the id 0; a null or empty text has only that. Rows
    that repeat a key are stored one after another, ordered by text; those
    without a key come first.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = byte_level_encoder(path), TaskContext.get().partitionId()
        names, ids, size, segment = [], [], 0, 0
        for pdf in batches:
            for name, own in zip(pdf["name"], map(encoder.encode, pdf["t"]), strict=True):
                names.append(name)
                ids.append(np.append(own, END_OF_DOCUMENT))
                size += len(ids[-1])
                if size >= SEGMENT_IDS:
                    yield _segment(part, segment, names, ids)
                    names, ids, size, segment = [], [], 0, segment + 1
        if names:
            yield _segment(part, segment, names, ids)

    # Ids travel as strings: pandas would turn whole numbers beside a null into floating point.
    rows = docs.select(F.col(key).alias("k"), F.col(key).cast("string").alias("name"), F.col(text).alias("t"))
    rows.repartitionByRange("k").sortWithinPartitions("k", "t").select("name", "t").mapInPandas(
        encode, SEGMENT).write.parquet(folder)


def _segment(part: int, segment: int, names: list, ids: list[np.ndarray]) -> pd.DataFrame:
    flat = np.concatenate(ids)
    symbols, shares = id_shares(flat)
    blocks, sums = encode_ids(flat, symbols, shares)
    lengths = np.minimum(BLOCK_IDS, len(flat) - BLOCK_IDS * np.arange(len(blocks)))
    return pd.DataFrame([(part, segment, names, [len(x) for x in ids], len(flat), symbols, shares, lengths, sums, blocks)],
                        columns=[x.split()[0] for x in SEGMENT.split(", ")])


def read_token_files(spark: SparkSession, folder: str, columns: str, of_document, key_type: str = "long") -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens`` and what ``of_document(ids)`` gives.

    ``start`` is the number of ids before the document in all files. It comes
    from the segments' sizes, which are read without the tokens. ``key_type``
    is the type of the ids, which are stored as strings.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                flat = decode_ids(list(row.blocks), list(row.block_lengths), list(row.block_sums), row.symbols, row.shares)
                ends = np.cumsum(row.lengths)
                yield pd.DataFrame({
                    "part": row.part, "segment": row.segment, "doc_id": row.doc_ids, "inside": ends - row.lengths,
                    "n_tokens": row.lengths, "value": [of_document(x) for x in np.split(flat, ends[:-1])]})

    stored = spark.read.schema(SEGMENT).parquet(folder)
    sizes = stored.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    begins = sizes.join(parts, "part").select("part", "segment", (within + F.col("part_start")).alias("begin"))
    documents = stored.mapInPandas(
        decode, f"part int, segment int, doc_id string, inside long, n_tokens long, value {columns}")
    return documents.join(begins, ["part", "segment"]).select(
        F.col("doc_id").cast(key_type).alias("doc_id"), (F.col("begin") + F.col("inside")).alias("start"), "n_tokens", "value")


def ids_checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents, and list the documents read back from them."""
    folder = work_dir(spark, "token-files")
    write_token_files(table(spark, root, "documents"), folder, vocabulary_path(name=VOCABULARY))
    return read_token_files(spark, folder, "long", ids_checksum).withColumnRenamed("value", "ids_crc32")
