"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that stand together in no vocabulary token can never
end up in one token, so a text may be cut between them for certain. The
fragments are encoded independently, many at a time: each round finds every
fragment's best merge and applies it in all fragments at once. Each different
word of a task is encoded once, and documents are put together from words.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from quarry.llm.pretokens import byte_letters
from quarry.sources.tables import table

VOCABULARY = "word_bpe_49k.json"
NEVER = np.int64(1 << 40)
CACHED_WORDS = 200_000
CACHED_CHARS = 4_000_000
PIECE_CHARS = 2_000_000

# Characters whose case, class and normal form are the same in every Unicode version.
COMMON = re.compile("[\t\n\r -~¡¿«»À-ÿ‘’“”–—…€]*")
COMMON_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


class WordEncoder:
    """Encodes words with the merges of a tokenizer file whose tokens mark word ends."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        vocab, merges = model["vocab"], model["merges"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        if len({a.removesuffix(self.end) + b for a, b in merges}) != len(merges):
            raise ValueError("every merge of the vocabulary must make a token of its own")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = text
        letters = byte_letters()
        self.byte_id = np.array([vocab[c] for c in letters], np.int64)
        self.last_id = np.array([vocab[c + self.end] for c in letters], np.int64)
        key = np.array([(vocab[a] << 20) + vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a.removesuffix(self.end) + b] for a, b in merges], np.int64)
        self.order = np.argsort(key)
        self.keys, self.made = np.append(key[self.order], NEVER), made
        self.joined = self._joined_bytes(vocab, {c: b for b, c in enumerate(letters)})
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def _joined_bytes(self, vocab: dict[str, int], byte_of: dict[str, int]) -> np.ndarray:
        """Whether two bytes stand together in a token, by: the second ends a word, first, second."""
        out = np.zeros((2, 256, 256), bool)
        for token in vocab:
            ends = bool(self.end) and token.endswith(self.end) and token != self.end
            data = [byte_of[c] for c in (token.removesuffix(self.end) if ends else token) if c in byte_of]
            for k in range(len(data) - 1):
                out[int(ends and k == len(data) - 2), data[k], data[k + 1]] = True
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 20) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, np.append(self.order, 0)[at], NEVER)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and the number of ids of each."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), sizes)
        last = np.zeros(len(raw), bool)
        last[np.cumsum(sizes) - 1] = True
        ids = np.where(last, self.last_id[raw], self.byte_id[raw])
        cut = np.ones(len(raw), bool)  # a fragment begins here
        cut[1:] = last[:-1] | ~self.joined[last[1:].astype(np.int8), raw[:-1], raw[1:]]
        place = np.arange(len(raw))
        fragment = np.cumsum(cut)
        rank = np.full(len(raw), NEVER)
        inner = np.flatnonzero(~cut[1:])
        rank[inner] = self._ranks(ids[inner], ids[inner + 1])
        done_ids, done_places = [], []
        while len(ids):
            begins = np.flatnonzero(np.diff(fragment, prepend=-1))
            best = np.minimum.reduceat(rank, begins)
            lengths = np.diff(begins, append=len(ids))
            open_ = np.repeat(best < NEVER, lengths)
            if not open_.all():
                done_ids.append(ids[~open_])
                done_places.append(place[~open_])
                best = np.repeat(best, lengths)[open_]
                ids, place, fragment, rank = ids[open_], place[open_], fragment[open_], rank[open_]
                if not len(ids):
                    break
            else:
                best = np.repeat(best, lengths)
            merge = np.flatnonzero(rank == best)
            # In a run such as "aaa" the pairs overlap: every second one counts, from the left.
            run = np.cumsum(np.diff(merge, prepend=-2) != 1)
            first = np.flatnonzero(np.diff(run, prepend=0))
            merge = merge[(np.arange(len(merge)) - first[run - 1]) % 2 == 0]
            ids[merge] = self.made[rank[merge]]
            stay = np.ones(len(ids), bool)
            stay[merge + 1] = False
            at = merge - np.arange(len(merge))  # the merged tokens' places among those that stay
            ids, place, fragment, rank = ids[stay], place[stay], fragment[stay], rank[stay]
            for k in (at, at[at > 0] - 1):
                pair = k[k + 1 < len(ids)]
                same = fragment[pair] == fragment[pair + 1]
                rank[k] = NEVER
                pair = pair[same]
                rank[pair] = self._ranks(ids[pair], ids[pair + 1])
        if not done_ids:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        ids, place = np.concatenate(done_ids), np.concatenate(done_places)
        ids = ids[np.argsort(place, kind="stable")]
        return ids, np.bincount(word[place], minlength=len(words))

    def decode(self, ids: list[int]) -> str:
        """Tokens as the vocabulary writes them, with spaces between."""
        return " ".join(map(self.tokens.__getitem__, ids))


class _Index(dict):
    """Numbers new keys in the order in which they are asked for."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


class TextEncoder:
    """Encodes whole texts, remembering the ids of words up to ``CACHED_WORDS`` and ``CACHED_CHARS``."""

    def __init__(self, path: str) -> None:
        self.words = WordEncoder(path)
        self.library = Tokenizer.from_file(path)
        self.byte_of = {c: b for b, c in enumerate(byte_letters())}
        self._forget()

    def _forget(self) -> None:
        self.index, self.chars = _Index(), 0
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _split(self, text: str) -> list:
        """Words of a text: strings, or bytes where the tokenizer's own rules had to part them."""
        if COMMON.fullmatch(text) and not ("<|" in text and self.words.specials.search(text)):
            return COMMON_WORDS.findall(text.lower())
        out, at = [], 0
        for found in [*self.words.specials.finditer(text), None]:
            part = text[at:found.start() if found else None]
            normal = self.library.normalizer.normalize_str(part)
            for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal):
                out.append(bytes(self.byte_of[c] for c in piece))
            if found:
                out.append(self.words.special[found[0]])
                at = found.end()
        return out

    def _learn(self) -> None:
        new = list(itertools.islice(self.index, len(self.counts), None))
        plain = [w if isinstance(w, bytes) else w.encode() if isinstance(w, str) else b"" for w in new]
        self.chars += sum(map(len, plain))
        ids, counts = self.words.encode(plain)
        for i, w in enumerate(new):
            if isinstance(w, int):
                ids = np.insert(ids, counts[:i].sum(), w)
                counts[i] = 1
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
        self.ids = np.append(self.ids, ids.astype(np.int32))
        self.counts = np.append(self.counts, counts)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; null counts as empty."""
        for group in _groups(texts):
            if len(self.index) > CACHED_WORDS or self.chars > CACHED_CHARS:
                self._forget()
            split = [self._split(x or "") for x in group]
            which = [np.fromiter(map(self.index.__getitem__, x), np.int64, len(x)) for x in split]
            if len(self.index) > len(self.counts):
                self._learn()
            for at in which:
                n = self.counts[at]
                begins = np.cumsum(n) - n
                yield self.ids[np.repeat(self.starts[at] - begins, n) + np.arange(n.sum())]


def _groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Successive texts of about ``PIECE_CHARS`` characters together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size > PIECE_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker."""
    return TextEncoder(path)


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by its ``ids`` and their decoded form ``decoded``.

    A null or empty text has no ids. The tokenizer file must be at ``path`` on
    every machine. A column of ``docs`` named like a new one is replaced. Rows
    leave the task in groups of about ``PIECE_CHARS`` characters, so its memory
    does not depend on the number of rows in a batch.
    """
    others = [c for c in docs.columns if c not in (text, "ids", "decoded")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in batches:
            at = 0
            for group in _groups(batch.column(text).to_pylist()):
                ids = list(encoder.encode(group))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [batch.column(c).slice(at, len(group)) for c in others]
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32())))
                columns.append(pa.array([encoder.words.decode(x.tolist()) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*others, "ids", "decoded"])
                at += len(group)

    schema = StructType([docs.schema[c] for c in others])
    schema = schema.add("ids", ArrayType(IntegerType())).add("decoded", StringType())
    return docs.select(*others, text).mapInArrow(encode, schema)


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, number of ids, and SHA-256 of the ids and of the decoded text, without storing either."""

    def digest(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(path)
        for texts in parts:
            yield pd.DataFrame([
                (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                 hashlib.sha256(encoder.words.decode(ids.tolist()).encode()).hexdigest())
                for ids in encoder.encode(texts.tolist())], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    of = F.pandas_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", of("text").alias("e")).select("doc_id", "e.*")


def document_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and decoded text."""
    return encoding_digests(table(spark, root, "documents"), vocabulary_path())
