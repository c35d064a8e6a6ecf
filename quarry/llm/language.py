"""Language identification with high-dimensional random letter vectors.

Each letter has a random vector of +1 and -1. A letter trigram is bound from
its three letter vectors, permuted (rotated) by their place and multiplied; a
text is the sum, or bundle, of its trigrams, and so is a language over all of
its training texts. The predicted language is the one whose bundle has the
largest cosine with the text's.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table

DIMENSIONS = 512
SYMBOLS = 64  # 0 is any character that is no letter, 1-26 are a-z, the rest is shared by all other letters
PIECE_CHARS = 1_000_000
UNKNOWN = "und"


@functools.cache
def symbol_table() -> np.ndarray:
    """Symbol of every code point."""
    out = np.zeros(0x110000, np.uint8)
    for cp in range(0x110000):
        c = chr(cp)
        if c.isalpha():
            out[cp] = cp - 96 if "a" <= c <= "z" else 27 + cp % (SYMBOLS - 27)
    return out


@functools.cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols' vectors, rotated for the first, second and third place."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return np.roll(base, 2, 1), np.roll(base, 1, 1), base


def _pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str], str, str]]:
    """Texts in groups of about ``PIECE_CHARS`` characters, with the letters before and after each group.

    A longer text comes in several parts; the letters around a part are then its neighbours in the text.
    """
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        if len(text) > PIECE_CHARS:
            for at in range(0, len(text), PIECE_CHARS):
                end = at + PIECE_CHARS
                before, after = text[max(0, at - 1):at].lower(), text[end:end + 1].lower()
                yield [i], [text[at:end]], before[-1:] or " ", after[:1] or " "
            continue
        if parts and held + len(text) > PIECE_CHARS:
            yield owners, parts, " ", " "
            owners, parts, held = [], [], 0
        if text:
            owners.append(i)
            parts.append(text)
            held += len(text) + 1
    if parts:
        yield owners, parts, " ", " "


def bundles(texts: list[str], groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum of the trigram vectors of each group's texts, one row per group."""
    first, second, third = letter_vectors()
    out = np.zeros((n_groups, DIMENSIONS), np.float32)
    for owners, parts, before, after in _pieces(texts):
        joined = before + " ".join(parts).lower() + after
        s = symbol_table()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int32)
        lengths = np.fromiter((len(p.lower()) + 1 for p in parts), np.int64, len(parts))
        owner = np.repeat(np.arange(len(parts)), lengths)
        middle = s[1:-1]
        inside = middle > 0
        code = ((s[:-2] * SYMBOLS + middle) * SYMBOLS + s[2:])[inside]
        seen = np.zeros(SYMBOLS**3, bool)
        seen[code] = True
        grams = np.flatnonzero(seen)
        if not len(grams):
            continue
        place = np.zeros(SYMBOLS**3, np.int32)
        place[grams] = np.arange(len(grams))
        part_group, which = np.unique(groups[np.asarray(owners)], return_inverse=True)
        cells = which[owner[: len(middle)][inside]] * len(grams) + place[code]
        counts = np.bincount(cells, minlength=len(part_group) * len(grams)).reshape(len(part_group), -1)
        vectors = first[grams // SYMBOLS**2] * second[grams // SYMBOLS % SYMBOLS] * third[grams % SYMBOLS]
        out[part_group] += counts.astype(np.float32) @ vectors
    return out


@dataclass(frozen=True)
class LanguageProfiles:
    """Unit-length bundle of each learned language."""

    names: tuple[str, ...]
    vectors: np.ndarray


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageProfiles:
    """Bundle all texts of each language; rows without a language are ignored.

    Each task sums its own texts, so one row per language, dimension and task
    is shuffled, and the driver gets one row per language and dimension.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for pdf in batches:
            names, group = np.unique(pdf["lang"].to_numpy(str), return_inverse=True)
            for name, vector in zip(names, bundles(pdf["text"].tolist(), group, len(names)), strict=True):
                total[str(name)] = total.get(str(name), 0) + vector.astype(np.float64)
        for name, vector in total.items():
            yield pd.DataFrame({"lang": name, "dim": np.arange(DIMENSIONS), "value": vector})

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna().mapInPandas(
        partial, "lang string, dim int, value double").groupBy("lang", "dim").agg(F.sum("value").alias("value"))
    found = rows.toPandas()
    names = tuple(sorted(found["lang"].unique()))
    vectors = np.zeros((len(names), DIMENSIONS))
    vectors[[names.index(x) for x in found["lang"]], found["dim"]] = found["value"]
    return LanguageProfiles(names, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def predict_language(docs: DataFrame, profiles: LanguageProfiles, key: str = "doc_id",
                     text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the ``keep`` columns, ``lang_pred`` and the cosine as ``score`` (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when nothing was learned. Equal cosines go to the first name in
    alphabetical order. Other columns of ``docs`` are not read.
    """

    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            own = bundles([x or "" for x in texts], np.arange(len(texts)), len(texts))
            length = np.linalg.norm(own, axis=1)
            if not profiles.names:
                length[:] = 0
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            else:
                cosine = own @ profiles.vectors.T / np.maximum(length, 1e-9)[:, None]
                best = cosine.argmax(1)
                score = np.clip(cosine.max(1), 0, 1)
            known = length > 0
            yield pd.DataFrame({
                "lang_pred": [profiles.names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
                "score": np.where(known, score, 0.0)})

    of = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.select(key, *keep, of(F.col(text)).alias("_p")).select(key, *keep, "_p.lang_pred", "_p.score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return predict_language(docs, profiles, keep=("held_out",))
