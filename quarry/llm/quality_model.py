"""Quality classifier: kernel ridge regression on document statistics.

Random Fourier features turn a few statistics of a text into an approximation
of a Gaussian kernel. The ridge weights come from normal equations that each
task sums over its own rows, so the driver solves one small system whatever
the number of labelled documents. Isotonic regression then maps the raw score
to the share of good documents seen at that score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sizing import materialize
from quarry.sources.tables import table

FEATURES = 192
BANDWIDTH = 3.0
RIDGE = 1e-3
GOOD = 0.7
SCORE_STEPS = 1000  # raw scores are grouped in steps of 1 / SCORE_STEPS for calibration

ASCII_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
CALM = bytes(c for c in range(128) if chr(c) not in ".,;:'\"-()")
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
N_STATISTICS = 10


def statistics(text: str | None) -> list[float]:
    """Statistics of one whole text; null and empty texts give zeros."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return [0.0] * N_STATISTICS
    data = text.encode("utf-8", "replace")
    chars = len(text)
    lines = [x for x in text.split("\n") if x]
    symbols = len(data) - len(data.translate(None, ASCII_SYMBOLS))
    plain = len(data.translate(None, CALM)) - len(data.translate(None, bytes(range(128))))
    digits = len(data) - len(data.translate(None, b"0123456789"))
    return [
        float(np.log1p(n)),
        sum(map(len, words)) / n,
        min(1.0, (symbols - plain) / n),
        min(1.0, plain / n),
        len(UPPER.findall(text)) / chars,
        digits / chars,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        float(np.log1p(n / max(1, len(lines)))),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random features, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw_at: np.ndarray
    score_at: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = _features((stats - self.mean) / self.scale) @ self.weights
        return np.interp(raw, self.raw_at, self.score_at)


def _features(x: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, with a constant column."""
    rng = np.random.default_rng(11)
    w = rng.normal(size=(N_STATISTICS, FEATURES)) / BANDWIDTH
    b = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.cos(x @ w + b) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])


def isotonic(at: np.ndarray, share: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Non-decreasing fit to ``share`` in the order of ``at``, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for value, w in zip(share[np.argsort(at, kind="stable")], weight[np.argsort(at, kind="stable")], strict=True):
        blocks.append([value, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, w, n = blocks.pop()
            blocks[-1] = [(blocks[-1][0] * blocks[-1][1] + value * w) / (blocks[-1][1] + w),
                          blocks[-1][1] + w, blocks[-1][2] + n]
    return np.concatenate([np.full(int(n), value) for value, _, n in blocks])


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality") -> QualityModel | None:
    """Fit on every document that has a label of 0 or 1; None when there is none.

    Labels join on statistics, not on texts. A key that is repeated on either
    side counts as often as the join gives it.
    """

    def measured(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([statistics(x) for x in texts])

    measure = F.pandas_udf(measured, "array<double>")
    stats = docs.select(F.col(key).alias("k"), measure(F.col(text)).alias("x"))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("k"), F.col(label).cast("double").alias("y"))
    rows = materialize(stats.join(known, "k").select("x", "y"), "quality-statistics")

    columns = [F.col("x")[i] for i in range(N_STATISTICS)]
    moments = rows.agg(F.count("*"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not moments[0]:
        return None
    mean = np.array(moments[1:N_STATISTICS + 1])
    scale = np.maximum(np.array(moments[N_STATISTICS + 1:]), 1e-6)
    size = FEATURES + 1

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for pdf in batches:
            if len(pdf):
                z = _features((np.vstack(pdf["x"]) - mean) / scale)
                total += z.T @ np.hstack([z, pdf["y"].to_numpy()[:, None]])
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = rows.mapInPandas(normal_equations, "cell int, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).toPandas()
    system = np.zeros(size * (size + 1))
    system[cells["cell"]] = cells["value"]
    system = system.reshape(size, size + 1)
    weights = np.linalg.solve(system[:, :size] + RIDGE * moments[0] * np.eye(size) / size, system[:, size])

    def raw(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in parts:
            score = _features((np.vstack(x) - mean) / scale) @ weights
            yield pd.Series(np.round(np.clip(score, -1, 2) * SCORE_STEPS).astype(int))

    steps = rows.select(F.pandas_udf(raw, "int")("x").alias("step"), "y").groupBy("step").agg(
        F.avg("y").alias("share"), F.count("*").alias("n")).toPandas().sort_values("step")
    fitted = isotonic(steps["step"].to_numpy(), steps["share"].to_numpy(), steps["n"].to_numpy(float))
    return QualityModel(mean, scale, weights, steps["step"].to_numpy() / SCORE_STEPS, fitted)


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """Score of a whole text, 0 to 1; 0.5 for every text when nothing was learned."""
    if model is None:
        return F.lit(0.5)

    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            stats = np.array([statistics(x) for x in texts]).reshape(-1, N_STATISTICS)
            yield pd.Series(model.score(stats))

    return F.pandas_udf(score, "double")(text)


def learning_rows(docs: DataFrame) -> DataFrame:
    """Documents whose labels may be learned; the others measure the model."""
    return docs.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the classifier, fitted on their labels, does not reject.

    Without any label nothing is known against a document, and all stay.
    Nulls, repeated rows and further columns pass through unchanged.
    """
    model = fit_quality(learning_rows(docs), labels)
    return docs if model is None else docs.where(quality_score(model, F.col("text")) >= GOOD)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated quality score of every document, with the held-out ones marked."""
    docs = table(spark, root, "documents")
    model = fit_quality(learning_rows(docs), table(spark, root, "labels"))
    scored = docs.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
        quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
