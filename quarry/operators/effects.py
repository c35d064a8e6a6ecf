"""Least squares with an effect for every value of several columns.

One aggregate sums up the training rows by the combinations of values that
occur in them. These sums hold all that the normal equations need, and there
are about as many as the model has effects. So the rows are read once, and the
solver's iterations touch the sums only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import broadcast_if_small

TOLERANCE = 1e-12
ITERATIONS = 10_000
MODEL = "feature string, value string, effect double"


def fit_effects(train: DataFrame, categories: list[str], numeric: list[str], label: str, penalty: float = 1.0) -> DataFrame:
    """The model: ``feature, value, effect``, one row per value of each category.

    ``label`` is the sum of an intercept, an effect of each category's value,
    and a slope times each numeric column. The fit minimises the squared
    errors plus ``penalty`` times the squares of all effects and slopes.
    Slopes and the intercept have no ``value``. A null category has no effect.
    """
    products = [(a, b) for i, a in enumerate(numeric) for b in [*numeric[i:], label]]
    groups = train.groupBy(*categories).agg(
        F.count("*").alias("_n"), *[F.sum(c).alias(f"_{c}") for c in [*numeric, label]],
        *[F.sum(F.col(a) * F.col(b)).alias(f"_{a}_{b}") for a, b in products]).toPandas()
    codes, names = zip(*(pd.factorize(groups[c]) for c in categories), strict=True)
    n, sums = groups["_n"].to_numpy(float), groups[[f"_{c}" for c in numeric]].to_numpy(float)
    total = {pair: groups[f"_{pair[0]}_{pair[1]}"].sum() for pair in products}
    cross = np.array([[total.get((a, b), total.get((b, a))) for b in numeric] for a in numeric], float).reshape(len(numeric), len(numeric))
    sizes = [1, *map(len, names), len(numeric)]
    cuts = np.cumsum(sizes)[:-1]

    def spread(per_group: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        """Sums over the rows of each effect."""
        own = [np.bincount(c + 1, per_group, size + 1)[1:] for c, size in zip(codes, sizes[1:], strict=False)]
        return np.concatenate([[per_group.sum()], *own, slopes])

    def normal(x: np.ndarray) -> np.ndarray:
        level, *effects, slopes = np.split(x, cuts)
        level = level + sum(np.append(e, 0)[c] for e, c in zip(effects, codes, strict=True))
        out = spread(n * level + sums @ slopes, sums.T @ level + cross @ slopes) + penalty * x
        out[0] -= penalty * x[0]
        return out

    right = spread(groups[f"_{label}"].to_numpy(float), np.array([total[a, label] for a in numeric], float))
    scale = spread(n, np.diag(cross)) + penalty
    found = _conjugate_gradients(normal, right, np.maximum(scale, 1e-300))
    features = np.repeat(["intercept", *categories, ""], sizes).tolist()
    features[len(features) - len(numeric):] = numeric
    values = [None, *(str(v) for own in names for v in own), *[None] * len(numeric)]
    return train.sparkSession.createDataFrame(list(zip(features, values, found.tolist(), strict=True)), MODEL)


def _conjugate_gradients(product, right: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Solve ``product(x) = right`` for a symmetric, positive product whose diagonal is about ``scale``."""
    x = np.zeros_like(right)
    rest = right.copy()
    step = near = rest / scale
    size = rest @ near
    goal = size * TOLERANCE**2
    for _ in range(ITERATIONS):
        if size <= goal:
            break
        along = product(step)
        length = size / (step @ along)
        x, rest = x + length * step, rest - length * along
        near = rest / scale
        size, before = rest @ near, size
        step = near + size / before * step
    return x


def predict_effects(model: DataFrame, rows: DataFrame, categories: list[str], numeric: list[str]) -> DataFrame:
    """``rows`` with ``prediction``; a value that the model does not know has no effect."""
    fixed = {r["feature"]: r["effect"] for r in model.where("value IS NULL").collect()}
    out, terms = rows, [F.lit(fixed["intercept"]), *[F.lit(fixed[c]) * F.col(c) for c in numeric]]
    for c in categories:
        own = model.where((F.col("feature") == c) & F.col("value").isNotNull()).select(
            F.col("value").alias(c), F.col("effect").alias(f"_{c}"))
        out = out.join(broadcast_if_small(own), c, "left")
        terms.append(F.coalesce(f"_{c}", F.lit(0.0)))
    return out.select(*rows.columns, sum(terms[1:], terms[0]).alias("prediction"))
