"""Least-squares regression on a categorical feature, from aggregates.

With one indicator per category, the least-squares prediction of a category is
its mean training label. One aggregate therefore fits the whole model, which
is a table with a row for each category. Numeric features besides the category
are fitted on their deviations from the category's means, whose sums of
products are one more aggregate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.sizing import broadcast_if_small


def fit(train: DataFrame, category: str, label: str) -> DataFrame:
    """The model: ``category``, its 0-based position in code-point order, ``rows`` and mean label."""
    means = train.groupBy(category).agg(F.count("*").alias("rows"), F.avg(label).alias("mean"))
    position = F.row_number().over(Window.orderBy(category)) - 1
    return means.where(F.col(category).isNotNull()).select(category, position.alias("index"), "rows", "mean")


def predict(model: DataFrame, rows: DataFrame, category: str) -> DataFrame:
    """``rows`` with ``prediction``; rows whose category was not in training are left out."""
    means = model.select(category, F.col("mean").alias("prediction"))
    return rows.join(broadcast_if_small(means), category)


def category_index(model: DataFrame, rows: DataFrame, category: str, index_col: str) -> DataFrame:
    """Add ``index_col``: the category's 0-based training position, null when unseen."""
    index = model.select(category, F.col("index").alias(index_col))
    return rows.join(broadcast_if_small(index), category, "left")


def coefficients(model: DataFrame, category: str) -> DataFrame:
    """``category, index, coefficient``; the row with a null category is the intercept.

    The last category is the reference level, so its coefficient is 0.
    """
    base = model.agg(F.max_by("mean", "index")).first()[0]
    effects = model.select(category, "index", (F.col("mean") - F.lit(base)).alias("coefficient"))
    if base is None:
        return effects
    schema = ", ".join(f"{name} {kind}" for name, kind in effects.dtypes)
    return effects.sparkSession.createDataFrame([(None, None, base)], schema).union(effects)


def fit_slopes(train: DataFrame, category: str, features: list[str], label: str) -> list[float]:
    """Least-squares slopes of numeric ``features`` when each category has its own intercept.

    If several solutions fit equally well, the one with the smallest sum of
    squares is taken. Without training rows all slopes are 0.
    """
    columns = [*features, label]
    means = train.groupBy(category).agg(*[F.avg(c).alias(f"_{c}") for c in columns])
    moved = train.join(broadcast_if_small(means), category).select(
        *[(F.col(c) - F.col(f"_{c}")).alias(c) for c in columns])
    pairs = [(a, b) for a in features for b in columns]
    sums = moved.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a, b in pairs]).first()
    system = np.array(sums, float).reshape(len(features), len(columns))
    return (np.linalg.pinv(system[:, :-1], rcond=1e-10, hermitian=True) @ system[:, -1]).tolist()


def metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n_test, mae, rmse, r2`` in one aggregate."""
    e = F.col(label) - F.col(prediction)
    agg = predictions.agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(label) * F.count("*")).alias("_sst"),
    )
    return agg.select(
        "n_test", "mae", "rmse",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
    )
