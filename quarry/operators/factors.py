"""A latent-factor model of ratings.

Every user and every movie gets a vector, and their inner product is the
predicted rating. The first two places hold the user's level and the movie's
offset from it, both drawn towards the mean where ratings are few; the others
are fitted to what these leave over, by alternating least squares.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k_per_group
from quarry.operators.sizing import broadcast_if_small, materialize

FACTORS = 8
REGULARISATION = 0.2
ITERATIONS = 10
LEVEL_WEIGHT = 5.0  # ratings that the mean counts for in a user's level
OFFSET_WEIGHT = 5.0  # ratings that 0 counts for in a movie's offset
MOVIES_AT_ONCE = 100_000  # movies whose vectors are sent to the tasks together
SCORES_AT_ONCE = 10_000_000  # products of user and movie vectors that a task holds
POSITION_BITS = 33  # of a monotonically increasing id, for the place within its partition


def number_values(df: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of ``column`` with whole numbers from 0, without gaps.

    Each partition counts its own values; only the partitions' sizes are added up in one place.
    """
    place = F.monotonically_increasing_id()
    values = materialize(df.select(column).distinct().select(
        column, F.shiftright(place, POSITION_BITS).alias("_part"),
        place.bitwiseAND((1 << POSITION_BITS) - 1).alias("_at")), "numbered")
    sizes = values.groupBy("_part").agg(F.count("*").alias("_n"))
    starts = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    return values.join(F.broadcast(starts), "_part").select(column, (F.col("_start") + F.col("_at")).cast("int").alias(number))


def fit_factors(
    r: DataFrame, factors: int = FACTORS, regularisation: float = REGULARISATION,
    iterations: int = ITERATIONS, seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Tables ``user_id, vector`` and ``movie_id, vector`` for the ratings ``user_id, movie_id, rating``.

    Ids may be any 64-bit numbers; the solver gets dense ones. A user or
    movie without ratings has no vector.
    """
    mean = F.lit(r.agg(F.avg("rating")).first()[0] or 0.0)
    levels = r.groupBy("user_id").agg(((F.sum("rating") + mean * LEVEL_WEIGHT) / (F.count("*") + LEVEL_WEIGHT)).alias("level"))
    users = materialize(number_values(r, "user_id", "user").join(levels, "user_id"), "user-levels")
    left = r.join(users, "user_id").select("user", "movie_id", (F.col("rating") - F.col("level")).alias("rest"))
    offsets = left.groupBy("movie_id").agg((F.sum("rest") / (F.count("*") + OFFSET_WEIGHT)).alias("offset"))
    movies = materialize(number_values(r, "movie_id", "movie").join(offsets, "movie_id"), "movie-offsets")
    left = left.join(broadcast_if_small(movies), "movie_id").select(
        "user", "movie", (F.col("rest") - F.col("offset")).cast("float").alias("rest"))
    left = materialize(left, "unexplained-ratings")
    if left.isEmpty():
        empty = F.array().cast("array<double>").alias("vector")
        return users.select("user_id", empty), movies.select("movie_id", empty)
    model = ALS(rank=factors, regParam=regularisation, maxIter=iterations, seed=seed,
                userCol="user", itemCol="movie", ratingCol="rest").fit(left)

    def vectors(table: DataFrame, number: str, found: DataFrame, first: list[Column]) -> DataFrame:
        own = found.select(F.col("id").alias(number), F.col("features").cast("array<double>").alias("found"))
        return table.join(own, number).select(f"{number}_id", F.concat(F.array(*first), "found").alias("vector"))

    one = F.lit(1.0)
    return (materialize(vectors(users, "user", model.userFactors, [F.col("level"), one]), "user-vectors"),
            materialize(vectors(movies, "movie", model.itemFactors, [one, F.col("offset")]), "movie-vectors"))


def predict(pairs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """``pairs`` with ``prediction``; those whose user or movie has no vector are left out."""
    product = F.aggregate(F.zip_with("_u", "_m", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    joined = pairs.join(broadcast_if_small(movies.withColumnRenamed("vector", "_m")), "movie_id").join(
        users.withColumnRenamed("vector", "_u"), "user_id")
    return joined.select(*pairs.columns, product.alias("prediction"))


def best_unrated(r: DataFrame, users: DataFrame, movies: DataFrame, n: int = 30,
                 movies_at_once: int = MOVIES_AT_ONCE) -> DataFrame:
    """``user_id, rank, movie_id, score``: each user's ``n`` best movies that ``r`` does not hold for the user.

    Ties go to the smaller movie id. Movie vectors are sent to the tasks in
    blocks of about ``movies_at_once``. A task multiplies a block with many
    users' vectors at once and keeps only each user's best. So the pairs of
    users and movies are never stored or shuffled.
    """
    rated = r.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))
    known = materialize(users.join(rated, "user_id"), "users-with-rated")
    blocks = math.ceil(movies.count() / movies_at_once)
    found = [_best_of_block(known, movies.where(F.pmod(F.xxhash64("movie_id"), F.lit(blocks)) == k), n) for k in range(blocks)]
    if not found:
        return known.limit(0).selectExpr("user_id", "0 AS rank", "user_id AS movie_id", "0D AS score")
    every = functools.reduce(DataFrame.union, found)
    return top_k_per_group(every, ["user_id"], [F.col("score").desc(), F.col("movie_id").asc()], n).select(
        "user_id", "rank", "movie_id", "score")


def _best_of_block(known: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    block = movies.orderBy("movie_id").toPandas()
    ids = block["movie_id"].to_numpy(np.int64)
    vectors = np.stack(block["vector"]) if len(block) else np.zeros((0, 1))
    sent = known.sparkSession.sparkContext.broadcast((ids, vectors))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors = sent.value
        at_once = max(1, SCORES_AT_ONCE // max(1, len(ids)))
        for pdf in batches:
            for start in range(0, len(pdf) if len(ids) else 0, at_once):
                part = pdf.iloc[start:start + at_once]
                for user, rated, scores in zip(part.user_id, part.rated, np.stack(part.vector) @ vectors.T, strict=True):
                    scores[np.flatnonzero(np.isin(ids, rated))] = -np.inf
                    least = np.partition(scores, -n)[-n] if len(ids) > n else -np.inf
                    at = np.flatnonzero((scores >= least) & (scores > -np.inf))
                    at = at[np.argsort(-scores[at], kind="stable")[:n]]
                    yield pd.DataFrame({"user_id": user, "movie_id": ids[at], "score": scores[at]})

    return known.mapInPandas(best, "user_id long, movie_id long, score double")
