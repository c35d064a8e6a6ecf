"""User-based collaborative filtering over rating and movie exports.

The chain is: mean rating per (user, movie) -> co-ratings of user pairs ->
cosine similarity -> both directions -> top ``k`` neighbours with at least
``min_common`` shared movies -> neighbours' ratings -> weighted mean score
per candidate -> top ``n`` per user -> titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from quarry.functions.hashing import md5_bucket
from quarry.operators import factors
from quarry.operators import similarity as sim
from quarry.operators.sizing import materialize, work_dir
from quarry.plans.ratings import (
    MOVIE_PARSE_SQL,
    RATING_PARSE_SQL,
    movies_from_folder,
    parsed_movies,
    rating_matrix as _rating_matrix,
    ratings_from_folder,
)
from quarry.sources import exports


def rating_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The rating matrix, materialized once: every stage of the chain reads it."""
    return materialize(_rating_matrix(spark, root))


MIN_COMMON = 10
NEIGHBORS = 200
RESULTS = 30
DEFAULT_USER = 2
# Of 100 hash buckets of ratings, those that the holdout test learns from.
KEPT_BUCKETS = 70


def _neighbors(r: DataFrame, min_common: int = MIN_COMMON, k: int = NEIGHBORS) -> DataFrame:
    """Top neighbours, stored once (the neighbour join measures them before it runs)."""
    return sim.find_neighbors(r, min_common=min_common, k=k)


def _predictions(r: DataFrame, n: int | None = None) -> DataFrame:
    """Scores of all candidates, or those that can be among a user's ``n`` best."""
    return sim.predict_ratings(sim.neighbor_ratings_by_user(_neighbors(r), r), n)


# ------------------------------------------------------------------ queries

def co_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings two users both gave, per pair and shared movie."""
    return sim.co_ratings(rating_matrix(spark, root))


def user_cosine(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity and shared-movie count of every pair sharing a movie."""
    return sim.user_cosine(rating_matrix(spark, root))


def similar_user_pairs(spark: SparkSession, root: str, min_common: int = MIN_COMMON) -> DataFrame:
    """Pairs with at least ``min_common`` shared movies."""
    r = sim.users_with_min_movies(rating_matrix(spark, root), min_common)
    return sim.user_cosine(r, min_common=min_common)


def symmetric_similarities(spark: SparkSession, root: str) -> DataFrame:
    """Every pair similarity once for each of its two users."""
    return sim.symmetrize(sim.user_cosine(rating_matrix(spark, root)))


def top_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Each user's 200 heaviest neighbours sharing at least 10 movies."""
    return _neighbors(rating_matrix(spark, root))


def neighbor_ratings(spark: SparkSession, root: str) -> DataFrame:
    """All ratings of each user's top neighbours, with the neighbour weight."""
    r = rating_matrix(spark, root)
    return sim.neighbor_ratings(_neighbors(r), r)


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean score of every candidate movie of every user."""
    return _predictions(rating_matrix(spark, root)).drop("user_block")


def top_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The 30 best-scoring candidates of each user."""
    return sim.top_recommendations(_predictions(rating_matrix(spark, root), RESULTS), RESULTS)


def attach_titles(spark: SparkSession, root: str) -> DataFrame:
    """Ranked recommendations with movie titles."""
    recs = sim.top_recommendations(_predictions(rating_matrix(spark, root), RESULTS), RESULTS)
    return sim.attach_titles(recs, parsed_movies(spark, root))


def movie_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each user's 30 best movies with titles (seen movies included)."""
    return sim.recommend(rating_matrix(spark, root), parsed_movies(spark, root),
                         min_common=MIN_COMMON, k=NEIGHBORS, n=RESULTS)


def recommend_unseen(spark: SparkSession, root: str) -> DataFrame:
    """As ``movie_recommendations`` but without movies the user rated."""
    return sim.recommend(rating_matrix(spark, root), parsed_movies(spark, root),
                         min_common=MIN_COMMON, k=NEIGHBORS, n=RESULTS, exclude_seen=True)


def recommendations_for_user(spark: SparkSession, root: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """One user's list; the neighbours are searched among all users."""
    r = rating_matrix(spark, root)
    users = r.where(F.col("user_id") == F.lit(user_id)).select("user_id").distinct()
    recs = sim.recommend(r, parsed_movies(spark, root), min_common=MIN_COMMON,
                         k=NEIGHBORS, n=RESULTS, users=users)
    return recs.where(F.col("user_id") == F.lit(user_id)).select("rank", "movie_id", "title", "score")


def kept_and_held(r: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``r`` in two stored parts: pairs to learn from, and pairs to predict."""
    pair = F.concat_ws(",", F.col("user_id").cast("string"), F.col("movie_id").cast("string"))
    marked = materialize(r.withColumn("kept", md5_bucket(pair) < KEPT_BUCKETS), "holdout-ratings")
    return marked.where("kept").drop("kept"), marked.where("NOT kept").drop("kept")


def holdout_error(r: DataFrame, min_common: int = MIN_COMMON, k: int = NEIGHBORS) -> DataFrame:
    """Error of predicted scores on ratings that the recommender did not see.

    A hash of user and movie keeps 70 % of the pairs of ``r``; the scores come
    from these alone and are compared with the others.
    """
    kept, held = kept_and_held(r)
    scores = sim.predict_ratings(sim.neighbor_ratings_by_user(_neighbors(kept, min_common, k), kept, own=held)).where(
        "own_rating IS NOT NULL").select("user_id", "movie_id", "score")
    error = F.col("rating") - F.col("score")
    return held.join(scores, ["user_id", "movie_id"], "left").agg(
        F.count("*").alias("n_held_out"), F.count("score").alias("n_scored"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))


def recommendation_holdout_error(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: how well scores predict each user's held-out ratings."""
    return holdout_error(rating_matrix(spark, root))


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of users who get any recommendation, and number of different movies recommended."""
    r = rating_matrix(spark, root)
    listed = sim.top_recommendations(_predictions(r, RESULTS), RESULTS).select("user_id", "movie_id", F.col("user_id").alias("listed"))
    everyone = r.select("user_id", F.lit(None).cast("long").alias("movie_id"), F.lit(None).cast("long").alias("listed"))
    counts = everyone.distinct().union(listed).agg(
        F.countDistinct("user_id").alias("users"), F.countDistinct("listed").alias("users_with_list"),
        F.countDistinct("movie_id").alias("movies_recommended"))
    return counts.select("users", "users_with_list", F.try_divide("users_with_list", "users").alias("user_share"),
                         "movies_recommended")


def factor_model_predictions(spark: SparkSession, root: str, recommendations_path: str | None = None) -> DataFrame:
    """Whole job: learn a latent-factor model, write each user's best unrated movies, and predict held-out ratings.

    The lists have the columns of ``movie_recommendations``. Without
    ``recommendations_path`` they go to the checkpoint folder.
    """
    r = rating_matrix(spark, root)
    kept, held = kept_and_held(r)
    users, movies = factors.fit_factors(kept)
    best = sim.attach_titles(factors.best_unrated(r, users, movies, RESULTS), parsed_movies(spark, root))
    best.write.mode("overwrite").parquet(recommendations_path or work_dir(spark, "factor-model-recommendations"))
    return factors.predict(held, users, movies)


# --------------------------------------------------------------------- job

def run_movie_recommendations(
    spark: SparkSession,
    ratings_folder: str,
    movies_folder: str,
    output: str,
    quarantine: str,
    *,
    min_common: int = MIN_COMMON,
    k: int = NEIGHBORS,
    n: int = RESULTS,
    exclude_seen: bool = False,
) -> None:
    """Read both CSV folders, quarantine bad lines, write the recommendations.

    ``quarantine`` receives ``ratings/`` and ``movies/`` tables of rejected
    lines with file name and line number; ``output`` receives
    ``user_id, rank, movie_id, title, score``.
    """
    ratings = ratings_from_folder(spark, ratings_folder).persist(StorageLevel.MEMORY_AND_DISK)
    movies = movies_from_folder(spark, movies_folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        exports.rejects(ratings).write.mode("overwrite").parquet(f"{quarantine}/ratings")
        exports.rejects(movies).write.mode("overwrite").parquet(f"{quarantine}/movies")
        r = materialize(sim.mean_ratings(exports.good(ratings, exports.RATING_COLUMNS)))
        recs = sim.recommend(r, exports.good(movies, exports.MOVIE_COLUMNS),
                             min_common=min_common, k=k, n=n, exclude_seen=exclude_seen)
        recs.write.mode("overwrite").parquet(output)
    finally:
        ratings.unpersist()
        movies.unpersist()


# ---------------------------------------------------------- SQL of each result

_PAIRS_SQL = """
co AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, a.movie_id, a.rating AS rating_a, b.rating AS rating_b
  FROM matrix a JOIN matrix b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
), cos AS (
  SELECT user_a, user_b,
         CASE WHEN sqrt(sum(rating_a * rating_a)) * sqrt(sum(rating_b * rating_b)) = 0 THEN 0.0
              ELSE sum(rating_a * rating_b) / (sqrt(sum(rating_a * rating_a)) * sqrt(sum(rating_b * rating_b))) END
           AS similarity,
         count(*) AS n_common
  FROM co GROUP BY user_a, user_b
), sym AS (
  SELECT user_a AS user_id, user_b AS neighbor_id, similarity, n_common FROM cos
  UNION ALL
  SELECT user_b AS user_id, user_a AS neighbor_id, similarity, n_common FROM cos
)"""


def _chain_sql(exclude_seen: bool = False) -> str:
    seen = ("WHERE NOT EXISTS (SELECT 1 FROM matrix s WHERE s.user_id = p.user_id "
            "AND s.movie_id = p.movie_id)") if exclude_seen else ""
    return f"""{RATING_PARSE_SQL}, {MOVIE_PARSE_SQL}, {_PAIRS_SQL}, nb AS (
  SELECT * FROM (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, neighbor_id) AS INTEGER) AS rank,
           neighbor_id, similarity, weight, n_common
    FROM (SELECT *, CAST(floor(similarity * 1e9 + 0.5) AS BIGINT) AS weight FROM sym WHERE n_common >= 10)
  ) WHERE rank <= 200
), nr AS (
  SELECT n.user_id, n.neighbor_id, m.movie_id, m.rating, n.weight
  FROM nb n JOIN matrix m ON m.user_id = n.neighbor_id
), pred AS (
  SELECT user_id, movie_id, sum(weight * rating) / CAST(sum(weight) AS DOUBLE) AS score, count(*) AS n_neighbors
  FROM nr GROUP BY user_id, movie_id HAVING sum(weight) <> 0
), top AS (
  SELECT * FROM (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank,
           movie_id, score
    FROM pred p {seen}
  ) WHERE rank <= 30
), titles AS (
  SELECT movie_id, max(title) AS title FROM good_movies GROUP BY movie_id
), recs AS (
  SELECT t.user_id, t.rank, t.movie_id, ti.title, t.score FROM top t LEFT JOIN titles ti USING (movie_id)
)"""


CO_RATINGS_SQL = f"WITH {RATING_PARSE_SQL}, {_PAIRS_SQL} SELECT * FROM co"
USER_COSINE_SQL = f"WITH {RATING_PARSE_SQL}, {_PAIRS_SQL} SELECT * FROM cos"
SIMILAR_USER_PAIRS_SQL = f"WITH {RATING_PARSE_SQL}, {_PAIRS_SQL} SELECT * FROM cos WHERE n_common >= 10"
SYMMETRIC_SIMILARITIES_SQL = f"WITH {RATING_PARSE_SQL}, {_PAIRS_SQL} SELECT * FROM sym"
TOP_NEIGHBORS_SQL = f"WITH {_chain_sql()} SELECT * FROM nb"
NEIGHBOR_RATINGS_SQL = f"WITH {_chain_sql()} SELECT * FROM nr"
PREDICT_RATINGS_SQL = f"WITH {_chain_sql()} SELECT * FROM pred"
TOP_RECOMMENDATIONS_SQL = f"WITH {_chain_sql()} SELECT * FROM top"
ATTACH_TITLES_SQL = f"WITH {_chain_sql()} SELECT * FROM recs"
MOVIE_RECOMMENDATIONS_SQL = ATTACH_TITLES_SQL
RECOMMEND_UNSEEN_SQL = f"WITH {_chain_sql(exclude_seen=True)} SELECT * FROM recs"
RECOMMENDATIONS_FOR_USER_SQL = (
    f"WITH {_chain_sql()} SELECT rank, movie_id, title, score FROM recs WHERE user_id = {DEFAULT_USER}"
)
RECOMMENDATION_COVERAGE_SQL = f"""WITH {_chain_sql()}, everyone AS (SELECT count(DISTINCT user_id) AS users FROM matrix)
SELECT users, count(DISTINCT user_id) AS users_with_list, count(DISTINCT user_id) / nullif(users, 0) AS user_share,
       count(DISTINCT movie_id) AS movies_recommended
FROM everyone LEFT JOIN top ON true GROUP BY users"""
