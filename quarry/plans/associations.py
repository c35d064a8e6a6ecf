"""Which movies are liked by the users who like certain others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.itemsets import frequent_sets
from quarry.operators.sizing import materialize, work_dir
from quarry.operators.similarity import movie_titles
from quarry.plans.ratings import parsed_movies, rating_matrix

LIKED = 4.0
MIN_USERS = 20
MIN_CONFIDENCE = 0.5


def liking_rules(r: DataFrame, min_users: int = MIN_USERS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``liked, also_liked, n_users, confidence, lift`` for the ratings ``user_id, movie_id, rating``.

    A rule says that users who like all movies of ``liked`` also like another
    one. It needs ``min_users`` who like them all, and that many of those who
    like the first ones. ``lift`` compares this with all users.
    """
    r = materialize(r, "ratings")
    users = r.select("user_id").distinct().count()
    liked = r.where((F.col("rating") >= LIKED) & F.col("movie_id").isNotNull()).select(
        F.col("user_id").alias("basket"), F.col("movie_id").alias("item")).distinct()
    sets = materialize(frequent_sets(materialize(liked, "liked-movies"), max(1, min_users)), "liked-sets")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("also_liked"), F.col("n").alias("_likers"))
    rules = sets.where(F.size("items") > 1).select("items", F.explode("items").alias("also_liked"), F.col("n").alias("n_users")).select(
        F.array_remove("items", F.col("also_liked")).alias("liked"), "also_liked", "n_users")
    first = sets.select(F.col("items").alias("liked"), F.col("n").alias("_n"))
    return rules.join(first, "liked").withColumn("confidence", F.col("n_users") / F.col("_n")).where(
        F.col("confidence") >= min_confidence).join(single, "also_liked").select(
        "liked", "also_liked", "n_users", "confidence", (F.col("confidence") / (F.col("_likers") / users)).alias("lift"))


def movies_liked_together(spark: SparkSession, root: str, titled_path: str | None = None) -> DataFrame:
    """Whole job: rules for suggestions of the kind "who liked these also liked".

    The rules with movie titles are written to ``titled_path``, or else to
    the checkpoint folder.
    """
    rules = materialize(liking_rules(rating_matrix(spark, root)), "liking-rules").withColumn(
        "rule", F.monotonically_increasing_id())
    rules = materialize(rules, "numbered-rules")
    titles = movie_titles(parsed_movies(spark, root))
    first = rules.select("rule", F.posexplode("liked").alias("place", "movie_id")).join(titles, "movie_id", "left").groupBy(
        "rule").agg(F.sort_array(F.collect_list(F.struct("place", "title")))["title"].alias("liked_titles"))
    named = rules.join(first, "rule").join(titles.withColumnRenamed("movie_id", "also_liked"), "also_liked", "left")
    named.select("liked", "liked_titles", "also_liked", F.col("title").alias("also_liked_title"), "n_users", "confidence",
                 "lift").write.mode("overwrite").parquet(titled_path or work_dir(spark, "titled-rules"))
    return rules.drop("rule")
