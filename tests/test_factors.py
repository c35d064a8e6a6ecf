import os
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import factors
from quarry.plans import recommend
from tests.conftest import data_root
from tests.helpers import ratings_df

HIGH = 2**62  # ids use the full 64-bit range


def test_numbers_have_no_gaps(spark):
    values = spark.range(1000).select((F.col("id") % 321 - HIGH).alias("x")).repartition(7)
    rows = factors.number_values(values, "x", "n").collect()
    assert sorted(r.n for r in rows) == list(range(321)) and len({r.x for r in rows}) == 321


def test_model_finds_tastes_and_lists_the_best_unrated_movies(spark):
    rnd = random.Random(4)
    rows = {}
    for user in range(60):
        for movie in rnd.sample(range(40), 25):  # even users like even movies, odd ones the others
            rows[HIGH + user, movie - HIGH] = 4.5 if (user + movie) % 2 == 0 else 1.5
    r = ratings_df(spark, [(u, m, x) for (u, m), x in rows.items()])
    users, movies = factors.fit_factors(r)
    rest = [(u, m) for u in range(60) for m in range(40) if (HIGH + u, m - HIGH) not in rows]
    pairs = spark.createDataFrame([(HIGH + u, m - HIGH) for u, m in rest] + [(1, 1)], "user_id long, movie_id long")
    found = {(p.user_id - HIGH, p.movie_id + HIGH): p.prediction for p in factors.predict(pairs, users, movies).collect()}
    assert set(found) == set(rest)  # the pair without vectors is left out
    assert np.mean([(found[u, m] > 3) == ((u + m) % 2 == 0) for u, m in rest]) > 0.95

    u = {x.user_id: np.array(x.vector) for x in users.collect()}
    v = {x.movie_id: np.array(x.vector) for x in movies.collect()}
    for at_once in (factors.MOVIES_AT_ONCE, 15):
        best = {}
        for x in factors.best_unrated(r, users, movies, 5, at_once).orderBy("user_id", "rank").collect():
            best.setdefault(x.user_id, []).append((x.movie_id, round(x.score, 9)))
        for user in u:
            scores = sorted((-round(float(u[user] @ v[m]), 9), m) for m in v if (user, m) not in rows)[:5]
            assert best[user] == [(m, -s) for s, m in scores]


def test_without_ratings_there_are_no_vectors(spark):
    users, movies = factors.fit_factors(ratings_df(spark, []))
    assert users.count() == movies.count() == 0
    assert factors.best_unrated(ratings_df(spark, []), users, movies).count() == 0


def test_predictions_beat_the_mean_of_the_user(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    found = recommend.factor_model_predictions(spark, root, str(tmp_path / "best")).toPandas()
    kept, held = recommend.kept_and_held(recommend.rating_matrix(spark, root))
    kept, held = kept.toPandas(), held.toPandas()
    known = held[held.user_id.isin(kept.user_id) & held.movie_id.isin(kept.movie_id)]
    assert sorted(zip(found.user_id, found.movie_id)) == sorted(zip(known.user_id, known.movie_id))
    level = found.user_id.map(kept.groupby("user_id").rating.mean())
    assert ((found.rating - found.prediction) ** 2).mean() < ((found.rating - level) ** 2).mean()
    lists = spark.read.parquet(str(tmp_path / "best")).toPandas()
    rated = set(zip(kept.user_id, kept.movie_id)) | set(zip(held.user_id, held.movie_id))
    assert set(lists.user_id) == set(kept.user_id) and lists.groupby("user_id").size().eq(30).all()
    assert not rated & set(zip(lists.user_id, lists.movie_id)) and lists.title.notna().any()
