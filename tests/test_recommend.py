import itertools
import math

from pyspark.sql import functions as F

from quarry.operators import similarity as sim
from quarry.operators.skew import salted_join, self_pairs
from tests.helpers import EXAMPLE_RATINGS, ratings_df


def _brute_cosine(rows):
    by_user = {}
    for u, m, r in rows:
        by_user.setdefault(u, {})[m] = r
    out = {}
    for a, b in itertools.combinations(sorted(by_user), 2):
        common = set(by_user[a]) & set(by_user[b])
        if not common:
            continue
        dot = sum(by_user[a][m] * by_user[b][m] for m in common)
        na = math.sqrt(sum(by_user[a][m] ** 2 for m in common))
        nb = math.sqrt(sum(by_user[b][m] ** 2 for m in common))
        out[(a, b)] = (0.0 if na * nb == 0 else dot / (na * nb), len(common))
    return out


def test_cosine_example(spark):
    got = {(r.user_a, r.user_b): (round(r.similarity, 6), r.n_common)
           for r in sim.user_cosine(ratings_df(spark, EXAMPLE_RATINGS)).collect()}
    assert got == {(1, 2): (1.0, 2), (1, 3): (0.96, 2), (2, 3): (0.892884, 3), (3, 4): (1.0, 1)}


def test_predictions_example(spark):
    r = ratings_df(spark, EXAMPLE_RATINGS)
    neighbors = sim.top_neighbors(sim.symmetrize(sim.user_cosine(r)), min_common=2, k=200)
    pred = sim.predict_ratings(sim.neighbor_ratings(neighbors, r))
    user1 = {r.movie_id: round(r.score, 6) for r in pred.where("user_id = 1").collect()}
    assert user1 == {30: 3.530612, 10: 3.510204, 20: 3.489796, 40: 1.0}
    assert pred.where("user_id = 4").count() == 0
    unseen = sim.exclude_rated(pred, r).where("user_id = 1")
    assert sorted(x.movie_id for x in unseen.collect()) == [30, 40]


def test_recommend_ranks_and_titles(spark):
    r = ratings_df(spark, EXAMPLE_RATINGS)
    movies = spark.createDataFrame(
        [(30, "B"), (30, "C"), (10, "A")], "movie_id bigint, title string")
    recs = sim.recommend(r, movies, min_common=2, k=200, n=3).where("user_id = 1").orderBy("rank")
    assert [(x.rank, x.movie_id, x.title) for x in recs.collect()] == [
        (1, 30, "C"), (2, 10, "A"), (3, 20, None)]


def test_users_subset_matches_full_run(spark):
    rows = [(u, m, float((u * 7 + m * 3) % 5 + 1)) for u in range(1, 25) for m in range(1, 30)
            if (u * m) % 3 != 0]
    r = ratings_df(spark, rows)
    movies = spark.createDataFrame([(m, f"t{m}") for m in range(1, 30)], "movie_id bigint, title string")
    full = sim.recommend(r, movies, min_common=3, k=5, n=4).where("user_id in (2, 7)")
    users = spark.createDataFrame([(2,), (7,)], "user_id bigint")
    part = sim.recommend(r, movies, min_common=3, k=5, n=4, users=users)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, part.collect()))


def test_hot_movie_split_equals_brute_force(spark):
    # one movie rated by every user, so it is split into many buckets
    rows = [(u, 1, float(u % 5 + 1)) for u in range(1, 60)]
    rows += [(u, m, float((u + m) % 5 + 1)) for u in range(1, 60) for m in range(2, 6) if (u + m) % 4]
    r = ratings_df(spark, rows)
    want = _brute_cosine(rows)
    got = {(x.user_a, x.user_b): (x.similarity, x.n_common)
           for x in sim.cosine_from_co_ratings(sim.co_ratings(r, rows_per_bucket=7)).collect()}
    assert set(got) == set(want)
    for key, (s, n) in want.items():
        assert got[key][1] == n and abs(got[key][0] - s) < 1e-12


def test_self_pairs_each_pair_once(spark):
    df = spark.createDataFrame([(1, u, u) for u in range(40)] + [(2, u, u) for u in range(3)],
                               "k bigint, m bigint, p bigint")
    pairs = self_pairs(df, "k", "m", ["p"], rows_per_bucket=5).collect()
    assert len(pairs) == 40 * 39 // 2 + 3
    assert all(p.m_a < p.m_b and p.p_a == p.m_a and p.p_b == p.m_b for p in pairs)
    assert len({(p.k, p.m_a, p.m_b) for p in pairs}) == len(pairs)


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([(k, i) for k in (1, 2) for i in range(4)], "k bigint, a bigint")
    right = spark.createDataFrame([(1, j) for j in range(50)] + [(2, 0), (3, 1)], "k bigint, b bigint")
    salted = salted_join(left, right, "k", "b", rows_per_bucket=6).select("k", "a", "b")
    plain = left.join(right, "k").select("k", "a", "b")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_similarity_symmetric_and_scores_bounded(spark):
    rows = [(u, m, float((u * m) % 9 + 1) / 2) for u in range(1, 15) for m in range(1, 12) if (u + m) % 3]
    r = ratings_df(spark, rows)
    sym = sim.symmetrize(sim.user_cosine(r))
    d = {(x.user_id, x.neighbor_id): x.similarity for x in sym.collect()}
    assert all(d[(b, a)] == s for (a, b), s in d.items())
    neighbors = sim.top_neighbors(sym, min_common=2, k=4)
    nr = sim.neighbor_ratings(neighbors, r)
    bounds = nr.groupBy("user_id", "movie_id").agg(F.min("rating").alias("lo"), F.max("rating").alias("hi"))
    pred = sim.predict_ratings(nr).join(bounds, ["user_id", "movie_id"])
    assert pred.where((F.col("score") < F.col("lo") - 1e-9) | (F.col("score") > F.col("hi") + 1e-9)).count() == 0


def test_min_movies_filter_is_exact(spark):
    rows = [(u, m, float((u + 2 * m) % 5 + 1)) for u in range(1, 20) for m in range(1, 3 + u % 9)]
    r = ratings_df(spark, rows)
    full = sim.user_cosine(r).where("n_common >= 5")
    pruned = sim.user_cosine(sim.users_with_min_movies(r, 5)).where("n_common >= 5")
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, pruned.collect()))


def test_duplicate_ratings_are_averaged(spark):
    raw = spark.createDataFrame([(1, 5, 4.0), (1, 5, 5.0), (1, 5, 4.0)], "user_id bigint, movie_id bigint, rating double")
    got = sim.mean_ratings(raw).collect()
    assert len(got) == 1 and abs(got[0].rating - 13 / 3) < 1e-12


def test_user_history_aligned(spark):
    h = sim.user_history(ratings_df(spark, [(1, 30, 2.0), (1, 10, 4.0), (2, 5, 1.0)])).where("user_id = 1").first()
    assert h.movie_ids == [10, 30] and h.ratings == [4.0, 2.0] and h.n_movies == 2


def test_expanding_joins_get_tasks_for_their_output(spark):
    import re

    df = spark.createDataFrame([(1, u, u) for u in range(40)] + [(2, u, u) for u in range(3)],
                               "k bigint, m bigint, p bigint")
    pairs = self_pairs(df, "k", "m", ["p"], rows_per_bucket=5, rows_per_task=10)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    counts = {int(n) for n in re.findall(r"hashpartitioning\(k#\d+L?, _p#\d+, _q#\d+, (\d+)\)", plan)}
    assert counts == {(40 * 39 // 2 + 3 + 9) // 10}  # ceil(783 / 10) tasks on both sides
    assert pairs.count() == 40 * 39 // 2 + 3

    left = spark.createDataFrame([(k, i) for k in (1, 2) for i in range(4)], "k bigint, a bigint")
    right = spark.createDataFrame([(1, j) for j in range(50)] + [(2, 0)], "k bigint, b bigint")
    joined = salted_join(left, right, "k", "b", rows_per_bucket=6, rows_per_task=7)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    counts = {int(n) for n in re.findall(r"hashpartitioning\(k#\d+L?, _i#\d+, _j#\d+, (\d+)\)", plan)}
    assert counts == {(4 * 51 + 6) // 7}  # ceil(204 / 7)
    assert joined.count() == 4 * 51


def test_salted_join_splits_keys_hot_on_both_sides(spark):
    # Key 1 is hot on the left (a neighbour listed by many users) and on the right.
    left = spark.createDataFrame([(1, i) for i in range(30)] + [(2, 0), (2, 0), (4, 5)],
                                 "k bigint, a bigint")
    right = spark.createDataFrame([(1, j) for j in range(12)] + [(2, 7), (3, 1)], "k bigint, b bigint")
    salted = salted_join(left, right, "k", "b", rows_per_bucket=4, rows_per_task=16)
    got = sorted(map(tuple, salted.select("k", "a", "b").collect()))
    want = sorted(map(tuple, left.join(right, "k").select("k", "a", "b").collect()))
    assert got == want and len(got) == 30 * 12 + 2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_similarities_are_summed_where_pairs_are_made(spark):
    rows = [(u, m, float((u * m) % 9 + 1) / 2) for u in range(1, 40) for m in range(1, 12) if (u + m) % 3]
    found = sim.user_cosine(ratings_df(spark, rows), pairs_per_cell=20)
    want = _brute_cosine(rows)
    got = {(x.user_a, x.user_b): (x.similarity, x.n_common) for x in found.collect()}
    assert set(got) == set(want)
    assert all(got[k][1] == n and abs(got[k][0] - s) < 1e-12 for k, (s, n) in want.items())
    # The only rows that move are the users' ratings.
    assert _plan(found).split("Exchange shufflepartitionid")[0].count("Exchange") == 0


def test_scores_are_summed_where_neighbours_ratings_arrive(spark):
    rows = [(u, m, float((u * m) % 9 + 1) / 2) for u in range(1, 40) for m in range(1, 12) if (u + m) % 3]
    r = ratings_df(spark, rows)
    neighbors = sim.top_neighbors(sim.symmetrize(sim.user_cosine(r)), min_common=2, k=4)
    plain = sim.predict_ratings(sim.neighbor_ratings(neighbors, r))
    placed = sim.predict_ratings(sim.neighbor_ratings_by_user(neighbors, r, own=r, ratings_per_block=50))

    def best(pred):
        return sorted((x.user_id, x.rank, x.movie_id, round(x.score, 9)) for x in sim.top_recommendations(pred, 3).collect())

    assert best(placed) == best(plain)
    assert best(sim.exclude_rated(placed, r)) == best(sim.exclude_rated(plain, r))
    # The only rows that move are lists of ratings, one for each neighbour and block of users.
    assert _plan(sim.top_recommendations(placed, 3)).split("Exchange shufflepartitionid")[0].count("Exchange") == 0


def test_sums_of_pairs_are_not_kept_in_memory(spark):
    rows = [(u, m, float((u * m) % 9 + 1) / 2) for u in range(1, 30) for m in range(1, 12) if (u + m) % 3]
    found = sim.user_cosine(ratings_df(spark, rows), pairs_per_cell=20, min_common=6)
    want = {k: v for k, v in _brute_cosine(rows).items() if v[1] >= 6}
    got = {(x.user_a, x.user_b): (x.similarity, x.n_common) for x in found.collect()}
    assert set(got) == set(want) and want
    assert all(got[k][1] == n and abs(got[k][0] - s) < 1e-12 for k, (s, n) in want.items())
    assert "Aggregate" not in _plan(found).split("Exchange shufflepartitionid")[0]


def _rated():
    return [(u, m, float((u * m) % 9 + 1) / 2) for u in range(1, 40) for m in range(1, 12) if (u + m) % 3]


def test_only_the_nearest_users_leave_the_search(spark):
    r = ratings_df(spark, _rated())
    near = sim.nearest_users(r, min_common=2, k=3, ratings_per_block=100)
    want = sim.top_neighbors(sim.symmetrize(sim.user_cosine(r)), min_common=2, k=3)

    def rows(neighbors):
        return sorted((x.user_id, x.rank, x.neighbor_id, x.weight, x.n_common) for x in neighbors.collect())

    assert rows(sim.top_neighbors(near, min_common=2, k=3)) == rows(want)
    # Three for each user and each of the parts that 100 ratings make.
    assert near.count() <= 39 * 3 * math.ceil(len(_rated()) / 100) < sim.symmetrize(sim.user_cosine(r, min_common=2)).count()


def test_ratings_are_copied_to_few_tasks_however_many_neighbours(spark):
    r = ratings_df(spark, _rated())
    neighbors = sim.top_neighbors(sim.symmetrize(sim.user_cosine(r)), min_common=2, k=30).localCheckpoint()
    placed = sim.neighbor_ratings_by_user(neighbors, r, ratings_per_block=400)
    copies = placed.where("NOT asks").agg(F.sum(F.size("ids"))).first()[0]
    assert copies <= len(_rated()) * max(3, 3 * spark.sparkContext.defaultParallelism)


def test_best_scores_are_kept_across_parts_of_the_movies(spark):
    r = ratings_df(spark, _rated())
    neighbors = sim.top_neighbors(sim.symmetrize(sim.user_cosine(r)), min_common=2, k=4).localCheckpoint()
    plain = sim.predict_ratings(sim.neighbor_ratings(neighbors, r)).localCheckpoint()

    def best(pred):
        return sorted((x.user_id, x.rank, x.movie_id, round(x.score, 9)) for x in sim.top_recommendations(pred, 2).collect())

    for unseen, want in ((False, plain), (True, sim.exclude_rated(plain, r))):
        placed = sim.neighbor_ratings_by_user(neighbors, r, own=r if unseen else None, ratings_per_block=60)
        assert best(sim.predict_ratings(placed, 2, unseen)) == best(want)


def test_equal_scores_of_a_user_are_stored_together(spark):
    r = ratings_df(spark, _rated())
    neighbors = sim.top_neighbors(sim.symmetrize(sim.user_cosine(r)), min_common=2, k=4)
    by_user = {}
    for x in sim.predict_ratings(sim.neighbor_ratings_by_user(neighbors, r)).collect():
        by_user.setdefault(x.user_id, []).append((x.n_neighbors, x.score, x.movie_id))
    assert by_user and all(rows == sorted(rows) for rows in by_user.values())
