"""Properties over generated inputs: graph sums, similarity bounds, partition independence."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.hashing import md5_bucket
from quarry.operators import graph as gr
from quarry.operators import similarity as sim
from quarry.plans import browsing, grades, graphs, ratings, recommend, words
from tests.conftest import data_root

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

edge_lists = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=25)
rating_rows = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 8), st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.5, 5.0])),
    min_size=1, max_size=40,
)


@SETTINGS
@given(edge_lists)
def test_degree_sums(spark, edges):
    e = spark.createDataFrame([(str(a), str(b)) for a, b in edges], "src string, dst string")
    assert sum(r.in_degree for r in gr.in_degrees(e).collect()) == len(edges)
    assert sum(r.out_degree for r in gr.out_degrees(e).collect()) == len(edges)
    assert sum(r.degree for r in gr.degrees(e).collect()) == 2 * len(edges)


@SETTINGS
@given(edge_lists)
def test_pagerank_sums_to_vertex_count(spark, edges):
    ids = sorted({str(x) for e in edges for x in e})
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame([(str(a), str(b)) for a, b in edges], "src string, dst string")
    ranks = [r.pagerank for r in gr.pagerank(gr.PropertyGraph(v, e), iterations=4).collect()]
    assert len(ranks) == len(ids)
    assert abs(sum(ranks) - len(ids)) < 1e-6


@SETTINGS
@given(rating_rows)
def test_scores_lie_within_neighbour_ratings(spark, rows):
    r = sim.mean_ratings(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double"))
    sym = sim.symmetrize(sim.user_cosine(r))
    sims = {(x.user_id, x.neighbor_id): x.similarity for x in sym.collect()}
    assert all(abs(s - sims[(b, a)]) < 1e-12 and -1e-12 <= s <= 1 + 1e-12
               for (a, b), s in sims.items())
    neighbors = sim.top_neighbors(sym, min_common=1, k=3)
    nr = sim.neighbor_ratings(neighbors, r)
    bounds = {}
    for x in nr.where("weight > 0").collect():
        lo, hi = bounds.get((x.user_id, x.movie_id), (x.rating, x.rating))
        bounds[(x.user_id, x.movie_id)] = (min(lo, x.rating), max(hi, x.rating))
    for p in sim.predict_ratings(nr).collect():
        if (p.user_id, p.movie_id) in bounds:
            lo, hi = bounds[(p.user_id, p.movie_id)]
            assert lo - 1e-9 <= p.score <= hi + 1e-9


@SETTINGS
@given(rating_rows, st.integers(1, 7))
def test_recommendations_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    movies = spark.createDataFrame([(m, f"m{m}") for m in range(1, 9)], "movie_id bigint, title string")

    def run(frame):
        recs = sim.recommend(sim.mean_ratings(frame), movies, min_common=1, k=3, n=4)
        return sorted((x.user_id, x.rank, x.movie_id, round(x.score, 9)) for x in recs.collect())

    assert run(df) == run(df.repartition(parts))


@SETTINGS
@given(st.lists(st.integers(-10**12, 10**12), min_size=1, max_size=50, unique=True))
def test_split_is_disjoint_and_complete(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "row_id bigint")
    buckets = {x.row_id: x.b for x in df.select("row_id", md5_bucket(df.row_id).alias("b")).collect()}
    assert set(buckets) == set(ids)
    assert all(0 <= b < 100 for b in buckets.values())


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")


def test_named_queries_stay_in_the_jvm(spark):
    root = os.path.join(data_root(), "sf0.001")
    queries = [ratings.read_ratings, ratings.read_movies, recommend.movie_recommendations,
               grades.student_grade_report, words.textbook_top_words, words.top_words_per_book,
               browsing.weekly_top_domains, browsing.daily_domain_visits,
               graphs.route_degree_report, graphs.graph_integrity]
    for q in queries:
        plan = q(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PYTHON_NODES), q.__name__
