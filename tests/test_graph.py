import pytest

from quarry.operators import graph as gr


def _graph(spark, edges, ids=None):
    ids = ids or sorted({x for e in edges for x in e})
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return gr.PropertyGraph(v, e)


@pytest.mark.parametrize("small", [True, False])
def test_pagerank_examples(spark, small):
    kw = {} if small else {"broadcast_vertices": 0, "targets_per_bucket": 1}
    g = _graph(spark, [("a", "b"), ("b", "c"), ("c", "b")])
    got = {r.id: round(r.pagerank, 6) for r in gr.pagerank(g, **kw).collect()}
    assert got == {"a": 0.01, "b": 1.090589, "c": 1.899411}
    g2 = _graph(spark, [("1", "2"), ("1", "2"), ("1", "3"), ("2", "3"), ("2", "1"), ("3", "4")])
    got2 = {r.id: round(r.pagerank, 6) for r in gr.pagerank(g2, **kw).collect()}
    assert got2 == {"1": 0.768062, "2": 0.852778, "3": 1.021601, "4": 1.357559}
    assert abs(sum(got2.values()) - 4) < 1e-5


def test_pagerank_ignores_dangling_edges(spark):
    g = _graph(spark, [("a", "b"), ("b", "c"), ("c", "b"), ("c", "zz")], ids=["a", "b", "c"])
    got = {r.id: round(r.pagerank, 6) for r in gr.pagerank(g).collect()}
    assert got == {"a": 0.01, "b": 1.090589, "c": 1.899411}


def test_degrees(spark):
    e = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "c"), ("c", "c")], "src string, dst string")
    report = {r.id: (r.in_degree, r.out_degree, r.degree) for r in gr.degree_report(e).collect()}
    assert report == {"a": (0, 2, 2), "b": (2, 1, 3), "c": (2, 1, 3)}
    assert {r.id: r.degree for r in gr.degrees(e).collect()} == {"a": 2, "b": 3, "c": 3}
    assert sum(r.in_degree for r in gr.in_degrees(e).collect()) == 4
    assert sum(r.out_degree for r in gr.out_degrees(e).collect()) == 4


def test_integrity(spark):
    v = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None)], "id string, name string")
    e = spark.createDataFrame([("a", "b", "f"), ("a", "b", "f"), ("b", "b", None), ("b", "b", None),
                               ("a", "q", "f")], "src string, dst string, relationship string")
    got = {r.check: r.n for r in gr.integrity("g", gr.PropertyGraph(v, e), ["src", "dst", "relationship"]).collect()}
    assert got == {"duplicate_ids": 1, "dangling_edges": 1, "self_loops": 2, "repeated_edges": 2}


def test_graph_checks_columns(spark):
    v = spark.createDataFrame([("a",)], "name string")
    e = spark.createDataFrame([("a", "b")], "src string, dst string")
    with pytest.raises(ValueError):
        gr.PropertyGraph(v, e)


def test_shuffle_path_keeps_edges_in_place_and_matches(spark, monkeypatch):
    import os

    plans = []

    def recorded(df, name="table", store=gr.materialize):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(gr, "materialize", recorded)

    from quarry.plans.graphs import social_graph
    from tests.conftest import data_root

    g = social_graph(spark, os.path.join(data_root(), "sf0.001"))
    small = {r.id: r.pagerank for r in gr.pagerank(g).collect()}
    large_df = gr.pagerank(g, broadcast_vertices=0, targets_per_bucket=3, iterations=7,
                           checkpoint_every=100, edges_per_task=50)
    large7 = {r.id: r.pagerank for r in large_df.collect()}
    small7 = {r.id: r.pagerank for r in gr.pagerank(g, iterations=7).collect()}
    assert large7.keys() == small7.keys() == small.keys()
    assert max(abs(large7[k] - small7[k]) for k in small7) < 1e-9
    plan = next(p for p in plans if "Bucketed: true" in p)
    buckets = -(-gr._kept_edges(g.vertices.select("id").distinct(), g.edges).count() // 50)
    assert buckets > 8 and f"out of {buckets}" in plan  # their number follows the edges
    assert "Bucketed: true" in plan


def test_large_graph_path_leaves_no_tables_behind(spark):
    g = _graph(spark, [("a", "b"), ("b", "c"), ("c", "b")])
    before = {t.name for t in spark.catalog.listTables()}
    ranks = gr.pagerank(g, broadcast_vertices=0, edges_per_task=1)
    assert {t.name for t in spark.catalog.listTables()} == before
    assert ranks.count() == 3


def test_components_equal_a_plain_search(spark):
    import random

    from quarry.operators.components import connected_components

    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(200, 260)] + [(500, i) for i in range(501, 560)]  # a chain and a star
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    label = {v: v for e in edges for v in e}
    while any(label[a] != label[b] for a, b in edges):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    rows = spark.createDataFrame([*edges, (None, 3)], "src long, dst long")
    assert {r.id: r.component for r in connected_components(rows).collect()} == label
    assert connected_components(rows.limit(0)).count() == 0
