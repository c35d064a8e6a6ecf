import itertools
import os
import random
from collections import Counter

import pytest

from quarry.operators.paths import shortest_paths
from quarry.operators.strong_components import strong_components
from quarry.operators.triangles import clustering
from quarry.plans import associations, network
from tests.conftest import data_root
from tests.helpers import ratings_df


def random_edges(seed, vertices=25, edges=45):
    rnd = random.Random(seed)
    return [(f"v{rnd.randrange(vertices):02}", f"v{rnd.randrange(vertices):02}") for _ in range(edges)]


def graph(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def plain_paths(edges, source):
    """First shortest path to each vertex, from all paths of each length in turn."""
    best, last = {source: [source]}, [[source]]
    while last:
        further = sorted([*p, b] for p in last for a, b in set(edges) if a == p[-1] and b not in best)
        last = []
        for p in further:
            if p[-1] not in best:
                best[p[-1]] = p
                last.append(p)
    return best


def test_the_example_of_routes(spark):
    edges = graph(spark, [("b", "d"), ("a", "c"), ("a", "b"), ("c", "d"), ("d", "a"), ("a", "a"), ("a", "b")])
    found = shortest_paths(edges, spark.createDataFrame([("a",)], "id string"))
    assert sorted((r.id, r.steps, r.path) for r in found.collect()) == [
        ("a", 0, ["a"]), ("b", 1, ["a", "b"]), ("c", 1, ["a", "c"]), ("d", 2, ["a", "b", "d"])]


@pytest.mark.parametrize("seed", range(2))
def test_paths_equal_a_plain_search(spark, seed):
    edges = random_edges(seed)
    found = shortest_paths(graph(spark, edges), spark.createDataFrame([("v00",), ("v07",)], "id string")).collect()
    for source in ("v00", "v07"):
        assert {r.id: r.path for r in found if r.source == source} == plain_paths(edges, source)


def test_triangles_equal_a_plain_count(spark):
    edges = random_edges(3, 20, 90) + [("hub", f"v{i:02}") for i in range(20)]
    links = {frozenset(e) for e in edges if e[0] != e[1]}
    near, closed = Counter(v for link in links for v in link), Counter()
    for three in itertools.combinations(near, 3):
        if all(frozenset(pair) in links for pair in itertools.combinations(three, 2)):
            closed.update(three)
    found = {r.id: (r.neighbors, r.triangles) for r in clustering(graph(spark, edges)).collect()}
    assert found == {v: (n, closed[v]) for v, n in near.items()}
    assert clustering(graph(spark, [])).collect() == []


@pytest.mark.parametrize("edges", [
    random_edges(5), random_edges(6, 25, 35), [],
    [(f"v{i:02}", f"v{(i + 1) % 12:02}") for i in range(12)] + [("v03", "x1"), ("x1", "x2"), ("x2", "x1"), ("y", "v00")]])
def test_strong_components_equal_a_plain_search(spark, edges):
    reach = {v: set(plain_paths(edges, v)) for e in edges for v in e}
    want = {v: min(w for w in reach[v] if v in reach[w]) for v in reach}
    several = {c for c, n in Counter(want.values()).items() if n > 1}
    found = {r.id: r.component for r in strong_components(graph(spark, edges)).collect()}
    assert found == {v: c for v, c in want.items() if c in several}


def test_every_member_has_a_group(spark):
    rows = network.mutually_reachable_members(spark, os.path.join(data_root(), "sf0.001")).collect()
    sizes = Counter(r.group_id for r in rows)
    assert all(r.group_size == sizes[r.group_id] and r.group_id <= r.id for r in rows)


def test_liking_rules_equal_exact_counts(spark):
    rnd = random.Random(9)
    liked = {u: {m for m in range(7) if rnd.random() < (0.8 if m % 2 == u % 2 else 0.3)} for u in range(40)}
    rows = [(u, 2**60 + m, 4.0 if m in own else 3.5) for u, own in liked.items() for m in range(7)]
    want = set()
    for size in range(2, 8):
        for every in itertools.combinations(range(7), size):
            for c in every:
                first = set(every) - {c}
                n, base = (sum(x <= own for own in liked.values()) for x in (set(every), first))
                if n >= 6 and n / base >= 0.5:
                    likers = sum(c in own for own in liked.values())
                    want.add((tuple(2**60 + m for m in sorted(first)), 2**60 + c, n, round(n / base, 9), round(n / base / (likers / 40), 9)))
    found = associations.liking_rules(ratings_df(spark, rows), 6, 0.5).collect()
    assert {(tuple(r.liked), r.also_liked, r.n_users, round(r.confidence, 9), round(r.lift, 9)) for r in found} == want
    assert len(found) == len(want) > 20
    assert associations.liking_rules(ratings_df(spark, [])).collect() == []


def test_liking_rules_with_a_user_who_likes_very_many_movies(spark):
    rows = [(0, m, 5.0) for m in range(1500)] + [(m + 1, m, 5.0) for m in range(1500)] + [(9999, 1, 4.0), (9999, 2, 4.5)]
    found = associations.liking_rules(ratings_df(spark, rows), 2, 0.5).collect()
    assert {(tuple(r.liked), r.also_liked, r.n_users, round(r.confidence, 9)) for r in found} == {
        ((1,), 2, 2, round(2 / 3, 9)), ((2,), 1, 2, round(2 / 3, 9))}


def test_rules_are_written_with_titles(spark, tmp_path):
    rules = associations.movies_liked_together(spark, os.path.join(data_root(), "sf0.1"), str(tmp_path / "titled"))
    titled = spark.read.parquet(str(tmp_path / "titled"))
    assert titled.count() == rules.count() > 0
    assert titled.where("size(liked) <> size(liked_titles)").isEmpty()
