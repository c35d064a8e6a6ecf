"""Approximate aggregates against exact counts, the SQLite folder reader, and plan shapes."""

import os
import sqlite3

from pyspark.sql import functions as F

from quarry.operators.heavy_hitters import approx_top_items
from quarry.plans import browsing, recommend, words
from quarry.sources.history import history_visit_urls
from tests.conftest import data_root


def _root():
    return os.path.join(data_root(), "sf0.001")


def test_heavy_hitters_bounds_on_skewed_items(spark):
    # One item holds a third of all rows; the rest is a long tail.
    rows = [("hot",)] * 3000 + [(f"w{i % 700}",) for i in range(6000)]
    items = spark.createDataFrame(rows, "token string").repartition(7)
    eps, k = 0.01, 5
    got = {r.item: r.n_estimate for r in approx_top_items(items, "token", k, eps).collect()}
    exact = {r.token: r["count"] for r in items.groupBy("token").count().collect()}
    n = len(rows)
    assert "hot" in got
    for item, est in got.items():
        assert exact[item] - eps * n <= est <= exact[item]
    kth = sorted(exact.values(), reverse=True)[k - 1]
    assert all(w in got for w, c in exact.items() if c > kth + 2 * eps * n)
    assert len(got) == len(set(got)) <= k


def test_approx_top_words_within_bound(spark):
    root = _root()
    lines = words.book_lines(spark, root)
    exact = {r.word: r.n for r in words.count_words(lines).collect()}
    total = sum(exact.values())
    got = words.approx_top_words(spark, root).collect()
    eps = words.HEAVY_HITTER_EPS
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.n_estimate - exact[r.word]) <= eps * total
    kth = sorted(exact.values(), reverse=True)[min(5, len(exact)) - 1]
    reported = {r.word for r in got}
    assert all(w in reported for w, c in exact.items() if c > kth + 2 * eps * total)


def test_approx_distinct_words_within_two_percent(spark):
    root = _root()
    exact = words.word_counts(spark, root).count()
    est = words.approx_distinct_words(spark, root).first()["distinct_words"]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_domain_visitors_within_five_percent(spark):
    root = _root()
    v = browsing.visits(spark, root).where(
        browsing.in_webkit_range(F.col("visit_time"), browsing.WEEK_START, browsing.WEEK_END))
    exact = {r.domain: r.n for r in v.join(browsing.domains(browsing.urls(spark, root)), "url_id")
             .groupBy("domain").agg(F.countDistinct("profile_id").alias("n")).collect()}
    got = {r.domain: r.profiles for r in browsing.approx_domain_visitors(spark, root).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def _history_file(path, visits, urls):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE visits (id INTEGER PRIMARY KEY, url INTEGER, visit_time INTEGER)")
    con.execute("CREATE TABLE urls (id INTEGER PRIMARY KEY, url TEXT)")
    con.executemany("INSERT INTO visits VALUES (?, ?, ?)", visits)
    con.executemany("INSERT INTO urls VALUES (?, ?)", urls)
    con.commit()
    con.close()


def test_history_folder_joins_within_each_file(spark, tmp_path):
    # Two made-up profiles whose url ids overlap but point at different pages.
    _history_file(tmp_path / "7.sqlite", [(1, 1, 100), (2, 2, 200), (3, 9, 300)],
                  [(1, "https://a.com/"), (2, None)])
    _history_file(tmp_path / "8.sqlite", [(1, 1, 400)], [(1, "https://b.com/")])
    (tmp_path / "notes.txt").write_text("not a database\n")
    rows = sorted(tuple(r) for r in history_visit_urls(spark, str(tmp_path)).collect())
    assert rows == [(7, 1, 1, "https://a.com/", 100), (7, 2, 2, None, 200),
                    (8, 1, 1, "https://b.com/", 400)]


def test_history_file_in_wal_mode(spark, tmp_path):
    path = tmp_path / "9.sqlite"
    _history_file(path, [(1, 1, 100)], [(1, "https://c.com/")])
    con = sqlite3.connect(path)
    assert con.execute("PRAGMA journal_mode=WAL").fetchone()[0] == "wal"
    con.close()
    assert path.read_bytes()[18:20] == b"\x02\x02"
    rows = [tuple(r) for r in history_visit_urls(spark, str(tmp_path)).collect()]
    assert rows == [(9, 1, 1, "https://c.com/", 100)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark):
    plan = _plan(browsing.visits_in_range(spark, _root()))
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(visit_time," in plan
    assert "LessThan(visit_time," in plan


def test_recommender_plan_has_no_cartesian_or_nested_loop(spark):
    plan = _plan(recommend.movie_recommendations(spark, _root()))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_global_top_k_is_a_bounded_sort(spark):
    plan = _plan(browsing.weekly_top_domains(spark, _root()))
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan


def test_history_file_without_extension_and_pending_changes(spark, tmp_path):
    import pytest

    _history_file(tmp_path / "History", [(1, 1, 100)], [(1, "https://d.com/")])
    (tmp_path / "Preferences").write_text("{}")
    assert [tuple(r)[1:] for r in history_visit_urls(spark, str(tmp_path)).collect()] == [(1, 1, "https://d.com/", 100)]
    (tmp_path / "History-wal").write_bytes(b"x")
    with pytest.raises(ValueError, match="unmerged"):
        history_visit_urls(spark, str(tmp_path))
