"""Whole jobs: what they write is read back and compared."""

import os

from quarry.plans import browsing, flights, grades, graphs, recommend, words
from quarry.streaming.words import current_word_counts, start_word_counts, write_word_counts
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.001")


def _rows(df):
    return sorted(map(repr, df.collect()))


def _text(path, **files):
    path.mkdir()
    for name, lines in files.items():
        (path / f"{name}.csv").write_text("".join(x + "\n" for x in lines))
    return str(path)


def test_movie_recommendations(spark, tmp_path):
    ratings = _text(tmp_path / "r", a=["userId,movieId,rating,timestamp", "1,10,4.0,0", "1,20,3.0,0", "2,10,4.0,0",
                                       "2,20,3.0,0", "2,30,5.0,0", "2,30,four,0"])
    movies = _text(tmp_path / "m", a=["movieId,title,genres", '30,"Harbor, The",Drama', "x,Bad,"])
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    recommend.run_movie_recommendations(spark, ratings, movies, out, bad, min_common=2, exclude_seen=True)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(1, 1, 30, "Harbor, The", 5.0)]
    assert [r.line for r in spark.read.parquet(f"{bad}/ratings").collect()] == ["2,30,four,0"]
    assert [r.line for r in spark.read.parquet(f"{bad}/movies").collect()] == ["x,Bad,"]


def test_grade_report(spark, tmp_path):
    folder = _text(tmp_path / "s", a=["1,Ann,555,3.9", "2,Bo"])
    grades.run_grade_report(spark, folder, str(tmp_path / "out"), str(tmp_path / "bad"))
    (row,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert row.student_name == "Ann"
    assert [r.line for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == ["2,Bo"]


def test_top_words_and_streamed_counts(spark, tmp_path):
    folder = _text(tmp_path / "b", a=["Science science model", "dataset"], b=["science datasets"])
    words.run_top_words(spark, folder, str(tmp_path / "out"), k=1)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [(1, "science", 3)]
    deltas, counts = str(tmp_path / "deltas"), str(tmp_path / "counts")
    start_word_counts(spark, folder, deltas, str(tmp_path / "progress")).awaitTermination()
    write_word_counts(spark, deltas, counts)
    assert {tuple(r) for r in spark.read.parquet(counts).collect()} == {("science", 3), ("dataset", 1), ("datasets", 1)}
    assert _rows(spark.read.parquet(counts)) == _rows(current_word_counts(spark, deltas))


def test_domain_reports(spark, tmp_path):
    counts, top = str(tmp_path / "counts"), str(tmp_path / "top")
    browsing.run_domain_reports(spark, ROOT, counts, top)
    assert _rows(spark.read.parquet(counts)) == _rows(browsing.weekly_domain_visits(spark, ROOT)) != []
    assert _rows(spark.read.parquet(top)) == _rows(browsing.weekly_top_domains(spark, ROOT)) != []


def test_graph_reports(spark, tmp_path):
    out = str(tmp_path)
    graphs.run_route_degree_report(spark, ROOT, out + "/routes")
    assert _rows(spark.read.parquet(out + "/routes/degrees")) == _rows(graphs.route_degrees(spark, ROOT)) != []
    n = graphs.run_social_graph_report(spark, ROOT, out + "/members")
    assert n == graphs.count_follow_edges(spark, ROOT).first()["n"] > 0
    assert _rows(spark.read.parquet(out + "/members/in_degrees")) == _rows(graphs.member_in_degrees(spark, ROOT)) != []


def test_delay_regression(spark, tmp_path):
    model, predictions = str(tmp_path / "model"), str(tmp_path / "predictions")
    metrics = flights.run_delay_regression(spark, ROOT, model, predictions).first()
    assert metrics.n_test == spark.read.parquet(predictions).count() > 0
    assert spark.read.parquet(model).count() > 0
    row = flights.schedule_delay_regression(spark, ROOT, predictions).first()
    assert row.n_test == metrics.n_test and row.rmse > 0


def test_holdout_error_on_equal_tastes(spark):
    rows = [(u, m, float(m % 5 + 1)) for u in range(12) for m in range(60)]
    row = recommend.holdout_error(spark.createDataFrame(rows, "user_id long, movie_id long, rating double")).first()
    assert 0 < row.n_scored == row.n_held_out < len(rows) / 2
    assert row.mae < 1e-9 and row.rmse < 1e-9
