"""Streaming jobs: results after a stop and restart equal the batch results."""

import os

from quarry.operators import similarity as sim
from quarry.plans.browsing import daily_counts_from
from quarry.plans.words import count_words
from quarry.streaming.ratings import ingested_ratings, quarantined_lines, start_rating_ingest
from quarry.streaming.recommendations import (
    REC_SCHEMA,
    affected_users,
    recommendations_version,
    start_incremental_recommendations,
)
from quarry.streaming.visits import current_daily_domain_visits, start_daily_domain_visits
from quarry.streaming.words import current_word_counts, start_word_counts
from tests.helpers import EXAMPLE_RATINGS


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


def test_rating_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write(src, "a.csv", ["userId,movieId,rating,timestamp", "1,10,4.0,99", "1,20,3.5"])

    def run():
        start_rating_ingest(spark, src, f"{out}/t", f"{out}/q", f"{out}/ck").awaitTermination()

    run()
    _write(src, "b.csv", ["userId,movieId,rating", "2,10,x", "2,30,5", " 3 ,40,1.5,extra,fields"])
    run()
    run()  # nothing new: no batch is repeated
    got = _rows(ingested_ratings(spark, f"{out}/t"))
    assert got == [("a.csv", 2, 1, 10, 4.0), ("a.csv", 3, 1, 20, 3.5),
                   ("b.csv", 3, 2, 30, 5.0), ("b.csv", 4, 3, 40, 1.5)]
    assert _rows(quarantined_lines(spark, f"{out}/q")) == [("b.csv", 2, "2,10,x")]


def test_word_counts_stream_equals_batch(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    first = ["Science science SCIENCE models", "", "reading\tbetween lines"]
    second = ["Science fiction, science fact", "modelling  modelling"]
    _write(src, "one.txt", first)
    start_word_counts(spark, src, f"{out}/d", f"{out}/ck").awaitTermination()
    _write(src, "two.txt", second)
    start_word_counts(spark, src, f"{out}/d", f"{out}/ck").awaitTermination()
    lines = spark.createDataFrame([(x,) for x in first + second], "line string")
    assert _rows(current_word_counts(spark, f"{out}/d")) == _rows(count_words(lines))


def test_daily_visits_count_late_and_repeated_rows_once(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    day = 86_400_000_000
    t0 = 13228617600000000  # 2020-03-14 00:00:00 as WebKit microseconds
    schema = ("visit_id bigint, url_id bigint, profile_id bigint, visit_time bigint, "
              "from_visit bigint, transition bigint, visit_duration bigint")
    urls = spark.createDataFrame(
        [(1, 1, "https://www.a.com/x"), (2, 1, "http://b.org"), (3, 1, "no-scheme")],
        "url_id bigint, profile_id bigint, url string")
    chunks = [
        [(1, 1, 1, t0 + 5, None, 0, 0), (2, 2, 1, t0 + 2 * day, 1, 0, 0)],
        [(3, 1, 1, t0 + 10, 2, 0, 0), (1, 1, 1, t0 + 5, None, 0, 0)],   # repeat of visit 1
        [(4, 2, 1, t0 - day, None, 0, 0), (5, 3, 1, t0, None, 0, 0)],   # late row; url without domain
    ]
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        if i != 1:  # stop after the first chunk, then again after the last two
            start_daily_domain_visits(spark, src, urls, f"{out}/l", f"{out}/d",
                                      f"{out}/ck").awaitTermination()
    everything = spark.createDataFrame([r for c in chunks for r in c], schema)
    got = _rows(current_daily_domain_visits(spark, f"{out}/d"))
    assert got == _rows(daily_counts_from(everything, urls))
    assert sum(n for _, _, n in got) == 5  # five distinct visits, one without a domain


def test_incremental_recommendations_equal_full_run(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    movies = spark.createDataFrame([(10, "Ten"), (20, "Twenty"), (30, "Thirty"), (40, "Forty")],
                                   "movie_id bigint, title string")
    early = [r for r in EXAMPLE_RATINGS if r[0] in (1, 2)]
    late = [r for r in EXAMPLE_RATINGS if r[0] not in (1, 2)] + [(1, 40, 2.0)]
    again = [(2, 10, 0.5), (7, 20, 3.0), (7, 40, 1.0)]  # a movie rated once more, and a new user

    def lines(rows):
        return ["userId,movieId,rating"] + [f"{u},{m},{r}" for u, m, r in rows]

    def run():
        start_incremental_recommendations(spark, src, movies, f"{out}/r", f"{out}/n", f"{out}/t", f"{out}/ck",
                                          min_common=1, k=2, n=3).awaitTermination()

    _write(src, "a.csv", lines(early))
    run()
    _write(src, "b.csv", lines(late))
    run()
    _write(src, "c.csv", lines(again))
    run()
    r = spark.createDataFrame(early + late + again, "user_id bigint, movie_id bigint, rating double")
    want = sim.recommend(sim.mean_ratings(r), movies, min_common=1, k=2, n=3)
    got = recommendations_version(spark, f"{out}/t")
    cols = ["user_id", "rank", "movie_id", "title", "score"]
    assert _rows(got.select(*cols)) == _rows(want.select(*cols))
    assert got.count() > 0


def test_new_ratings_affect_raters_of_the_movie_and_those_with_a_changed_neighbour(spark):
    r = spark.createDataFrame([(1, 10), (2, 10), (1, 20), (3, 20), (4, 20), (5, 30)], "user_id long, movie_id long")
    neighbors = spark.createDataFrame([(3, 1), (4, 3), (2, 1)], "user_id long, neighbor_id long")
    fresh = r.where("user_id = 1 and movie_id = 10")
    assert _rows(affected_users(r, fresh, neighbors)) == [(1,), (2,), (3,)]


def test_newest_version_may_be_empty(spark, tmp_path):
    table = str(tmp_path / "t")
    assert recommendations_version(spark, table).count() == 0
    rows = spark.createDataFrame([(1, 1, 10, "Ten", 3.5)], REC_SCHEMA)
    rows.write.parquet(f"{table}/version=9")
    rows.limit(0).write.parquet(f"{table}/version=10")
    assert recommendations_version(spark, table).count() == 0
    assert recommendations_version(spark, table, before=10).count() == 1


def test_waiting_files_are_taken_together(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    for name in ("one.txt", "two.txt", "three.txt"):
        _write(src, name, ["Science fiction"])
    start_word_counts(spark, src, f"{out}/d", f"{out}/ck").awaitTermination()
    assert [name for name in os.listdir(f"{out}/d") if name.startswith("batch_id=")] == ["batch_id=0"]
    start_word_counts(spark, src, f"{out}/d1", f"{out}/ck1", max_files_per_trigger=1).awaitTermination()
    assert len([name for name in os.listdir(f"{out}/d1") if name.startswith("batch_id=")]) == 3
    assert _rows(current_word_counts(spark, f"{out}/d")) == _rows(current_word_counts(spark, f"{out}/d1"))


def test_waiting_rating_files_renew_lists_once(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    movies = spark.createDataFrame([(10, "Ten"), (20, "Twenty")], "movie_id bigint, title string")
    for user in (1, 2, 3):
        _write(src, f"{user}.csv", ["userId,movieId,rating"] + [f"{u},{m},{x}" for u, m, x in EXAMPLE_RATINGS if u == user])
    start_incremental_recommendations(spark, src, movies, f"{out}/r", f"{out}/n", f"{out}/t", f"{out}/ck",
                                      min_common=1, k=2, n=3).awaitTermination()
    assert [name for name in os.listdir(f"{out}/t") if name.startswith("version=")] == ["version=0"]
    r = spark.createDataFrame([x for x in EXAMPLE_RATINGS if x[0] < 4], "user_id bigint, movie_id bigint, rating double")
    assert _rows(recommendations_version(spark, f"{out}/t")) == _rows(sim.recommend(r, movies, min_common=1, k=2, n=3))
