"""Periods of ratings, and lookups in the index of book text."""

from quarry.plans import book_index, history


def rating_lines(spark, *lines):
    rows = [("a.csv", i + 2, x) for i, x in enumerate(lines)]
    return spark.createDataFrame([("a.csv", 1, "userId,movieId,rating,timestamp"), *rows], "file_name string, line_no long, line string")


def test_periods_have_no_gaps_and_times_are_restored(spark, tmp_path):
    lines = rating_lines(spark, "1,2,4.0,200", "1,2,3.0,100", "1,2,3.0,150", "1,2,1.0,300", "1,2,3.5, 300 ",
                         "1,3,2.0", "1,3,2.5,soon", "bad", "2,2,5,-7")
    history.run_rating_history(lines, str(tmp_path / "periods"), str(tmp_path / "left"))
    periods = spark.read.parquet(str(tmp_path / "periods"))
    assert sorted(map(tuple, periods.collect()), key=str) == [
        (1, 2, 100, 200, 3.0), (1, 2, 200, 300, 4.0), (1, 2, 300, None, 3.5), (2, 2, -7, None, 5.0)]
    assert [r.line_no for r in spark.read.parquet(str(tmp_path / "left")).orderBy("line_no").collect()] == [7, 8]
    assert sorted(map(tuple, history.ratings_at(periods, 199).collect())) == [(1, 2, 3.0), (2, 2, 5.0)]


def test_words_are_found_whatever_their_case_and_neighbours(spark, tmp_path):
    rows = [("a.txt", 9, "Science, science (SCIENCE) short"), ("a.txt", 2, "the science\tscienceé"), ("b.txt", 1, "études 123456"),
            ("b.txt", 3, None), ("b.txt", 4, "")]
    path = str(tmp_path / "index")
    book_index.write_book_index(spark.createDataFrame(rows, "file_name string, line_no long, line string"), path)
    assert [tuple(r) for r in book_index.look_up(spark, path, "SCIENCE").collect()] == [("science", "a.txt", 4, [2, 9])]
    assert {r.word for r in spark.read.parquet(path).collect()} == {"science", "scienceé", "études", "123456"}
