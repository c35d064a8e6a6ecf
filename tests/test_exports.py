from pyspark.sql import functions as F

from quarry.sources import exports
from tests.helpers import lines_df


def test_rating_lines_good_and_rejects(spark):
    files = {"ratings/a.csv": [
        "userId,movieId,rating,timestamp",
        "1,2,4.5",
        "1,2,4.5,99",
        "1,2",
        "u,m,r",
        "",
        " 36 , 107 ,2.0 ,1138301806\r",
        "5,6,9.0,1",
        "5,7,-1.0,1",
        "5,8,four,1",
        "99999999999999999999,1,3.0,1",
        "userId,movieId,rating,timestamp",
        "+7,-8,1e0",
    ]}
    parsed = exports.parse_rating_lines(lines_df(spark, files))
    good = {tuple(r[2:]) for r in exports.good(parsed, exports.RATING_COLUMNS).collect()}
    assert good == {(1, 2, 4.5), (36, 107, 2.0), (5, 6, 9.0), (5, 7, -1.0), (7, -8, 1.0)}
    bad = sorted(r.line_no for r in exports.rejects(parsed).collect())
    assert bad == [4, 5, 6, 10, 11, 12]
    # every line except the header is in exactly one of the two
    assert exports.good(parsed, exports.RATING_COLUMNS).count() + len(bad) == 12


def test_movie_lines_quote_aware(spark):
    files = {"movies/a.csv": [
        "movieId,title,genres",
        '11,"Long Road, The (1995)",Drama',
        '6,"""Kirik"" Didi (2018)",Crime|Horror',
        "tt123,Title,Drama",
        "12,No Genres",
        "13",
        "movieId,title,genres",
        " 14 , padded title ,Comedy",
    ], "movies/b.csv": ["movieId,title,genres", "15,Other (1990),(no genres listed)"]}
    parsed = exports.parse_movie_lines(lines_df(spark, files))
    good = {r.movie_id: (r.title, r.genres) for r in exports.good(parsed, exports.MOVIE_COLUMNS).collect()}
    assert good == {
        11: ("Long Road, The (1995)", "Drama"),
        6: ('"Kirik" Didi (2018)', "Crime|Horror"),
        12: ("No Genres", None),
        14: (" padded title ", "Comedy"),
        15: ("Other (1990)", "(no genres listed)"),
    }
    assert sorted(r.line for r in exports.rejects(parsed).collect()) == ["13", "tt123,Title,Drama"]


def test_drop_header_lines_is_exact(spark):
    files = {"m/a.csv": ["h,t", "1,x", "h,t", "H,t", "h,t "]}
    kept = exports.drop_header_lines(lines_df(spark, files))
    assert sorted(r.line for r in kept.collect()) == ["1,x", "H,t", "h,t "]


def test_student_lines(spark):
    # made-up student records for the test
    files = {"students/a.txt": [
        "1,Ann Lee,555-1,3.6",
        "2,Bo,555-2, 3.59 ",
        "3,Cy,555-3,",
        "4,Di,555-4,NaN",
        "5,Ed,555-5,nan",
        "6,Fay,555-6,n/a",
        "7,Gil, Jr,555-7,3.2",
        "8,Hal",
        "",
        " 9 ,Ivy ,555-9,4.0000,extra",
    ]}
    parsed = exports.parse_student_lines(lines_df(spark, files))
    good = {r.student_id: r for r in exports.good(parsed, exports.STUDENT_COLUMNS).collect()}
    assert set(good) == {1, 2, 3, 4, 5, 9}
    assert good[2].gpa == 3.59 and good[3].gpa is None
    assert good[4].gpa != good[4].gpa  # NaN
    assert good[9].student_name == "Ivy " and good[9].gpa == 4.0
    assert exports.rejects(parsed).count() == 4


def test_rejects_keep_position(spark):
    files = {"r/x.csv": ["h", "bad"], "r/y.csv": ["h", "1,1,1", "bad too"]}
    rej = exports.rejects(exports.parse_rating_lines(lines_df(spark, files)))
    assert sorted((r.file_name, r.line_no) for r in rej.collect()) == [("r/x.csv", 2), ("r/y.csv", 3)]
    assert rej.where(F.col("line") == "bad too").count() == 1


def test_long_quoted_title(spark):
    title = 'Harbor, The ""Old"" ' * 5000
    lines = lines_df(spark, {"m.csv": ["movieId,title,genres", f'7,"{title}",Drama', "8,,", "9"]})
    got = {r.movie_id: (r.title, r.genres, r.ok) for r in exports.parse_movie_lines(lines).collect()}
    assert got == {7: (title.replace('""', '"'), "Drama", True), 8: ("", "", True), 9: (None, None, False)}
