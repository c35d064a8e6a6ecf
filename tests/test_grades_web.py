import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.grades import grade_of
from quarry.functions.web import in_webkit_range, url_domain, webkit_timestamp


def test_grade_bands(spark):
    df = spark.createDataFrame([(3.6,), (3.59,), (3.2,), (3.19,), (2.8,), (2.79,), (float("nan"),), (None,)],
                               "gpa double")
    got = [r.g for r in df.select(grade_of(F.col("gpa")).alias("g")).collect()]
    assert got == ["A", "B", "B", "C", "C", "D", "D", None]


def test_url_domains(spark):
    cases = {
        "https://www.example.com/a": "example.com",
        "http://Example.com:8080/x": "Example.com:8080",
        "https://awww.example.org/": "aexample.org",
        "https://example.com?q=1": "example.com?q=1",
        "https://u@example.com/": "u@example.com",
        "file:///C:/a.txt": "",
        "about:blank": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "url string")
    got = {r.url: r.d for r in df.select("url", url_domain(F.col("url")).alias("d")).collect()}
    assert got == cases


def test_visit_times_boundaries_in_other_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [13228617599999999, 13228617600000000, 13229222399999999, 13229222400000000, 0]
        df = spark.createDataFrame([(t,) for t in times], "t bigint")
        start, end = dt.datetime(2020, 3, 14), dt.datetime(2020, 3, 21)
        rows = df.select("t", webkit_timestamp(F.col("t")).alias("at"),
                         in_webkit_range(F.col("t"), start, end).alias("kept")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    got = {r.t: (r.at, r.kept) for r in rows}
    assert got[13228617599999999] == (dt.datetime(2020, 3, 13, 23, 59, 59), False)
    assert got[13228617600000000] == (dt.datetime(2020, 3, 14), True)
    assert got[13229222399999999] == (dt.datetime(2020, 3, 20, 23, 59, 59), True)
    assert got[13229222400000000] == (dt.datetime(2020, 3, 21), False)
    assert got[0] == (dt.datetime(1601, 1, 1), False)
