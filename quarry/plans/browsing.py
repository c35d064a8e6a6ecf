"""Browser history: visit times, URL domains and domain visit counts.

Visits are counted per URL before they meet the URL table: distinct visit
ids are counted per ``url_id`` (and day or profile where needed), then the
small per-URL counts are joined to ``urls`` and summed per domain. A page
holding a large share of all visits therefore adds one row per task to the
join, never its raw visits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.web import in_webkit_range, url_domain, webkit_timestamp
from quarry.operators.ranking import top_k, top_k_per_group
from quarry.operators.sizing import materialize
from quarry.sources.tables import table

WEEK_START = dt.datetime(2020, 3, 14)
WEEK_END = dt.datetime(2020, 3, 21)
TOP_DOMAINS = 5
SESSION_GAP = dt.timedelta(minutes=30)
# Sessions are searched for in pieces of this length, so one busy profile is spread over tasks.
SESSION_PIECE = dt.timedelta(days=1)
# Log2 of the number of HLL buckets for distinct-profile estimates (about 0.8% error).
PROFILE_SKETCH_LG_K = 14


def visits(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "visits")


def urls(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "urls")


def distinct_visits(v: DataFrame) -> DataFrame:
    """One row per visit id (repeated rows of a visit are identical copies)."""
    return v.dropDuplicates(["visit_id"])


def visits_per_url(v: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct visits per ``url_id`` and ``extra`` keys."""
    return v.groupBy("url_id", *extra).agg(F.countDistinct("visit_id").alias("visits"))


def domains(u: DataFrame) -> DataFrame:
    return u.select("url_id", url_domain(F.col("url")).alias("domain"))


def domain_counts(per_url: DataFrame, u: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Sum per-URL visit counts by domain (and ``extra`` keys)."""
    joined = per_url.join(domains(u), "url_id")
    return joined.groupBy(*extra, "domain").agg(F.sum("visits").cast("bigint").alias("visits"))


def weekly_counts(v: DataFrame, u: DataFrame, start: dt.datetime, end: dt.datetime,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    in_range = v.where(in_webkit_range(F.col("visit_time"), start, end))
    return domain_counts(visits_per_url(in_range, extra), u, extra)


def daily_counts_from(v: DataFrame, u: DataFrame) -> DataFrame:
    """``day, domain, visits``: distinct visits per UTC day and domain."""
    dated = v.withColumn("day", F.to_date(webkit_timestamp(F.col("visit_time"))))
    return domain_counts(visits_per_url(dated, ("day",)), u, ("day",)).select(
        "day", "domain", "visits"
    )


def _domain_order():
    return [F.col("visits").desc(), F.col("domain").desc_nulls_last()]


# ------------------------------------------------------------------ queries

def webkit_visit_times(spark: SparkSession, root: str) -> DataFrame:
    """Visit times decoded to UTC timestamps, one row per visit id."""
    v = distinct_visits(visits(spark, root).select("visit_id", "visit_time"))
    return v.select("visit_id", "visit_time", webkit_timestamp(F.col("visit_time")).alias("visited_at"))


def visits_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visits with ``start <= visited_at < end``."""
    v = visits(spark, root).where(in_webkit_range(F.col("visit_time"), WEEK_START, WEEK_END))
    return distinct_visits(v.select("visit_id", "url_id", "profile_id", "visit_time"))


def visit_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct visit with its URL; visits without a URL row are dropped."""
    v = distinct_visits(visits(spark, root).select("visit_id", "url_id", "profile_id", "visit_time"))
    return v.join(urls(spark, root).select("url_id", "url"), "url_id").select(
        "visit_id", "url_id", "profile_id", "visit_time", "url"
    )


def url_domains(spark: SparkSession, root: str) -> DataFrame:
    """The site domain of every URL row."""
    return domains(urls(spark, root))


def weekly_domain_visits(spark: SparkSession, root: str,
                         start: dt.datetime = WEEK_START, end: dt.datetime = WEEK_END) -> DataFrame:
    """Distinct visits per domain in ``[start, end)``."""
    return weekly_counts(visits(spark, root), urls(spark, root), start, end)


def weekly_top_domains(spark: SparkSession, root: str, start: dt.datetime = WEEK_START,
                       end: dt.datetime = WEEK_END, k: int = TOP_DOMAINS) -> DataFrame:
    """The ``k`` most visited domains in ``[start, end)``."""
    counts = weekly_domain_visits(spark, root, start, end)
    return top_k(counts, _domain_order(), k).select("rank", "domain", "visits")


def daily_domain_visits(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visits per UTC day and domain over the whole history."""
    return daily_counts_from(visits(spark, root), urls(spark, root))


def top_domains_per_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's five most visited domains in the week."""
    counts = weekly_counts(visits(spark, root), urls(spark, root), WEEK_START, WEEK_END,
                           ("profile_id",))
    ranked = top_k_per_group(counts, ["profile_id"], _domain_order(), TOP_DOMAINS)
    return ranked.select("profile_id", "rank", "domain", "visits")


def approx_domain_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct profiles per domain in the week.

    Profiles are sketched per URL first (mergeable HLL sketches), so a hot
    page sends one sketch per task; sketches are then merged per domain.
    """
    v = visits(spark, root).where(in_webkit_range(F.col("visit_time"), WEEK_START, WEEK_END))
    per_url = v.groupBy("url_id").agg(
        F.hll_sketch_agg("profile_id", PROFILE_SKETCH_LG_K).alias("sketch")
    )
    joined = per_url.join(domains(urls(spark, root)), "url_id")
    merged = joined.groupBy("domain").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("domain", F.hll_sketch_estimate("sketch").cast("double").alias("profiles"))


def sessions(v: DataFrame, gap: dt.timedelta = SESSION_GAP, piece: dt.timedelta = SESSION_PIECE) -> DataFrame:
    """Group visits (``profile_id, visit_time, domain``) of a profile that follow each other within ``gap``.

    Each profile's time line is cut into pieces. A visit is compared with the
    one before it in its piece, and the first of a piece with the end of the
    piece before; the session running at a piece's start is carried over from
    there in the same way.
    """
    micros = dt.timedelta(microseconds=1)
    keys = ["profile_id", "piece"]
    in_piece = Window.partitionBy(*keys).orderBy("visit_time")
    by_piece = Window.partitionBy("profile_id").orderBy("piece")
    v = v.withColumn("piece", F.floor(F.col("visit_time") / F.lit(piece // micros)))

    def carried(pieces: DataFrame, value, name: str) -> DataFrame:
        return pieces.select(F.col("profile_id").alias("_profile"), F.col("piece").alias("_piece"), value.alias(name))

    def attach(rows: DataFrame, pieces: DataFrame) -> DataFrame:
        same = F.col("profile_id").eqNullSafe(F.col("_profile")) & F.col("piece").eqNullSafe(F.col("_piece"))
        return rows.join(pieces, same, "left").drop("_profile", "_piece")

    ends = v.groupBy(*keys).agg(F.max("visit_time").alias("end"))
    before = F.coalesce(F.lag("visit_time").over(in_piece), F.col("end_before"))
    first = before.isNull() | (F.col("visit_time") - before > F.lit(gap // micros))
    marked = materialize(attach(v, carried(ends, F.lag("end").over(by_piece), "end_before")).withColumn(
        "begin", F.when(first, F.col("visit_time"))), "session-starts")
    begins = marked.groupBy(*keys).agg(F.max("begin").alias("begin"))
    running = F.max("begin").over(by_piece.rowsBetween(Window.unboundedPreceding, -1))
    begin = F.coalesce(F.max("begin").over(in_piece), F.col("begin_before"))
    return attach(marked, carried(begins, running, "begin_before")).withColumn("begin", begin).groupBy(
        "profile_id", "begin").agg(
        webkit_timestamp(F.min("visit_time")).alias("started_at"), webkit_timestamp(F.max("visit_time")).alias("ended_at"),
        F.count("*").alias("visits"), F.countDistinct("domain").alias("domains")).drop("begin")


def browsing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's visits in sessions, which end when no visit follows for 30 minutes."""
    v = distinct_visits(visits(spark, root).select("visit_id", "url_id", "profile_id", "visit_time"))
    return sessions(v.join(domains(urls(spark, root)), "url_id").select("profile_id", "visit_time", "domain"))


def domain_referrals(spark: SparkSession, root: str) -> DataFrame:
    """How often a visit to one domain led to a visit to another, or to the same."""
    v = distinct_visits(visits(spark, root).select("visit_id", "url_id", "from_visit"))
    known = materialize(v.join(domains(urls(spark, root)), "url_id").select("visit_id", "from_visit", "domain"),
                        "visit-domains")
    led = known.where("from_visit <> 0 AND from_visit <> visit_id").select("from_visit", F.col("domain").alias("to_domain"))
    origin = known.select(F.col("visit_id").alias("from_visit"), F.col("domain").alias("from_domain"))
    return led.join(origin, "from_visit").groupBy("from_domain", "to_domain").agg(F.count("*").alias("visits"))


# --------------------------------------------------------------------- job

def run_domain_reports(spark: SparkSession, root: str, counts_path: str, top_path: str,
                       start: dt.datetime = WEEK_START, end: dt.datetime = WEEK_END, k: int = TOP_DOMAINS) -> None:
    """Write the domain counts of ``[start, end)``, and the table of the ``k`` most visited."""
    weekly_domain_visits(spark, root, start, end).write.mode("overwrite").parquet(counts_path)
    top = top_k(spark.read.parquet(counts_path), _domain_order(), k)
    top.select("rank", "domain", "visits").write.mode("overwrite").parquet(top_path)


# ---------------------------------------------------------- SQL of each result

_WEEK = "visit_time >= 13228617600000000 AND visit_time < 13229222400000000"
_DOMAIN = ("CASE WHEN url IS NULL OR instr(url, '//') = 0 THEN NULL ELSE "
           "replace(split_part(substr(url, instr(url, '//') + 2), '/', 1), 'www.', '') END")
_VISITED_AT = ("(TIMESTAMP '1601-01-01 00:00:00' + "
               "to_seconds((visit_time - (visit_time % 1000000 + 1000000) % 1000000) // 1000000))")

WEBKIT_VISIT_TIMES_SQL = f"""
SELECT DISTINCT visit_id, visit_time, {_VISITED_AT} AS visited_at FROM visits"""
VISITS_IN_RANGE_SQL = f"""
SELECT DISTINCT visit_id, url_id, profile_id, visit_time FROM visits WHERE {_WEEK}"""
VISIT_URLS_SQL = """
SELECT DISTINCT v.visit_id, v.url_id, v.profile_id, v.visit_time, u.url
FROM visits v JOIN urls u ON v.url_id = u.url_id"""
URL_DOMAINS_SQL = f"SELECT url_id, {_DOMAIN} AS domain FROM urls"
WEEKLY_DOMAIN_VISITS_SQL = f"""
SELECT {_DOMAIN} AS domain, count(DISTINCT visit_id) AS visits
FROM visits v JOIN urls u USING (url_id) WHERE {_WEEK} GROUP BY 1"""
WEEKLY_TOP_DOMAINS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY visits DESC, domain DESC NULLS LAST) AS INTEGER) AS rank, domain, visits
FROM ({WEEKLY_DOMAIN_VISITS_SQL}) ORDER BY visits DESC, domain DESC NULLS LAST LIMIT 5"""
DAILY_DOMAIN_VISITS_SQL = f"""
SELECT CAST({_VISITED_AT} AS DATE) AS day, {_DOMAIN} AS domain, count(DISTINCT visit_id) AS visits
FROM visits v JOIN urls u USING (url_id) GROUP BY 1, 2"""
TOP_DOMAINS_PER_PROFILE_SQL = f"""
SELECT * FROM (
  SELECT profile_id,
         CAST(row_number() OVER (PARTITION BY profile_id ORDER BY visits DESC, domain DESC NULLS LAST) AS INTEGER) AS rank,
         domain, visits
  FROM (SELECT v.profile_id, {_DOMAIN} AS domain, count(DISTINCT visit_id) AS visits
        FROM visits v JOIN urls u USING (url_id) WHERE {_WEEK} GROUP BY 1, 2)
) WHERE rank <= 5"""
BROWSING_SESSIONS_SQL = f"""
WITH v AS (
  SELECT DISTINCT visit_id, url_id, profile_id, visit_time FROM visits
), named AS (
  SELECT v.profile_id, visit_time, {_VISITED_AT} AS visited_at, {_DOMAIN} AS domain FROM v JOIN urls u USING (url_id)
), gaps AS (
  SELECT *, visit_time - lag(visit_time) OVER (PARTITION BY profile_id ORDER BY visit_time) AS gap FROM named
), numbered AS (
  SELECT *, sum(CASE WHEN gap <= 1800000000 THEN 0 ELSE 1 END)
            OVER (PARTITION BY profile_id ORDER BY visit_time ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
)
SELECT profile_id, min(visited_at) AS started_at, max(visited_at) AS ended_at, count(*) AS visits,
       count(DISTINCT domain) AS domains
FROM numbered GROUP BY profile_id, session"""
DOMAIN_REFERRALS_SQL = f"""
WITH v AS (SELECT DISTINCT visit_id, url_id, from_visit FROM visits),
named AS (SELECT visit_id, from_visit, {_DOMAIN} AS domain FROM v JOIN urls u USING (url_id))
SELECT a.domain AS from_domain, b.domain AS to_domain, count(*) AS visits
FROM named a JOIN named b ON b.from_visit = a.visit_id
WHERE b.from_visit <> 0 AND a.visit_id <> b.visit_id GROUP BY 1, 2"""
