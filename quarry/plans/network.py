"""Ways and circles in both graphs: fewest flights, clustering of members, and mutual reach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.paths import shortest_paths
from quarry.operators.sizing import broadcast_if_small, materialize
from quarry.operators.strong_components import strong_components
from quarry.operators.triangles import clustering
from quarry.plans.graphs import FOLLOW, HUB_AIRPORTS_SQL, hub_airports
from quarry.sources.tables import table


def _between(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``src, dst`` of the edges whose two ends are among ``ids``."""
    for end in ("src", "dst"):
        edges = edges.join(ids.withColumnRenamed("id", end), end, "left_semi")
    return edges.select("src", "dst")


def fewest_flights(spark: SparkSession, root: str, sources: Sequence[str] | None = None) -> DataFrame:
    """Fewest flights from given airports, by default the hubs, to every other one, with the airports on the way."""
    airports = table(spark, root, "airports").select("id").distinct()
    chosen = hub_airports(spark, root).select("id") if sources is None else spark.createDataFrame(
        [(s,) for s in sources], "id string")
    found = shortest_paths(_between(airports, table(spark, root, "routes")), chosen.join(airports, "id", "left_semi"))
    return found.where("steps > 0").select("source", "id", F.col("steps").cast("int").alias("flights"), "path")


def member_clustering(spark: SparkSession, root: str) -> DataFrame:
    """How many of the accounts linked to each member by follow edges are linked to each other."""
    members = table(spark, root, "members").select("id").distinct()
    edges = _between(members, table(spark, root, "follows").where(F.col("relationship") == FOLLOW))
    counted = members.join(clustering(edges), "id", "left").fillna(0, ["neighbors", "triangles"])
    pairs = F.col("neighbors") * (F.col("neighbors") - 1) / 2
    return counted.select("id", "neighbors", "triangles", F.try_divide("triangles", pairs).alias("clustering"))


def mutually_reachable_members(spark: SparkSession, root: str) -> DataFrame:
    """Each member's group of people who can all reach each other along follow edges: its smallest id and its size."""
    members = table(spark, root, "members").select("id").distinct()
    edges = _between(members, table(spark, root, "follows").where(F.col("relationship") == FOLLOW))
    groups = materialize(members.join(strong_components(edges), "id", "left").select(
        "id", F.coalesce("component", "id").alias("group_id")), "mutual-groups")
    # Few groups have several members, so their sizes are usually broadcast and a huge group stays spread out.
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return groups.join(broadcast_if_small(sizes), "group_id", "left").select(
        "id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size"))


# ---------------------------------------------------------- SQL of each result

FEWEST_FLIGHTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT src, dst FROM routes
  WHERE src <> dst AND src IN (SELECT id FROM airports) AND dst IN (SELECT id FROM airports)
), hubs AS ({HUB_AIRPORTS_SQL}), level AS (
  SELECT id AS source, id, 0 AS flights FROM hubs WHERE id IN (SELECT id FROM airports)
  UNION SELECT l.source, e.dst, l.flights + 1 FROM level l JOIN e ON e.src = l.id WHERE l.flights < 30
), best AS (SELECT source, id, min(flights) AS flights FROM level GROUP BY source, id
), way AS (
  SELECT source, id, flights, [id] AS path FROM best WHERE flights = 0
  UNION ALL
  SELECT w.source, b.id, b.flights, list_append(w.path, b.id) FROM way w JOIN e ON e.src = w.id
  JOIN best b ON b.source = w.source AND b.id = e.dst AND b.flights = w.flights + 1
)
SELECT source, id, flights, min(path) AS path FROM way WHERE flights > 0 GROUP BY source, id, flights"""
MEMBER_CLUSTERING_SQL = f"""
WITH people AS (SELECT DISTINCT id FROM members), links AS (
  SELECT src AS a, dst AS b FROM follows
  WHERE relationship = '{FOLLOW}' AND src <> dst AND src IN (FROM people) AND dst IN (FROM people)
  UNION SELECT dst, src FROM follows
  WHERE relationship = '{FOLLOW}' AND src <> dst AND src IN (FROM people) AND dst IN (FROM people)
), near AS (SELECT a AS id, count(*) AS n FROM links GROUP BY a
), closed AS (
  SELECT x.a AS id, count(*) AS n FROM links x JOIN links y ON x.a = y.a AND x.b < y.b
  JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT id, coalesce(near.n, 0) AS neighbors, coalesce(closed.n, 0) AS triangles,
       coalesce(closed.n, 0) / nullif(near.n * (near.n - 1) / 2, 0) AS clustering
FROM people LEFT JOIN near USING (id) LEFT JOIN closed USING (id)"""
