"""Flight-route and social graphs: degrees, hubs, integrity and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as gr
from quarry.operators.components import connected_components
from quarry.operators.ranking import top_k, top_k_per_group
from quarry.operators.sizing import materialize
from quarry.operators.skew import salted_join
from quarry.sources.tables import table

HUBS = 5
SUGGESTIONS = 5
FOLLOW = "follow"


def route_graph(spark: SparkSession, root: str) -> gr.PropertyGraph:
    return gr.PropertyGraph(table(spark, root, "airports"), table(spark, root, "routes"))


def social_graph(spark: SparkSession, root: str) -> gr.PropertyGraph:
    return gr.PropertyGraph(table(spark, root, "members"), table(spark, root, "follows"))


# ------------------------------------------------------------------ queries

def route_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    return gr.in_degrees(route_graph(spark, root).edges)


def route_out_degrees(spark: SparkSession, root: str) -> DataFrame:
    return gr.out_degrees(route_graph(spark, root).edges)


def route_degrees(spark: SparkSession, root: str) -> DataFrame:
    return gr.degrees(route_graph(spark, root).edges)


def route_degree_report(spark: SparkSession, root: str) -> DataFrame:
    """In-, out- and total degree of every airport code with a route."""
    return gr.degree_report(route_graph(spark, root).edges)


def hub_airports(spark: SparkSession, root: str) -> DataFrame:
    """The five airports with the highest degree, with their names."""
    g = route_graph(spark, root)
    best = top_k(gr.degrees(g.edges), [F.col("degree").desc(), F.col("id").asc()], HUBS)
    names = g.vertices.groupBy("id").agg(F.max("name").alias("name"))
    return best.join(names, "id", "left").select("rank", "id", "name", "degree")


def route_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return gr.pagerank(route_graph(spark, root))


def graph_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate ids, dangling edges, self-loops and repeated edges of both graphs."""
    return gr.union_all([
        gr.integrity("routes", route_graph(spark, root), ["src", "dst", "flight_number"]),
        gr.integrity("follows", social_graph(spark, root), ["src", "dst", "relationship"]),
    ])


def member_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    return gr.in_degrees(social_graph(spark, root).edges)


def member_degrees(spark: SparkSession, root: str) -> DataFrame:
    return gr.degrees(social_graph(spark, root).edges)


def count_follow_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges whose relationship is exactly ``follow``."""
    edges = social_graph(spark, root).edges
    return edges.where(F.col("relationship") == FOLLOW).agg(F.count("*").alias("n"))


def member_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return gr.pagerank(social_graph(spark, root))


def social_graph_report(spark: SparkSession, root: str) -> DataFrame:
    """Per member: in-degree over all relationships and PageRank."""
    g = social_graph(spark, root)
    ids = g.vertices.select("id").distinct()
    with_in = ids.join(gr.in_degrees(g.edges), "id", "left").select(
        "id", F.coalesce(F.col("in_degree"), F.lit(0)).cast("bigint").alias("in_degree")
    )
    return with_in.join(gr.pagerank(g), "id").select("id", "in_degree", "pagerank")


# --------------------------------------------------------------------- job

def run_route_degree_report(spark: SparkSession, root: str, output: str) -> None:
    """Write in-degree, out-degree and degree tables, highest first."""
    edges = route_graph(spark, root).edges
    gr.in_degrees(edges).orderBy(F.desc("in_degree"), "id").write.mode("overwrite").parquet(
        f"{output}/in_degrees")
    gr.out_degrees(edges).orderBy(F.desc("out_degree"), "id").write.mode("overwrite").parquet(
        f"{output}/out_degrees")
    gr.degrees(edges).orderBy(F.desc("degree"), "id").write.mode("overwrite").parquet(
        f"{output}/degrees")


def run_social_graph_report(spark: SparkSession, root: str, output: str) -> int:
    """Write the in-degree and PageRank tables; return the follow-edge count."""
    g = social_graph(spark, root)
    gr.in_degrees(g.edges).write.mode("overwrite").parquet(f"{output}/in_degrees")
    gr.pagerank(g).write.mode("overwrite").parquet(f"{output}/pagerank")
    return count_follow_edges(spark, root).first()["n"]


def suggested_follows(spark: SparkSession, root: str) -> DataFrame:
    """The five accounts that each member's followed accounts follow most, and the member has no edge to."""
    g = social_graph(spark, root)
    follows = materialize(g.edges.where((F.col("relationship") == FOLLOW) & (F.col("src") != F.col("dst"))).select(
        "src", "dst").distinct(), "follows")
    members = g.vertices.select("id").distinct()
    mine = materialize(follows.select(F.col("src").alias("id"), F.col("dst").alias("via")).join(
        members, "id", "left_semi"), "followed")
    theirs = materialize(follows.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id")).join(
        members.withColumnRenamed("id", "suggested_id"), "suggested_id", "left_semi"), "followed-next")
    common = salted_join(mine, theirs, "via", "suggested_id").where("id <> suggested_id").groupBy(
        "id", "suggested_id").agg(F.count("*").alias("n_common"))
    known = g.edges.select(F.col("src").alias("id"), F.col("dst").alias("suggested_id"))
    new = common.join(known, ["id", "suggested_id"], "left_anti")
    order = [F.col("n_common").desc(), F.col("suggested_id").asc()]
    return top_k_per_group(new, ["id"], order, SUGGESTIONS).select("id", "rank", "suggested_id", "n_common")


def friend_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each member's group of people connected by friend edges: its smallest id and its size."""
    ids = table(spark, root, "members").select("id").distinct()
    edges = table(spark, root, "follows").where("relationship = 'friend' AND src <> dst").select("src", "dst")
    for end in ("src", "dst"):
        edges = edges.join(ids.withColumnRenamed("id", end), end, "left_semi")
    groups = ids.join(connected_components(edges), "id", "left").select(
        "id", F.coalesce("component", "id").alias("group_id"))
    groups = materialize(groups, "friend-groups")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("id", "group_id", "group_size")


# ---------------------------------------------------------- SQL of each result

ROUTE_IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM routes GROUP BY dst"
ROUTE_OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM routes GROUP BY src"
ROUTE_DEGREES_SQL = """SELECT id, count(*) AS degree FROM (
  SELECT src AS id FROM routes UNION ALL SELECT dst AS id FROM routes) GROUP BY id"""
ROUTE_DEGREE_REPORT_SQL = """SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
  CAST(sum(i) + sum(o) AS BIGINT) AS degree FROM (
  SELECT src AS id, 0 AS i, 1 AS o FROM routes UNION ALL SELECT dst AS id, 1 AS i, 0 AS o FROM routes
) GROUP BY id"""
HUB_AIRPORTS_SQL = f"""WITH d AS ({ROUTE_DEGREES_SQL}),
best AS (SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank, id, degree
         FROM d ORDER BY degree DESC, id LIMIT 5),
names AS (SELECT id, max(name) AS name FROM airports GROUP BY id)
SELECT b.rank, b.id, n.name, b.degree FROM best b LEFT JOIN names n USING (id)"""
MEMBER_IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM follows GROUP BY dst"
MEMBER_DEGREES_SQL = """SELECT id, count(*) AS degree FROM (
  SELECT src AS id FROM follows UNION ALL SELECT dst AS id FROM follows) GROUP BY id"""
COUNT_FOLLOW_EDGES_SQL = "SELECT count(*) AS n FROM follows WHERE relationship = 'follow'"


def _integrity_sql(name: str, vertices: str, edges: str, cols: str) -> str:
    return f"""
SELECT '{name}' AS graph, 'duplicate_ids' AS "check",
       (SELECT count(*) FROM (SELECT id FROM {vertices} GROUP BY id HAVING count(*) > 1)) AS n
UNION ALL SELECT '{name}', 'dangling_edges',
       (SELECT count(*) FROM {edges} e WHERE e.src NOT IN (SELECT id FROM {vertices} WHERE id IS NOT NULL)
          OR e.dst NOT IN (SELECT id FROM {vertices} WHERE id IS NOT NULL))
UNION ALL SELECT '{name}', 'self_loops', (SELECT count(*) FROM {edges} WHERE src = dst)
UNION ALL SELECT '{name}', 'repeated_edges',
       (SELECT count(*) FROM {edges}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {edges}))"""


GRAPH_INTEGRITY_SQL = (_integrity_sql("routes", "airports", "routes", "src, dst, flight_number")
                       + " UNION ALL " + _integrity_sql("follows", "members", "follows",
                                                         "src, dst, relationship"))


def _pagerank_sql(vertices: str, edges: str, iterations: int = 20, reset: float = 0.01) -> str:
    steps = [f"r0 AS (SELECT DISTINCT id, 1.0::DOUBLE AS r FROM {vertices} WHERE id IS NOT NULL)"]
    steps.append(f"""ke AS (SELECT e.src, e.dst FROM {edges} e
      WHERE e.src IN (SELECT id FROM r0) AND e.dst IN (SELECT id FROM r0))""")
    steps.append("od AS (SELECT src, count(*) AS outdeg FROM ke GROUP BY src)")
    for i in range(1, iterations + 1):
        steps.append(f"""r{i} AS (SELECT v.id, {reset} + {1 - reset} * coalesce(c.s, 0.0) AS r FROM r0 v LEFT JOIN (
      SELECT ke.dst AS id, sum(p.r / od.outdeg) AS s FROM ke JOIN r{i - 1} p ON p.id = ke.src
      JOIN od ON od.src = ke.src GROUP BY ke.dst) c ON c.id = v.id)""")
    last = f"r{iterations}"
    return ("WITH " + ",\n".join(steps)
            + f"\nSELECT id, r * (SELECT count(*) FROM {last}) / (SELECT sum(r) FROM {last}) AS pagerank FROM {last}")


ROUTE_PAGERANK_SQL = _pagerank_sql("airports", "routes")
MEMBER_PAGERANK_SQL = _pagerank_sql("members", "follows")
SOCIAL_GRAPH_REPORT_SQL = f"""WITH pr AS ({MEMBER_PAGERANK_SQL}),
ind AS (SELECT dst AS id, count(*) AS n FROM follows GROUP BY dst)
SELECT pr.id, coalesce(ind.n, 0) AS in_degree, pr.pagerank FROM pr LEFT JOIN ind USING (id)"""

FRIEND_GROUPS_SQL = """
WITH RECURSIVE people AS (SELECT DISTINCT id FROM members),
links AS (
  SELECT src AS a, dst AS b FROM follows WHERE relationship = 'friend' AND src IN (FROM people) AND dst IN (FROM people)
  UNION SELECT dst, src FROM follows WHERE relationship = 'friend' AND src IN (FROM people) AND dst IN (FROM people)
), reach AS (
  SELECT id, id AS other FROM people
  UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id"""
SUGGESTED_FOLLOWS_SQL = """
WITH f AS (SELECT DISTINCT src, dst FROM follows WHERE relationship = 'follow' AND src <> dst),
common AS (
  SELECT a.src AS id, b.dst AS suggested_id, count(*) AS n_common FROM f a JOIN f b ON a.dst = b.src
  WHERE a.src <> b.dst AND a.src IN (SELECT id FROM members) AND b.dst IN (SELECT id FROM members) GROUP BY 1, 2
)
SELECT * FROM (
  SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY n_common DESC, suggested_id) AS INTEGER) AS rank,
         suggested_id, n_common
  FROM common c WHERE NOT EXISTS (SELECT 1 FROM follows k WHERE k.src = c.id AND k.dst = c.suggested_id)
) WHERE rank <= 5"""
