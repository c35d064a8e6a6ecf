"""Triangles of an undirected graph.

Every edge is directed from the end with fewer neighbours to the other. A
vertex then has at most the square root of twice the number of edges as
successors, however many neighbours it has. So pairing the successors of each
vertex stays cheap at hubs, and finds each triangle once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import materialize


def clustering(edges: DataFrame) -> DataFrame:
    """``id, neighbors, triangles`` for each vertex with a neighbour.

    Direction, repetitions and loops of ``edges`` (``src, dst``) make no
    difference.
    """
    links = materialize(edges.where("src <> dst").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "links")
    sizes = materialize(links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(
        F.count("*").alias("neighbors")), "neighbor-counts")
    ends = links
    for end in ("a", "b"):
        ends = ends.join(sizes.select(F.col("id").alias(end), F.struct("neighbors", "id").alias(f"{end}_rank")), end)
    directed = materialize(ends.select(
        F.least("a_rank", "b_rank")["id"].alias("low"), F.greatest("a_rank", "b_rank")["id"].alias("high")), "directed-links")
    pairs = directed.withColumnRenamed("high", "a").join(directed.withColumnRenamed("high", "b"), "low").where("a < b")
    found = pairs.join(links, ["a", "b"]).select(F.explode(F.array("low", "a", "b")).alias("id")).groupBy("id").agg(
        F.count("*").alias("triangles"))
    return sizes.join(found, "id", "left").select("id", "neighbors", F.coalesce("triangles", F.lit(0)).alias("triangles"))
