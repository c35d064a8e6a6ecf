"""Connected components of an undirected edge table.

Edges are rewritten until every vertex points straight at the smallest vertex
of its component. One round links each vertex's larger neighbours to its
smallest neighbour, then its smaller neighbours likewise, so path lengths
shrink by a constant factor and the number of edges never grows beyond the
first round's. Smallest neighbours come from partial aggregates; a vertex with
very many edges costs one row per task there, and its edges can be split by
adaptive execution in the join, since both join sides are read from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import materialize

MAX_ROUNDS = 60


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each ``(u, v)`` with the smallest ``v`` of its ``u``, or ``u`` if smaller, as ``m``."""
    edges = materialize(edges, "component-edges")
    least = materialize(edges.groupBy("u").agg(F.min("v").alias("m")), "component-least")
    return edges.join(least, "u").withColumn("m", F.least("m", "u"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows ``id, component`` for every vertex of an edge; the component is its smallest id.

    Null endpoints are ignored. A vertex whose only edges are loops is its own
    component.
    """
    known = materialize(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna().distinct(), "edges")
    vertices = known.select(F.col("a").alias("id")).union(known.select("b")).distinct()
    links = known.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    for _ in range(MAX_ROUNDS):
        # Done when every vertex has one smaller neighbour and none of these has one itself.
        pointing = links.groupBy("u").agg(F.count("*").alias("n"))
        if links.join(pointing.withColumnRenamed("u", "v"), "v", "left_semi").isEmpty() and pointing.where(
                "n > 1").isEmpty():
            labels = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
            return vertices.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _to_smallest(larger)
        links = materialize(
            near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(near.select("u", F.col("m").alias("v"))).distinct(), "component-links")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
