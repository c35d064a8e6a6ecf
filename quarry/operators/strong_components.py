"""Strongly connected components by colouring.

In each round, every vertex takes the smallest id from which it can be
reached. A vertex that keeps its own id is the smallest of its component,
which consists of those vertices of the same colour from which it can be
reached in turn. These are taken out, and the rest goes to the next round.
Vertices without a way in or out among the rest are components of their own
and leave first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import materialize


def _trim(edges: DataFrame) -> DataFrame:
    """``edges`` without those that lie on no cycle, as far as missing ways in or out show it."""
    n = edges.count()
    while n:
        edges = materialize(
            edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"), "edges-on-cycles")
        before, n = n, edges.count()
        if n > before * 0.99:  # a long chain would need a round for each of its ends
            break
    return edges


def _spread_least(edges: DataFrame) -> DataFrame:
    """``id, colour``: for each vertex of ``edges`` the smallest id from which it can be reached."""
    colours = materialize(edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn(
        "colour", F.col("id")).withColumn("is_new", F.lit(True)), "colours")
    while not colours.where("is_new").isEmpty():
        offered = colours.where("is_new").select(F.col("id").alias("src"), "colour").join(edges, "src").groupBy(
            F.col("dst").alias("id")).agg(F.min("colour").alias("offer"))
        better = F.col("offer") < F.col("colour")
        colours = materialize(colours.join(offered, "id", "left").select(
            "id", F.when(better, F.col("offer")).otherwise(F.col("colour")).alias("colour"),
            F.coalesce(better, F.lit(False)).alias("is_new")), "colours")
    return colours.drop("is_new")


def strong_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for the vertices of components with at least two members; the component is its smallest id.

    Repeated edges and loops make no difference.
    """
    rest = materialize(edges.where("src <> dst").select("src", "dst").distinct(), "edges")
    found = rest.select(F.col("src").alias("id"), F.col("src").alias("component")).limit(0)
    while not (rest := _trim(rest)).isEmpty():
        colours = _spread_least(rest)
        ends = rest.join(colours.select(F.col("id").alias("src"), F.col("colour").alias("c")), "src").join(
            colours.select(F.col("id").alias("dst"), "colour"), "dst")
        within = materialize(ends.where("c = colour").select("src", "dst", "colour"), "edges-within-colours")
        # Back from the smallest vertex of each colour, along edges of that colour.
        new = materialize(colours.where("id = colour"), "component-members")
        members = new
        while not new.isEmpty():
            further = new.select(F.col("id").alias("dst"), "colour").join(within, ["dst", "colour"]).select(
                F.col("src").alias("id"), "colour").distinct()
            new = materialize(further.join(members, "id", "left_anti"), "component-members")
            members = materialize(members.union(new), "component-members")
        found = found.union(members.select("id", F.col("colour").alias("component")))
        for end in ("src", "dst"):
            rest = rest.join(members.select(F.col("id").alias(end)), end, "left_anti")
        rest = materialize(rest.select("src", "dst"), "edges")
    sizes = found.groupBy("component").agg(F.count("*").alias("_n")).where("_n > 1")
    return found.join(sizes, "component", "left_semi").select("id", "component")
