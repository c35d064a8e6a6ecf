"""Shortest ways from given vertices, by breadth-first search.

The vertices reached in each round are written as a table of their own. The
next round joins only these with the edges, so an edge is read for a source at
most once, and the number of rounds is that of the longest way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import materialize, work_dir


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``source, id, steps, path`` for each vertex that can be reached from a vertex of ``sources`` (column ``id``).

    Edges lead from ``src`` to ``dst``. Of several equally short paths the
    first in the order of their vertices is taken. Sources reach themselves
    in 0 steps.
    """
    spark = edges.sparkSession
    links = materialize(edges.where("src <> dst").select("src", "dst").distinct(), "links")
    folder = work_dir(spark, "paths")
    reached = sources.select(F.col("id").alias("source"), "id", F.array("id").alias("path")).dropna().distinct()
    steps = 0
    while True:
        reached.write.parquet(f"{folder}/steps={steps}")
        every = spark.read.parquet(folder)
        last = every.where(F.col("steps") == steps)
        if last.isEmpty():
            return every.select("source", "id", "steps", "path")
        # All ways to a vertex in one round have the same length, so the least one extends the least one before it.
        further = last.join(links, last["id"] == links["src"]).groupBy("source", F.col("dst").alias("next")).agg(
            F.min(F.concat("path", F.array("dst"))).alias("path")).withColumnRenamed("next", "id")
        reached = further.join(every.select("source", "id"), ["source", "id"], "left_anti").select("source", "id", "path")
        steps += 1
