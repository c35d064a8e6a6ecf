"""Directed property multigraphs as a vertex table and an edge table.

Degrees are single aggregates over the edge table (partial counts per task,
so a hub costs one row per task). PageRank iterates joins of ranks with
weighted edges; edges of a hub source are spread over several buckets so no
task carries a hub's whole edge list. Every few iterations the
vertex-sized rank sums are written to the checkpoint folder and read back,
so neither the lineage nor the plan (which Spark renders for every job)
grows with the iteration count, while the iterations in between run as one
job.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import bucketed_table, DEFAULT_BROADCAST_ROWS, checkpoint_dir, materialize

DEFAULT_RESET = 0.01
DEFAULT_ITERATIONS = 20
CHECKPOINT_EVERY = 5
# Distinct targets of one source per bucket before the source is split.
TARGETS_PER_BUCKET = 50_000
# Distinct edges that one task of a large graph joins in each iteration.
EDGES_PER_TASK = 5_000_000


@dataclass(frozen=True)
class PropertyGraph:
    """Vertices with an ``id`` column and edges with ``src`` and ``dst`` columns."""

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self):
        missing = [c for c in ("id",) if c not in self.vertices.columns]
        missing += [c for c in ("src", "dst") if c not in self.edges.columns]
        if missing:
            raise ValueError(f"graph tables lack columns: {missing}")
        id_type = self.vertices.schema["id"].dataType
        for c in ("src", "dst"):
            if self.edges.schema[c].dataType != id_type:
                raise ValueError(f"edge column {c} is not of the vertex id type {id_type}")


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """Endpoints per id; a self-loop counts twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count("*").alias("degree"))


def degree_report(edges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree, degree`` for every id with an edge, in one aggregate."""
    ends = edges.select(
        F.inline(F.array(
            F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        ))
    )
    agg = ends.groupBy("id").agg(
        F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree")
    )
    return agg.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def _kept_edges(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose two ends are vertices, with their multiplicity."""
    e = edges.groupBy("src", "dst").agg(F.count("*").alias("mult"))
    e = e.join(ids.select(F.col("id").alias("src")), "src", "left_semi")
    return e.join(ids.select(F.col("id").alias("dst")), "dst", "left_semi")


def integrity(graph_name: str, g: PropertyGraph, edge_columns: list[str]) -> DataFrame:
    """``graph, check, n`` rows: duplicate ids, dangling edges, self-loops, repeated edges.

    The edges are read once: grouping them by all columns gives the repeats,
    and the endpoint lookups see each distinct (src, dst) once.
    """
    ids = g.vertices.select("id").where(F.col("id").isNotNull()).distinct()

    def row(check: str, counted: DataFrame) -> DataFrame:
        return counted.select(
            F.lit(graph_name).alias("graph"), F.lit(check).alias("check"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )

    duplicate = g.vertices.groupBy("id").agg(F.count("*").alias("_n")).where(
        F.col("_n") > 1).agg(F.count("*").alias("n"))
    pairs = g.edges.groupBy(*edge_columns).agg(F.count("*").alias("copies")).groupBy("src", "dst").agg(
        F.sum("copies").alias("mult"), F.sum(F.col("copies") - 1).alias("repeats"))
    marked = pairs.join(
        ids.select(F.col("id").alias("src"), F.lit(True).alias("_src_ok")), "src", "left"
    ).join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("_dst_ok")), "dst", "left")
    lost = F.col("_src_ok").isNull() | F.col("_dst_ok").isNull()
    counts = marked.agg(
        F.sum(F.when(lost, F.col("mult"))).alias("dangling_edges"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("mult"))).alias("self_loops"),
        F.sum("repeats").alias("repeated_edges"))
    checks = ("dangling_edges", "self_loops", "repeated_edges")
    edge_rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(graph_name).alias("graph"), F.lit(c).alias("check"),
                 F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n")) for c in checks])))
    return row("duplicate_ids", duplicate).unionByName(edge_rows)


def pagerank(
    g: PropertyGraph,
    reset: float = DEFAULT_RESET,
    iterations: int = DEFAULT_ITERATIONS,
    checkpoint_every: int = CHECKPOINT_EVERY,
    targets_per_bucket: int = TARGETS_PER_BUCKET,
    broadcast_vertices: int = DEFAULT_BROADCAST_ROWS,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Fixed-iteration PageRank: ``id, pagerank``.

    Every vertex starts at 1; each iteration sets
    ``r(v) = reset + (1 - reset) * sum(r(u) / outdeg(u))`` over kept edges
    ``u -> v`` (parallel edges and self-loops count; a vertex without
    out-edges passes nothing on). Ranks are finally scaled to sum to the
    number of vertices.

    When the measured vertex count is at most ``broadcast_vertices``, the
    ranks are broadcast to the edges, which never move; a hub source costs
    nothing extra. Otherwise ranks are joined to edges by a shuffle on
    ``(src, bucket)``, where a source with many targets is spread over
    several buckets and its rank is sent to each of them.
    """
    spark = g.vertices.sparkSession
    checkpoint_dir(spark)
    ids = g.vertices.select("id").where(F.col("id").isNotNull()).distinct()
    ids = materialize(ids)
    n_vertices = ids.count()
    small = n_vertices <= broadcast_vertices

    kept = _kept_edges(ids, g.edges)
    out = kept.groupBy("src").agg(
        F.sum("mult").alias("outdeg"), F.count("*").alias("targets")
    ).withColumn(
        "n_buckets", F.ceil(F.col("targets") / F.lit(targets_per_bucket)).cast("int")
    )
    weighted = kept.join(out.select("src", "outdeg", "n_buckets"), "src").select(
        "src",
        F.pmod(F.xxhash64("dst"), F.col("n_buckets").cast("bigint")).cast("int").alias("bucket"),
        "dst",
        (F.col("mult") / F.col("outdeg")).alias("w"),
    )
    if small:
        weighted = materialize(weighted)
    else:
        # Bucketed on the join key, so the edges stay in place across
        # iterations and only the vertex-sized rank table is shuffled.
        n_edges = out.agg(F.sum("targets")).first()[0] or 0
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_edges // edges_per_task))
        weighted = bucketed_table(weighted, ["src", "bucket"], buckets, "pagerank-edges")
        senders = bucketed_table(out.select(F.col("src").alias("id"), "n_buckets"), ["id"], buckets,
                                 "pagerank-senders")
        catalog = [weighted, senders]
        weighted, senders = map(spark.table, catalog)

    # ``sums`` holds sum(r(u) / outdeg(u)) per vertex with in-edges; a vertex
    # without one has rank ``reset`` after the first iteration, so only
    # ``sums`` is carried between iterations.
    sums = None
    for i in range(iterations):
        if sums is None:
            rank_of_src = F.lit(1.0)
            sent = None
        else:
            sent = sums.select(
                F.col("id").alias("src"),
                (F.lit(reset) + F.lit(1.0 - reset) * F.col("s")).alias("r"),
            )
            rank_of_src = F.coalesce(F.col("r"), F.lit(reset))
        if sent is None:
            contrib = weighted.select("dst", F.col("w").alias("c"))
        elif small:
            contrib = weighted.join(F.broadcast(sent), "src", "left").select(
                "dst", (rank_of_src * F.col("w")).alias("c"))
        else:
            fanned = senders.join(sent.withColumnRenamed("src", "id"), "id", "left").select(
                F.col("id").alias("src"),
                F.explode(F.sequence(F.lit(0), F.col("n_buckets") - 1)).alias("bucket"),
                "r",
            )
            contrib = weighted.join(fanned, ["src", "bucket"]).select(
                "dst", (rank_of_src * F.col("w")).alias("c"))
        sums = contrib.groupBy(F.col("dst").alias("id")).agg(F.sum("c").alias("s"))
        if (i + 1) % checkpoint_every == 0:
            sums = materialize(sums, "pagerank-sums")
    if sums is None:
        return ids.select("id", F.lit(1.0).alias("pagerank"))
    sums = materialize(sums, "pagerank-sums")
    if not small:
        for name in catalog:  # the tables are external, so only their catalog entries go
            spark.sql(f"DROP TABLE {name}")
    # Vertices without in-edges hold ``reset``, so the rank total follows
    # from the sums alone.
    sum_s = sums.agg(F.sum("s")).first()[0] or 0.0
    total = reset * n_vertices + (1.0 - reset) * sum_s
    scale = (n_vertices / total) if total else 1.0
    rank = F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("s"), F.lit(0.0))
    return ids.join(sums, "id", "left").select("id", (rank * F.lit(scale)).alias("pagerank"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)
