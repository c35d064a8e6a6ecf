"""Size checks for broadcast decisions and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check runs a bounded count (it stops after ``max_rows + 1`` rows), so
    the hint is only given to a side whose size has been measured. Larger
    sides are returned unchanged and joined by shuffle, where adaptive query
    execution can still split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when it
    is set. Only a local-mode session without one gets a fresh folder of its
    own; a cluster session without a shared folder is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for intermediate tables."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a parquet table in the checkpoint folder and read it back.

    For an intermediate table that several branches of a plan, or several
    iterations, read: it is computed once by a single job, its plan is cut
    to a file scan, and a lost executor re-reads the files instead of
    recomputing the lineage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bucketed_table(df: DataFrame, cols: list[str], buckets: int, name: str = "bucketed") -> str:
    """Write ``df`` as a table bucketed by ``cols`` in the checkpoint folder; return the table's name.

    For a large table that is joined on ``cols`` again and again (an
    iterative algorithm): a scan of a bucketed table reports its hash
    partitioning, so later joins shuffle only the other side. The rows are
    repartitioned by the same hash first, so every task writes exactly one
    file per bucket. The table is external: its files live in a fresh folder
    under the checkpoint folder, and only a catalog entry with a unique name
    is added, which the caller drops when the table is no longer read.
    """
    import re
    import uuid

    spark = df.sparkSession
    table = f"{re.sub(r'\W', '_', name)}_{uuid.uuid4().hex}"
    (df.repartition(buckets, *cols).write.bucketBy(buckets, *cols)
     .option("path", work_dir(spark, name)).saveAsTable(table))
    return table
