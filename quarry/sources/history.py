"""Browser history databases: a folder of SQLite files, one per profile.

The files are listed with the ``binaryFile`` source and opened on executors:
each task deserialises its files into in-memory SQLite databases and streams
out Arrow batches, so no file passes through the Spark driver. Each file's
visits are joined to its own URL rows inside that file, as its ``url``
column refers to that file's ``urls.id``. A file must fit in one task's
memory (the binary source limits files to 2 GB). Files saved in
write-ahead-log mode are read from their main file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.text import relative_name

HISTORY_SCHEMA = "source_file string, visit_id bigint, url_id bigint, url string, visit_time bigint"
# First bytes of every SQLite database.
FILE_HEADER = b"SQLite format 3\x00"
# Rows per Arrow batch produced from one database.
BATCH_ROWS = 50_000
# Each file's visits joined to its own URL rows; one row per visit.
VISIT_URL_QUERY = (
    "SELECT v.id, v.url, u.url, v.visit_time FROM visits v JOIN urls u ON v.url = u.id"
)


def _files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder))


def read_history_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``source_file, visit_id, url_id, url, visit_time`` for every visit with a URL row.

    Databases are recognised by their first bytes, whatever their names. A
    non-empty ``-wal`` file beside one holds changes that only the browser can
    merge, so it raises an error instead of giving an incomplete result.
    """
    pending = _files(spark, folder, "*-wal").where("length > 0").select("path").first()
    if pending:
        raise ValueError(f"{pending[0]} holds unmerged changes: close the browser, or checkpoint the database")
    files = _files(spark, folder, glob).where(F.substring("content", 1, len(FILE_HEADER)) == F.lit(FILE_HEADER)).select(
        relative_name(F.col("path"), folder).alias("source_file"), "content")
    query = VISIT_URL_QUERY
    batch_rows = BATCH_ROWS
    out_schema = pa.schema([
        ("source_file", pa.string()), ("visit_id", pa.int64()), ("url_id", pa.int64()),
        ("url", pa.string()), ("visit_time", pa.int64()),
    ])

    # Runs on executors; it refers only to the standard library and pyarrow.
    def open_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sqlite3

        for batch in batches:
            names = batch.column("source_file").to_pylist()
            contents = batch.column("content")
            for i, name in enumerate(names):
                data = contents[i].as_py()
                # Bytes 18 and 19 of the header are the write and read format
                # versions, 2 for write-ahead-log mode, which an in-memory
                # database cannot open; 1 (rollback journal) reads the same
                # pages.
                if data[18:20] == b"\x02\x02":
                    data = data[:18] + b"\x01\x01" + data[20:]
                con = sqlite3.connect(":memory:")
                try:
                    con.deserialize(data)
                    cur = con.execute(query)
                    while True:
                        rows = cur.fetchmany(batch_rows)
                        if not rows:
                            break
                        cols = list(zip(*rows))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(rows), pa.string()),
                             pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int64()),
                             pa.array(cols[2], pa.string()), pa.array(cols[3], pa.int64())],
                            schema=out_schema,
                        )
                finally:
                    con.close()

    return files.mapInArrow(open_files, HISTORY_SCHEMA)


def history_visit_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Visits joined to their URLs, tagged with ``source_id``: the numeric file name."""
    rows = read_history_files(spark, folder)
    stem = F.regexp_extract(F.col("source_file"), r"([^/]+?)(\.[^./]*)?$", 1)
    return rows.select(
        stem.try_cast("bigint").alias("source_id"), "visit_id", "url_id", "url", "visit_time"
    )
