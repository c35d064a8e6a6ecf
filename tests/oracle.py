"""Compare a Spark query with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalized(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(df, root: str, sql: str, digits: int = 6):
    """Return (spark_rows, duckdb_rows, differences) as multisets."""
    spark_cols = df.columns
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(root, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_cols], (cols, spark_cols)
    a, b = normalized(got, digits), normalized(want, digits)
    return got, want, (a - b) + (b - a)
