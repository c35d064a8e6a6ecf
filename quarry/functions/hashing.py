"""Stable hash buckets for train/test splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 100


def md5_bucket(key: Column, buckets: int = BUCKETS) -> Column:
    """First 8 hex digits of the MD5 of the key's decimal text, as an integer, mod ``buckets``.

    Depends only on the key, never on partitioning, order or other rows.
    """
    head = F.substring(F.md5(key.cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
