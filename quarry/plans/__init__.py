"""Whole jobs and named queries.

Every query function has the signature ``fn(spark, root) -> DataFrame`` where
``root`` is a folder holding the input tables as ``<name>.parquet``.
"""
