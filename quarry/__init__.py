"""quarry: analytics over raw exports, written as Spark DataFrame jobs.

The package turns line-oriented exports (rating and movie CSV files, student
records, book text), browser-history tables, flight schedules and graph edge
lists into typed tables, and runs the analyses built on them: user-based
collaborative filtering, word frequencies, domain visit counts, grade reports,
graph degrees and PageRank, and a flight-delay regression.

Layout:

* ``sources``    readers: parquet tables, text folders with line numbers,
                 CSV/record parsers with reject tables, SQLite history files.
* ``functions``  column expressions (tokens, URL domains, WebKit times, grade
                 bands, schedule timestamps, hash buckets).
* ``operators``  reusable DataFrame operators (top-k, skew-aware joins,
                 similarity, graph algorithms, heavy hitters, regression).
* ``plans``      whole jobs and named queries of the form ``fn(spark, root)``.
* ``streaming``  Structured Streaming jobs that keep tables current.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
