"""starlane: dimensional ETL and activity analytics on Spark.

The package turns raw activity logs, song catalogs, web-server logs, forum
posts, sales exports and bike-trip exports into star schemas, query-shaped
keyed tables and analytical answers.  Every job is a Spark DataFrame plan:
scans declare their schemas, filters reach the Parquet readers, and shuffles
happen only on the keys a result needs.

Layout
------
``sources``    readers and writers (JSON/CSV/text trees, Parquet, bucketed tables)
``functions``  column expressions (epoch times, calendar parts, byte-limited text)
``operators``  reusable DataFrame operators (keyed writes, ids, checks, segments)
``plans``      the jobs and queries, each beside its DuckDB SQL
``streaming``  incremental loads with Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
