"""Census-style area analytics on Spark.

The package loads delivered county and tract files, cleans them, stores and publishes them as
Parquet-backed tables, and answers the standard population reports plus data-quality, revision
and streaming jobs over the same tables. Every job is a DataFrame plan: Spark decides how to
scan, shuffle and join, so the same code runs on one machine or a cluster.

Subpackages:

- ``functions``: column expressions (number parsing, CSV line splitting, null tokens).
- ``sources``: reading and writing tables, CSV files, landing lines and the catalog.
- ``operators``: DataFrame-in, DataFrame-out building blocks (cleaning, aggregates, joins, ...).
- ``plans``: complete jobs that take a session and a folder of tables and return a DataFrame.
- ``streaming``: Structured Streaming jobs that keep stored tables current as rows arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
