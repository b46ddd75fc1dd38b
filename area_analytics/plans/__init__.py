"""Complete jobs: each takes a session and a folder of stored tables and returns a DataFrame.

The folder holds one Parquet table per name (``counties.parquet``, ``tracts.parquet``,
``states.parquet``, ``landing_lines.parquet``). Jobs that store files write them under the
shared folder named by ``spark.checkpoint.dir``.
"""
