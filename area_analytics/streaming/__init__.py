"""Structured Streaming jobs that keep stored tables current as rows arrive.

Each job reads a folder of Parquet files as a file stream, transforms every micro-batch with the
same DataFrame operators as the batch jobs, and writes through ``foreachBatch`` into versioned
folders plus a commit log. The stream's checkpoint and the commit log together make a restart
neither lose nor repeat rows: a micro-batch that was cut short is replayed with the same input
and rewrites the same folder.
"""
