"""Delivered CSV lines ingested as they land, keeping the clean county and tract tables current.

Lines of one file may arrive in any order, so a line can land before its file's header. Every
micro-batch therefore:

1. takes its lines together with the lines carried from the last committed batch: the header
   line of every file seen so far and the lines still waiting for their header;
2. classifies the lines whose file's header is known (a join on the file name);
3. appends the clean rows of each kind to ``county/batch=i`` and ``tract/batch=i``, and the
   malformed lines to ``quarantine/batch=i``;
4. carries the header lines and the lines without a header to ``carried/batch=i``;
5. commits batch ``i``.

All folders of batch ``i`` derive only from the batch's input and what was committed before it,
so a replay after a restart rewrites them with the same rows: nothing is lost or stored twice. A
batch that is already committed is left as it is.
The carried state is one header line per file plus the lines whose header has not arrived.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from area_analytics.layout import ID_COLUMNS
from area_analytics.sources import commits
from area_analytics.sources import landing as lines_mod
from area_analytics.streaming import common

KINDS = tuple(ID_COLUMNS)


def _committed(spark: SparkSession, folder: str, part: str, below: int | None = None) -> list[str]:
    """Folders of ``part`` written by committed batches (numbered below ``below`` if given)."""
    log = commits.read_log(spark, folder)
    if below is not None:
        log = log.where(F.col("Step") < below)
    steps = sorted(r["Step"] for r in log.select("Step").distinct().collect())
    return [f"{folder}/{part}/batch={step}" for step in steps]


def _read(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def ingest_batch(lines: DataFrame, batch_id: int, folder: str) -> None:
    """Process one micro-batch of delivered lines into the stored tables under ``folder``."""
    spark = lines.sparkSession
    folder = folder.rstrip("/")
    if commits.is_committed(spark, folder, batch_id):
        return
    previous = commits.latest(spark, folder, before=batch_id)
    carried = _read(spark, [previous[1]] if previous else [], lines.schema)
    todo = lines.unionByName(carried).persist()
    headers = lines_mod.copied_headers(lines_mod.file_headers(todo))
    known = headers.select("FileName")
    classified = lines_mod.classify_lines(todo.join(known, "FileName", "left_semi"), headers)
    classified = classified.persist()
    for kind in KINDS:
        others = lines_mod.other_columns(classified, kind)
        lines_mod.clean_typed_rows(classified, kind, others).write.mode("overwrite").parquet(
            f"{folder}/{kind}/batch={batch_id}"
        )
    lines_mod.bad_lines(classified).write.mode("overwrite").parquet(
        f"{folder}/quarantine/batch={batch_id}"
    )
    carry = f"{folder}/carried/batch={batch_id}"
    todo.where(F.col("LineNo") == 1).unionByName(
        todo.join(known, "FileName", "left_anti")
    ).write.mode("overwrite").parquet(carry)
    commits.commit(spark, folder, batch_id, carry)
    classified.unpersist()
    todo.unpersist()


def stored_rows(spark: SparkSession, folder: str, kind: str, schema: StructType) -> DataFrame:
    """The clean rows of ``kind`` appended by every committed micro-batch.

    They have the columns of ``schema``, and those that only some delivered files have.
    """
    paths = _committed(spark, folder.rstrip("/"), kind)
    return spark.read.option("mergeSchema", "true").parquet(*paths) if paths else spark.createDataFrame([], schema)


def stream_landing_lines(
    spark: SparkSession, source: str, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Ingest delivered lines landing in ``source`` into clean tables under ``folder``.

    Returns ``Kind, AreaId, State, County, TotalPop`` of every stored clean row.
    """
    stream = common.read_stream(spark, source, files_per_batch)
    common.run(stream, folder, lambda batch, i: ingest_batch(batch, i, folder))
    sample = lines_mod.classify_lines(spark.createDataFrame([], stream.schema))
    parts = []
    for kind in KINDS:
        schema = lines_mod.clean_typed_rows(sample, kind).schema
        rows = stored_rows(spark, folder, kind, schema)
        parts.append(
            rows.select(
                F.lit(kind).alias("Kind"),
                F.col(ID_COLUMNS[kind]).alias("AreaId"),
                "State",
                "County",
                "TotalPop",
            )
        )
    return reduce(DataFrame.unionByName, parts)
