"""Stream sources, triggers and the versioned micro-batch sink shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from area_analytics.sources import commits


def read_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files under ``path`` as a stream, at most ``files_per_batch`` new files a batch.

    The schema is taken from the files already there (a footer read, no scan).
    """
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def checkpoint_of(folder: str) -> str:
    return f"{folder.rstrip('/')}/_checkpoint"


def start(
    stream: DataFrame,
    folder: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch, batch_id)`` per micro-batch until the input present
    now is consumed; the checkpoint lives in ``folder``."""
    writer = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_of(folder))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run(
    stream: DataFrame,
    folder: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run the stream over the input present now and wait for it; errors are raised."""
    query = start(stream, folder, handle, output_mode)
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"stream into {folder} failed: {failure}")


def snapshot_sink(folder: str) -> Callable[[DataFrame, int], None]:
    """A sink for a result that each micro-batch emits whole (complete output mode).

    Batch ``i`` is written to ``folder/batch=i`` and committed; readers take the latest commit.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if commits.is_committed(batch.sparkSession, folder, batch_id):
            return
        path = f"{folder.rstrip('/')}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        commits.commit(batch.sparkSession, folder, batch_id, path)

    return handle


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    found = commits.latest(spark, folder)
    if found is None:
        raise RuntimeError(f"nothing committed under {folder}")
    return spark.read.parquet(found[1])


def delta_sink(folder: str) -> Callable[[DataFrame, int], None]:
    """A sink that keeps every micro-batch's rows (append or update output mode).

    Batch ``i`` is written to ``folder/batch=i`` and committed; a replay leaves a committed batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if commits.is_committed(batch.sparkSession, folder, batch_id):
            return
        path = f"{folder.rstrip('/')}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        commits.commit(batch.sparkSession, folder, batch_id, path)

    return handle


def committed_deltas(spark: SparkSession, folder: str, schema, before: int | None = None) -> DataFrame:
    """All rows of the committed micro-batches of a :func:`delta_sink` (below ``before`` if given)."""
    log = commits.read_log(spark, folder)
    if before is not None:
        log = log.where(F.col("Step") < before)
    paths = sorted({r["Path"] for r in log.select("Path").distinct().collect()})
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def committed_delta(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The rows of one committed micro-batch of a :func:`delta_sink`."""
    return spark.read.parquet(commits.latest(spark, folder, before=batch_id + 1)[1])
