"""A commit log: the durable record of which pieces of work are finished.

Jobs that run in steps (a load split into parts, a table merged batch by batch, a micro-batch
sink) write each step's output to a folder of its own and then append one small row naming that
step to a Parquet log. Readers only trust output whose step is in the log, so a job that stops
after writing but before committing leaves nothing visible, and the rerun of that step replaces
the uncommitted folder. Each append adds one tiny file; the log is read with a filter and an
aggregate, never collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

LOG_SCHEMA = StructType(
    [
        StructField("Step", LongType(), False),
        StructField("Path", StringType(), True),
        StructField("Note", StringType(), True),
    ]
)

# Notes a step whose output replaces that of all steps before it.
WHOLE = "whole"


def log_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/_commits"


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Committed steps of ``folder`` (empty when nothing was committed yet)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path(folder))
    except Exception as err:  # a log that does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def commit(spark: SparkSession, folder: str, step: int, path: str | None = None, note: str | None = None) -> None:
    """Record ``step`` (with the folder that holds its output) as finished."""
    row = spark.createDataFrame([(int(step), path, note)], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(log_path(folder))


def committed_steps(spark: SparkSession, folder: str) -> set[int]:
    """The distinct committed step numbers. Steps are few (one per part or batch)."""
    rows = read_log(spark, folder).select("Step").distinct().collect()
    return {r["Step"] for r in rows}


def is_committed(spark: SparkSession, folder: str, step: int) -> bool:
    """Whether ``step`` is finished; its output must then stay as it is."""
    return not read_log(spark, folder).where(F.col("Step") == step).isEmpty()


def since_whole(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """Paths of the latest step noted as ``WHOLE`` and of all steps after it (below ``before``)."""
    log = read_log(spark, folder)
    if before is not None:
        log = log.where(F.col("Step") < before)
    whole = log.where(F.col("Note") == WHOLE).agg(F.max("Step")).first()[0]
    if whole is not None:
        log = log.where(F.col("Step") >= whole)
    return sorted(r["Path"] for r in log.select("Path").distinct().collect())


def latest(spark: SparkSession, folder: str, before: int | None = None) -> tuple[int, str] | None:
    """The committed step with the greatest number (below ``before`` if given) and its path."""
    log = read_log(spark, folder)
    if before is not None:
        log = log.where(F.col("Step") < before)
    row = log.agg(F.max_by("Path", "Step").alias("Path"), F.max("Step").alias("Step")).first()
    if row is None or row["Step"] is None:
        return None
    return row["Step"], row["Path"]
