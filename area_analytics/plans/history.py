"""A stored history of the tract feed, kept current batch by batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from area_analytics.operators.history import VALIDITY, with_validity
from area_analytics.operators.joins import copied_if_small
from area_analytics.plans.common import tracts
from area_analytics.sources import commits
from area_analytics.sources.files import write_parquet
from area_analytics.workspace import fresh_folder

_STEP = "_step"


def merge_history(
    spark: SparkSession, batch: DataFrame, folder: str, step: int | None = None, compact_every: int = 16
) -> None:
    """Merge a batch of tract rows into the history stored under ``folder``.

    A step stores the whole history of the tracts that its batch touches, and of no others: new versions
    close the ones they replace, and late ones are fitted in between. Readers take each tract from
    the last step that has it, which they find in the list that each step keeps of the tracts it touched.
    Every ``compact_every``-th step stores all tracts, so that earlier steps are no longer read. The result
    depends only on the set of rows, so batches may come in any order or twice. ``step`` names the step (the
    next number by default); a committed step is left as it is.
    """
    if step is None:
        previous = commits.latest(spark, folder)
        step = 0 if previous is None else previous[0] + 1
    if commits.is_committed(spark, folder, step):
        return
    whole = (step + 1) % compact_every == 0
    path = f"{folder.rstrip('/')}/v={step}"
    paths = commits.since_whole(spark, folder, before=step)
    if paths:
        stored = spark.read.parquet(*paths)
        if not whole:
            touched = stored.select("CensusTract").join(batch.select("CensusTract"), "CensusTract", "left_semi").distinct()
            write_parquet(touched.withColumn("last", F.lit(step)), _touched_path(path))
            touched = spark.read.parquet(_touched_path(path)).select("CensusTract")
            stored = stored.join(copied_if_small(touched), "CensusTract", "left_semi")
        # Versions that several steps have are copies, which collapse with those of the batch.
        batch = stored.drop(*VALIDITY, _STEP).unionByName(batch)
    write_parquet(with_validity(batch).withColumn(_STEP, F.lit(step)), path)
    commits.commit(spark, folder, step, path, commits.WHOLE if whole else None)


def _touched_path(path: str) -> str:
    """Where the step stored at ``path`` lists its tracts that earlier steps have too."""
    folder, name = path.rsplit("/", 1)
    return f"{folder}/_touched/{name}"


def _in_several_steps(stored: DataFrame, paths: list[str]) -> DataFrame:
    """``CensusTract, last``: the tracts that several of the steps at ``paths`` have, and the last of those steps."""
    later = sorted(paths, key=lambda path: int(path.rsplit("=", 1)[1]))[1:]
    try:
        touched = stored.sparkSession.read.parquet(*map(_touched_path, later))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        # Steps that were stored before they kept lists: look through all rows.
        steps = stored.groupBy("CensusTract").agg(F.min(_STEP).alias("first"), F.max(_STEP).alias("last"))
        return steps.where("first < last").drop("first")
    return touched.groupBy("CensusTract").agg(F.max("last").alias("last"))


def _last_steps(stored: DataFrame, paths: list[str]) -> DataFrame:
    """Each tract's rows of the last step that has the tract.

    Only tracts that several steps have are looked up. While they are few, full rows are not shuffled.
    """
    again = copied_if_small(_in_several_steps(stored, paths).withColumnRenamed("CensusTract", "again"))
    replaced = (F.col("CensusTract") == F.col("again")) & (F.col(_STEP) < F.col("last"))
    return stored.join(again, replaced, "left_anti").drop(_STEP)


def stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every tract merged so far, with ``Version`` and ``ValidTo``."""
    paths = commits.since_whole(spark, folder)
    if not paths:
        raise RuntimeError(f"nothing committed under {folder}")
    stored = spark.read.parquet(*paths)
    return _last_steps(stored, paths) if len(paths) > 1 else stored.drop(_STEP)


def tract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of each tract with the time it was valid.

    The feed is merged in two batches, the later half of the year first, so older versions come late.
    """
    folder = fresh_folder(spark, "tract-history")
    feed = tracts(spark, data_dir)
    first, last = feed.agg(F.min("UpdatedAt"), F.max("UpdatedAt")).first()
    late = F.coalesce(F.col("UpdatedAt") >= F.lit(first + (last - first) / 2 if first else None), F.lit(True))
    merge_history(spark, feed.where(late), folder)
    merge_history(spark, feed.where(~late), folder)
    return stored_history(spark, folder)


TRACT_HISTORY_SQL = """
SELECT *, row_number() OVER w AS Version, lead(UpdatedAt) OVER w AS ValidTo
FROM (SELECT * FROM tracts QUALIFY row_number() OVER (PARTITION BY CensusTract, UpdatedAt) = 1)
WINDOW w AS (PARTITION BY CensusTract ORDER BY UpdatedAt)
"""
