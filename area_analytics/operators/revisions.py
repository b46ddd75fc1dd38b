"""The tract feed: revisions, exact repeats and the current version of each tract.

A tract can appear again with a later ``UpdatedAt`` (a revision), and some rows are exact
repeats. Rows equal in ``(CensusTract, UpdatedAt)`` are copies, so the latest row of a tract is
well defined. All reductions are aggregates with a map-side step, so a tract (or a state) with
very many rows is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(feed: DataFrame, key: str = "CensusTract", time: str = "UpdatedAt") -> DataFrame:
    """One row per ``key``: its row with the greatest ``time``, all columns unchanged.

    The result depends only on the set of rows, so applying it again, or to the union of a
    stored table and a new batch, gives the same table (an idempotent merge).
    """
    cols = feed.columns
    latest = F.max_by(F.struct(*cols), F.col(time))
    return feed.groupBy(key).agg(latest.alias("_row")).select("_row.*").select(*cols)


def dedupe_exact(feed: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns; nulls equal nulls and NaN equals NaN."""
    return feed.dropDuplicates()


def revision_counts(feed: DataFrame) -> DataFrame:
    """``State, Tracts, Revised, Repeats`` per state of each tract's latest row.

    A tract is revised when it has more than one distinct ``UpdatedAt``; repeats are the rows
    beyond the first of each group of identical rows. Because rows equal in
    ``(CensusTract, UpdatedAt)`` are copies, grouping on those two columns finds identical rows
    without shuffling whole rows.
    """
    versions = feed.groupBy("CensusTract", "UpdatedAt").agg(
        F.count(F.lit(1)).alias("copies"), F.first("State", ignorenulls=False).alias("State")
    )
    per_tract = versions.groupBy("CensusTract").agg(
        (F.count(F.lit(1)) > 1).alias("revised"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.max_by("State", "UpdatedAt").alias("State"),
    )
    return per_tract.groupBy("State").agg(
        F.count(F.lit(1)).alias("Tracts"),
        F.count(F.when(F.col("revised"), True)).alias("Revised"),
        F.sum("repeats").cast("bigint").alias("Repeats"),
    )


def stale_counties(counties: DataFrame, tracts: DataFrame) -> DataFrame:
    """Counties published before the latest revision of their tracts, with what has changed since.

    ``CensusId, State, County, UpdatedAt, LatestTractAt, NewerTracts, RevisedTracts``: newer tracts
    have a version later than the county's, and revised ones of them have several versions. Tracts are
    reduced to one short row each before they meet the counties.
    """
    versions = tracts.groupBy(F.expr("CensusTract div 100000").alias("CensusId"), "CensusTract").agg(
        F.min("UpdatedAt").alias("First"), F.max("UpdatedAt").alias("Last")
    )
    areas = counties.select("CensusId", "State", "County", "UpdatedAt").distinct()
    return (
        areas.join(versions, "CensusId").where("Last > UpdatedAt")
        .groupBy("CensusId", "State", "County", "UpdatedAt").agg(
            F.max("Last").alias("LatestTractAt"),
            F.count(F.lit(1)).alias("NewerTracts"),
            F.count(F.when(F.col("First") < F.col("Last"), True)).alias("RevisedTracts"),
        )
    )
