"""Reconciliation of county figures against tract figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.functions import parse_int32
from area_analytics.operators.aggregates import state_totals
from area_analytics.operators.quality import county_of


def county_tract_reconciliation(counties: DataFrame, tracts: DataFrame) -> DataFrame:
    """``CensusId, CountyPop, TractSum, Tracts`` per county id found on either side.

    Tracts count once in their latest version and belong to county ``CensusTract div 100000``.
    Populations are read with ``parse_int32``; no row is dropped for other nulls. The tract side
    is reduced to one row per tract and then to one row per county before the full outer join.
    Texts are read as numbers before the first reduction, which then hashes instead of sorting.
    """
    current = tracts.groupBy("CensusTract").agg(
        F.max_by(parse_int32("TotalPop"), F.col("UpdatedAt")).alias("TotalPop")
    )
    per_county = (
        current.withColumn("CensusId", county_of())
        .groupBy("CensusId")
        .agg(
            F.sum("TotalPop").cast("bigint").alias("TractSum"),
            F.count(F.lit(1)).alias("Tracts"),
        )
    )
    county_pop = counties.select("CensusId", parse_int32("TotalPop").alias("CountyPop"))
    return county_pop.join(per_county, "CensusId", "full_outer").select(
        "CensusId",
        "CountyPop",
        "TractSum",
        F.coalesce(F.col("Tracts"), F.lit(0)).cast("bigint").alias("Tracts"),
    )


def state_total_reconciliation(counties: DataFrame, tracts: DataFrame) -> DataFrame:
    """``State, CountyTotal, TractTotal, Difference`` per state of either cleaned table.

    Both sides are reduced to one row per state before the full outer join.
    """
    c = state_totals(counties).withColumnRenamed("TotalPopulation", "CountyTotal")
    t = state_totals(tracts).withColumnRenamed("TotalPopulation", "TractTotal")
    return c.join(t, "State", "full_outer").select(
        "State",
        "CountyTotal",
        "TractTotal",
        (F.col("CountyTotal") - F.col("TractTotal")).alias("Difference"),
    )
