"""Grouped and global population aggregates.

Every aggregate here is a hash aggregate with a partial (map-side) step: each task first reduces
its rows to one row per group, so only a few rows per state leave a task no matter how skewed the
states are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def state_totals(counties: DataFrame, by: str = "State", value: str = "TotalPop") -> DataFrame:
    """``State, TotalPopulation``: sum of the population per state, nulls skipped."""
    return counties.groupBy(by).agg(F.sum(value).cast("bigint").alias("TotalPopulation"))


def county_summary(counties: DataFrame, value: str = "TotalPop") -> DataFrame:
    """One row: ``TotalRecords`` (all rows), ``AvgPopulation``, ``MinPopulation``, ``MaxPopulation``.

    The mean, minimum and maximum skip null populations; with no rows they are null and the count
    is 0.
    """
    return counties.agg(
        F.count(F.lit(1)).alias("TotalRecords"),
        F.avg(value).cast("double").alias("AvgPopulation"),
        F.min(value).cast("int").alias("MinPopulation"),
        F.max(value).cast("int").alias("MaxPopulation"),
    )


def state_county_stats(counties: DataFrame, value: str = "TotalPop") -> DataFrame:
    """The county summary per state: ``State, TotalRecords, AvgPopulation, MinPopulation, MaxPopulation``."""
    return counties.groupBy("State").agg(
        F.count(F.lit(1)).alias("TotalRecords"),
        F.avg(value).cast("double").alias("AvgPopulation"),
        F.min(value).cast("int").alias("MinPopulation"),
        F.max(value).cast("int").alias("MaxPopulation"),
    )


def state_tract_ratio(tracts: DataFrame, by: str = "State", value: str = "TotalPop") -> DataFrame:
    """``State, TotalPopulation, NumberOfTracts, AvgPopulationPerTract`` per state.

    The ratio is the population sum over the count of all rows (nulls included), as a double,
    unrounded; land area plays no part.
    """
    total = F.sum(value).cast("bigint")
    count = F.count(F.lit(1))
    return tracts.groupBy(by).agg(
        total.alias("TotalPopulation"),
        count.alias("NumberOfTracts"),
        (total.cast("double") / count).alias("AvgPopulationPerTract"),
    )


def region_totals(counties: DataFrame, states: DataFrame) -> DataFrame:
    """``Region, Counties, TotalPopulation``: county rows and population per region.

    A county belongs to the state whose ``StateCode`` is ``CensusId div 10^9``. Counties are
    first reduced to one row per state code, then joined to the state reference table, whose
    size is fixed (one row per state), so the join is a broadcast of that table.
    """
    per_code = counties.groupBy(F.expr("CensusId div 1000000000").alias("StateCode")).agg(
        F.count(F.lit(1)).alias("Counties"),
        F.sum("TotalPop").alias("TotalPopulation"),
    )
    regions = F.broadcast(states.select("StateCode", "Region"))
    return (
        per_code.join(regions, "StateCode")
        .groupBy("Region")
        .agg(
            F.sum("Counties").cast("bigint").alias("Counties"),
            F.sum("TotalPopulation").cast("bigint").alias("TotalPopulation"),
        )
    )


COMMUTE_MODES = ("Drive", "Carpool", "Transit", "Walk", "WorkAtHome")


def commute_mode_shares(tracts: DataFrame, by: str = "State") -> DataFrame:
    """Per state, each commute mode's percent of all workers.

    ``State, Employed, Drive, Carpool, Transit, Walk, WorkAtHome``: modes are given as percents of a
    tract's workers, so a mode's share is ``sum(mode * Employed) / sum(Employed)``. States without
    workers give null shares.
    """
    total = F.sum("Employed")
    shares = [
        F.try_divide(F.sum(F.col(m) * F.col("Employed")), total.cast("double")).alias(m)
        for m in COMMUTE_MODES
    ]
    return tracts.groupBy(by).agg(total.alias("Employed"), *shares)


def income_medians(counties: DataFrame) -> DataFrame:
    """``State, Counties, MedianIncome, MedianIncomeErr``: exact medians over a state's county rows."""
    return counties.groupBy("State").agg(
        F.count(F.lit(1)).alias("Counties"),
        F.median("Income").alias("MedianIncome"),
        F.median("IncomeErr").alias("MedianIncomeErr"),
    )


def poverty_by_region(counties: DataFrame, states: DataFrame) -> DataFrame:
    """``Region, TotalPopulation, Poverty, ChildPoverty``: percents weighted by county population.

    Counties are summed per state code first, so only one row per state is joined to its region.
    """
    people = F.col("TotalPop").cast("bigint")
    per_code = counties.where("TotalPop > 0").groupBy(F.expr("CensusId div 1000000000").alias("StateCode")).agg(
        F.sum(people).alias("People"),
        *(F.sum(F.col(name) * people).alias(name) for name in ("Poverty", "ChildPoverty")),
    )
    total = F.sum("People")
    return per_code.join(F.broadcast(states.select("StateCode", "Region")), "StateCode").groupBy("Region").agg(
        total.alias("TotalPopulation"),
        *((F.sum(name) / total).alias(name) for name in ("Poverty", "ChildPoverty")),
    )
