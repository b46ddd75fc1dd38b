"""Data-quality reports over the area tables: missing values, unreadable populations, state
names that match no reference state, and tracts without a county."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from area_analytics.functions import total_pop_fails
from area_analytics.operators.joins import copied_if_small
from area_analytics.operators.revisions import latest_versions


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``TableName, ColumnName, Rows, Nulls, NaNs``: one row per table and column.

    Each table is scanned once: a single aggregate computes every count, and the one-row result
    is turned into one row per column. Empty strings and tokens such as ``NA`` are values.
    """
    parts = []
    for name, df in tables.items():
        counts = [F.count(F.lit(1)).alias("_rows")]
        entries = []
        for i, f in enumerate(df.schema.fields):
            floating = isinstance(f.dataType, (DoubleType, FloatType))
            counts.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"_n{i}"))
            nan = F.count(F.when(F.isnan(f.name), 1)) if floating else F.lit(0).cast("bigint")
            counts.append(nan.alias(f"_x{i}"))
            entries.append(
                F.struct(
                    F.lit(f.name).alias("ColumnName"),
                    F.col(f"_n{i}").alias("Nulls"),
                    F.col(f"_x{i}").alias("NaNs"),
                )
            )
        parts.append(
            df.agg(*counts)
            .select(F.col("_rows"), F.explode(F.array(*entries)).alias("e"))
            .select(
                F.lit(name).alias("TableName"),
                F.col("e.ColumnName").alias("ColumnName"),
                F.col("_rows").alias("Rows"),
                F.col("e.Nulls").cast("bigint").alias("Nulls"),
                F.col("e.NaNs").cast("bigint").alias("NaNs"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def totalpop_parse_failures(sources: dict[str, DataFrame]) -> DataFrame:
    """``Source, TotalPop, Rows``: each distinct population text that cannot be read as a
    32-bit integer, with how often it occurs, per source table."""
    parts = [
        df.where(total_pop_fails("TotalPop"))
        .groupBy("TotalPop")
        .agg(F.count(F.lit(1)).alias("Rows"))
        .select(F.lit(name).alias("Source"), "TotalPop", "Rows")
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def unknown_state_names(sources: dict[str, DataFrame], states: DataFrame) -> DataFrame:
    """``Source, State, Rows``: state values (null included) that match no reference state exactly.

    Each source is first reduced to one row per distinct state value, then anti-joined with the
    reference table, which has one row per state and is broadcast.
    """
    known = F.broadcast(states.select("State"))
    parts = [
        df.groupBy("State")
        .agg(F.count(F.lit(1)).alias("Rows"))
        .join(known, "State", "left_anti")
        .select(F.lit(name).alias("Source"), "State", "Rows")
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def county_of(tract_id: str = "CensusTract") -> F.Column:
    """County id of a tract: ``CensusTract div 100000``."""
    return F.expr(f"{tract_id} div 100000")


def orphan_tracts(tracts: DataFrame, counties: DataFrame) -> DataFrame:
    """``CensusTract, CountyId, State, County`` for tracts whose county id is not in counties.

    The county ids are copied to every task while they measure little, so the tracts are filtered
    where they are and only orphan rows reach the latest-row reduction. A row without a tract id
    belongs to no county and is left out.
    """
    named = tracts.where(F.col("CensusTract").isNotNull()).select(
        "CensusTract", "State", "County", "UpdatedAt", county_of().alias("CountyId")
    )
    county_ids = copied_if_small(counties.select(F.col("CensusId").alias("CountyId")).distinct())
    orphans = named.join(county_ids, "CountyId", "left_anti")
    return latest_versions(orphans).select("CensusTract", "CountyId", "State", "County")
