"""Sorted reports and top-k lists.

A sort followed by a limit is planned as ``TakeOrderedAndProject``: each task keeps its own top k
and only those rows reach the final merge, so a top-k never shuffles the whole table. Ties are
broken on ``State`` and then ``County``, ascending, so every result has one fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.operators.aggregates import state_totals, state_tract_ratio


def check_n(n: object) -> int:
    """``n`` as a positive int; anything else (0, negatives, text, booleans) is rejected."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, not {n!r}")
    return n


def population_by_state(counties: DataFrame) -> DataFrame:
    """Every state's total county population, largest first, ties by state; no limit."""
    return state_totals(counties).orderBy(
        F.col("TotalPopulation").desc_nulls_last(), F.col("State").asc()
    )


def top_counties(counties: DataFrame, n: int = 5) -> DataFrame:
    """``County, State, TotalPop`` of the ``n`` most populous county rows."""
    n = check_n(n)
    return (
        counties.select("County", "State", "TotalPop")
        .orderBy(F.col("TotalPop").desc_nulls_last(), F.col("State").asc(), F.col("County").asc())
        .limit(n)
    )


def top_density(tracts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the most people per tract row (see ``state_tract_ratio``)."""
    n = check_n(n)
    return (
        state_tract_ratio(tracts)
        .orderBy(F.col("AvgPopulationPerTract").desc_nulls_last(), F.col("State").asc())
        .limit(n)
    )
