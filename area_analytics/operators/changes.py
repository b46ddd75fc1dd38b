"""What changed in the tract feed between two dates, and rows whose figures contradict each other."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.functions import parse_int32

PERCENTS = (
    "Hispanic", "White", "Black", "Native", "Asian", "Pacific", "Poverty", "ChildPoverty",
    "Drive", "Carpool", "Transit", "Walk", "WorkAtHome", "Unemployment",
)


def changed_tracts(feed: DataFrame, since: datetime.datetime, until: datetime.datetime) -> DataFrame:
    """``CensusTract, Change, ChangedColumns, OldTotalPop, NewTotalPop`` of new and changed tracts.

    A tract's version at an instant is its last row before it. Both versions come from one aggregation, which
    reduces each tract's rows within the tasks first. Values are compared as stored: null equals null and
    NaN equals NaN. New tracts have no changed columns and no old population.
    """
    if since >= until:
        raise ValueError(f"since must be earlier than until: {since}, {until}")
    columns = [c for c in feed.columns if c not in ("CensusTract", "UpdatedAt")]
    version = F.struct(*columns)
    versions = feed.where(F.col("UpdatedAt") < until).groupBy("CensusTract").agg(
        F.max_by(version, F.when(F.col("UpdatedAt") < since, F.col("UpdatedAt"))).alias("old"),
        F.max_by(version, F.col("UpdatedAt")).alias("new"),
    )
    differ = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
    is_new = F.col("old").isNull()
    return versions.select(
        "CensusTract", F.when(is_new, "new").otherwise("changed").alias("Change"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(differ).alias("ChangedColumns"),
        F.col("old.TotalPop").alias("OldTotalPop"), F.col("new.TotalPop").alias("NewTotalPop"),
    ).where((F.col("Change") == "new") | (F.size("ChangedColumns") > 0))


def broken_rules() -> Column:
    """The names of the rules that a row's figures break; a comparison with a missing figure breaks none.

    ``sexes``: men and women don't add up to the population. ``parts``: more citizens or employed than people.
    ``percent``: a percentage below 0 or above 100.
    """
    people = parse_int32("TotalPop").cast("bigint")

    def any_of(*broken: Column) -> Column:
        found = F.lit(False)
        for one in broken:
            found = found | F.coalesce(one, F.lit(False))
        return found

    rules = {
        "sexes": any_of(F.col("Men") + F.col("Women") != people),
        "parts": any_of(F.col("Citizen") > people, F.col("Employed") > people),
        "percent": any_of(*(~F.isnan(name) & ((F.col(name) < 0) | (F.col(name) > 100)) for name in PERCENTS)),
    }
    return F.array_compact(F.array(*(F.when(broken, F.lit(rule)) for rule, broken in rules.items())))
