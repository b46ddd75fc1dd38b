"""How unevenly population groups live across the tracts of a county."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.functions import parse_int32
from area_analytics.operators.joins import copied_if_small

GROUPS = ("Hispanic", "White", "Black", "Native", "Asian", "Pacific")


def segregation_by_county(current: DataFrame) -> DataFrame:
    """``CountyId, Group, Tracts, Members, Segregation`` of each county and group.

    Segregation is the index of dissimilarity: the share of a group's members who would have to move for
    every tract to have the county's mix, from 0 (even) to 1 (apart). It is null where a county has only
    members of the group, or none. A tract counts for a group if it has people and a valid percentage.

    The groups stay side by side in a tract's row, so that tracts meet the totals of their county once.
    The totals are plain numbers: their size can be measured, and counties are added up without sorting.
    ``current`` is read twice.
    """
    people = current.select(
        F.expr("CensusTract div 100000").alias("CountyId"), parse_int32("TotalPop").alias("People"), *GROUPS
    ).where("People >= 1")
    counted = people.select("CountyId", *(
        F.when(F.col(g).between(0, 100), F.struct(
            (F.col("People") * F.col(g) / 100).alias("members"),
            (F.col("People") - F.col("People") * F.col(g) / 100).alias("others"),
        )).alias(g) for g in GROUPS
    ))
    totals = counted.groupBy("CountyId").agg(*(
        total for g in GROUPS for total in (
            F.count(g).alias(f"{g}Tracts"), F.sum(f"{g}.members").alias(f"{g}Members"), F.sum(f"{g}.others").alias(f"{g}Others")
        )
    ))
    apart = [
        F.sum(F.abs(
            F.try_divide(f"{g}.members", f"{g}Members") - F.try_divide(f"{g}.others", f"{g}Others")
        )).alias(g) for g in GROUPS
    ]
    indices = counted.join(copied_if_small(totals), "CountyId").groupBy("CountyId").agg(
        *apart, *(F.first(f"{g}{total}").alias(f"{g}{total}") for g in GROUPS for total in ("Tracts", "Members"))
    )
    rows = F.explode(F.array(*(
        F.struct(
            F.lit(g).alias("Group"), F.col(g).alias("apart"), F.col(f"{g}Tracts").alias("tracts"), F.col(f"{g}Members").alias("members")
        ) for g in GROUPS
    )))
    return indices.select("CountyId", rows.alias("r")).where("r.tracts > 0").select(
        "CountyId", "r.Group", F.col("r.tracts").alias("Tracts"), F.col("r.members").alias("Members"),
        F.round(F.col("r.apart") / 2, 6).alias("Segregation"),
    )
