"""Population profiles of several levels of areas from one pass over the tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.functions import parse_int32
from area_analytics.operators.income import is_known
from area_analytics.operators.joins import copied_if_small

MEANS = ("IncomePerCap", "Poverty", "Hispanic", "White", "Black", "Native", "Asian", "Pacific")


def area_profiles(current: DataFrame, states: DataFrame) -> DataFrame:
    """``Level, Area, Tracts, TotalPopulation, PeoplePerSqMi`` and the people's means of ``MEANS``.

    Levels are nation, region, state and county. The tracts are summed by county first; grouping sets
    then add the counties up to every level, so all levels rest on the same tracts. Tracts without people, or
    outside all states, count nowhere. The land is that of all states in the area; counties have none.
    """
    people = F.col("People")
    states = states.select("StateCode", "Region", "LandAreaSqMi")
    located = current.select(
        F.expr("CensusTract div 100000").alias("County"), F.expr("CensusTract div 100000000000000").alias("StateCode"),
        parse_int32("TotalPop").cast("bigint").alias("People"), *MEANS,
    ).where("People >= 1")
    sums = [F.count(F.lit(1)).alias("Tracts"), F.sum("People").alias("People")]
    for name in MEANS:
        known = is_known(name)
        sums += [F.sum(F.when(known, F.col(name) * people)).alias(name), F.sum(F.when(known, people)).alias(f"{name}People")]
    counties = located.groupBy("StateCode", "County").agg(*sums).join(copied_if_small(states), "StateCode")
    level = F.element_at(
        F.create_map(*(F.lit(x) for pair in ((0, "county"), (1, "state"), (3, "region"), (7, "nation")) for x in pair)),
        F.grouping_id().cast("int"),
    )
    area = F.coalesce(F.col("County").cast("string"), F.col("StateCode").cast("string"), "Region", F.lit("all"))
    levels = [["Region", "StateCode", "County"], ["Region", "StateCode"], ["Region"], []]
    totals = ["Tracts", "People", *MEANS, *(f"{name}People" for name in MEANS)]
    profiles = counties.groupingSets(levels, "Region", "StateCode", "County").agg(
        level.alias("Level"), *(F.sum(name).alias(name) for name in totals)
    ).select("*", area.alias("Area"))
    land = states.withColumn("County", F.lit(None).cast("bigint")).groupingSets(levels[1:], "Region", "StateCode", "County").agg(
        level.alias("Level"), F.sum("LandAreaSqMi").alias("Land")
    ).select("Level", area.alias("Area"), "Land")
    return profiles.join(copied_if_small(land), ["Level", "Area"], "left").select(
        "Level", "Area", "Tracts", F.col("People").alias("TotalPopulation"),
        F.when(F.col("Land") != 0, F.col("People") / F.col("Land")).alias("PeoplePerSqMi"),
        *(F.try_divide(name, F.col(f"{name}People").cast("double")).alias(name) for name in MEANS),
    )
