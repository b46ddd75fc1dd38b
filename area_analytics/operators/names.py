"""Official names for areas whose delivered names differ in spelling."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from area_analytics.functions.numbers import strip_outer_space
from area_analytics.operators.joins import copied_if_small

# How many tract ids, or county ids, share a county or a state
COUNTY_OF = {"CensusId": 1, "CensusTract": 100_000}
COUNTIES_PER_STATE = 1_000_000_000


@pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names with letters and accents composed (Unicode NFC)."""
    return names.map(lambda name: name if name is None else unicodedata.normalize("NFC", name))


def _county_id(area_id: str) -> F.Column:
    return F.expr(f"{area_id} div {COUNTY_OF[area_id]}")


def official_counties(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``_county, _name``: each county's most frequent name in all ``tables``, which are keyed by id column.

    Outer white space doesn't count, nor how accents are encoded, nor missing names; case does. Of equally
    frequent names the last in byte order counts. Rows are counted per delivered spelling first, so
    only different spellings are composed.
    """
    spelled = None
    for area_id, df in tables.items():
        part = df.select(_county_id(area_id).alias("_county"), "County")
        spelled = part if spelled is None else spelled.union(part)
    counted = spelled.groupBy("_county", "County").agg(F.count(F.lit(1)).alias("n"))
    votes = counted.select("_county", composed(strip_outer_space("County")).alias("_name"), "n").where("_name != ''")
    votes = votes.groupBy("_county", "_name").agg(F.sum("n").alias("n"))
    return votes.groupBy("_county").agg(F.max(F.struct("n", "_name"))["_name"].alias("_name"))


def with_official_names(tables: Mapping[str, DataFrame], states: DataFrame) -> dict[str, DataFrame]:
    """Each table with official ``State`` and ``County``, and ``Repaired``: whether one of them was changed.

    A state's name comes from ``states`` by the area's id, and stays as delivered where the id is unknown
    there. A county's name is the one most of its rows bear in all tables; without any it is null. All
    other columns, and repeated rows, stay. Repairing the result again changes nothing.
    """
    counties = copied_if_small(official_counties(tables))
    known = copied_if_small(states.select(F.col("StateCode").cast("bigint").alias("_code"), F.col("State").alias("_state")))
    out = {}
    for area_id, df in tables.items():
        named = df.withColumn("_county", _county_id(area_id)).withColumn("_code", F.expr(f"_county div {COUNTIES_PER_STATE}"))
        named = named.join(counties, "_county", "left").join(known, "_code", "left")
        state = F.coalesce("_state", "State")
        changed = ~(state.eqNullSafe(F.col("State")) & F.col("_name").eqNullSafe(F.col("County")))
        values = {"State": state.alias("State"), "County": F.col("_name").alias("County")}
        kept = [values.get(name, F.col(name)) for name in df.columns if name != "Repaired"]
        out[area_id] = named.select(*kept, changed.alias("Repaired"))
    return out
