"""Small made-up area tables with the odd cases the jobs must handle.

All names and figures are invented for the tests. Every measure not named in a row gets a
plain default value, so only the columns that matter for a case are spelled out.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from area_analytics.layout import MEASURE_LAYOUT

DEFAULTS = {"string": "x", "bigint": 1, "double": 1.0}
T0 = datetime.datetime(2016, 3, 1, 12, 0, 0)


def _schema(id_column: str) -> str:
    cols = [f"{id_column} bigint", *(f"{n} {t}" for n, t in MEASURE_LAYOUT), "UpdatedAt timestamp"]
    return ", ".join(cols)


def _rows(id_column: str, rows: list[dict]) -> list[tuple]:
    out = []
    for r in rows:
        values = [r[id_column]]
        for name, kind in MEASURE_LAYOUT:
            values.append(r[name] if name in r else DEFAULTS[kind])
        values.append(r.get("UpdatedAt", T0))
        out.append(tuple(values))
    return out


def write_tables(spark: SparkSession, folder: str, counties: list[dict], tracts: list[dict], states=None) -> str:
    """Store the given rows as ``counties.parquet`` and ``tracts.parquet`` (and states) in ``folder``."""
    spark.createDataFrame(_rows("CensusId", counties), _schema("CensusId")).coalesce(1).write.parquet(
        f"{folder}/counties.parquet"
    )
    spark.createDataFrame(_rows("CensusTract", tracts), _schema("CensusTract")).coalesce(1).write.parquet(
        f"{folder}/tracts.parquet"
    )
    if states is not None:
        spark.createDataFrame(
            states, "StateCode int, State string, Abbrev string, Region string, LandAreaSqMi double"
        ).coalesce(1).write.parquet(f"{folder}/states.parquet")
    return folder


# Six rows survive cleaning. Row 6, the largest, is lost to a null in an unused column; rows 8
# and 9 lack the key and the measure. Rows 5 and 7 tie at the top-five cut. Cliff has no tracts.
COUNTIES = [
    {"CensusId": 1000000001, "State": "Alder", "County": "Ash", "TotalPop": "900", "Income": 50.5},
    {"CensusId": 1000000002, "State": "Alder", "County": "Birch", "TotalPop": "700", "Income": 41.0},
    {"CensusId": 1000000003, "State": "Alder", "County": "Cedar", "TotalPop": "700", "Income": 39.5},
    {"CensusId": 2000000004, "State": "Brook", "County": "Ash", "TotalPop": "1200", "Income": 60.0},
    {"CensusId": 2000000005, "State": "Brook", "County": "Dale, East", "TotalPop": "300", "Income": 28.0},
    {"CensusId": 2000000006, "State": "Brook", "County": "Elm", "TotalPop": "5000", "Income": None},
    {"CensusId": 3000000007, "State": "Cliff", "County": "Fir", "TotalPop": "300", "Income": 33.0},
    {"CensusId": 3000000008, "State": None, "County": "Gum", "TotalPop": "800", "Income": 45.0},
    {"CensusId": 3000000009, "State": "Cliff", "County": "Hazel", "TotalPop": None, "Income": 30.0},
]

# Seven rows survive: the NaN row goes, the zero stays and 500.9 becomes 500. Dune has the
# largest tract but no county, so the top join rows must not include it.
TRACTS = [
    {"CensusTract": 100000000101, "State": "Alder", "County": "Ash", "TotalPop": "500.9", "Income": 50.0},
    {"CensusTract": 100000000202, "State": "Alder", "County": "Birch", "TotalPop": "401", "Income": 42.0},
    {"CensusTract": 200000000401, "State": "Brook", "County": "Ash", "TotalPop": "650", "Income": 61.0},
    {"CensusTract": 200000000402, "State": "Brook", "County": "Ash", "TotalPop": "250", "Income": 58.0},
    {"CensusTract": 200000000601, "State": "Brook", "County": "Elm", "TotalPop": "100", "Income": 20.0},
    {"CensusTract": 200000000602, "State": "Brook", "County": "Elm", "TotalPop": "4900", "Income": float("nan")},
    {"CensusTract": 720000000001, "State": "Dune", "County": "Ivy", "TotalPop": "9000", "Income": 70.0},
    {"CensusTract": 720000000002, "State": "Dune", "County": "Ivy", "TotalPop": "0", "Income": 10.0},
]

EXPECTED = {
    "population_by_state": [("Alder", 2300), ("Brook", 1500), ("Cliff", 300)],
    "county_summary": [(6, 683.3333333333334, 300, 1200)],
    "top_counties": [
        ("Ash", "Brook", 1200), ("Ash", "Alder", 900), ("Birch", "Alder", 700),
        ("Cedar", "Alder", 700), ("Dale, East", "Brook", 300),
    ],
    "top_join_rows": [
        ("Brook", "Ash", 650), ("Brook", "Dale, East", 650),
        ("Alder", "Ash", 500), ("Alder", "Birch", 500), ("Alder", "Cedar", 500),
        ("Alder", "Ash", 401), ("Alder", "Birch", 401), ("Alder", "Cedar", 401),
        ("Brook", "Ash", 250), ("Brook", "Dale, East", 250),
    ],
    "top_density": [
        ("Dune", 9000, 2, 4500.0), ("Alder", 901, 2, 450.5), ("Brook", 1000, 3, 333.3333333333333),
    ],
}
