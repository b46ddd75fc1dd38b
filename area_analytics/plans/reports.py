"""The standard population reports and their relatives, over the cleaned area tables.

Each job reads the stored tables from ``data_dir``, applies the load's cleaning and returns the
report as a lazy DataFrame. The ``*_SQL`` constants state the same reports in plain SQL over
views named after the tables; the tests check the jobs against them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from area_analytics.operators import (
    aggregates, approximate, income, joins, names, neighbourhoods, profiles, ranking, reconcile, revisions, segregation,
)
from area_analytics.operators.cleaning import cast_int as cast_int_op
from area_analytics.operators.cleaning import drop_incomplete as drop_incomplete_op
from area_analytics.plans.common import clean_counties, clean_tracts, counties, states, tracts
from area_analytics.plans.sql import CLEAN_COUNTIES, CLEAN_TRACTS, complete_sql, int32_sql
from area_analytics.sources.files import write_parquet
from area_analytics.workspace import fresh_folder

_CC = f"WITH c AS ({CLEAN_COUNTIES}) "
_CT = f"WITH t AS ({CLEAN_TRACTS}) "
_CB = f"WITH c AS ({CLEAN_COUNTIES}), t AS ({CLEAN_TRACTS}) "


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total county population per state over the cleaned counties."""
    return aggregates.state_totals(clean_counties(spark, data_dir))


STATE_TOTALS_SQL = (
    _CC + "SELECT State, CAST(SUM(TotalPop) AS BIGINT) AS TotalPopulation FROM c GROUP BY State"
)


def population_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """All states ranked by total county population, largest first, with no limit."""
    return ranking.population_by_state(clean_counties(spark, data_dir))


POPULATION_BY_STATE_SQL = (
    _CC + "SELECT State, CAST(SUM(TotalPop) AS BIGINT) AS TotalPopulation FROM c GROUP BY State "
    "ORDER BY TotalPopulation DESC NULLS LAST, State"
)


def county_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of county rows, mean, minimum and maximum population, in one row."""
    return aggregates.county_summary(clean_counties(spark, data_dir))


COUNTY_SUMMARY_SQL = (
    _CC + "SELECT COUNT(*) AS TotalRecords, AVG(TotalPop) AS AvgPopulation, "
    "MIN(TotalPop) AS MinPopulation, MAX(TotalPop) AS MaxPopulation FROM c"
)


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most populous county rows."""
    return ranking.top_counties(clean_counties(spark, data_dir), 5)


TOP_COUNTIES_SQL = (
    _CC + "SELECT County, State, TotalPop FROM c "
    "ORDER BY TotalPop DESC NULLS LAST, State, County LIMIT 5"
)


def state_tract_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: tract population, number of tract rows and people per tract."""
    return aggregates.state_tract_ratio(clean_tracts(spark, data_dir))


STATE_TRACT_RATIO_SQL = (
    _CT + "SELECT State, CAST(SUM(TotalPop) AS BIGINT) AS TotalPopulation, "
    "COUNT(*) AS NumberOfTracts, CAST(SUM(TotalPop) AS DOUBLE) / COUNT(*) AS AvgPopulationPerTract "
    "FROM t GROUP BY State"
)


def top_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the most people per tract row."""
    return ranking.top_density(clean_tracts(spark, data_dir), 10)


TOP_DENSITY_SQL = STATE_TRACT_RATIO_SQL + (
    " ORDER BY AvgPopulationPerTract DESC NULLS LAST, State LIMIT 10"
)


def join_on_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned tract row paired with every cleaned county row of its state."""
    return joins.join_on_state(clean_tracts(spark, data_dir), clean_counties(spark, data_dir))


JOIN_ON_STATE_SQL = _CB + "SELECT c.State, c.County, t.TotalPop FROM t JOIN c ON t.State = c.State"


def top_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest rows of the tract-county join on state, by tract population."""
    return joins.top_join_rows(clean_tracts(spark, data_dir), clean_counties(spark, data_dir), 10)


TOP_JOIN_ROWS_SQL = JOIN_ON_STATE_SQL + " ORDER BY t.TotalPop DESC NULLS LAST, c.State, c.County LIMIT 10"


def join_on_state_and_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned tract row paired with the cleaned county rows of its state and county name."""
    return joins.join_on_state_and_county(
        clean_tracts(spark, data_dir), clean_counties(spark, data_dir)
    )


JOIN_ON_STATE_AND_COUNTY_SQL = (
    _CB + "SELECT t.State, t.County, t.CensusTract, t.TotalPop AS TractPop, c.CensusId, "
    "c.TotalPop AS CountyPop FROM t JOIN c ON t.State = c.State AND t.County = c.County"
)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract rows with no missing value in any column, unchanged."""
    return drop_incomplete_op(tracts(spark, data_dir))


DROP_INCOMPLETE_SQL = f"SELECT * FROM tracts WHERE {complete_sql('CensusTract')}"


def cast_int(spark: SparkSession, data_dir: str, on_error: str = "null") -> DataFrame:
    """Every tract row with its population text replaced by the 32-bit integer value."""
    return cast_int_op(tracts(spark, data_dir), "TotalPop", on_error)


CAST_INT_SQL = f"SELECT * REPLACE ({int32_sql()} AS TotalPop) FROM tracts"


def project_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """County name, state and population (renamed ``Population``) of the cleaned counties."""
    return clean_counties(spark, data_dir).select(
        "County", "State", F.col("TotalPop").alias("Population")
    )


PROJECT_COUNTIES_SQL = _CC + "SELECT County, State, TotalPop AS Population FROM c"


def state_county_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county summary statistics per state."""
    return aggregates.state_county_stats(clean_counties(spark, data_dir))


STATE_COUNTY_STATS_SQL = (
    _CC + "SELECT State, COUNT(*) AS TotalRecords, AVG(TotalPop) AS AvgPopulation, "
    "MIN(TotalPop) AS MinPopulation, MAX(TotalPop) AS MaxPopulation FROM c GROUP BY State"
)


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rows and total county population per region of the state reference table."""
    return aggregates.region_totals(clean_counties(spark, data_dir), states(spark, data_dir))


REGION_TOTALS_SQL = (
    _CC + "SELECT s.Region, COUNT(*) AS Counties, CAST(SUM(c.TotalPop) AS BIGINT) AS TotalPopulation "
    "FROM c JOIN states s ON s.StateCode = c.CensusId // 1000000000 GROUP BY s.Region"
)


def state_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the county total against the tract total."""
    return reconcile.state_total_reconciliation(
        clean_counties(spark, data_dir), clean_tracts(spark, data_dir)
    )


STATE_TOTAL_RECONCILIATION_SQL = (
    _CB + ", ct AS (SELECT State, CAST(SUM(TotalPop) AS BIGINT) AS CountyTotal FROM c GROUP BY State), "
    "tt AS (SELECT State, CAST(SUM(TotalPop) AS BIGINT) AS TractTotal FROM t GROUP BY State) "
    "SELECT COALESCE(ct.State, tt.State) AS State, CountyTotal, TractTotal, "
    "CountyTotal - TractTotal AS Difference FROM ct FULL OUTER JOIN tt ON ct.State = tt.State"
)


def approx_county_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of county population, in one pass."""
    return approximate.approx_quantiles(clean_counties(spark, data_dir))


def approx_distinct_tracts_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tracts per state of the tract feed (HyperLogLog++, 1% std. error)."""
    return approximate.approx_distinct_per_group(tracts(spark, data_dir))


def approx_top_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the most people per tract, within the stated error bound."""
    return approximate.approx_top_density(clean_tracts(spark, data_dir), 10)


def commute_mode_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, population-weighted commute mode shares over the cleaned tracts."""
    return aggregates.commute_mode_shares(clean_tracts(spark, data_dir))


COMMUTE_MODE_SHARES_SQL = _CT + (
    "SELECT State, CAST(SUM(Employed) AS BIGINT) AS Employed, "
    + ", ".join(
        f"SUM({m} * Employed) / NULLIF(CAST(SUM(Employed) AS DOUBLE), 0) AS {m}"
        for m in aggregates.COMMUTE_MODES
    )
    + " FROM t GROUP BY State"
)


def county_income_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median household income, and median margin of error, of each state's clean counties."""
    return aggregates.income_medians(drop_incomplete_op(counties(spark, data_dir)))


COUNTY_INCOME_SUMMARY_SQL = (
    _CC + "SELECT State, COUNT(*) AS Counties, median(Income) AS MedianIncome, "
    "median(IncomeErr) AS MedianIncomeErr FROM c GROUP BY State"
)


def poverty_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poverty and child poverty of each region's people, over the clean counties."""
    return aggregates.poverty_by_region(clean_counties(spark, data_dir), states(spark, data_dir))


POVERTY_BY_REGION_SQL = (
    _CC + "SELECT Region, CAST(SUM(TotalPop) AS BIGINT) AS TotalPopulation, "
    "SUM(Poverty * TotalPop) / SUM(TotalPop) AS Poverty, "
    "SUM(ChildPoverty * TotalPop) / SUM(TotalPop) AS ChildPoverty "
    "FROM c JOIN states s ON s.StateCode = c.CensusId // 1000000000 WHERE TotalPop > 0 GROUP BY Region"
)


def area_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population profiles of the nation and every region, state and county, from the current tracts."""
    feed = tracts(spark, data_dir).select("CensusTract", "UpdatedAt", "TotalPop", *profiles.MEANS)
    return profiles.area_profiles(revisions.latest_versions(feed), states(spark, data_dir))


_MEANS_SQL = ", ".join(
    f"SUM({m} * p) FILTER (WHERE NOT isnan({m})) / SUM(p) FILTER (WHERE NOT isnan({m})) AS {m}" for m in profiles.MEANS
)
AREA_PROFILES_SQL = (
    "WITH cur AS (SELECT * FROM tracts QUALIFY row_number() OVER (PARTITION BY CensusTract ORDER BY UpdatedAt DESC) = 1), "
    f"t AS (SELECT cur.*, {int32_sql('cur.TotalPop')} AS p, s.StateCode, s.Region, s.LandAreaSqMi AS Land FROM cur "
    "JOIN states s ON s.StateCode = CensusTract // 100000000000000), people AS (SELECT * FROM t WHERE p >= 1) "
    + " UNION ALL ".join(
        f"SELECT '{level}' AS Level, {area} AS Area, COUNT(*) AS Tracts, CAST(SUM(p) AS BIGINT) AS TotalPopulation, "
        f"SUM(p) / NULLIF({land}, 0) AS PeoplePerSqMi, {_MEANS_SQL} FROM people GROUP BY Area"
        for level, area, land in (
            ("nation", "'all'", "(SELECT SUM(LandAreaSqMi) FROM states)"),
            ("region", "Region", "(SELECT SUM(LandAreaSqMi) FROM states WHERE states.Region = any_value(people.Region))"),
            ("state", "CAST(StateCode AS VARCHAR)", "any_value(Land)"),
            ("county", "CAST(CensusTract // 100000 AS VARCHAR)", "CAST(NULL AS DOUBLE)"),
        )
    )
)


def estimate_missing_income(
    spark: SparkSession, data_dir: str, predictors: Sequence[str] = income.PREDICTORS
) -> DataFrame:
    """Estimated household income of the current tracts that lack it, from their other figures.

    The current rows are stored first, with the few columns that the fit and the estimates both read.
    """
    columns = dict.fromkeys(["CensusTract", "UpdatedAt", "Income", *predictors])
    path = fresh_folder(spark, "current-income")
    write_parquet(revisions.latest_versions(tracts(spark, data_dir).select(*columns)), path)
    return income.estimated_income(spark.read.parquet(path), predictors)


def segregation_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly each population group lives across the current tracts of every county.

    The current rows are stored first, as the totals and the shares both read them.
    """
    path = fresh_folder(spark, "current-groups")
    columns = ["CensusTract", "UpdatedAt", "TotalPop", *segregation.GROUPS]
    write_parquet(revisions.latest_versions(tracts(spark, data_dir).select(*columns)), path)
    return segregation.segregation_by_county(spark.read.parquet(path))


SEGREGATION_BY_COUNTY_SQL = (
    "WITH cur AS (SELECT * FROM tracts QUALIFY row_number() OVER (PARTITION BY CensusTract ORDER BY UpdatedAt DESC) = 1), "
    f"p AS (SELECT CensusTract // 100000 AS CountyId, {int32_sql()} AS People, * FROM cur), g AS ("
    + " UNION ALL ".join(f"SELECT CountyId, '{g}' AS \"Group\", People, {g} AS pct FROM p" for g in segregation.GROUPS)
    + "), m AS (SELECT *, People * pct / 100 AS m, People - People * pct / 100 AS o FROM g WHERE People >= 1 AND pct BETWEEN 0 AND 100), "
    "t AS (SELECT *, SUM(m) OVER w AS ms, SUM(o) OVER w AS os FROM m WINDOW w AS (PARTITION BY CountyId, \"Group\")) "
    "SELECT CountyId, \"Group\", COUNT(*) AS Tracts, SUM(m) AS Members, "
    "ROUND(SUM(ABS(m / NULLIF(ms, 0) - o / NULLIF(os, 0))) / 2, 6) AS Segregation FROM t GROUP BY ALL"
)


def neighbourhood_types(
    spark: SparkSession, data_dir: str, figures: Sequence[str] = neighbourhoods.FIGURES, k: int = 8, folder: str | None = None
) -> DataFrame:
    """The type of neighbourhood of every current tract: ``CensusTract, Type``.

    ``folder``, which must not exist yet (a fresh one by default), gets the tracts with their types as ``types`` and the number of tracts and
    mean figures of each type as ``profiles``.
    """
    folder = folder or fresh_folder(spark, "neighbourhoods")
    columns = dict.fromkeys(["CensusTract", "UpdatedAt", *figures])
    current = f"{folder}/current"
    revisions.latest_versions(tracts(spark, data_dir).select(*columns)).write.parquet(current)
    neighbourhoods.neighbourhood_types(spark.read.parquet(current), figures, k).write.parquet(f"{folder}/types")
    typed = spark.read.parquet(f"{folder}/types")
    neighbourhoods.type_profiles(typed, figures).write.parquet(f"{folder}/profiles")
    return typed.select("CensusTract", "Type")


def repair_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county and tract row with its official state and county name.

    Both repaired tables are stored with all their columns; the result has the main ones.
    """
    path = fresh_folder(spark, "official-names")
    tables = {"CensusId": counties(spark, data_dir), "CensusTract": tracts(spark, data_dir)}
    parts = []
    for source, (area_id, repaired) in zip(("counties", "tracts"), names.with_official_names(tables, states(spark, data_dir)).items()):
        write_parquet(repaired, f"{path}/{source}")
        parts.append(spark.read.parquet(f"{path}/{source}").select(
            F.lit(source).alias("Source"), F.col(area_id).alias("AreaId"), "State", "County", "TotalPop", "UpdatedAt", "Repaired"
        ))
    return parts[0].union(parts[1])


_NAMED = " UNION ALL ".join(
    f"SELECT '{source}' AS Source, {area_id} AS AreaId, {area_id} // {size} AS k, State, County, TotalPop, UpdatedAt FROM {source}"
    for source, area_id, size in (("counties", "CensusId", 1), ("tracts", "CensusTract", 100_000))
)
REPAIR_AREA_NAMES_SQL = (
    f"WITH a AS ({_NAMED}), v AS (SELECT k, nfc_normalize(regexp_replace(County, '^\\s+|\\s+$', '', 'g')) AS name, COUNT(*) AS n "
    "FROM a GROUP BY ALL HAVING name != ''), best AS (SELECT k, name FROM v "
    "QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, encode(name) DESC) = 1) "
    "SELECT Source, AreaId, COALESCE(s.State, a.State) AS State, best.name AS County, TotalPop, UpdatedAt, "
    "COALESCE(s.State, a.State) IS DISTINCT FROM a.State OR best.name IS DISTINCT FROM a.County AS Repaired "
    "FROM a LEFT JOIN best ON best.k = a.k LEFT JOIN states s ON s.StateCode = a.k // 1000000000"
)
