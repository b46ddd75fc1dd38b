"""Jobs over the raw tract feed and cross-table checks: revisions, repeats, current versions,
orphans, unknown state names, missing values and unreadable populations."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from area_analytics.functions import parse_int32
from area_analytics.layout import MEASURE_LAYOUT
from area_analytics.operators import changes, quality, reconcile, revisions
from area_analytics.operators.cleaning import is_complete
from area_analytics.operators.ranking import top_density
from area_analytics.plans.common import counties, states, tracts
from area_analytics.plans.sql import cleaned_sql, int32_sql
from area_analytics.workspace import fresh_folder

# The latest row of each tract; rows equal in (CensusTract, UpdatedAt) are copies.
LATEST_TRACTS_SQL = (
    "SELECT * FROM tracts QUALIFY row_number() OVER "
    "(PARTITION BY CensusTract ORDER BY UpdatedAt DESC) = 1"
)


def dedupe_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tract feed with exact repeated rows removed; revisions are kept."""
    return revisions.dedupe_exact(tracts(spark, data_dir))


DEDUPE_EXACT_REPEATS_SQL = "SELECT DISTINCT * FROM tracts"


def tract_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state of each tract's latest row: tracts, revised tracts and exact repeat rows."""
    return revisions.revision_counts(tracts(spark, data_dir))


TRACT_REVISION_COUNTS_SQL = (
    "WITH v AS (SELECT CensusTract, UpdatedAt, COUNT(*) AS copies, any_value(State) AS State "
    "FROM tracts GROUP BY CensusTract, UpdatedAt), "
    "p AS (SELECT CensusTract, COUNT(*) > 1 AS revised, SUM(copies - 1) AS repeats, "
    "arg_max_null(State, UpdatedAt) AS State FROM v GROUP BY CensusTract) "
    "SELECT State, COUNT(*) AS Tracts, COUNT(*) FILTER (WHERE revised) AS Revised, "
    "CAST(SUM(repeats) AS BIGINT) AS Repeats FROM p GROUP BY State"
)


def top_density_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the most people per tract, each tract once in its latest version.

    Whether a row is complete is decided over all its columns first, so that only five columns are
    shuffled to find each tract's latest row.
    """
    feed = tracts(spark, data_dir)
    short = feed.select(
        "CensusTract", "UpdatedAt", "State", parse_int32("TotalPop").alias("TotalPop"),
        is_complete(feed).alias("Complete"),
    )
    return top_density(revisions.latest_versions(short).where("Complete"), 10)


TOP_DENSITY_CURRENT_SQL = (
    f"WITH tracts AS ({LATEST_TRACTS_SQL}), t AS ({cleaned_sql('tracts', 'CensusTract')}) "
    "SELECT State, CAST(SUM(TotalPop) AS BIGINT) AS TotalPopulation, COUNT(*) AS NumberOfTracts, "
    "CAST(SUM(TotalPop) AS DOUBLE) / COUNT(*) AS AvgPopulationPerTract FROM t GROUP BY State "
    "ORDER BY AvgPopulationPerTract DESC NULLS LAST, State LIMIT 10"
)


def orphan_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracts whose county is missing from the county table, with their latest names."""
    return quality.orphan_tracts(tracts(spark, data_dir), counties(spark, data_dir))


ORPHAN_TRACTS_SQL = (
    f"SELECT CensusTract, CensusTract // 100000 AS CountyId, State, County FROM ({LATEST_TRACTS_SQL}) "
    "WHERE CensusTract // 100000 NOT IN (SELECT CensusId FROM counties)"
)


def county_tract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's reported population against the sum of its current tracts."""
    return reconcile.county_tract_reconciliation(counties(spark, data_dir), tracts(spark, data_dir))


COUNTY_TRACT_RECONCILIATION_SQL = (
    f"WITH cur AS ({LATEST_TRACTS_SQL}), "
    f"per AS (SELECT CensusTract // 100000 AS CensusId, CAST(SUM({int32_sql()}) AS BIGINT) AS TractSum, "
    "COUNT(*) AS Tracts FROM cur GROUP BY 1), "
    f"cp AS (SELECT CensusId, {int32_sql()} AS CountyPop FROM counties) "
    "SELECT COALESCE(cp.CensusId, per.CensusId) AS CensusId, CountyPop, TractSum, "
    "COALESCE(Tracts, 0) AS Tracts FROM cp FULL OUTER JOIN per ON cp.CensusId = per.CensusId"
)


def unknown_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source and state value that match no reference state name exactly."""
    return quality.unknown_state_names(
        {"counties": counties(spark, data_dir), "tracts": tracts(spark, data_dir)},
        states(spark, data_dir),
    )


UNKNOWN_STATE_NAMES_SQL = (
    "SELECT Source, State, COUNT(*) AS Rows FROM ("
    "SELECT 'counties' AS Source, State FROM counties UNION ALL "
    "SELECT 'tracts' AS Source, State FROM tracts) a "
    "WHERE State IS NULL OR State NOT IN (SELECT State FROM states) GROUP BY Source, State"
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: rows, nulls and NaNs."""
    return quality.null_profile(
        {"counties": counties(spark, data_dir), "tracts": tracts(spark, data_dir)}
    )


def totalpop_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct population texts that cannot be read as a 32-bit integer, with their counts."""
    return quality.totalpop_parse_failures(
        {"counties": counties(spark, data_dir), "tracts": tracts(spark, data_dir)}
    )


TOTALPOP_PARSE_FAILURES_SQL = (
    "SELECT Source, TotalPop, COUNT(*) AS Rows FROM ("
    "SELECT 'counties' AS Source, TotalPop FROM counties UNION ALL "
    "SELECT 'tracts' AS Source, TotalPop FROM tracts) a "
    f"WHERE TotalPop IS NOT NULL AND ({int32_sql()}) IS NULL GROUP BY Source, TotalPop"
)


def _null_profile_sql(table: str, id_column: str) -> str:
    columns = [(id_column, "bigint"), *MEASURE_LAYOUT, ("UpdatedAt", "timestamp")]
    parts = [
        f"SELECT '{table}' AS TableName, '{name}' AS ColumnName, COUNT(*) AS Rows, "
        f"COUNT(*) FILTER (WHERE {name} IS NULL) AS Nulls, "
        + (f"COUNT(*) FILTER (WHERE isnan({name})) AS NaNs " if kind == "double" else "0 AS NaNs ")
        + f"FROM {table}"
        for name, kind in columns
    ]
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = (
    _null_profile_sql("counties", "CensusId") + " UNION ALL " + _null_profile_sql("tracts", "CensusTract")
)


def stale_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties whose figures are older than the latest revision of one of their tracts."""
    return revisions.stale_counties(counties(spark, data_dir), tracts(spark, data_dir))


STALE_COUNTIES_SQL = """
SELECT c.CensusId, c.State, c.County, c.UpdatedAt, MAX(t.UpdatedAt) AS LatestTractAt,
       COUNT(DISTINCT t.CensusTract) AS NewerTracts,
       COUNT(DISTINCT CASE WHEN r.n > 1 THEN t.CensusTract END) AS RevisedTracts
FROM (SELECT DISTINCT CensusId, State, County, UpdatedAt FROM counties) c
JOIN tracts t ON t.CensusTract // 100000 = c.CensusId AND t.UpdatedAt > c.UpdatedAt
JOIN (SELECT CensusTract, COUNT(DISTINCT UpdatedAt) AS n FROM tracts GROUP BY 1) r ON r.CensusTract = t.CensusTract
GROUP BY 1, 2, 3, 4
"""


def changed_tracts(
    spark: SparkSession, data_dir: str,
    since: datetime.datetime = datetime.datetime(2016, 7, 1, tzinfo=datetime.timezone.utc),
    until: datetime.datetime = datetime.datetime(2017, 1, 1, tzinfo=datetime.timezone.utc),
) -> DataFrame:
    """Tracts that are new or have other figures than at ``since``, as of ``until``."""
    return changes.changed_tracts(tracts(spark, data_dir), since, until)


_COMPARED = [name for name, _ in MEASURE_LAYOUT]
CHANGED_TRACTS_SQL = (
    "WITH n AS (SELECT * FROM tracts WHERE UpdatedAt < TIMESTAMP '2017-01-01' QUALIFY row_number() OVER (PARTITION BY CensusTract "
    "ORDER BY UpdatedAt DESC) = 1), o AS (SELECT * FROM tracts WHERE UpdatedAt < TIMESTAMP '2016-07-01' QUALIFY row_number() OVER "
    "(PARTITION BY CensusTract ORDER BY UpdatedAt DESC) = 1), d AS (SELECT n.CensusTract, o.CensusTract IS NULL AS fresh, "
    "list_filter(["
    + ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)
    + "], lambda x: x IS NOT NULL) AS c, o.TotalPop AS a, n.TotalPop AS b FROM n LEFT JOIN o ON o.CensusTract = n.CensusTract) "
    "SELECT CensusTract, CASE WHEN fresh THEN 'new' ELSE 'changed' END AS Change, CASE WHEN fresh THEN [] ELSE c END AS ChangedColumns, "
    "a AS OldTotalPop, b AS NewTotalPop FROM d WHERE fresh OR len(c) > 0"
)


def quarantine_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose figures contradict each other, one for each broken rule.

    These rows and all others are stored apart, with all columns and repeats.
    """
    folder, parts = fresh_folder(spark, "contradictions"), []
    for source, (table, area_id) in {"counties": (counties, "CensusId"), "tracts": (tracts, "CensusTract")}.items():
        judged = table(spark, data_dir).withColumn("BrokenRules", changes.broken_rules())
        path = f"{folder}/{source}"
        judged.withColumn("Consistent", F.size("BrokenRules") == 0).write.partitionBy("Consistent").parquet(path)
        apart = spark.read.parquet(path).where("NOT Consistent")
        parts.append(apart.select(
            F.lit(source).alias("Source"), F.col(area_id).alias("AreaId"), "UpdatedAt", F.explode("BrokenRules").alias("Rule")
        ))
    return parts[0].union(parts[1]).distinct()


_RULES = {
    "sexes": "Men + Women != p", "parts": "Citizen > p OR Employed > p",
    "percent": " OR ".join(f"{name} < 0 OR ({name} > 100 AND NOT isnan({name}))" for name in changes.PERCENTS),
}
QUARANTINE_CONTRADICTIONS_SQL = " UNION ".join(
    f"SELECT '{source}' AS Source, {area_id} AS AreaId, UpdatedAt, '{rule}' AS Rule FROM (SELECT *, {int32_sql()} AS p FROM {source}) WHERE {broken}"
    for source, area_id in (("counties", "CensusId"), ("tracts", "CensusTract")) for rule, broken in _RULES.items()
)
