"""Storing, publishing and exporting the cleaned tables and reports.

Each job writes under a folder of its own below the shared checkpoint folder and returns what it
stored, read back, so the result shows exactly what a later reader gets.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from area_analytics.operators import aggregates, joins, ranking, revisions
from area_analytics.plans.common import clean_counties, clean_tracts, tracts
from area_analytics.plans.feed import LATEST_TRACTS_SQL
from area_analytics.plans.reports import STATE_TOTALS_SQL, TOP_COUNTIES_SQL, TOP_DENSITY_SQL
from area_analytics.plans.sql import CLEAN_COUNTIES, CLEAN_TRACTS
from area_analytics.sources import commits, releases
from area_analytics.sources.catalog import publish_table
from area_analytics.sources.clustered import fetch_area, store_by_area
from area_analytics.sources.files import read_csv, read_parquet, write_balanced, write_csv, write_parquet
from area_analytics.workspace import fresh_folder

# Column types of the exported reports, for reading them back.
REPORT_SCHEMAS = {
    "population_by_state": "State string, TotalPopulation bigint",
    "county_summary": (
        "TotalRecords bigint, AvgPopulation double, MinPopulation int, MaxPopulation int"
    ),
    "top_counties": "County string, State string, TotalPop int",
    "join_result": "State string, County string, TotalPop int",
    "pop_density": (
        "State string, TotalPopulation bigint, NumberOfTracts bigint, AvgPopulationPerTract double"
    ),
}

# Figures of the short reports when they stand in one table
VIEW_COLUMNS = {
    "County": "string", "State": "string", "Records": "bigint", "TotalPopulation": "bigint",
    "AvgPopulation": "double", "MinPopulation": "int", "MaxPopulation": "int",
}


def write_clean_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned counties as Snappy Parquet, replacing earlier output; read them back."""
    target = fresh_folder(spark, "clean-counties")
    write_parquet(clean_counties(spark, data_dir), target, compression="snappy")
    return read_parquet(spark, target)


def write_balanced_parquet(spark: SparkSession, data_dir: str, files: int = 20) -> DataFrame:
    """Store the cleaned tracts as ``files`` Parquet files of similar size; read them back."""
    target = fresh_folder(spark, "balanced-tracts")
    write_balanced(clean_tracts(spark, data_dir), target, files)
    return read_parquet(spark, target)


def publish_area_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned counties as table ``county`` (twice: the second replaces the first)
    and read the table by name."""
    folder = fresh_folder(spark, "published")
    counties = clean_counties(spark, data_dir)
    publish_table(counties, "county", f"{folder}/county")
    publish_table(counties, "county", f"{folder}/county")
    return spark.table("county")


def top_n_counties(spark: SparkSession, n: int = 6, table: str = "county") -> DataFrame:
    """The ``n`` most populous county rows of the published county table."""
    n = ranking.check_n(n)
    return ranking.top_counties(spark.table(table), n)


def top_n_density(spark: SparkSession, n: int = 6, table: str = "tract") -> DataFrame:
    """The ``n`` states with the most people per tract row of the published tract table."""
    n = ranking.check_n(n)
    return ranking.top_density(spark.table(table), n)


def fetch_area_tracts(spark: SparkSession, data_dir: str, state: int = 6, county: int | None = None) -> DataFrame:
    """The cleaned tracts of one state or county, from a table stored by area."""
    path = fresh_folder(spark, "tracts-by-area")
    store_by_area(clean_tracts(spark, data_dir), path)
    return fetch_area(spark, path, state, county)


FETCH_AREA_TRACTS_SQL = f"SELECT * FROM ({CLEAN_TRACTS}) WHERE CensusTract // 100000000000000 = 6"


def dashboard_views(spark: SparkSession, n: int = 6, county: str = "county", tract: str = "tract") -> DataFrame:
    """The three dashboard views, read from published tables only, as rows ``View, Rank, ...``.

    View ``summary`` is the county summary, ``top_counties`` the ``n`` most populous counties and
    ``top_density`` the ``n`` states with the most people per tract. Columns that a view lacks are null.
    """
    n = ranking.check_n(n)
    counties, tracts = spark.table(county), spark.table(tract)
    views = {
        "summary": aggregates.county_summary(counties).withColumnRenamed("TotalRecords", "Records"),
        "top_counties": ranking.top_counties(counties, n).withColumn("TotalPopulation", F.col("TotalPop").cast("bigint")),
        "top_density": ranking.top_density(tracts, n)
        .withColumnsRenamed({"NumberOfTracts": "Records", "AvgPopulationPerTract": "AvgPopulation"}),
    }
    order = {
        "summary": [F.lit(1)],
        "top_counties": [F.col("TotalPopulation").desc_nulls_last(), F.col("State"), F.col("County")],
        "top_density": [F.col("AvgPopulation").desc_nulls_last(), F.col("State")],
    }
    return ranked_views(views, order)


def ranked_views(views: dict[str, DataFrame], order: dict[str, list[Column]], name: str = "View") -> DataFrame:
    """Short reports as one table: the report's name, each row's place in its order, and all figures."""
    parts = []
    for view, df in views.items():
        place = F.row_number().over(Window.orderBy(*order[view])).alias("Rank")
        figures = [
            (F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in VIEW_COLUMNS.items()
        ]
        parts.append(df.select(F.lit(view).alias(name), place, *figures))
    return reduce(DataFrame.unionByName, parts)


def publish_two_releases(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = datetime.datetime(2016, 7, 1, tzinfo=datetime.timezone.utc)
) -> DataFrame:
    """Publish the cleaned tables as two releases, the first with the rows before ``cutoff``; what each holds."""
    folder = fresh_folder(spark, "releases")
    tables = {"county": clean_counties(spark, data_dir), "tract": clean_tracts(spark, data_dir)}
    releases.publish_release(spark, {kind: df.where(F.col("UpdatedAt") < cutoff) for kind, df in tables.items()}, folder)
    releases.publish_release(spark, tables, folder)
    current = releases.current_release(spark, folder)
    return reduce(DataFrame.unionByName, [
        releases.read_release(spark, folder, number).table(kind).agg(
            F.count(F.lit(1)).alias("Rows"), F.sum("TotalPop").cast("bigint").alias("TotalPopulation")
        ).select(
            F.lit(number).alias("Release"), F.lit(kind).alias("Kind"), "Rows", "TotalPopulation",
            F.lit(number == current).alias("Current"),
        )
        for number in (1, 2) for kind in tables
    ])


PUBLISH_TWO_RELEASES_SQL = " UNION ALL ".join(
    f"SELECT {number} AS Release, '{kind}' AS Kind, COUNT(*) AS Rows, CAST(SUM(TotalPop) AS BIGINT) AS TotalPopulation, "
    f"{number == 2} AS Current FROM ({cleaned}) WHERE {number} = 2 OR UpdatedAt < TIMESTAMP '2016-07-01'"
    for number in (1, 2) for kind, cleaned in (("county", CLEAN_COUNTIES), ("tract", CLEAN_TRACTS))
)


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the state population report as a CSV folder with a header; read it back."""
    target = fresh_folder(spark, "export") + "/population_by_state.csv"
    write_csv(aggregates.state_totals(clean_counties(spark, data_dir)), target)
    return read_csv(spark, target, REPORT_SCHEMAS["population_by_state"], empty_is_null=False)


def export_reports(counties: DataFrame, tracts: DataFrame, folder: str) -> dict[str, str]:
    """Write four standard reports as CSV folders under ``folder``; their paths by name.

    The reports are a handful of rows each, so every export is a single part file.
    """
    reports = {
        "county_summary": aggregates.county_summary(counties),
        "top_counties": ranking.top_counties(counties, 5),
        "join_result": joins.top_join_rows(tracts, counties, 10),
        "pop_density": ranking.top_density(tracts, 10),
    }
    paths = {}
    for name, report in reports.items():
        paths[name] = f"{folder.rstrip('/')}/{name}.csv"
        write_csv(report, paths[name], single_file=True)
    return paths


def export_census_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard reports on the stored tables and export four as CSV; the population
    density export read back. The tables are cleaned and stored once, with what the reports read."""
    folder = fresh_folder(spark, "export")
    for name, table in {"counties": clean_counties, "tracts": clean_tracts}.items():
        write_parquet(table(spark, data_dir).select("State", "County", "TotalPop"), f"{folder}/{name}")
    paths = export_reports(
        read_parquet(spark, f"{folder}/counties"), read_parquet(spark, f"{folder}/tracts"), folder
    )
    return read_csv(
        spark, paths["pop_density"], REPORT_SCHEMAS["pop_density"], empty_is_null=False
    )


def merge_current(
    spark: SparkSession, batch: DataFrame, folder: str, step: int | None = None, compact_every: int = 16
) -> str:
    """Merge a batch of tract rows into the current tract table stored under ``folder``.

    A step stores the latest row per tract of its batch alone, so it writes no more than it got;
    :func:`current_table` finds the latest among the steps. Every ``compact_every``-th step stores the
    whole table instead, and earlier steps are then no longer read (their files stay, for readers that
    have started). The result depends only on the set of rows, so repeating a batch, or merging in any
    order or split, gives the same table. ``step`` names the step (the next number by default); a
    rerun of a step that is committed leaves it as it is.
    """
    if step is None:
        previous = commits.latest(spark, folder)
        step = 0 if previous is None else previous[0] + 1
    path = f"{folder.rstrip('/')}/v={step}"
    if commits.is_committed(spark, folder, step):
        return path
    whole = (step + 1) % compact_every == 0
    earlier = commits.since_whole(spark, folder, before=step) if whole else []
    if earlier:
        batch = spark.read.schema(batch.schema).parquet(*earlier).unionByName(batch)
    write_parquet(revisions.latest_versions(batch), path)
    commits.commit(spark, folder, step, path, commits.WHOLE if whole else None)
    return path


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current table kept by :func:`merge_current`: the latest row per tract of all its steps."""
    paths = commits.since_whole(spark, folder)
    if not paths:
        raise RuntimeError(f"nothing committed under {folder}")
    stored = spark.read.parquet(*paths)
    return revisions.latest_versions(stored) if len(paths) > 1 else stored


def upsert_tract_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tract feed into a stored current tract table, its earlier half first; the table."""
    folder = fresh_folder(spark, "current-tracts")
    feed = tracts(spark, data_dir)
    first, last = feed.agg(F.min("UpdatedAt"), F.max("UpdatedAt")).first()
    early = F.coalesce(F.col("UpdatedAt") < F.lit(first + (last - first) / 2 if first else None), F.lit(True))
    merge_current(spark, feed.where(early), folder)
    merge_current(spark, feed.where(~early), folder)
    return current_table(spark, folder)


def read_parquet_folder_and_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """A table stored as many Parquet files, read by file pattern; equal to reading the folder."""
    return read_parquet(spark, f"{folder.rstrip('/')}/*.parquet")


# What the stored and read-back tables hold, in SQL over the source tables.
WRITE_CLEAN_PARQUET_SQL = CLEAN_COUNTIES
WRITE_BALANCED_PARQUET_SQL = CLEAN_TRACTS
PUBLISH_AREA_TABLES_SQL = CLEAN_COUNTIES
READ_PARQUET_FOLDER_SQL = "SELECT * FROM tracts"
EXPORT_REPORT_CSV_SQL = STATE_TOTALS_SQL
EXPORT_CENSUS_REPORTS_SQL = TOP_DENSITY_SQL
TOP_N_COUNTIES_SQL = TOP_COUNTIES_SQL.replace("LIMIT 5", "LIMIT 6")
TOP_N_DENSITY_SQL = TOP_DENSITY_SQL.replace("LIMIT 10", "LIMIT 6")
UPSERT_TRACT_REVISIONS_SQL = LATEST_TRACTS_SQL

_VIEW = "SELECT '{0}' AS View, CAST(row_number() OVER ({1}) AS INTEGER) AS Rank, "
DASHBOARD_VIEWS_SQL = (
    f"WITH c AS ({CLEAN_COUNTIES}), t AS ({CLEAN_TRACTS}), d AS (SELECT State, CAST(SUM(TotalPop) AS BIGINT) AS p, COUNT(*) AS n "
    "FROM t GROUP BY State) "
    + _VIEW.format("summary", "") + "NULL AS County, NULL AS State, COUNT(*) AS Records, NULL AS TotalPopulation, "
    "AVG(TotalPop) AS AvgPopulation, MIN(TotalPop) AS MinPopulation, MAX(TotalPop) AS MaxPopulation FROM c UNION ALL "
    + _VIEW.format("top_counties", "ORDER BY TotalPop DESC NULLS LAST, State, County")
    + "County, State, NULL, TotalPop, NULL, NULL, NULL FROM c QUALIFY Rank <= 6 UNION ALL "
    + _VIEW.format("top_density", "ORDER BY CAST(p AS DOUBLE) / n DESC NULLS LAST, State")
    + "NULL, State, n, p, CAST(p AS DOUBLE) / n, NULL, NULL FROM d QUALIFY Rank <= 6"
)
