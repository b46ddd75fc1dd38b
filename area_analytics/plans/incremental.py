"""The five standard reports, kept up to date file by file.

What later runs need of a delivered file is small: each state's sums and counts, its largest tracts and
counties, and its first county names. These merge, so a run reads the lines of new files only, adds them to what
the last run stored, and commits the result as one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from area_analytics.operators.joins import copied_if_small
from area_analytics.plans.common import landing_lines
from area_analytics.plans.storage import ranked_views
from area_analytics.sources import commits
from area_analytics.sources import landing as lines_mod
from area_analytics.sources.files import write_parquet
from area_analytics.workspace import fresh_folder

# Lists of each state's rows that can reach a report: the kind of area, and how many rows
LISTS = {"largest counties": ("county", 5), "county names": ("county", 10), "largest tracts": ("tract", 10)}


def _order(name: str) -> list:
    by_name = [F.col("County"), F.col("TotalPop").desc_nulls_last()]
    return by_name if name == "county names" else by_name[::-1]


def _listed(rows: DataFrame) -> DataFrame:
    """The first rows of each state in each list of ``rows``, which say by ``List`` where they belong."""
    parts = []
    for name, (_, most) in LISTS.items():
        place = F.row_number().over(Window.partitionBy("State").orderBy(*_order(name)))
        parts.append(rows.where(F.col("List") == name).withColumn("_place", place).where(F.col("_place") <= most).drop("_place"))
    return reduce(DataFrame.unionByName, parts)


def _totals(rows: DataFrame) -> DataFrame:
    """Sums of sums, by kind and state."""
    return rows.groupBy("Kind", "State").agg(
        *(F.sum(name).alias(name) for name in ("Rows", "Known", "Total")), F.min("Least").alias("Least"), F.max("Most").alias("Most")
    )


def add_files(spark: SparkSession, lines: DataFrame, folder: str) -> bool:
    """Add the delivered files of ``lines`` to the reports kept under ``folder``; False if none is new.

    Files that were added before are left out, so adding one again changes nothing. A file's lines must come
    together. A stop before the commit leaves the earlier reports in place, and the next run adds the files again.
    """
    folder = folder.rstrip("/")
    last = commits.latest(spark, folder)
    step, done = (0, None) if last is None else (last[0] + 1, last[1])
    if done:
        known = spark.read.parquet(*(f"{path}/files" for path in _paths(spark, folder)))
        lines = lines.join(copied_if_small(known), "FileName", "left_anti")
    path = f"{folder}/v={step}"
    write_parquet(lines.select("FileName").distinct(), f"{path}/files")
    if spark.read.parquet(f"{path}/files").isEmpty():
        return False
    classified = lines_mod.classify_lines(lines)
    clean = reduce(DataFrame.unionByName, [
        lines_mod.clean_typed_rows(classified, kind).select(F.lit(kind).alias("Kind"), "State", "County", "TotalPop")
        for kind in ("county", "tract")
    ])
    write_parquet(clean, f"{path}/rows")
    clean = spark.read.parquet(f"{path}/rows")
    people = F.col("TotalPop").cast("bigint")
    totals = clean.select(
        "Kind", "State", F.lit(1).alias("Rows"), people.isNotNull().cast("int").alias("Known"), people.alias("Total"),
        F.col("TotalPop").alias("Least"), F.col("TotalPop").alias("Most"),
    )
    listed = reduce(DataFrame.unionByName, [
        clean.where(F.col("Kind") == kind).select(F.lit(name).alias("List"), "State", "County", "TotalPop")
        for name, (kind, _) in LISTS.items()
    ])
    totals, listed = _totals(totals), _listed(listed)
    if done:
        totals = _totals(totals.unionByName(spark.read.parquet(f"{done}/totals")))
        listed = _listed(listed.unionByName(spark.read.parquet(f"{done}/listed")))
    write_parquet(totals.coalesce(1), f"{path}/totals")
    write_parquet(listed.coalesce(1), f"{path}/listed")
    commits.commit(spark, folder, step, path)
    return True


def _paths(spark: SparkSession, folder: str) -> list[str]:
    return sorted(r["Path"] for r in commits.read_log(spark, folder).select("Path").distinct().collect())


def current_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five standard reports over all files added so far, as short tables without an order."""
    last = commits.latest(spark, folder)
    if last is None:
        raise RuntimeError(f"nothing committed under {folder}")
    totals, listed = spark.read.parquet(f"{last[1]}/totals"), spark.read.parquet(f"{last[1]}/listed")
    county, tract = (totals.where(F.col("Kind") == kind) for kind in ("county", "tract"))
    largest, names, tracts = (listed.where(F.col("List") == name).drop("List") for name in LISTS)
    by_size = [F.col("TotalPop").desc_nulls_last(), F.col("State"), F.col("County")]
    ratio = F.col("Total") / F.col("Rows")
    return {
        "population_by_state": county.select("State", F.col("Total").alias("TotalPopulation")),
        "county_summary": county.agg(
            F.coalesce(F.sum("Rows"), F.lit(0)).alias("TotalRecords"), F.try_divide(F.sum("Total"), F.sum("Known")).alias("AvgPopulation"),
            F.min("Least").alias("MinPopulation"), F.max("Most").alias("MaxPopulation"),
        ),
        "top_counties": largest.select("County", "State", "TotalPop").orderBy(*by_size).limit(5),
        "top_join_rows": tracts.select("State", "TotalPop").join(names.select("State", "County"), "State")
        .select("State", "County", "TotalPop").orderBy(*by_size).limit(10),
        "top_density": tract.select(
            "State", F.col("Total").alias("TotalPopulation"), F.col("Rows").alias("NumberOfTracts"), ratio.alias("AvgPopulationPerTract")
        ).orderBy(ratio.desc_nulls_last(), "State").limit(10),
    }


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """The five standard reports as one table: ``Report``, ``Rank`` in the report's order, and all figures."""
    by_size = [F.col("TotalPopulation").desc_nulls_last(), F.col("State"), F.col("County")]
    order = {
        "population_by_state": by_size[:2], "county_summary": [F.lit(1)], "top_counties": by_size, "top_join_rows": by_size,
        "top_density": [F.col("AvgPopulation").desc_nulls_last(), F.col("State")],
    }
    names = {"TotalRecords": "Records", "NumberOfTracts": "Records", "TotalPop": "TotalPopulation", "AvgPopulationPerTract": "AvgPopulation"}
    rows = ranked_views({name: df.withColumnsRenamed(names) for name, df in reports.items()}, order, "Report")
    return rows.select("Report", "Rank", "State", "County", *rows.columns[4:])


def update_reports(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Add the delivered files in several runs, and return the reports after the last one."""
    folder = fresh_folder(spark, "incremental-reports")
    lines = landing_lines(spark, data_dir)
    for run in range(runs):
        add_files(spark, lines.where(F.pmod(F.xxhash64("FileName"), F.lit(runs)) == run), folder)
    return report_rows(current_reports(spark, folder))
