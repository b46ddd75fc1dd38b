"""Loading the delivered CSV files, held as raw lines, into clean stored tables.

``landing_lines`` has one row per physical line of each delivered file. The jobs here parse the
lines by their file's header, quarantine the lines that cannot load, report what each file
yielded, and load the clean rows into stored, published ``county`` and ``tract`` tables, either
in one run (:func:`refresh`) or in resumable parts (:func:`resume_load`).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from area_analytics.functions import parse_int32
from area_analytics.layout import ID_COLUMNS, file_layout
from area_analytics.operators import aggregates, joins, ranking
from area_analytics.operators.cleaning import clean_areas
from area_analytics.plans.common import landing_lines
from area_analytics.sources import commits
from area_analytics.sources import landing as lines_mod
from area_analytics.sources.catalog import publish_tables
from area_analytics.sources.files import write_parquet
from area_analytics.sources.records import header_names, read_records
from area_analytics.workspace import fresh_folder, job_folder

KINDS = tuple(ID_COLUMNS)
# Names under which the load publishes its tables.
TABLE_NAMES = {"county": "county", "tract": "tract"}
REPORTS = ("population_by_state", "county_summary", "top_counties", "top_join_rows", "top_density")


def parse_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines typed by their headers: one row per good data line."""
    return lines_mod.good_rows(lines_mod.classify_lines(landing_lines(spark, data_dir)))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered data lines that cannot be loaded, with the reason."""
    return lines_mod.bad_lines(lines_mod.classify_lines(landing_lines(spark, data_dir)))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column types that the delivered files of each kind imply, over all their lines."""
    return lines_mod.infer_types(lines_mod.classify_lines(landing_lines(spark, data_dir)))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which types the delivered files imply for each column, to see files that differ before they mix."""
    return lines_mod.types_by_file(lines_mod.classify_lines(landing_lines(spark, data_dir)))


def read_csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines with declared types; null tokens and unreadable populations are null."""
    rows = parse_landing_files(spark, data_dir)
    return rows.withColumn("TotalPop", parse_int32("TotalPop"))


def load_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: data lines, loaded rows, quarantined lines and clean rows."""
    return lines_mod.audit_by_file(lines_mod.classify_lines(landing_lines(spark, data_dir)))


def _summary_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``Kind, AreaId, State, County, TotalPop`` of the rows of both kinds."""
    parts = [
        df.select(
            F.lit(kind).alias("Kind"),
            F.col(ID_COLUMNS[kind]).alias("AreaId"),
            "State",
            "County",
            "TotalPop",
        )
        for kind, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


@dataclass
class RefreshResult:
    """What a load produced: the published tables, the quarantine and the five reports."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame
    reports: dict[str, DataFrame]

    def rows(self) -> DataFrame:
        """``Kind, AreaId, State, County, TotalPop`` of every stored clean row."""
        return _summary_rows(self.tables)


def standard_reports(county: DataFrame, tract: DataFrame) -> dict[str, DataFrame]:
    """The five standard reports over clean county and tract tables."""
    return {
        "population_by_state": ranking.population_by_state(county),
        "county_summary": aggregates.county_summary(county),
        "top_counties": ranking.top_counties(county, 5),
        "top_join_rows": joins.top_join_rows(tract, county, 10),
        "top_density": ranking.top_density(tract, 10),
    }


def refresh(spark: SparkSession, lines: DataFrame, folder: str) -> RefreshResult:
    """Load delivered lines: parse, quarantine, clean, store, publish and report.

    Each kind is stored as Snappy Parquet in a new version folder under ``folder``. Once both are
    stored they are published as tables ``county`` and ``tract``, replacing the earlier tables. If
    the input cannot be read or a write fails, the error is raised and both stay as they were. Then
    the standard reports are computed on the published tables and stored under ``folder``.
    The classified lines are written once as Parquet under the shared checkpoint folder and read
    back, so the kinds and the quarantine do not each parse the lines again, and a lost executor
    recomputes from those files rather than from the raw lines. Parquet (unlike an RDD
    checkpoint) is computed in a single pass, stores each file's repeated header names once per
    page dictionary, and lets each reader take only its own columns. A line's text is kept only
    when the line is quarantined.
    """
    classified = lines_mod.classify_lines(lines)
    # Only quarantined lines are needed as text later; loaded lines are read from their values.
    quarantined = F.col("Status").isin(*lines_mod.BAD_STATUSES)
    staged = fresh_folder(spark, "classified-lines")
    write_parquet(
        classified.drop("Fields").withColumn("Text", F.when(quarantined, F.col("Text"))), staged
    )
    classified = spark.read.parquet(staged)
    quarantine_path = fresh_folder(spark, "quarantine")
    write_parquet(lines_mod.bad_lines(classified), quarantine_path)
    rows = {
        kind: lines_mod.clean_typed_rows(classified, kind, lines_mod.other_columns(classified, kind)).drop("FileName", "LineNo")
        for kind in KINDS
    }
    return _publish(spark, rows, spark.read.parquet(quarantine_path), folder)


def _publish(
    spark: SparkSession, rows: dict[str, DataFrame], quarantine: DataFrame, folder: str
) -> RefreshResult:
    """Store and publish the clean ``rows`` of each kind, then store the reports on them."""
    root = folder.rstrip("/")
    names = {TABLE_NAMES[kind]: df for kind, df in rows.items()}
    publish_tables(names, {name: f"{root}/{name}" for name in names})
    tables = {kind: spark.table(TABLE_NAMES[kind]) for kind in rows}
    # Each load has a report folder of its own, so readers of earlier reports keep their files.
    stored = f"{root}/reports/{uuid.uuid4().hex}"
    for name, report in standard_reports(tables["county"], tables["tract"]).items():
        write_parquet(report.coalesce(1), f"{stored}/{name}")
    last = commits.latest(spark, f"{root}/reports")
    commits.commit(spark, f"{root}/reports", last[0] + 1 if last else 0, stored)
    return RefreshResult(tables, quarantine, stored_reports(spark, root))


def stored_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The standard reports of the last load into ``folder`` that came to its end."""
    last = commits.latest(spark, f"{folder.rstrip('/')}/reports")
    if last is None:
        raise RuntimeError(f"no reports under {folder}")
    return {name: spark.read.parquet(f"{last[1]}/{name}") for name in REPORTS}


def load_csv(spark: SparkSession, county_path: str, tract_path: str, folder: str) -> RefreshResult:
    """Load a county and a tract CSV file (or folder of files) with headers, as ``refresh`` does.

    Columns are typed by name; those that the file layout doesn't know stay text, but for the time of
    publication. Fields may hold line breaks. An empty field is null, quoted or not, and any other value
    stays as it is, so ``NA`` is text. A row with a value that its column can't hold is incomplete,
    and goes. If a file is missing or lacks a column, the error is raised before anything is replaced.
    """
    rows = {}
    for kind, path in (("county", county_path), ("tract", tract_path)):
        known = dict(file_layout(kind)) | {"UpdatedAt": "timestamp"}
        names = header_names(spark, path)
        missing = {name for name, _ in file_layout(kind)} - set(names)
        if missing:
            raise ValueError(f"{path} has no columns {sorted(missing)}")
        schema = ", ".join(f"`{name}` {known.get(name, 'string')}" for name in names)
        rows[kind] = clean_areas(read_records(spark, path, schema))
    none = spark.createDataFrame([], "FileName string, LineNo int, Line string, Reason string")
    return _publish(spark, rows, none, folder)


def loaded_rows(result: RefreshResult) -> DataFrame:
    """All rows of both published tables with all columns they share; ``Kind`` and ``AreaId`` come first."""
    parts = [
        df.withColumnRenamed(ID_COLUMNS[kind], "AreaId").select(F.lit(kind).alias("Kind"), "*")
        for kind, df in result.tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_census_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into the published tables; the stored clean rows."""
    result = refresh(spark, landing_lines(spark, data_dir), job_folder(spark, "census"))
    return result.rows()


def _part_of(parts: int):
    return F.pmod(F.xxhash64("FileName"), F.lit(parts))


# Log step of the lines dealt into parts; the parts themselves are steps 0, 1, ...
STAGED_STEP = -1


def _stage_parts(spark: SparkSession, lines: DataFrame, folder: str, parts: int) -> str:
    """Deal ``lines`` into part folders in one pass and commit them; the staged folder.

    The part is a hash of the file name, which no scan can filter on, so without this every part
    would read all lines again. Once staged, a part reads only its own folder (partition pruning).
    A stop before the commit leaves nothing trusted, and the next run writes the folder again.
    """
    path = f"{folder.rstrip('/')}/staged"
    (
        lines.withColumn("Part", _part_of(parts).cast("int"))
        .write.mode("overwrite")
        .partitionBy("Part")
        .parquet(path)
    )
    commits.commit(spark, folder, STAGED_STEP, path, f"parts={parts}")
    return path


def resume_load(
    spark: SparkSession,
    lines: DataFrame,
    folder: str,
    parts: int = 8,
    max_parts: int | None = None,
) -> bool:
    """Load delivered lines into stored clean tables in parts; True once every part is stored.

    Files are dealt into ``parts`` parts by a hash of the file name, so a part always holds
    whole files (with their headers). Each part is written to its own folder, replacing any
    leftover of an earlier stopped attempt, and then committed to the log. A run may stop at any
    point: the next run skips committed parts and redoes the rest, so no line is lost or stored
    twice. ``max_parts`` bounds the parts one run does. The number of parts is fixed by the first
    run and checked by later ones.

    Before the first part, the lines are dealt into part folders in one pass and committed, so
    each part reads its own lines only and the input is scanned once in all.
    """
    # The log holds one row per committed step: the parts and the staging, a few rows.
    log = commits.read_log(spark, folder).select("Step", "Path", "Note").distinct().collect()
    done = {r["Step"] for r in log}
    noted = {r["Note"] for r in log}
    if noted and noted != {f"parts={parts}"}:
        raise ValueError(f"{folder} was started with {sorted(noted)}, not parts={parts}")
    staged = next((r["Path"] for r in log if r["Step"] == STAGED_STEP), None)
    todo = [p for p in range(parts) if p not in done]
    for count, part in enumerate(todo):
        if max_parts is not None and count >= max_parts:
            return False
        if staged is None:
            staged = _stage_parts(spark, lines, folder, parts)
        staged_schema = StructType([*lines.schema.fields, StructField("Part", IntegerType())])
        part_lines = (
            spark.read.schema(staged_schema).parquet(staged).where(F.col("Part") == part).drop("Part")
        )
        classified = lines_mod.classify_lines(part_lines)
        path = f"{folder.rstrip('/')}/data/part={part}"
        for kind in KINDS:
            others = lines_mod.other_columns(classified, kind)
            write_parquet(lines_mod.clean_typed_rows(classified, kind, others), f"{path}/{kind}")
        commits.commit(spark, folder, part, path, f"parts={parts}")
    return True


def stored_load(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """The clean rows of one kind in every committed part of a resumable load, with all columns."""
    log = commits.read_log(spark, folder).where(F.col("Step") != STAGED_STEP)
    paths = sorted({r["Path"] for r in log.select("Path").distinct().collect()})
    if not paths:
        raise RuntimeError(f"nothing committed under {folder}")
    return spark.read.option("mergeSchema", "true").parquet(*(f"{path}/{kind}" for path in paths))


def resume_load_after_stop(
    spark: SparkSession, data_dir: str, parts: int = 4, parts_per_run: int = 2
) -> DataFrame:
    """Load the delivered lines in several runs, each doing a few parts; which rows are stored.

    Every run after the first resumes from the committed parts of the ones before.
    """
    folder = fresh_folder(spark, "resumable-load")
    lines = landing_lines(spark, data_dir)
    while not resume_load(spark, lines, folder, parts=parts, max_parts=parts_per_run):
        pass
    return reduce(DataFrame.unionByName, [
        stored_load(spark, folder, kind).select(
            "FileName", "LineNo", F.lit(kind).alias("Kind"), F.col(ID_COLUMNS[kind]).alias("AreaId"), "TotalPop"
        )
        for kind in KINDS
    ])
