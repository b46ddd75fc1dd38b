"""Publishing stored tables under a name in the session catalog.

A published table is an external Parquet table: the catalog entry names a folder, and any session
of the application (or any later application, by reading the folder) sees the same rows.

Publishing writes the new rows into a fresh version folder first and only then points the name at
it. If reading the input or writing the rows fails, the earlier table and its files are untouched;
readers never see a half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from area_analytics.sources.files import write_parquet


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_table(
    df: DataFrame, name: str, folder: str, compression: str = "snappy"
) -> str:
    """Store ``df`` under ``folder`` and publish it as table ``name``, replacing any earlier one.

    Returns the version folder that now backs the table.
    """
    return publish_tables({name: df}, {name: folder}, compression)[name]


def publish_tables(
    tables: dict[str, DataFrame], folders: dict[str, str], compression: str = "snappy"
) -> dict[str, str]:
    """Store several tables, and publish them only once all are stored; their version folders.

    If one can't be read or written, every earlier table stays as it was.
    """
    versions = {name: f"{folders[name].rstrip('/')}/v-{uuid.uuid4().hex}" for name in tables}
    for name, df in tables.items():
        check_replaceable(df.sparkSession, name)
        write_parquet(df, versions[name], compression)
    for name, df in tables.items():
        point_table(df.sparkSession, name, versions[name])
    return versions


def check_replaceable(spark: SparkSession, name: str) -> bool:
    """Whether ``name`` exists; an error if it isn't an external table.

    Replacing a managed table would delete its files, and a view is not ours to replace.
    """
    if not spark.catalog.tableExists(name):
        return False
    kind = spark.catalog.getTable(name).tableType
    if kind != "EXTERNAL":
        raise ValueError(f"{name} exists as a {kind.lower()} table; not replacing it")
    return True


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make ``name`` an external Parquet table over the files at ``path``.

    An earlier external table with the same columns gets the new location in one step, so there is
    always a table of that name. With other columns it is dropped first, which removes the catalog
    entry and never its files.
    """
    if check_replaceable(spark, name):
        if spark.table(name).schema == spark.read.parquet(path).schema:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {_quoted(name)}")
    spark.catalog.createTable(name, path=path, source="parquet")


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that backs published table ``name``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").where("col_name = 'Location'")
    return rows.first()["data_type"]
