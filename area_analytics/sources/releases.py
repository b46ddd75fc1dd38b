"""Releases of several tables that belong together.

A release is one folder with all its tables. Readers find the current one in a log, where a single new row
switches them to all its tables at once. Earlier releases stay as they are and can be made current again. A
publication that stops early leaves no row, and so changes nothing for readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from area_analytics.sources import commits
from area_analytics.sources.files import write_parquet


def publish_release(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> int:
    """Store ``tables`` as a new release under ``folder``, make it current, and return its number (from 1)."""
    path = f"{folder.rstrip('/')}/r-{uuid.uuid4().hex}"
    for name, df in tables.items():
        write_parquet(df, f"{path}/{name}")
    number = max((int(r["Note"]) for r in _switches(spark, folder).select("Note").distinct().collect()), default=0) + 1
    _switch(spark, folder, number, path)
    return number


def make_current(spark: SparkSession, folder: str, number: int) -> None:
    """Let readers get release ``number`` from now on."""
    _switch(spark, folder, number, _path(spark, folder, number))


def current_release(spark: SparkSession, folder: str) -> int:
    """The number of the release that readers get unless they ask for another."""
    last = _switches(spark, folder).agg(F.max_by("Note", "Step")).first()[0]
    if last is None:
        raise RuntimeError(f"no release under {folder}")
    return int(last)


def read_release(spark: SparkSession, folder: str, number: int | None = None) -> "Release":
    """The current release, or release ``number``. All tables read from it are of the same release."""
    return Release(spark, _path(spark, folder, number or current_release(spark, folder)))


class Release:
    """One release; it stays the same whatever is published later."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


def _switches(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each time that readers were switched; ``Note`` is the release's number."""
    return commits.read_log(spark, folder)


def _switch(spark: SparkSession, folder: str, number: int, path: str) -> None:
    last = commits.latest(spark, folder)
    commits.commit(spark, folder, last[0] + 1 if last else 0, path, str(number))


def _path(spark: SparkSession, folder: str, number: int) -> str:
    row = _switches(spark, folder).where(F.col("Note") == str(number)).select("Path").first()
    if row is None:
        raise ValueError(f"no release {number!r} under {folder}")
    return row["Path"]
