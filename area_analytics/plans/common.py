"""Shared steps of the jobs: reading the area tables and cleaning them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from area_analytics.operators.cleaning import clean_areas
from area_analytics.sources.tables import read_table


def counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counties")


def tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracts")


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "states")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def clean_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties after the load's cleaning (complete rows, ``TotalPop`` as int)."""
    return clean_areas(counties(spark, data_dir))


def clean_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracts after the load's cleaning (complete rows, ``TotalPop`` as int)."""
    return clean_areas(tracts(spark, data_dir))
