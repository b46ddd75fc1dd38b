"""Reading the stored area tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

AREA_TABLES = ("states", "counties", "tracts", "landing_lines")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; columns are pruned and filters pushed at the scan.

    Timestamps that are stored without a time zone hold UTC times. They are read as instants, which
    stay the same whatever the session's time zone is.
    """
    path = table_path(data_dir, name)
    fields = spark.read.parquet(path).schema.fields
    if not any(isinstance(f.dataType, TimestampNTZType) for f in fields):
        return spark.read.parquet(path)
    instants = [
        StructField(f.name, TimestampType()) if isinstance(f.dataType, TimestampNTZType) else f for f in fields
    ]
    return spark.read.schema(StructType(instants)).parquet(path)
