"""Parquet and CSV files: reading, storing and exporting tables.

Stored tables are Parquet (Snappy by default); reports are exported as CSV folders with a header.
Spark writes a folder of part files per table, one per task, so no write passes through one task
unless the caller asks for it (``single_file=True``, meant for reports of bounded size).

CSV options are chosen so that a value written and read back is unchanged: quotes are escaped by
doubling them (RFC 4180 style), and leading and trailing white space is kept on both sides. A null
is written as an empty field and an empty text as a quoted empty field (``""``). Reading delivered
files treats both as null, as Spark does by default; reading an export back with
``empty_is_null=False`` keeps the two apart, so both survive the round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options that make a CSV round trip lossless for text: doubled quotes, outer spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Store ``df`` as Parquet at ``path``, replacing whatever was there."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def write_balanced(df: DataFrame, path: str, files: int = 20, compression: str = "snappy") -> None:
    """Store ``df`` as exactly ``files`` Parquet files of similar size, replacing earlier content.

    A round-robin repartition deals rows out evenly, so the files differ by at most one row each;
    no index or helper column is added. Each of the ``files`` tasks writes one file.
    """
    if files < 1:
        raise ValueError(f"files must be positive, not {files!r}")
    (
        df.repartition(files)
        .write.mode("overwrite")
        .option("compression", compression)
        .option("maxRecordsPerFile", 0)
        .parquet(path)
    )


def read_parquet(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """Read one table stored as many Parquet files: a folder, a file pattern, or several paths."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Export ``df`` as a CSV folder at ``path`` with a header and no index column.

    Earlier content at ``path`` is replaced. ``single_file`` gathers the rows into one part file,
    which is only sensible for a report of bounded size.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Iterable[str] = (),
    empty_is_null: bool = True,
) -> DataFrame:
    """Read CSV files with a header.

    An empty field is null. A quoted empty field (``""``) is null too, unless ``empty_is_null``
    is false; then it is empty text. Without ``schema`` the column types are inferred over all
    rows. With ``null_tokens`` every listed field text becomes null before typing, the way
    larger-than-memory loaders read ``NA``-style tokens; then the fields are read as text and cast
    to the declared types.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if not empty_is_null:
        # With no null text set, only an empty unquoted field reads as null; ``""`` stays empty.
        reader = reader.option("nullValue", None)
    tokens = tuple(null_tokens)
    if not tokens:
        if schema is None:
            return reader.option("inferSchema", "true").csv(path)
        return reader.schema(schema).csv(path)
    if schema is None:
        raise ValueError("null_tokens needs a declared schema")
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    text = reader.schema(
        StructType.fromDDL(", ".join(f"`{f.name}` string" for f in declared.fields))
    ).csv(path)
    return text.select(
        *[
            F.when(~F.col(f.name).isin(*tokens), F.col(f.name))
            .try_cast(f.dataType)
            .alias(f.name)
            for f in declared.fields
        ]
    )
