"""CSV files whose quoted fields may hold line breaks, read by many tasks at once.

Spark reads such files either line by line, which cuts a field at its line break, or each file in one
task. Here files are read as lines, in blocks. A line continues a record if an odd number of quotes stands
before it in the file. That follows from the quotes of the earlier blocks, one number each, and of the
earlier lines of its own block, so only lines of the same block are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from area_analytics.sources.files import CSV_OPTIONS, read_csv

_MARKS = "^﻿|\r$"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, block, at, line, odd``: ``at`` orders the lines of a block, ``odd`` is 1 for an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"), (quotes % 2).alias("odd"),
    )


def header_names(spark: SparkSession, path: str) -> list[str]:
    """The column names in the first line of the CSV file (or of one file of a folder) at ``path``."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def read_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """CSV files with a header and the columns of ``schema``, whatever line breaks their fields hold.

    An empty field is null, quoted or not. Files in which no line has an odd number of quotes are read in
    place. Otherwise all lines are shuffled once, by block. A quote that is never closed makes the rest of
    its file one record, so that the file can't be read if that is large.
    """
    lines = _lines(spark, path)
    if lines.where("odd = 1").isEmpty():
        return read_csv(spark, path, schema)
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    options = {**CSV_OPTIONS, "multiLine": "true"}
    parsed = F.from_csv("record", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), options)
    return _records(lines).select(parsed.alias("row")).select("row.*")


def _records(lines: DataFrame) -> DataFrame:
    """The records of each file but its first, the header: ``record``."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy("file", "block").orderBy("at")
    before = here.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("quotes")).select(
        "file", "block", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("inside")
    )
    placed = lines.join(blocks, ["file", "block"]).select(
        "file", "block", "at", "line", "odd", F.row_number().over(here).alias("number"),
        ((F.col("inside") + F.coalesce(F.sum("odd").over(before), F.lit(0))) % 2 == 1).alias("continues"),
    )
    header = (F.col("block") == 0) & (F.col("number") == 1)
    placed = placed.where(~header)
    whole = placed.where("NOT continues AND odd = 0").select(F.regexp_replace("line", _MARKS, "").alias("record"))
    # What is left are the lines of records with line breaks: each record starts where one doesn't continue.
    parts = placed.where("continues OR odd = 1")
    starts = F.when(~F.col("continues"), F.struct("block", "at"))
    in_block = parts.withColumn("start", F.last(starts, ignorenulls=True).over(here))
    last = parts.groupBy("file", "block").agg(F.max(starts).alias("last")).select(
        "file", "block", F.last("last", ignorenulls=True).over(earlier).alias("carried")
    )
    pieces = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    joined = (
        in_block.join(last, ["file", "block"]).groupBy("file", F.coalesce("start", "carried").alias("start"))
        .agg(F.regexp_replace(F.array_join(pieces["line"], "\n"), _MARKS, "").alias("record"))
    )
    return whole.where(F.trim("record") != "").union(joined.select("record"))
