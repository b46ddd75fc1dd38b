"""Cleaning of area rows as the load does it.

Cleaning looks at every column: a row with a null (or NaN in a floating column) anywhere is
removed, even when no report reads that column. Only then is the population text cast to a
32-bit integer, so a null made by the cast keeps its row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from area_analytics.functions import parse_int32


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any floating column, unchanged.

    Empty strings and tokens such as ``NA`` are values here. The check reads every column, so it
    cannot be pushed to the scan; store the cleaned table once and query that.
    """
    return df.dropna(how="any")


def is_complete(df: DataFrame) -> Column:
    """True for the rows that :func:`drop_incomplete` keeps, to decide it before columns are cut."""
    present = [F.col(f"`{name}`").isNotNull() for name in df.columns]
    numbers = [
        ~F.isnan(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return F.coalesce(reduce(and_, [*present, *numbers]), F.lit(False))


def cast_int(
    df: DataFrame,
    column: str = "TotalPop",
    on_error: Literal["null", "fail"] = "null",
) -> DataFrame:
    """Replace ``column`` in place with its 32-bit integer value (see ``parse_int32``).

    With ``on_error="fail"`` the job raises an error when any non-null text gives null.
    """
    if on_error not in ("null", "fail"):
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    value = parse_int32(column)
    if on_error == "fail":
        value = F.when(
            F.col(column).isNotNull() & value.isNull(),
            F.raise_error(F.concat(F.lit(f"{column} is not a 32-bit integer: "), F.col(column))),
        ).otherwise(value).cast("int")
    return df.withColumn(column, value)


def clean_areas(df: DataFrame, column: str = "TotalPop") -> DataFrame:
    """The load's cleaning: drop incomplete rows, then cast the population to int."""
    return cast_int(drop_incomplete(df), column)
