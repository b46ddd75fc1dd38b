"""The versions of each tract and when each of them was valid."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALIDITY = ("Version", "ValidTo")


def with_validity(feed: DataFrame, key: str = "CensusTract", time: str = "UpdatedAt") -> DataFrame:
    """One row per version of ``key``, with ``Version`` (from 1, oldest first) and ``ValidTo``.

    A version is valid from its ``time`` until that of the next one; ``ValidTo`` of the latest is null. Rows
    equal in ``key`` and ``time`` are copies and collapse before anything is put in order.
    """
    versions = feed.dropDuplicates([key, time])
    order = Window.partitionBy(key).orderBy(time)
    return versions.select("*", F.row_number().over(order).alias("Version"), F.lead(time).over(order).alias("ValidTo"))


def as_of(history: DataFrame, moment: datetime.datetime, time: str = "UpdatedAt") -> DataFrame:
    """The versions that were valid at ``moment``: one row at most per tract, without the validity columns."""
    valid = (F.col(time) <= moment) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > moment))
    return history.where(valid).drop(*VALIDITY)
