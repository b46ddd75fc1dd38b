"""The tract table stored by area, so that a reader of one area leaves the files of others unread.

Tract ids start with the state's code, then the county's number. Each state has a folder of its own, and
its files hold ranges of tract ids in order, so that a county lies in few files and blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRACTS_PER_STATE = 10**14
TRACTS_PER_COUNTY = 10**5
_STATE = "StateCode"


def store_by_area(tracts: DataFrame, path: str, files: int | None = None) -> None:
    """Store ``tracts`` at ``path``, a new folder, in ranges of tract ids (as many as shuffle partitions, or ``files``).

    A state with very many tracts has many ranges, and no task sorts more than one.
    """
    key = F.col("CensusTract")
    ranges = tracts.repartitionByRange(files, key) if files else tracts.repartitionByRange(key)
    (
        ranges.withColumn(_STATE, F.expr(f"CensusTract div {TRACTS_PER_STATE}")).sortWithinPartitions("CensusTract")
        .write.partitionBy(_STATE).parquet(path)
    )


def fetch_area(spark: SparkSession, path: str, state: int | None = None, county: int | None = None) -> DataFrame:
    """All rows of one ``county`` (a county id), or else of one ``state`` (its code), with all columns."""
    if county is None and state is None:
        raise ValueError("name a state or a county")
    size, area = (TRACTS_PER_STATE, state) if county is None else (TRACTS_PER_COUNTY, county)
    first = area * size
    inside = (F.col(_STATE) == first // TRACTS_PER_STATE) & (F.col("CensusTract") >= first) & (F.col("CensusTract") < first + size)
    return spark.read.parquet(path).where(inside).drop(_STATE)
