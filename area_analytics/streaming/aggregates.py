"""Running per-state figures and daily counts over streamed area rows.

The per-state figures are streaming aggregations whose state (one row per state) lives in the
checkpointed state store; every micro-batch emits the whole, small result (complete mode),
which the sink stores as a new committed snapshot. Cleaning is stateless and runs per batch.

Daily counts group each micro-batch's rows by one-day event-time windows and store these counts;
the figures are the sums of all of them. So no state is dropped, and a row counts however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from area_analytics.operators import aggregates
from area_analytics.operators.cleaning import clean_areas
from area_analytics.streaming import common


def stream_state_totals(
    spark: SparkSession, source: str, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep per-state total county population current as county files land in ``source``.

    Returns the latest committed result: ``State, TotalPopulation``.
    """
    rows = clean_areas(common.read_stream(spark, source, files_per_batch))
    common.run(aggregates.state_totals(rows), folder, common.snapshot_sink(folder), "complete")
    return common.latest_snapshot(spark, folder)


def stream_state_tract_ratio(
    spark: SparkSession, source: str, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep per-state people-per-tract current as tract files land in ``source``.

    Every row counts, late or repeated; the state store keeps one sum and one count per state.
    Returns ``State, TotalPopulation, NumberOfTracts, AvgPopulationPerTract``.
    """
    rows = clean_areas(common.read_stream(spark, source, files_per_batch))
    common.run(aggregates.state_tract_ratio(rows), folder, common.snapshot_sink(folder), "complete")
    return common.latest_snapshot(spark, folder)


_DAY_TRACT_COUNTS = StructType(
    [
        StructField("DayStart", TimestampType()),
        StructField("CensusTract", LongType()),
        StructField("Rows", LongType()),
    ]
)


def stream_daily_tract_updates(
    spark: SparkSession, source: str, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Tract rows published per UTC day, as an event-time windowed stream: ``Day, Rows, Tracts``.

    Each micro-batch is reduced to one count per (day window, tract) and stored under its number, so a
    replay after a restart neither loses nor repeats rows. A late row adds to its own day, whatever days
    came before it. ``Tracts`` are the distinct tracts of the day.
    """
    store = common.delta_sink(folder)

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("UpdatedAt", "1 day").alias("w"), "CensusTract").agg(
            F.count(F.lit(1)).alias("Rows")
        )
        store(counts.select(F.col("w.start").alias("DayStart"), "CensusTract", "Rows"), batch_id)

    feed = common.read_stream(spark, source, files_per_batch).select("CensusTract", "UpdatedAt")
    common.run(feed, folder, count)
    return daily_counts(common.committed_deltas(spark, folder, _DAY_TRACT_COUNTS))


def daily_counts(day_tract_counts: DataFrame) -> DataFrame:
    """``Day, Rows, Tracts`` from counts per day and tract; the counts of one pair add up."""
    per_pair = day_tract_counts.groupBy("DayStart", "CensusTract").agg(F.sum("Rows").alias("Rows"))
    return per_pair.groupBy(utc_date("DayStart").alias("Day")).agg(
        F.sum("Rows").cast("bigint").alias("Rows"), F.count(F.lit(1)).alias("Tracts")
    )


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / _MICROS_PER_DAY).cast("int"))


# The final result of each stream, in SQL over the whole source table.
DAILY_TRACT_UPDATES_SQL = (
    "SELECT CAST(UpdatedAt AS DATE) AS Day, COUNT(*) AS Rows, COUNT(DISTINCT CensusTract) AS Tracts "
    "FROM tracts GROUP BY 1"
)
