"""Each state's people and tracts at the end of every day, kept current as the tract feed streams in.

A tract's version counts from its day until the day of the next one. So every version adds its figures
on one day and takes them back on another, and the figures at the end of a day are the sums of all changes
up to it. A micro-batch looks up the earlier rows of its own tracts only, and stores by how much it changes
those changes: a few numbers per day and state, which add up in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from area_analytics.functions import parse_int32
from area_analytics.operators.cleaning import is_complete
from area_analytics.plans.sql import complete_sql, int32_sql
from area_analytics.streaming import common
from area_analytics.streaming.aggregates import utc_date

_VERSIONS = "CensusTract bigint, UpdatedAt timestamp, Counts boolean, State string, People int"
_CHANGES = "Day date, State string, People bigint, Known bigint, Tracts bigint"
_FIGURES = ("People", "Known", "Tracts")


def daily_changes(versions: DataFrame) -> DataFrame:
    """``Day, State, People, Known, Tracts``: by how much new versions change what a state gains on a day.

    ``versions`` holds the new ones and all earlier ones of their tracts, told apart by ``New``. The figures of the
    earlier ones alone are taken back, and those of all together added. ``Known`` counts tracts whose
    population is a number. Every day with a new version has a row, if need be one without a state.
    """
    figures = F.struct("Counts", "State", "People")
    last = versions.groupBy("CensusTract", utc_date("UpdatedAt").alias("Day")).agg(
        F.max_by(figures, "UpdatedAt").alias("after"), F.max_by(figures, F.when(~F.col("New"), F.col("UpdatedAt"))).alias("before")
    )
    latest_first = Window.partitionBy("CensusTract").orderBy(F.desc("Day"))
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    last = last.select(
        "*", F.lag("Day").over(latest_first).alias("until"),
        F.last(F.when(F.col("before").isNotNull(), F.col("Day")), ignorenulls=True).over(later).alias("until_before"),
    )

    def change(day: str, version: str, sign: int) -> F.Column:
        counts = F.coalesce(f"{version}.Counts", F.lit(False))

        def figure(value: F.Column) -> F.Column:
            return F.when(counts, value.cast("bigint") * sign).otherwise(F.lit(0).cast("bigint"))

        people = F.col(f"{version}.People")
        return F.struct(
            F.col(day).alias("Day"), F.when(counts, F.col(f"{version}.State")).alias("State"),
            figure(F.coalesce(people, F.lit(0))).alias("People"), figure(people.isNotNull()).alias("Known"),
            figure(F.lit(1)).alias("Tracts"),
        )

    changes = [("Day", "after", 1), ("until", "after", -1), ("Day", "before", -1), ("until_before", "before", 1)]
    return _added_up(last.select(F.inline(F.array(*(change(*c) for c in changes)))).where("Day IS NOT NULL"))


def _added_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("Day", "State").agg(*(F.sum(f).alias(f) for f in _FIGURES))


def state_timeline(changes: DataFrame) -> DataFrame:
    """``Day, State, TotalPopulation, NumberOfTracts, AvgPopulationPerTract`` from all changes.

    A state has a row for every day of ``changes`` on which any of its tracts counts.
    """
    changes = _added_up(changes)
    days = changes.select("Day").distinct()
    last = days.agg(F.max("Day")).first()[0]
    by_day = Window.partitionBy("State").orderBy("Day")
    levels = changes.where("State IS NOT NULL").select(
        "State", "Day", F.lead("Day").over(by_day).alias("until"), *(F.sum(f).over(by_day).alias(f) for f in _FIGURES)
    ).where("Tracts > 0")
    until = F.coalesce(F.date_sub("until", 1), F.lit(last))
    people = F.when(F.col("Known") > 0, F.col("People"))
    return levels.withColumn("Day", F.explode(F.sequence("Day", until))).join(days, "Day", "left_semi").select(
        "Day", "State", people.alias("TotalPopulation"), F.col("Tracts").alias("NumberOfTracts"),
        (people / F.col("Tracts")).alias("AvgPopulationPerTract"),
    )


def stream_state_timeline(spark: SparkSession, source: str, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the states' daily figures current as tract files land in ``source``; see ``state_timeline``.

    A row counts however late it comes, and corrects all later days that it bears on. Both stores of a
    micro-batch derive from it and the ones before, so a replay after a restart writes the same.
    """
    versions, changes = f"{folder.rstrip('/')}/versions", f"{folder.rstrip('/')}/changes"
    keep, store = common.delta_sink(versions), common.delta_sink(changes)

    def correct(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keep(batch.select(
            "CensusTract", F.col("UpdatedAt").cast("timestamp"), is_complete(batch).alias("Counts"), "State",
            parse_int32("TotalPop").alias("People"),
        ), batch_id)
        new = common.committed_delta(session, versions, batch_id)
        earlier = common.committed_deltas(session, versions, _VERSIONS, before=batch_id).join(
            new.select("CensusTract"), "CensusTract", "left_semi"
        )
        store(daily_changes(new.withColumn("New", F.lit(True)).unionByName(earlier.withColumn("New", F.lit(False)))), batch_id)

    common.run(common.read_stream(spark, source, files_per_batch), folder, correct)
    return state_timeline(common.committed_deltas(spark, changes, _CHANGES))


STATE_TIMELINE_SQL = f"""
WITH v AS (
    SELECT CensusTract, CAST(UpdatedAt AS DATE) AS d, State, {int32_sql()} AS People, {complete_sql("CensusTract")} AS Counts
    FROM tracts QUALIFY row_number() OVER (PARTITION BY CensusTract, d ORDER BY UpdatedAt DESC) = 1
), valid AS (SELECT *, lead(d) OVER (PARTITION BY CensusTract ORDER BY d) AS until FROM v)
SELECT Day, State, CAST(SUM(People) AS BIGINT) AS TotalPopulation, COUNT(*) AS NumberOfTracts,
    SUM(People) / COUNT(*) AS AvgPopulationPerTract
FROM (SELECT DISTINCT d AS Day FROM v) JOIN valid ON Day >= d AND (until IS NULL OR Day < until)
WHERE Counts GROUP BY Day, State
"""
