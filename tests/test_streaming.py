"""Streaming jobs: the final stored result equals the batch job, across restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from area_analytics.operators import aggregates, revisions
from area_analytics.operators.cleaning import clean_areas
from area_analytics.plans import landing
from area_analytics.streaming import aggregates as stream_aggregates
from area_analytics.streaming import current, landing as stream_landing, timeline
from area_analytics.streaming.aggregates import utc_date
from tests.helpers import as_bag, oracle


def land(df, folder, parts, order=None):
    """Write ``df`` into ``folder`` as ``parts`` files, one range of arrival order per file."""
    key = order if order is not None else F.monotonically_increasing_id()
    numbered = df.withColumn("_arrival", key).cache()
    cuts = numbered.approxQuantile("_arrival", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    files = []
    for low, high in zip(bounds, bounds[1:]):
        part = numbered
        if low is not None:
            part = part.where(F.col("_arrival") > low)
        if high is not None:
            part = part.where(F.col("_arrival") <= high)
        files.append(part.drop("_arrival"))
    return files


def test_state_totals_survive_a_restart(spark, tiny, scratch):
    counties = spark.read.parquet(f"{tiny}/counties.parquet")
    files = land(counties, scratch, 4)
    source, folder = f"{scratch}/in", f"{scratch}/out"
    for f in files[:2]:
        f.coalesce(1).write.mode("append").parquet(source)
    stream_aggregates.stream_state_totals(spark, source, folder)
    # The job stops; more files land; a new run resumes from the checkpoint.
    for f in files[2:]:
        f.coalesce(1).write.mode("append").parquet(source)
    got = stream_aggregates.stream_state_totals(spark, source, folder)
    want = aggregates.state_totals(clean_areas(counties))
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_state_tract_ratio_stream(spark, tiny, scratch):
    tracts = spark.read.parquet(f"{tiny}/tracts.parquet")
    for f in land(tracts, scratch, 3):
        f.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    got = stream_aggregates.stream_state_tract_ratio(spark, f"{scratch}/in", f"{scratch}/out")
    want = aggregates.state_tract_ratio(clean_areas(tracts))
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_current_tracts_stream_with_late_versions(spark, tiny, scratch):
    tracts = spark.read.parquet(f"{tiny}/tracts.parquet")
    # Newest rows arrive first, so older versions come late.
    for f in land(tracts, scratch, 3, order=-F.unix_micros(F.col("UpdatedAt").cast("timestamp"))):
        f.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    got = current.stream_current_tracts(spark, f"{scratch}/in", f"{scratch}/out")
    assert as_bag(got.collect()) == as_bag(revisions.latest_versions(tracts).collect())


@pytest.mark.parametrize("table", ["tiny", "odd"])
def test_daily_updates_count_every_late_row_across_a_restart(spark, request, scratch, table):
    folder = request.getfixturevalue(table)
    tracts = spark.read.parquet(f"{folder}/tracts.parquet").withColumn("UpdatedAt", F.col("UpdatedAt").cast("timestamp"))
    # The newest rows arrive first, so most rows are months late.
    files = land(tracts, scratch, 4, order=-F.unix_micros("UpdatedAt"))
    for f in files[:2]:
        f.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream_aggregates.stream_daily_tract_updates(spark, f"{scratch}/in", f"{scratch}/out")
    for f in files[2:]:
        f.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    got = stream_aggregates.stream_daily_tract_updates(spark, f"{scratch}/in", f"{scratch}/out")
    want = tracts.groupBy(utc_date("UpdatedAt").alias("Day")).agg(
        F.count(F.lit(1)).alias("Rows"), F.countDistinct("CensusTract").alias("Tracts")
    )
    assert as_bag(got.collect()) == as_bag(want.collect())


@pytest.mark.parametrize("table, newest_first", [("tiny", True), ("odd", False)])
def test_timeline_corrects_later_days_across_a_restart(spark, request, scratch, table, newest_first):
    folder = request.getfixturevalue(table)
    tracts = spark.read.parquet(f"{folder}/tracts.parquet").withColumn("UpdatedAt", F.col("UpdatedAt").cast("timestamp"))
    files = land(tracts, scratch, 3, order=-F.unix_micros("UpdatedAt") if newest_first else F.xxhash64("CensusTract", "UpdatedAt"))
    for f in files[:2]:
        f.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    timeline.stream_state_timeline(spark, f"{scratch}/in", f"{scratch}/out")
    # One file comes twice: its rows must not count again.
    for f in files[1:]:
        f.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    got = timeline.stream_state_timeline(spark, f"{scratch}/in", f"{scratch}/out")
    assert as_bag(got.collect()) == as_bag(oracle(folder, timeline.STATE_TIMELINE_SQL))


def test_timeline_takes_back_a_version_that_moves_or_stops_counting(spark, scratch):
    # Invented versions of three tracts: one changes its state, one loses a figure, one has no population.
    day = "2016-01-0{} 12:00:00".format
    rows = [(1, "A", "10", 1.0, day(1)), (1, "B", "30", 1.0, day(3)), (2, "A", "5.9", 1.0, day(1)), (2, "A", "6", None, day(4)),
            (3, "C", "NA", 1.0, day(3))]
    feed = spark.createDataFrame(rows, "CensusTract long, State string, TotalPop string, Income double, At string")
    feed = feed.withColumn("UpdatedAt", F.to_timestamp("At")).drop("At")
    for tract in (3, 2, 1):
        feed.where(F.col("CensusTract") == tract).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    got = timeline.stream_state_timeline(spark, f"{scratch}/in", f"{scratch}/out")
    found = sorted((str(r["Day"])[-1], *tuple(r)[1:]) for r in got.collect())
    assert found == [
        ("1", "A", 15, 2, 7.5), ("3", "A", 5, 1, 5.0), ("3", "B", 30, 1, 30.0), ("3", "C", None, 1, None),
        ("4", "B", 30, 1, 30.0), ("4", "C", None, 1, None),
    ]


def test_landing_stream_with_headers_arriving_late(spark, tiny, scratch):
    lines = spark.read.parquet(f"{tiny}/landing_lines.parquet")
    files = land(lines, scratch, 4, order=F.xxhash64("LineId"))
    source, folder = f"{scratch}/in", f"{scratch}/out"
    for f in files[:2]:
        f.coalesce(1).write.mode("append").parquet(source)
    stream_landing.stream_landing_lines(spark, source, folder)
    for f in files[2:]:
        f.coalesce(1).write.mode("append").parquet(source)
    got = stream_landing.stream_landing_lines(spark, source, folder)
    want = landing.refresh(spark, lines, f"{scratch}/batch").rows()
    assert as_bag(got.collect()) == as_bag(want.collect())
