"""Storing, publishing, exporting and merging: what a later reader sees."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from area_analytics.operators import revisions
from area_analytics.plans import reports, storage
from area_analytics.sources.tables import read_table
from area_analytics.sources.catalog import publish_table, table_location
from area_analytics.sources.clustered import fetch_area, store_by_area
from area_analytics.sources.files import read_csv, read_parquet, write_balanced, write_csv, write_parquet
from tests.helpers import as_bag


def test_write_parquet_replaces_earlier_content_with_snappy(spark, tiny, scratch):
    target = f"{scratch}/clean"
    spark.range(5).write.parquet(target)
    counties = spark.read.parquet(f"{tiny}/counties.parquet")
    write_parquet(counties, target)
    write_parquet(counties, target)
    back = read_parquet(spark, target)
    assert back.columns == counties.columns
    assert as_bag(back.collect()) == as_bag(counties.collect())
    files = glob.glob(f"{target}/*.parquet")
    assert files and all(".snappy." in os.path.basename(f) for f in files)


def test_write_balanced_makes_twenty_similar_files(spark, small, scratch):
    target = f"{scratch}/balanced"
    tracts = spark.read.parquet(f"{small}/tracts.parquet")
    write_balanced(spark.range(3), target)
    write_balanced(tracts, target, 20)
    files = sorted(glob.glob(f"{target}/*.parquet"))
    assert len(files) == 20
    counts = [spark.read.parquet(f).count() for f in files]
    assert max(counts) - min(counts) <= 1
    back = read_parquet(spark, target)
    assert back.columns == tracts.columns
    assert back.count() == tracts.count()


def test_read_by_folder_and_by_pattern_agree(spark, tiny, scratch):
    tracts = spark.read.parquet(f"{tiny}/tracts.parquet")
    write_balanced(tracts, f"{scratch}/many", 5)
    by_folder = read_parquet(spark, f"{scratch}/many")
    by_pattern = storage.read_parquet_folder_and_pattern(spark, f"{scratch}/many")
    assert as_bag(by_folder.collect()) == as_bag(by_pattern.collect()) == as_bag(tracts.collect())


def test_publish_replaces_table_and_is_seen_by_a_new_session(spark, scratch):
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    publish_table(first, "county_test_table", f"{scratch}/t")
    old_location = table_location(spark, "county_test_table")
    publish_table(second, "county_test_table", f"{scratch}/t")
    assert sorted(spark.table("county_test_table").collect()) == sorted(second.collect())
    other = spark.newSession()
    assert sorted(other.table("county_test_table").collect()) == sorted(second.collect())
    location = table_location(spark, "county_test_table")
    assert location != old_location
    assert sorted(spark.read.parquet(location).collect()) == sorted(second.collect())


def test_publish_never_replaces_a_managed_table(spark, scratch):
    spark.createDataFrame([(7,)], "k int").write.mode("overwrite").saveAsTable("managed_test_table")
    try:
        with pytest.raises(ValueError):
            publish_table(spark.createDataFrame([(1,)], "k int"), "managed_test_table", f"{scratch}/m")
        assert spark.table("managed_test_table").collect() == [(7,)]
    finally:
        spark.sql("DROP TABLE IF EXISTS managed_test_table")


def test_failed_publish_keeps_earlier_table(spark, scratch):
    publish_table(spark.createDataFrame([(1,)], "k int"), "kept_test_table", f"{scratch}/k")
    with pytest.raises(Exception):
        publish_table(spark.read.parquet(f"{scratch}/missing"), "kept_test_table", f"{scratch}/k")
    assert spark.table("kept_test_table").collect() == [(1,)]


def test_csv_round_trip_keeps_quotes_commas_spaces_and_empty_text(spark, scratch):
    # Made-up labels with a quote, a comma, outer spaces, an empty text and a null.
    rows = [
        (' Al "Big" der ', 10), ("Dale, East", None), ("  ", 3), ("plain", 2**40), ("", 4),
        (None, 5), ('""', 6),
    ]
    df = spark.createDataFrame(rows, "State string, TotalPopulation bigint")
    target = f"{scratch}/report.csv"
    write_csv(spark.range(2), target)
    write_csv(df, target, single_file=True)
    back = read_csv(spark, target, "State string, TotalPopulation bigint", empty_is_null=False)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    delivered = read_csv(spark, target, "State string, TotalPopulation bigint")
    assert delivered.where("TotalPopulation IN (4, 5)").select("State").collect() == [(None,), (None,)]
    header = open(glob.glob(f"{target}/*.csv")[0]).readline().strip()
    assert header == "State,TotalPopulation"


def test_read_csv_with_null_tokens(spark, scratch):
    path = f"{scratch}/na.csv"
    with open(path, "w") as f:
        f.write("a,b\n1,NA\nNA,2.5\n3,\n")
    plain = read_csv(spark, path)
    assert dict(plain.dtypes)["b"] == "string"
    typed = read_csv(spark, path, "a int, b double", null_tokens=("NA", ""))
    assert sorted(typed.collect(), key=str) == sorted([(1, None), (None, 2.5), (3, None)], key=str)


def test_export_reports_writes_four_csv_folders(spark, tiny, scratch):
    from area_analytics.plans.common import clean_counties, clean_tracts

    paths = storage.export_reports(clean_counties(spark, tiny), clean_tracts(spark, tiny), scratch)
    assert set(paths) == {"county_summary", "top_counties", "join_result", "pop_density"}
    reports_again = {
        "county_summary": reports.county_summary, "top_counties": reports.top_counties,
        "join_result": reports.top_join_rows, "pop_density": reports.top_density,
    }
    for name, path in paths.items():
        back = read_csv(spark, path, storage.REPORT_SCHEMAS[name], empty_is_null=False)
        assert as_bag(back.collect()) == as_bag(reports_again[name](spark, tiny).collect())


def test_merge_in_batches_equals_one_merge(spark, small, scratch):
    feed = spark.read.parquet(f"{small}/tracts.parquet")
    whole = revisions.latest_versions(feed)
    folder = f"{scratch}/current"
    batches = feed.randomSplit([1.0, 1.0, 1.0], seed=7)
    for batch in reversed(batches):
        storage.merge_current(spark, batch, folder)
    # Merging a batch again changes nothing.
    storage.merge_current(spark, batches[0], folder)
    assert as_bag(storage.current_table(spark, folder).collect()) == as_bag(whole.collect())


def test_replayed_merge_step_leaves_its_version(spark, tiny, scratch):
    feed = spark.read.parquet(f"{tiny}/tracts.parquet")
    first, second = feed.randomSplit([1.0, 1.0], seed=3)
    folder = f"{scratch}/current"
    storage.merge_current(spark, first, folder, step=0)
    storage.merge_current(spark, second, folder, step=1)
    # a committed step is not written again, whatever it is called with
    storage.merge_current(spark, first.limit(1), folder, step=1)
    want = revisions.latest_versions(feed)
    assert as_bag(storage.current_table(spark, folder).collect()) == as_bag(want.collect())


def test_a_merge_writes_its_batch_and_sometimes_the_whole_table(spark, scratch):
    def merge(*rows):
        batch = spark.createDataFrame(rows, "CensusTract long, State string, UpdatedAt int")
        path = storage.merge_current(spark, batch, scratch, compact_every=3)
        return sorted(tuple(r) for r in spark.read.parquet(path).collect())

    assert merge((1, "a", 1), (2, "b", 5), (2, "b", 5)) == [(1, "a", 1), (2, "b", 5)]
    assert merge((1, "c", 2), (2, "late", 3)) == [(1, "c", 2), (2, "late", 3)]
    assert sorted(storage.current_table(spark, scratch).collect()) == [(1, "c", 2), (2, "b", 5)]
    assert merge((3, None, 1)) == [(1, "c", 2), (2, "b", 5), (3, None, 1)]
    assert merge((3, "d", 2)) == [(3, "d", 2)]
    assert sorted(storage.current_table(spark, scratch).collect()) == [(1, "c", 2), (2, "b", 5), (3, "d", 2)]


def test_latest_versions_depend_only_on_the_set_of_rows(spark, tiny):
    feed = spark.read.parquet(f"{tiny}/tracts.parquet")
    once = revisions.latest_versions(feed)
    twice = revisions.latest_versions(feed.unionByName(feed).orderBy(F.rand(1)))
    assert as_bag(once.collect()) == as_bag(twice.collect())
    assert once.groupBy("CensusTract").count().where("count > 1").count() == 0


def test_instants_stay_apart_when_clocks_go_back(spark, scratch):
    spark.sql("SELECT timestamp_ntz'2016-11-06 05:30:00' AS t UNION ALL SELECT timestamp_ntz'2016-11-06 06:30:00'").write.parquet(
        f"{scratch}/times.parquet"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = read_table(spark, scratch, "times").selectExpr("unix_seconds(t)").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(r[0] for r in found) == [1478410200, 1478413800]


def test_one_area_is_fetched_without_the_files_of_others(spark, tiny, scratch):
    tracts = spark.read.parquet(f"{tiny}/tracts.parquet")
    store_by_area(tracts, f"{scratch}/by-area", files=4)
    code = tracts.selectExpr("CensusTract div 100000000000000 AS c").first()["c"]
    state = fetch_area(spark, f"{scratch}/by-area", state=code)
    own = tracts.where(f"CensusTract div 100000000000000 = {code}")
    assert state.columns == tracts.columns and as_bag(state.collect()) == as_bag(own.collect())
    counties = [r["c"] for r in own.selectExpr("CensusTract div 100000 AS c").distinct().collect()]
    parts = [fetch_area(spark, f"{scratch}/by-area", county=c).collect() for c in counties]
    assert as_bag(row for part in parts for row in part) == as_bag(own.collect())
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert "StateCode#" in plan.split("PartitionFilters: [")[1].split("]")[0] and "GreaterThanOrEqual(CensusTract" in plan
    assert fetch_area(spark, f"{scratch}/by-area", state=77).count() == 0
    with pytest.raises(ValueError):
        fetch_area(spark, scratch)
