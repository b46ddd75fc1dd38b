"""The physical plans the reports compile to.

Top-k lists must be planned as per-task top-k with a small final merge, scans of stored tables
must read only the columns a report uses, the join key's null check must reach the scan, and no
report may leave the JVM for Python.
"""

from __future__ import annotations

import pytest

from area_analytics.operators import aggregates, joins, quality, ranking, segregation
from area_analytics.plans import feed, landing, reports, storage
from area_analytics.plans.common import clean_counties, clean_tracts
from area_analytics.sources import landing as landing_lines
from area_analytics.sources.catalog import publish_table
from area_analytics.sources.files import read_parquet, write_parquet
from tests.helpers import as_bag

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")

REPORT_JOBS = [
    reports.state_totals, reports.population_by_state, reports.county_summary,
    reports.top_counties, reports.state_tract_ratio, reports.top_density, reports.top_join_rows,
    reports.join_on_state, reports.join_on_state_and_county, reports.state_county_stats,
    reports.region_totals, reports.state_total_reconciliation, reports.commute_mode_shares,
    feed.dedupe_exact_repeats, feed.tract_revision_counts, feed.top_density_current,
    feed.orphan_tracts, feed.county_tract_reconciliation, feed.unknown_state_names,
    feed.null_profile, feed.totalpop_parse_failures,
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, tiny, tmp_path_factory):
    """The cleaned tiny tables, stored once as Parquet and read back."""
    folder = str(tmp_path_factory.mktemp("stored"))
    write_parquet(clean_counties(spark, tiny), f"{folder}/counties")
    write_parquet(clean_tracts(spark, tiny), f"{folder}/tracts")
    return read_parquet(spark, f"{folder}/counties"), read_parquet(spark, f"{folder}/tracts")


@pytest.mark.parametrize("job", [reports.top_counties, reports.top_density, reports.top_join_rows])
def test_top_k_keeps_k_rows_per_task(spark, tiny, job):
    assert "TakeOrderedAndProject" in physical(job(spark, tiny))


def test_top_join_rows_joins_only_the_candidates(spark, tiny):
    plan = physical(reports.top_join_rows(spark, tiny))
    # one top-k before the join (the candidate tracts) and one after it
    assert plan.count("TakeOrderedAndProject") == 2
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job, large", [
    (reports.top_join_rows, "tracts.parquet"), (feed.orphan_tracts, "tracts.parquet"),
    (landing.parse_landing_files, "landing_lines.parquet"),
])
def test_the_large_side_stays_where_it_is(spark, tiny, job, large):
    """Also where the small side isn't known to be small before it runs, nothing is shuffled to it."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = job(spark, tiny)
        plan = physical(found)
        rows = as_bag(found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    lines = plan.splitlines()
    join = max(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    scan = next(i for i, line in enumerate(lines) if i > join and "FileScan" in line)
    assert large in lines[scan]
    assert not [line for line in lines[join:scan] if "Exchange" in line]
    assert rows == as_bag(job(spark, tiny).collect())


def test_joins_agree_when_no_side_is_small(spark, tiny, monkeypatch):
    jobs = [reports.top_join_rows, feed.orphan_tracts, landing.parse_landing_files]
    copied = [as_bag(job(spark, tiny).collect()) for job in jobs]
    monkeypatch.setattr(joins, "copied_if_small", lambda df: df)
    monkeypatch.setattr(quality, "copied_if_small", lambda df: df)
    monkeypatch.setattr(landing_lines, "MAX_BROADCAST_HEADER_BYTES", -1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert [as_bag(job(spark, tiny).collect()) for job in jobs] == copied
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_tract_populations_are_reduced_by_hashing(spark, tiny):
    assert "SortAggregate" not in physical(feed.county_tract_reconciliation(spark, tiny))


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda j: j.__name__)
def test_no_report_runs_python(spark, tiny, job):
    plan = physical(job(spark, tiny))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_stored_scans_read_only_used_columns(stored):
    counties, tracts = stored
    totals = physical(aggregates.state_totals(counties))
    assert "ReadSchema: struct<State:string,TotalPop:int>" in totals
    top = physical(ranking.top_counties(counties, 5))
    assert "ReadSchema: struct<State:string,County:string,TotalPop:int>" in top
    ratio = physical(aggregates.state_tract_ratio(tracts))
    assert "ReadSchema: struct<State:string,TotalPop:int>" in ratio


def test_join_key_null_check_reaches_the_scan(stored):
    counties, tracts = stored
    plan = physical(joins.join_on_state(tracts, counties))
    assert plan.count("PushedFilters: [IsNotNull(State)]") == 2


def test_tracts_are_dealt_over_all_tasks_and_meet_their_counties_as_a_list(stored):
    counties, tracts = stored
    plan = physical(joins.join_on_state_and_county(tracts, counties))
    assert "Exchange hashpartitioning(CensusTract" in plan
    assert "Generate explode(_counties" in plan


def test_state_aggregates_combine_on_the_map_side(stored):
    counties, tracts = stored
    for df in (aggregates.state_totals(counties), aggregates.state_tract_ratio(tracts)):
        plan = physical(df)
        assert "partial_sum" in plan
        assert plan.count("Exchange hashpartitioning(State") == 1


def test_published_top_n_reads_the_published_table(spark, tiny, scratch):
    publish_table(clean_counties(spark, tiny), "planned_test_table", scratch)
    plan = physical(storage.top_n_counties(spark, 3, "planned_test_table"))
    assert "TakeOrderedAndProject(limit=3" in plan
    assert "ReadSchema: struct<State:string,County:string,TotalPop:int>" in plan


def test_segregation_adds_up_counties_without_sorting(spark, tiny):
    current = spark.read.parquet(f"{tiny}/tracts.parquet")
    plan = segregation.segregation_by_county(current)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
