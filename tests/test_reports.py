"""The standard reports and their relatives: made-up edge cases and SQL over the real tables."""

from __future__ import annotations

import pytest

from area_analytics.operators import aggregates, joins, ranking
from area_analytics.operators.cleaning import clean_areas
from area_analytics.plans import feed, history, reports, storage
from area_analytics.plans.common import clean_counties, clean_tracts
from area_analytics.sources.catalog import publish_table, publish_tables, table_location
from area_analytics.workspace import fresh_folder
from tests import fixtures
from tests.helpers import as_bag, normal_rows, oracle

# Jobs whose row order is part of the result.
ORDERED = {
    "population_by_state", "top_counties", "top_join_rows", "top_density", "top_density_current",
}


def published_top_n(clean, top_n):
    """Publish a cleaned table, rank it by name, and see that the table stayed as it was."""

    def job(spark, data_dir):
        publish_table(clean(spark, data_dir), "ranked_test_table", fresh_folder(spark, "ranked"))
        place = table_location(spark, "ranked_test_table")
        result = top_n(spark, table="ranked_test_table")
        result.collect()
        assert table_location(spark, "ranked_test_table") == place
        return result

    return job


def published_views(spark, data_dir):
    """The dashboard's views of tables published for it, whose files stay the same."""
    tables = {"view_test_county": clean_counties(spark, data_dir), "view_test_tract": clean_tracts(spark, data_dir)}
    publish_tables(tables, {name: fresh_folder(spark, name) for name in tables})
    places = [table_location(spark, name) for name in tables]
    result = storage.dashboard_views(spark, county="view_test_county", tract="view_test_tract")
    result.collect()
    assert [table_location(spark, name) for name in tables] == places
    return result


SQL_CHECKED = {
    "drop_incomplete": (reports.drop_incomplete, reports.DROP_INCOMPLETE_SQL),
    "cast_int": (reports.cast_int, reports.CAST_INT_SQL),
    "project_counties": (reports.project_counties, reports.PROJECT_COUNTIES_SQL),
    "state_totals": (reports.state_totals, reports.STATE_TOTALS_SQL),
    "population_by_state": (reports.population_by_state, reports.POPULATION_BY_STATE_SQL),
    "county_summary": (reports.county_summary, reports.COUNTY_SUMMARY_SQL),
    "top_counties": (reports.top_counties, reports.TOP_COUNTIES_SQL),
    "state_tract_ratio": (reports.state_tract_ratio, reports.STATE_TRACT_RATIO_SQL),
    "top_density": (reports.top_density, reports.TOP_DENSITY_SQL),
    "join_on_state": (reports.join_on_state, reports.JOIN_ON_STATE_SQL),
    "top_join_rows": (reports.top_join_rows, reports.TOP_JOIN_ROWS_SQL),
    "join_on_state_and_county": (reports.join_on_state_and_county, reports.JOIN_ON_STATE_AND_COUNTY_SQL),
    "state_county_stats": (reports.state_county_stats, reports.STATE_COUNTY_STATS_SQL),
    "region_totals": (reports.region_totals, reports.REGION_TOTALS_SQL),
    "state_total_reconciliation": (reports.state_total_reconciliation, reports.STATE_TOTAL_RECONCILIATION_SQL),
    "commute_mode_shares": (reports.commute_mode_shares, reports.COMMUTE_MODE_SHARES_SQL),
    "dedupe_exact_repeats": (feed.dedupe_exact_repeats, feed.DEDUPE_EXACT_REPEATS_SQL),
    "tract_revision_counts": (feed.tract_revision_counts, feed.TRACT_REVISION_COUNTS_SQL),
    "top_density_current": (feed.top_density_current, feed.TOP_DENSITY_CURRENT_SQL),
    "orphan_tracts": (feed.orphan_tracts, feed.ORPHAN_TRACTS_SQL),
    "county_tract_reconciliation": (feed.county_tract_reconciliation, feed.COUNTY_TRACT_RECONCILIATION_SQL),
    "unknown_state_names": (feed.unknown_state_names, feed.UNKNOWN_STATE_NAMES_SQL),
    "null_profile": (feed.null_profile, feed.NULL_PROFILE_SQL),
    "totalpop_parse_failures": (feed.totalpop_parse_failures, feed.TOTALPOP_PARSE_FAILURES_SQL),
    "upsert_tract_revisions": (storage.upsert_tract_revisions, storage.UPSERT_TRACT_REVISIONS_SQL),
    "stale_counties": (feed.stale_counties, feed.STALE_COUNTIES_SQL),
    "county_income_summary": (reports.county_income_summary, reports.COUNTY_INCOME_SUMMARY_SQL),
    "poverty_by_region": (reports.poverty_by_region, reports.POVERTY_BY_REGION_SQL),
    "area_profiles": (reports.area_profiles, reports.AREA_PROFILES_SQL),
    "repair_area_names": (reports.repair_area_names, reports.REPAIR_AREA_NAMES_SQL),
    "tract_history": (history.tract_history, history.TRACT_HISTORY_SQL),
    "publish_two_releases": (storage.publish_two_releases, storage.PUBLISH_TWO_RELEASES_SQL),
    "dashboard_views": (published_views, storage.DASHBOARD_VIEWS_SQL),
    "changed_tracts": (feed.changed_tracts, feed.CHANGED_TRACTS_SQL),
    "quarantine_contradictions": (feed.quarantine_contradictions, feed.QUARANTINE_CONTRADICTIONS_SQL),
    "fetch_area_tracts": (storage.fetch_area_tracts, storage.FETCH_AREA_TRACTS_SQL),
    "write_clean_parquet": (storage.write_clean_parquet, storage.WRITE_CLEAN_PARQUET_SQL),
    "export_report_csv": (storage.export_report_csv, storage.EXPORT_REPORT_CSV_SQL),
    "export_census_reports": (storage.export_census_reports, storage.EXPORT_CENSUS_REPORTS_SQL),
    "top_n_counties": (published_top_n(clean_counties, storage.top_n_counties), storage.TOP_N_COUNTIES_SQL),
    "top_n_density": (published_top_n(clean_tracts, storage.top_n_density), storage.TOP_N_DENSITY_SQL),
}


def check_against_sql(spark, data_dir, name):
    job, sql = SQL_CHECKED[name]
    got = job(spark, data_dir).collect()
    want = oracle(data_dir, sql)
    if name in ORDERED or name.startswith("top_n") or name == "export_census_reports":
        assert normal_rows(got) == normal_rows(want)
    else:
        assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_matches_sql_on_tiny_tables(spark, tiny, name):
    check_against_sql(spark, tiny, name)


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_matches_sql_on_odd_tables(spark, odd, name):
    check_against_sql(spark, odd, name)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("made-up"))
    states = [(1, "Alder", "AL", "North", 10.0), (2, "Brook", "BR", "South", 20.0),
              (3, "Cliff", "CL", "North", 30.0)]
    return fixtures.write_tables(spark, folder, fixtures.COUNTIES, fixtures.TRACTS, states)


@pytest.mark.parametrize("name", sorted(fixtures.EXPECTED))
def test_made_up_reports(spark, made_up, name):
    job = getattr(reports, name)
    assert normal_rows(job(spark, made_up).collect()) == normal_rows(fixtures.EXPECTED[name])


def test_made_up_region_totals(spark, made_up):
    got = as_bag(reports.region_totals(spark, made_up).collect())
    assert got == [("North", 4, 2600), ("South", 2, 1500)]


def test_empty_tables(spark, made_up):
    counties = clean_areas(spark.read.parquet(f"{made_up}/counties.parquet").limit(0))
    tracts = clean_areas(spark.read.parquet(f"{made_up}/tracts.parquet").limit(0))
    assert aggregates.county_summary(counties).collect() == [(0, None, None, None)]
    assert ranking.population_by_state(counties).collect() == []
    assert ranking.top_density(tracts, 10).collect() == []
    assert joins.top_join_rows(tracts, counties, 10).collect() == []


def test_one_state_with_a_null_measure(spark):
    df = spark.createDataFrame([("S", 10), ("S", None)], "State string, TotalPop int")
    assert aggregates.state_tract_ratio(df).collect() == [("S", 10, 2, 5.0)]


def test_commute_modes_are_weighted_by_workers(spark):
    modes = "Drive double, Carpool double, Transit double, Walk double, WorkAtHome double"
    rows = [("A", 100, 30, 50.0, *[10.0] * 4), ("A", 900, 10, 90.0, *[2.0] * 4), ("B", 0, 0, 1.0, *[1.0] * 4)]
    df = spark.createDataFrame(rows, f"State string, TotalPop int, Employed bigint, {modes}")
    found = {r["State"]: tuple(r)[1:3] for r in aggregates.commute_mode_shares(df).collect()}
    assert found == {"A": (40, 60.0), "B": (0, None)}


@pytest.mark.parametrize("n", [0, -1, "5", 2.0, True, None])
def test_n_must_be_a_positive_integer(spark, n):
    with pytest.raises(ValueError):
        storage.top_n_counties(spark, n)
    with pytest.raises(ValueError):
        storage.top_n_density(spark, n)


def test_top_n_is_a_prefix_of_the_next(spark, small):
    counties = clean_areas(spark.read.parquet(f"{small}/counties.parquet"))
    previous = []
    for n in range(1, 8):
        rows = ranking.top_counties(counties, n).collect()
        assert rows[: len(previous)] == previous
        previous = rows


def test_top_join_rows_equals_the_full_join_sorted(spark, small):
    tracts = clean_areas(spark.read.parquet(f"{small}/tracts.parquet"))
    counties = clean_areas(spark.read.parquet(f"{small}/counties.parquet"))
    full = (
        joins.join_on_state(tracts, counties)
        .orderBy("TotalPop", ascending=False)
        .orderBy(
            joins.F.col("TotalPop").desc_nulls_last(), joins.F.col("State"), joins.F.col("County")
        )
        .limit(10)
    )
    assert joins.top_join_rows(tracts, counties, 10).collect() == full.collect()


def test_salted_join_equals_broadcast_join(spark, tiny):
    tracts = clean_areas(spark.read.parquet(f"{tiny}/tracts.parquet"))
    counties = clean_areas(spark.read.parquet(f"{tiny}/counties.parquet"))
    broadcast = joins.join_on_state(tracts, counties)
    salted = joins.join_on_state(tracts, counties, broadcast_rows=0, salts=5)
    assert as_bag(salted.collect()) == as_bag(broadcast.collect())
    by_county = joins.join_on_state(tracts, counties, on=("State", "County"), broadcast_rows=0)
    want = oracle(tiny, reports.JOIN_ON_STATE_AND_COUNTY_SQL.replace(
        "SELECT t.State, t.County, t.CensusTract, t.TotalPop AS TractPop, c.CensusId, c.TotalPop AS CountyPop",
        "SELECT c.State, c.County, t.TotalPop"))
    assert as_bag(by_county.collect()) == as_bag(want)


def test_top_join_rows_beyond_the_broadcast_bound(spark, tiny):
    tracts = clean_areas(spark.read.parquet(f"{tiny}/tracts.parquet"))
    counties = clean_areas(spark.read.parquet(f"{tiny}/counties.parquet"))
    n = joins.MAX_BROADCAST_CANDIDATES + 1
    full = joins.join_on_state(tracts, counties)
    assert full.count() < n
    order = [
        joins.F.col("TotalPop").desc_nulls_last(), joins.F.col("State"), joins.F.col("County")
    ]
    got = joins.top_join_rows(tracts, counties, n)
    assert got.collect() == full.orderBy(*order).collect()


def test_rows_and_bytes_counts_text_bytes_exactly(spark):
    # Made-up rows: a two-byte letter, a null text and an empty text.
    df = spark.createDataFrame([("\u00e9", 1), (None, 2), ("", 3)], "s string, n int")
    rows, size = joins.rows_and_bytes(df)
    assert rows == 3
    assert size == 3 * (joins.ROW_OVERHEAD_BYTES + joins.FIXED_VALUE_BYTES) + 2
    assert joins.rows_and_bytes(df.limit(0)) == (0, 0)


def test_byte_bound_turns_the_broadcast_into_a_salted_join(spark, tiny):
    tracts = clean_areas(spark.read.parquet(f"{tiny}/tracts.parquet"))
    counties = clean_areas(spark.read.parquet(f"{tiny}/counties.parquet"))
    broadcast = joins.join_on_state(tracts, counties)
    salted = joins.join_on_state(tracts, counties, broadcast_bytes=0, salts=3)
    assert "_salt" in salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" not in broadcast._jdf.queryExecution().executedPlan().toString()
    assert as_bag(salted.collect()) == as_bag(broadcast.collect())


def test_salted_state_and_county_join(spark, odd):
    tracts = clean_areas(spark.read.parquet(f"{odd}/tracts.parquet"))
    counties = clean_areas(spark.read.parquet(f"{odd}/counties.parquet"))
    salted = joins.join_on_state_and_county(tracts, counties, broadcast_rows=0, salts=4)
    want = oracle(odd, reports.JOIN_ON_STATE_AND_COUNTY_SQL)
    assert as_bag(salted.collect()) == as_bag(want)


def test_a_shuffled_key_with_many_counties_has_several_lists(spark, monkeypatch):
    # Made-up areas: one state with 50 counties, two of them alike, and two tracts.
    names = [("A", f"c{i}") for i in range(49)] + [("A", "c0")]
    counties = spark.createDataFrame(names, "State string, County string")
    tracts = spark.createDataFrame([("A", 1), ("A", None), ("B", 3)], "State string, TotalPop int")
    monkeypatch.setattr(joins, "LIST_ROWS", 5)
    salted = joins.join_on_state(tracts, counties, broadcast_rows=0, salts=2)
    assert as_bag(salted.collect()) == as_bag([(*name, pop) for name in names for pop in (1, None)])
    assert "42), 10)" in salted._jdf.queryExecution().executedPlan().toString()
