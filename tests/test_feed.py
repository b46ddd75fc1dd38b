"""The tract feed and cross-table checks over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from area_analytics.plans import feed
from tests.fixtures import write_tables
from tests.helpers import as_bag


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2016, 3, n, 12)


# Tract ids are the county id and five more digits. Tract 10..1 is revised and then incomplete, so it
# leaves the density report; tract 10..2 is delivered twice; the county of tract 99..1 is missing.
COUNTY_ROWS = [
    {"CensusId": 10, "State": "Alder", "County": "Ash", "TotalPop": "900", "UpdatedAt": day(1)},
    {"CensusId": 20, "State": "Brook", "County": "Elm", "TotalPop": "many", "UpdatedAt": day(9)},
    {"CensusId": 30, "State": "brook", "County": "Fir", "TotalPop": "5", "UpdatedAt": day(9)},
]
TRACT_ROWS = [
    {"CensusTract": 1000001, "State": "Alder", "County": "Ash", "TotalPop": "100", "UpdatedAt": day(2)},
    {"CensusTract": 1000001, "State": "Alder", "County": "Ash", "TotalPop": "700.9", "Income": None, "UpdatedAt": day(5)},
    {"CensusTract": 1000002, "State": "Alder", "County": "Ash", "TotalPop": "40", "UpdatedAt": day(1)},
    {"CensusTract": 1000002, "State": "Alder", "County": "Ash", "TotalPop": "40", "UpdatedAt": day(1)},
    {"CensusTract": 2000001, "State": "Brook", "County": "Elm", "TotalPop": "n/a", "UpdatedAt": day(3)},
    {"CensusTract": 2000002, "State": "Brook", "County": "Elm", "TotalPop": "60", "UpdatedAt": day(3)},
    {"CensusTract": 9900001, "State": "Old", "County": "Gone", "TotalPop": "1", "UpdatedAt": day(1)},
    {"CensusTract": 9900001, "State": None, "County": "New", "TotalPop": "2", "UpdatedAt": day(4)},
]
STATES = [(1, "Alder", "AL", "North", 1.0), (2, "Brook", "BR", "South", 2.0)]

EXPECTED = {
    "tract_revision_counts": [("Alder", 2, 1, 1), ("Brook", 2, 0, 0), (None, 1, 1, 0)],
    "top_density_current": [("Alder", 40, 1, 40.0), ("Brook", 60, 2, 30.0)],
    "orphan_tracts": [(9900001, 99, None, "New")],
    "county_tract_reconciliation": [(10, 900, 740, 2), (20, None, 60, 2), (30, 5, None, 0), (99, None, 2, 1)],
    "stale_counties": [(10, "Alder", "Ash", day(1), day(5), 1, 1)],
    "unknown_state_names": [("counties", "brook", 1), ("tracts", "Old", 1), ("tracts", None, 1)],
    "totalpop_parse_failures": [("counties", "many", 1), ("tracts", "n/a", 1)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("feed")), COUNTY_ROWS, TRACT_ROWS, STATES)


@pytest.mark.parametrize("name", EXPECTED)
def test_made_up_feed(spark, folder, name):
    assert as_bag(getattr(feed, name)(spark, folder).collect()) == as_bag(EXPECTED[name])


def test_exact_repeats_and_missing_values(spark, folder):
    assert feed.dedupe_exact_repeats(spark, folder).count() == len(TRACT_ROWS) - 1
    found = {(r["TableName"], r["ColumnName"]): r["Nulls"] for r in feed.null_profile(spark, folder).where("Nulls > 0").collect()}
    assert found == {("tracts", "Income"): 1, ("tracts", "State"): 1}
