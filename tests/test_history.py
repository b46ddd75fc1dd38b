"""Histories, releases, estimates and official names, by hand-made rows."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest

from area_analytics.operators.history import as_of
from area_analytics.operators.income import estimated_income
from area_analytics.operators.names import with_official_names
from area_analytics.plans import history
from area_analytics.sources import commits, releases
from tests.helpers import as_bag

FEED = "CensusTract long, TotalPop string, UpdatedAt timestamp"


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2016, 1, n)


def test_late_versions_are_fitted_in_and_only_touched_tracts_are_written(spark, scratch):
    def merge(*rows):
        history.merge_history(spark, spark.createDataFrame(rows, FEED), scratch, compact_every=4)
        written = spark.read.parquet(commits.latest(spark, scratch)[1])
        return {r["CensusTract"] for r in written.select("CensusTract").collect()}

    assert merge((1, "a", day(5)), (2, "x", day(1)), (2, "x", day(1))) == {1, 2}
    assert merge((1, "c", day(9))) == {1}
    assert merge((1, "b", day(7)), (3, None, day(2))) == {1, 3}
    expected = [
        (1, "a", day(5), 1, day(7)), (1, "b", day(7), 2, day(9)), (1, "c", day(9), 3, None), (2, "x", day(1), 1, None), (3, None, day(2), 1, None),
    ]
    assert as_bag(history.stored_history(spark, scratch).collect()) == as_bag(expected)
    # the fourth step stores all tracts, and merging rows again changes nothing
    assert merge((1, "c", day(9))) == {1, 2, 3}
    found = history.stored_history(spark, scratch)
    assert as_bag(found.collect()) == as_bag(expected)
    assert as_bag(as_of(found, day(7)).select("CensusTract", "TotalPop").collect()) == [(1, "b"), (2, "x"), (3, None)]
    assert as_of(found, day(1)).count() == 1


def test_a_history_is_the_same_for_any_order_and_batches(spark, scratch):
    rng = random.Random(2)
    rows = [(rng.randrange(6), "p", day(rng.randint(1, 20))) for _ in range(80)]
    results = []
    for seed, batches in ((1, 1), (2, 5)):
        random.Random(seed).shuffle(rows)
        folder = f"{scratch}/{batches}"
        for k in range(batches):
            history.merge_history(spark, spark.createDataFrame(rows[k::batches], FEED), folder, compact_every=3)
        results.append(as_bag(history.stored_history(spark, folder).collect()))
    assert results[0] == results[1]


def test_full_rows_of_a_history_are_not_shuffled_to_find_the_last_ones(spark, scratch):
    for row in ((1, "a", day(5)), (1, "b", day(7))):
        history.merge_history(spark, spark.createDataFrame([row, (row[2].day, "x", day(1))], FEED), scratch)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = history.stored_history(spark, scratch)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_rows_are_read_once_and_steps_without_lists_still_count(spark, scratch, monkeypatch):
    rows = [(1, "a", day(5)), (None, "n", day(1)), (2, "x", day(1)), (1, "b", day(7)), (None, "m", day(2)), (1, "a", day(5))]
    for k in (0, 2, 4):
        history.merge_history(spark, spark.createDataFrame(rows[k : k + 2], FEED), scratch)
    expected = as_bag([
        (1, "a", day(5), 1, day(7)), (1, "b", day(7), 2, None), (2, "x", day(1), 1, None), (None, "n", day(1), 1, None), (None, "m", day(2), 1, None),
    ])
    found = history.stored_history(spark, scratch)
    assert found._jdf.queryExecution().executedPlan().toString().count(f"{scratch}/v=0") == 1
    assert as_bag(found.collect()) == expected
    monkeypatch.setattr(history, "_touched_path", lambda path: f"{path}-missing")
    assert as_bag(history.stored_history(spark, scratch).collect()) == expected


def test_readers_get_both_tables_of_one_release(spark, scratch):
    def tables(value):
        return {name: spark.createDataFrame([(value,)], "v int") for name in ("county", "tract")}

    def values(release):
        return [release.table(name).first()["v"] for name in ("county", "tract")]

    assert releases.publish_release(spark, tables(1), scratch) == 1
    first = releases.read_release(spark, scratch)
    broken = tables(2) | {"tract": spark.range(1).selectExpr("raise_error('stop') AS v")}
    with pytest.raises(Exception):
        releases.publish_release(spark, broken, scratch)
    assert releases.current_release(spark, scratch) == 1 and values(releases.read_release(spark, scratch)) == [1, 1]
    assert releases.publish_release(spark, tables(3), scratch) == 2
    assert values(first) == values(releases.read_release(spark, scratch, 1)) == [1, 1]
    assert values(releases.read_release(spark, scratch)) == [3, 3]
    releases.make_current(spark, scratch, 1)
    assert releases.current_release(spark, scratch) == 1 and values(releases.read_release(spark, scratch)) == [1, 1]
    assert releases.publish_release(spark, tables(4), scratch) == 3
    with pytest.raises(ValueError):
        releases.make_current(spark, scratch, 9)


def test_missing_incomes_are_estimated_by_least_squares(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(1000, 5, 60), rng.normal(0, 1, 60)
    income = 7 + 3 * a - 2 * b + rng.normal(0, 1, 60)
    rows = [(k, None if k % 7 == 0 else float("nan") if k % 11 == 1 else float(income[k]), float(a[k]), None if k == 14 else float(b[k]), 2.0 * float(a[k])) for k in range(60)]
    table = spark.createDataFrame(rows, "CensusTract long, Income double, A double, B double, TwiceA double")
    fitted = [k for k in range(60) if k % 7 and k % 11 != 1]
    weights = np.linalg.lstsq(np.column_stack([np.ones(60), a, b])[fitted], income[fitted], rcond=None)[0]
    found = {r["CensusTract"]: r for r in estimated_income(table, ["A", "B"]).collect()}
    assert set(found) == set(range(60)) - set(fitted) and {r["Basis"] for r in found.values()} == {len(fitted)}
    for k, row in found.items():
        guess = row["EstimatedIncome"]
        assert guess is None if k == 14 else guess == pytest.approx(weights @ [1, a[k], b[k]], rel=1e-9)
    # predictors that depend on each other, or too few rows, give no single best fit
    for names, rows in ((["A", "TwiceA"], table), (["A", "B"], table.where("CensusTract < 4"))):
        assert {r["EstimatedIncome"] for r in estimated_income(rows, names).collect()} == {None}


def test_areas_get_the_name_most_of_their_rows_bear(spark):
    counties = spark.createDataFrame([(1000000001, " Elan ", "alder", 5), (2000000001, None, "Brook", None), (9000000001, "x", "Far", 1)], "CensusId long, County string, State string, n int")
    tracts = spark.createDataFrame(
        [(100000000100001, "Élan", "Alder"), (100000000100002, "Élan", "Alder"), (100000000100002, "Elan", "Alder"), (200000000100001, " ", "Brook")],
        "CensusTract long, County string, State string",
    )
    states = spark.createDataFrame([(1, "Alder"), (2, "Brook")], "StateCode int, State string")
    repaired = with_official_names({"CensusId": counties, "CensusTract": tracts}, states)
    # two rows each for both spellings: the last one in byte order counts
    assert as_bag(repaired["CensusId"].collect()) == as_bag([
        (1000000001, "Élan", "Alder", 5, True), (2000000001, None, "Brook", None, False), (9000000001, "x", "Far", 1, False),
    ])
    assert [r["Repaired"] for r in repaired["CensusTract"].orderBy("CensusTract", "County").collect()].count(False) == 1
    again = with_official_names(repaired, states)
    for key, table in again.items():
        assert as_bag(table.drop("Repaired").collect()) == as_bag(repaired[key].drop("Repaired").collect())
        assert table.where("Repaired").count() == 0
