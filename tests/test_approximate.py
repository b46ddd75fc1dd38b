"""Estimates stay within their stated error bounds of the exact figures."""

from __future__ import annotations

from pyspark.sql import functions as F

from area_analytics.plans import reports
from area_analytics.plans.common import clean_counties, clean_tracts, tracts


def test_quantiles_within_rank_error(spark, small):
    values = sorted(
        r[0] for r in clean_counties(spark, small).where("TotalPop IS NOT NULL").select("TotalPop").collect()
    )
    n = len(values)
    rows = reports.approx_county_population_quantiles(spark, small).collect()
    assert [r["Probability"] for r in rows] == [0.25, 0.5, 0.75]
    for r in rows:
        lowest = min(i for i, v in enumerate(values) if v == r["Value"]) + 1
        highest = max(i for i, v in enumerate(values) if v == r["Value"]) + 1
        target = r["Probability"] * n
        assert lowest - 0.01 * n <= target <= highest + 0.01 * n


def test_quantiles_of_nothing_are_no_rows(spark, small):
    from area_analytics.operators.approximate import approx_quantiles

    empty = clean_counties(spark, small).limit(0)
    assert approx_quantiles(empty).collect() == []


def test_distinct_tracts_within_five_percent(spark, small):
    exact = {
        r["State"]: r["n"]
        for r in tracts(spark, small).groupBy("State").agg(F.countDistinct("CensusTract").alias("n")).collect()
    }
    got = {r["State"]: r["Tracts"] for r in reports.approx_distinct_tracts_per_state(spark, small).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_approx_top_density_within_one_percent(spark, small):
    from area_analytics.operators.aggregates import state_tract_ratio

    exact = {r["State"]: r for r in state_tract_ratio(clean_tracts(spark, small)).collect()}
    ranked = sorted((r["AvgPopulationPerTract"] for r in exact.values() if r["AvgPopulationPerTract"] is not None), reverse=True)
    tenth = ranked[9]
    got = reports.approx_top_density(spark, small).collect()
    assert len(got) == 10
    for r in got:
        e = exact[r["State"]]
        assert abs(r["AvgPopulationPerTract"] - e["AvgPopulationPerTract"]) <= 0.01 * e["AvgPopulationPerTract"]
        assert e["AvgPopulationPerTract"] >= 0.99 * tenth
        assert abs(r["TotalPopulation"] - e["TotalPopulation"]) <= 0.01 * e["TotalPopulation"]
        assert abs(r["NumberOfTracts"] - e["NumberOfTracts"]) <= 0.01 * e["NumberOfTracts"]
