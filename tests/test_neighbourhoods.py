"""Segregation of population groups and types of neighbourhood."""

from __future__ import annotations

import numpy as np
import pytest

from area_analytics.operators.neighbourhoods import FIGURES, neighbourhood_types
from area_analytics.operators.segregation import segregation_by_county
from area_analytics.plans import reports
from tests.helpers import as_bag, oracle


@pytest.mark.parametrize("table", ["small", "odd"])
def test_segregation_equals_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    got = reports.segregation_by_county(spark, folder)
    assert as_bag(got.collect()) == as_bag(oracle(folder, reports.SEGREGATION_BY_COUNTY_SQL))


def test_segregation_of_even_apart_and_lone_groups(spark):
    # Invented tracts of one county: two groups live apart, one evenly, one nowhere, one has no valid figure.
    rows = [(100001, "100", 100.0, 0.0, 50.0, 0.0, None, float("nan")), (100002, "300", 0.0, 100.0, 50.0, 0.0, 101.0, -1.0),
            (100003, "0", 50.0, 50.0, 0.0, 0.0, 1.0, 1.0), (100004, "NA", 50.0, 50.0, 0.0, 0.0, 1.0, 1.0)]
    schema = "CensusTract long, TotalPop string, " + ", ".join(
        f"{g} double" for g in ("Hispanic", "White", "Black", "Native", "Asian", "Pacific"))
    found = {r["Group"]: tuple(r)[2:] for r in segregation_by_county(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"Hispanic": (2, 100.0, 1.0), "White": (2, 300.0, 1.0), "Black": (2, 200.0, 0.0), "Native": (2, 0.0, None)}


def distances(points, types):
    """Squared distances of all points to the mean of each type."""
    centres = np.array([points[types == t].mean(axis=0) for t in np.unique(types)])
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def plain_cost(points, k, starts=40):
    """The least sum of squares that plain k-means finds from many random starts."""
    random, best = np.random.default_rng(5), np.inf
    for _ in range(starts):
        centres = points[random.choice(len(points), k, replace=False)]
        for _ in range(60):
            at = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[at == j].mean(axis=0) if (at == j).any() else centres[j] for j in range(k)])
        best = min(best, ((points[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum())
    return best


@pytest.mark.parametrize("table", ["tiny", "small", "odd"])
def test_types_are_compact_and_settled(spark, request, scratch, table):
    folder = request.getfixturevalue(table)
    got = reports.neighbourhood_types(spark, folder, folder=f"{scratch}/types")
    tracts = spark.read.parquet(f"{folder}/tracts.parquet")
    assert got.count() == got.select("CensusTract").distinct().count() == tracts.select("CensusTract").distinct().count()
    stored = spark.read.parquet(f"{scratch}/types/types").toPandas()
    known = stored[list(FIGURES)].notna().all(axis=1)
    assert (stored["Type"].notna() == known).all()
    typed = stored[known]
    points, types = typed[list(FIGURES)].to_numpy(float), typed["Type"].to_numpy(int)
    points /= points.std(axis=0)
    assert set(types) == set(range(1, 9))
    squares = distances(points, types)
    own = squares[np.arange(len(types)), types - 1]
    assert (squares.min(axis=1) < own - 1e-9).mean() <= 0.01
    assert own.sum() <= 1.1 * plain_cost(points, 8)
    profiles = {r["Type"]: r for r in spark.read.parquet(f"{scratch}/types/profiles").collect()}
    for t in range(1, 9):
        assert profiles[t]["Tracts"] == (types == t).sum()
        assert profiles[t]["Poverty"] == pytest.approx(typed["Poverty"][types == t].mean())


@pytest.mark.parametrize("different, k", [(0, 3), (1, 3), (3, 3), (3, 8), (9, 8), (5, 1)])
def test_few_different_tracts(spark, different, k):
    # Invented figures; each stands in many tracts, and one figure never varies.
    rows = [(i, float(i % different) / 3, 7.1, 0.1 * (i % different) ** 2) for i in range(different * 30)]
    rows += [(-1, None, 7.1, 1.0), (-2, 1.0, 7.1, float("nan"))]
    df = spark.createDataFrame(rows, "CensusTract long, a double, b double, c double")
    found = {r["CensusTract"]: r["Type"] for r in neighbourhood_types(df, ["a", "b", "c"], k).collect()}
    assert found.pop(-1) is None and found.pop(-2) is None
    assert len(found) == different * 30 and len(set(found.values())) == min(different, k)
    assert all(1 <= t <= k for t in found.values())
    assert all(found[i] == found[i % different] for i in found)
