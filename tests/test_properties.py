"""Properties of the joins, top-k lists and cleaning on small random tables.

Each case is a handful of rows drawn from few states and few population values, so ties,
repeated rows, states without counties and null keys are common. Results are compared with a
plain Python model of the same report.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from area_analytics.operators import aggregates, joins, ranking
from area_analytics.operators.cleaning import drop_incomplete

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

states = st.sampled_from(["Alder", "Brook", "Cliff", "Dune", None])
names = st.sampled_from(["Ash", "Birch", "Cedar", "Dale, East"])
pops = st.integers(min_value=0, max_value=6)
tract_rows = st.lists(st.tuples(states, pops), max_size=25)
county_rows = st.lists(st.tuples(states, names, pops), max_size=12)


def tract_frame(spark, rows):
    return spark.createDataFrame(rows, "State string, TotalPop int")


def county_frame(spark, rows):
    return spark.createDataFrame(rows, "State string, County string, TotalPop int")


def all_pairs(tracts, counties):
    return [(cs, cc, tp) for ts, tp in tracts for cs, cc, _ in counties if ts is not None and ts == cs]


def ordered(rows):
    """Population descending, then State and County ascending, nulls first for the text keys."""
    return sorted(rows, key=lambda r: (-r[2], r[0] is not None, r[0] or "", r[1] is not None, r[1] or ""))


@SETTINGS
@given(tracts=tract_rows, counties=county_rows, n=st.integers(min_value=1, max_value=12))
def test_top_join_rows_equals_the_sorted_pairs(spark, tracts, counties, n):
    got = joins.top_join_rows(tract_frame(spark, tracts), county_frame(spark, counties), n).collect()
    assert [tuple(r) for r in got] == ordered(all_pairs(tracts, counties))[:n]


@SETTINGS
@given(tracts=tract_rows, counties=county_rows, salts=st.integers(min_value=1, max_value=7))
def test_salted_and_broadcast_joins_give_the_same_pairs(spark, tracts, counties, salts):
    t, c = tract_frame(spark, tracts), county_frame(spark, counties)
    want = sorted(all_pairs(tracts, counties), key=repr)
    for bound in (0, 1_000):
        got = joins.join_on_state(t, c, broadcast_rows=bound, salts=salts).collect()
        assert sorted((tuple(r) for r in got), key=repr) == want


@SETTINGS
@given(counties=county_rows, n=st.integers(min_value=1, max_value=8))
def test_top_counties_is_a_prefix_of_the_next_size(spark, counties, n):
    c = county_frame(spark, counties)
    shorter = [tuple(r) for r in ranking.top_counties(c, n).collect()]
    longer = [tuple(r) for r in ranking.top_counties(c, n + 1).collect()]
    assert longer[:n] == shorter
    assert len(shorter) == min(n, len(counties))


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(states, st.one_of(st.none(), st.sampled_from([0.5, 2.0, math.nan])), pops),
        max_size=20,
    )
)
def test_drop_incomplete_keeps_exactly_complete_rows_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "State string, Share double, TotalPop int")
    once = drop_incomplete(df)
    want = [r for r in rows if r[0] is not None and r[1] is not None and not math.isnan(r[1])]
    assert sorted(tuple(r) for r in once.collect()) == sorted(want)
    assert sorted(drop_incomplete(once).collect()) == sorted(once.collect())


@SETTINGS
@given(tracts=tract_rows, parts=st.integers(min_value=1, max_value=9))
def test_state_aggregates_do_not_depend_on_partitioning(spark, tracts, parts):
    t = tract_frame(spark, tracts)
    base = sorted(aggregates.state_tract_ratio(t).collect(), key=repr)
    spread = sorted(aggregates.state_tract_ratio(t.repartition(parts)).collect(), key=repr)
    assert spread == base
    by_state = {}
    for state, pop in tracts:
        total, count = by_state.get(state, (0, 0))
        by_state[state] = (total + pop, count + 1)
    assert sorted((tuple(r) for r in base), key=repr) == sorted(
        ((s, tot, cnt, tot / cnt) for s, (tot, cnt) in by_state.items()), key=repr
    )
