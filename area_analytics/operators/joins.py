"""Joins of tracts and counties.

The join on state alone pairs each tract row with every county row of its state, so its output
grows as the product of the two sides within a state. With few distinct states one state can
hold a large share of both sides; ``join_on_state`` either broadcasts a county side of checked
size or salts the join, so no single task produces one state's pairs alone. The top-k of that join
never forms the pairs at all (see ``top_join_rows``).
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from area_analytics.operators.ranking import check_n

# Bytes a row costs in memory beyond its values (row header and null bits), and the bytes held
# for a value of fixed width. Used to bound the size of a side before it is broadcast.
ROW_OVERHEAD_BYTES = 16
FIXED_VALUE_BYTES = 8
# Most top-k candidate rows (state and population) copied to every task without measuring them.
MAX_BROADCAST_CANDIDATES = 100_000
# Counties in one list of a shuffled join, about.
LIST_ROWS = 10_000


def rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and an upper estimate of their size in memory, from one aggregate pass.

    Text and binary values count their exact byte length, every other value a fixed word, and
    each row a fixed header. The pass is a map-side partial aggregate, so only one row per task
    is shuffled.
    """
    widths = [
        F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
        if isinstance(f.dataType, (StringType, BinaryType))
        else F.lit(FIXED_VALUE_BYTES)
        for f in df.schema.fields
    ]
    per_row = F.lit(ROW_OVERHEAD_BYTES)
    for width in widths:
        per_row = per_row + width
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(per_row.cast("bigint")).alias("bytes")).first()
    return row["rows"], row["bytes"] or 0


def copied_if_small(df: DataFrame, most_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """``df``, marked to be copied to every task if it measures at most ``most_bytes``.

    Without the mark, a side whose size is unknown before it runs makes the join shuffle the other
    side first, however large that is. Beyond the bound both sides are shuffled, and adaptive
    execution splits hot keys.
    """
    return F.broadcast(df) if rows_and_bytes(df)[1] <= most_bytes else df


def in_lists(county_side: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """The rows of ``county_side`` as one list, ``_counties``, for each value of ``keys`` and ``more``."""
    values = [c for c in county_side.columns if c not in keys] or keys[:1]
    return county_side.groupBy(*keys, *more).agg(F.collect_list(F.struct(*values)).alias("_counties"))


def pair_rows(
    tract_side: DataFrame,
    county_side: DataFrame,
    keys: list[str],
    spread: list[str],
    broadcast_rows: int = 2_000_000,
    salts: int = 32,
    broadcast_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Inner equi-join of tract rows with county rows on ``keys``, safe against hot keys.

    The counties of a key are joined as a list that each tract row then runs through, which takes a
    fraction of the time of finding them one by one. The county side is measured first
    (:func:`rows_and_bytes`). When it has at most ``broadcast_rows`` rows and ``broadcast_bytes``
    bytes its lists are copied to every task (a broadcast join). The short tract rows are first dealt
    evenly over all shuffle partitions by their ``spread`` columns: moving them costs little beside
    their pairs, which few tasks would otherwise make.
    Beyond that bound the join is salted: each tract row gets one of ``salts`` buckets from a hash
    of its ``spread`` columns (so a retried task puts it in the same bucket), each list is
    repeated once per bucket, and both sides are shuffled on (key, bucket). A hot key's pairs are
    then made by up to ``salts`` tasks instead of one. There, a key with more than ``LIST_ROWS``
    counties has them in several lists, so that no row grows with the table.
    """
    if salts < 1:
        raise ValueError(f"salts must be positive, not {salts!r}")
    values = [c for c in county_side.columns if c not in keys]
    rows, size = rows_and_bytes(county_side)
    if rows <= broadcast_rows and size <= broadcast_bytes:
        partitions = int(tract_side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tract_side = tract_side.repartition(partitions, *spread)
        paired = tract_side.join(F.broadcast(in_lists(county_side, keys)), keys, "inner")
    else:
        most = county_side.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        part = F.pmod(F.xxhash64(*county_side.columns), F.lit(ceil(most / LIST_ROWS) or 1)).alias("_part")
        salted_tracts = tract_side.withColumn(
            "_salt", F.pmod(F.xxhash64(*keys, *spread), F.lit(salts))
        )
        salted_counties = in_lists(county_side, keys, part).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>"))
        )
        paired = salted_tracts.join(salted_counties, [*keys, "_salt"], "inner")
    return paired.select(*tract_side.columns, F.explode("_counties").alias("_county")).select(
        *tract_side.columns, *(F.col("_county")[c].alias(c) for c in values)
    )


def _spread_columns(tracts: DataFrame) -> list[str]:
    return [c for c in ("CensusTract", "UpdatedAt") if c in tracts.columns] or ["TotalPop"]


def join_on_state(
    tracts: DataFrame,
    counties: DataFrame,
    on: tuple[str, ...] = ("State",),
    broadcast_rows: int = 2_000_000,
    salts: int = 32,
    broadcast_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """``State, County, TotalPop``: every (tract, county) pair with equal keys.

    ``State`` and ``County`` come from the county row, ``TotalPop`` from the tract row. Repeated
    rows multiply; unmatched rows give nothing. Pass ``on=("State", "County")`` to pair each tract
    with the counties of its own name only. See :func:`pair_rows` for how hot states are spread.
    """
    keys = list(on)
    spread = _spread_columns(tracts)
    extra = [c for c in spread if c not in (*keys, "TotalPop")]
    tract_side = tracts.select(*keys, "TotalPop", *extra)
    county_side = counties.select(*dict.fromkeys([*keys, "State", "County"]))
    paired = pair_rows(
        tract_side, county_side, keys, spread, broadcast_rows, salts, broadcast_bytes
    )
    return paired.select("State", "County", "TotalPop")


def top_join_rows(tracts: DataFrame, counties: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest rows of ``join_on_state`` by tract population, ties by State, County.

    Exact without forming the pairs:

    1. keep the tracts whose state has a county (a semi-join on the distinct county states, which
       are copied to every task while they are few, so the tracts stay where they are);
    2. take the top ``n`` of them by ``TotalPop`` descending, then ``State``;
    3. join those ``n`` rows to the counties and take the top ``n`` of the result.

    Every surviving tract yields at least one row, and the order of step 2 is a prefix of the
    final order, so a tract below the cut cannot reach the result; ties at the cut give
    identical rows, of which step 2 keeps enough. Step 3 broadcasts the ``n`` candidates when
    ``n`` is at most ``MAX_BROADCAST_CANDIDATES``; for a larger ``n`` adaptive execution chooses
    the join from the candidates' measured size.
    """
    n = check_n(n)
    county_states = copied_if_small(counties.select("State").distinct())
    candidates = (
        tracts.select("State", "TotalPop")
        .join(county_states, "State", "left_semi")
        .orderBy(F.col("TotalPop").desc_nulls_last(), F.col("State").asc())
        .limit(n)
    )
    if n <= MAX_BROADCAST_CANDIDATES:
        candidates = F.broadcast(candidates)
    return (
        candidates.join(counties.select("State", "County"), "State")
        .select("State", "County", "TotalPop")
        .orderBy(F.col("TotalPop").desc_nulls_last(), F.col("State").asc(), F.col("County").asc())
        .limit(n)
    )


def join_on_state_and_county(
    tracts: DataFrame,
    counties: DataFrame,
    broadcast_rows: int = 2_000_000,
    salts: int = 32,
    broadcast_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """``State, County, CensusTract, TractPop, CensusId, CountyPop`` for each pair with equal
    state and county name. County sizes are heavy-tailed, so the join goes through
    :func:`pair_rows`."""
    spread = _spread_columns(tracts)
    tract_side = tracts.select(
        "State", "County", "CensusTract", F.col("TotalPop").alias("TractPop"),
        *[c for c in spread if c != "CensusTract"],
    )
    county_side = counties.select(
        "State", "County", "CensusId", F.col("TotalPop").alias("CountyPop")
    )
    paired = pair_rows(
        tract_side, county_side, ["State", "County"], spread, broadcast_rows, salts, broadcast_bytes
    )
    return paired.select("State", "County", "CensusTract", "TractPop", "CensusId", "CountyPop")
