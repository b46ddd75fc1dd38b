"""Types of neighbourhood: tracts with similar figures, found by k-means."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.operators.income import is_known

FIGURES = ("IncomePerCap", "Poverty", "Unemployment", "MeanCommute")
# Tracts drawn in each pass that looks for possible centres, and the number of such passes
DRAWN = 256
DRAWS = 4
# Starts of the search for centres among those drawn
STARTS = 32
# Share of tracts that may lie nearer to another type's centre when the search ends
UNSETTLED = 0.005
MOST_PASSES = 200
# A squared distance below this is a rounding error of a mean
_SAME = 1e-20


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points (rows) to all centres (columns)."""
    return sum((points[:, i, None] - centres[None, :, i]) ** 2 for i in range(points.shape[1]))


def _nearest(centres: np.ndarray, point: Sequence[Column]) -> Column:
    """``at, distance``: the place of the centre nearest to ``point``, and the squared distance to it."""

    @F.pandas_udf("at int, distance double")
    def nearest(*columns: pd.Series) -> pd.DataFrame:
        squares = _squares(np.column_stack(columns), centres)
        return pd.DataFrame({"at": squares.argmin(axis=1).astype("int32"), "distance": squares.min(axis=1)})

    return nearest(*point)


def _draw(points: DataFrame, names: list[str], centres: np.ndarray | None, seed: int) -> np.ndarray:
    """Up to ``DRAWN`` points, the likelier drawn the farther they lie from ``centres``.

    Each point waits for a random time that is shorter on average the farther away it is; the first ones
    are drawn. The times derive from the ids, so a rerun draws the same points.
    """
    chance = (F.xxhash64("CensusTract", F.lit(seed)).bitwiseAND(2**52 - 1) + 1) / float(2**52 + 1)
    if centres is not None:
        points = points.withColumn("distance", _nearest(centres, [F.col(n) for n in names])["distance"]).where("distance > 0")
    wait = -F.log(chance) / (F.lit(1.0) if centres is None else F.col("distance"))
    drawn = points.orderBy(wait, "CensusTract").select(*names).limit(DRAWN).collect()
    return np.array(drawn, dtype=float).reshape(-1, len(names))


def _settle(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> tuple[float, np.ndarray]:
    """Centres of few weighted points from one random start, after the sum of squared distances to them."""
    random = np.random.default_rng(seed)
    centres = points[random.choice(len(points), 1, p=weights / weights.sum())]
    while len(centres) < k:
        far = weights * _squares(points, centres).min(axis=1)
        if not far.sum():
            break
        centres = np.vstack([centres, points[random.choice(len(points), p=far / far.sum())]])
    cost = np.inf
    while True:
        squares = _squares(points, centres)
        at, now = squares.argmin(axis=1), float(weights @ squares.min(axis=1))
        if not now < cost * (1 - 1e-6):
            return now, centres
        cost = now
        for j in np.unique(at):
            centres[j] = np.average(points[at == j], axis=0, weights=weights[at == j])


def _first_centres(points: DataFrame, names: list[str], k: int) -> np.ndarray:
    """Good first centres: those of a few hundred points that stand for all the tracts nearest to them."""
    centres = _draw(points, names, None, 0)
    for seed in range(1, DRAWS):
        centres = np.unique(np.vstack([centres, _draw(points, names, centres, seed)]), axis=0)
    groups = points.groupBy(_nearest(centres, [F.col(n) for n in names])["at"]).agg(
        F.count(F.lit(1)), *(F.avg(n) for n in names)
    ).collect()
    table = np.array(sorted(groups), dtype=float)
    return min((_settle(table[:, 2:], table[:, 1], k, seed) for seed in range(STARTS)), key=lambda found: found[0])[1]


def _centres(points: DataFrame, names: list[str], k: int) -> np.ndarray:
    """Centres of ``k`` types (fewer if fewer points differ), each the mean of the points nearest to it.

    Every pass gathers one row per type. A type that has lost all its tracts takes the one that lies farthest
    from its centre elsewhere. The search ends when hardly any tract changes its type.
    """
    centres = _first_centres(points, names, k)
    place = [F.col(n) for n in names]
    before = None
    for _ in range(MOST_PASSES):
        placed = points.withColumn("now", _nearest(centres, place))
        moved = F.lit(1)
        if before is not None:
            moved = (_nearest(before, place)["at"] != F.col("now.at")).cast("int")
        found = placed.withColumn("moved", moved).groupBy("now.at").agg(
            F.count(F.lit(1)).alias("tracts"), F.sum("moved").alias("moved"), F.max("now.distance").alias("distance"),
            F.max_by(F.array(*names), "now.distance").alias("farthest"), F.array(*(F.avg(n) for n in names)).alias("mean"),
        ).collect()
        used = {row["at"] for row in found}
        far = sorted((r for r in found if r["distance"] > _SAME), key=lambda r: (-r["distance"], r["at"]))
        free = [j for j in range(k) if j not in used][: len(far)]
        if before is not None and not free and sum(r["moved"] for r in found) <= UNSETTLED * sum(r["tracts"] for r in found):
            return before
        # after a change of places, the next pass has nothing to compare with
        before = None if free else centres
        following = np.vstack([centres, np.full((k - len(centres), len(names)), np.inf)])
        for row in found:
            following[row["at"]] = row["mean"]
        for j, row in zip(free, far):
            following[j] = row["farthest"]
        centres = following[np.isfinite(following).all(axis=1)]
    return centres


def neighbourhood_types(current: DataFrame, figures: Sequence[str] = FIGURES, k: int = 8) -> DataFrame:
    """``CensusTract, Type`` and the ``figures`` of each row of ``current``; types are numbers from 1 to ``k``.

    Tracts of a type have similar figures, each measured in its standard deviations; a figure that is the same
    everywhere counts for nothing. A tract that lacks a figure has no type. If fewer than ``k`` tracts
    differ, there are as many types as different tracts. ``current`` is read once for each pass, so store it first.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    known = reduce(and_, map(is_known, figures))
    spread = current.where(known).agg(*(
        F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f)) for f in figures
    )).first()
    scaled = {f"f{i}": (F.col(f).cast("double") - mean) / deviation
              for i, (f, (mean, deviation, varies)) in enumerate(zip(figures, spread)) if varies and deviation}
    kind = F.lit(1)
    if scaled:
        points = current.where(known).select("CensusTract", *(value.alias(name) for name, value in scaled.items()))
        centres = _centres(points, list(scaled), k)
        # Python sees rows without a figure, too; their place is not used
        kind = _nearest(centres, [F.coalesce(value, F.lit(0.0)) for value in scaled.values()])["at"] + 1
    return current.select("CensusTract", F.when(known, kind).cast("int").alias("Type"), *figures)


def type_profiles(typed: DataFrame, figures: Sequence[str] = FIGURES) -> DataFrame:
    """``Type, Tracts`` and the mean of each figure of every type."""
    return typed.where("Type IS NOT NULL").groupBy("Type").agg(
        F.count(F.lit(1)).alias("Tracts"), *(F.avg(f).alias(f) for f in figures)
    )
