"""Estimates of missing household incomes from a tract's other figures."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREDICTORS = ("IncomePerCap", "Poverty", "Unemployment")
# Predictors count as dependent if a combination of them varies by less than this share.
_DEPENDENT = 1e-10


def is_known(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double"))


def least_squares(rows: DataFrame, target: str, predictors: Sequence[str]) -> tuple[int, list[float] | None]:
    """The number of complete rows, and constant and weights that fit ``target`` best.

    One pass gathers means and covariances, which merge across tasks and lose no digits to large sums;
    only this small matrix reaches the driver. Without a single best fit there are no weights: with too few rows,
    or if a predictor is constant or depends on the others.
    """
    names = [*predictors, target]
    complete = rows.where(reduce(and_, map(is_known, names)))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    found = complete.agg(
        F.count(F.lit(1)), *(F.avg(n) for n in names), *(F.covar_pop(names[i], names[j]) for i, j in pairs)
    ).first()
    count, means, shared = found[0], found[1 : len(names) + 1], found[len(names) + 1 :]
    if not count:
        return 0, None
    table = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, shared):
        table[i, j] = table[j, i] = value
    inner, spread = table[:-1, :-1], np.sqrt(np.diag(table)[:-1])
    size = np.abs(means[:-1]) + spread
    if count <= len(predictors) or not np.all(spread > 1e-9 * size):
        return count, None
    likeness = inner / np.outer(spread, spread)
    if len(predictors) and np.linalg.eigvalsh(likeness)[0] < _DEPENDENT:
        return count, None
    weights = np.linalg.solve(likeness, table[:-1, -1] / spread) / spread if len(predictors) else np.zeros(0)
    return count, [float(means[-1] - weights @ np.array(means[:-1])), *map(float, weights)]


def estimated_income(current: DataFrame, predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    """``CensusTract, EstimatedIncome, Basis`` of the tracts of ``current`` whose income is not known.

    ``Basis`` is the number of tracts that the estimate rests on. The estimate is null where a predictor
    is not known, and everywhere if no single best fit exists.
    """
    basis, fit = least_squares(current, "Income", predictors)
    guess = F.lit(None).cast("double")
    if fit is not None:
        terms = [F.lit(weight) * F.col(name) for weight, name in zip(fit[1:], predictors)]
        guess = F.when(reduce(and_, map(is_known, predictors), F.lit(True)), reduce(Column.__add__, terms, F.lit(fit[0])))
    return current.where(~is_known("Income")).select(
        "CensusTract", guess.alias("EstimatedIncome"), F.lit(basis).cast("bigint").alias("Basis")
    )
