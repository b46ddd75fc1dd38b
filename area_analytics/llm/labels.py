"""Labelled documents to fit a classifier on, and the fit of a logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.tables import stored

# Labelled documents that a classifier is fitted on, at most. They are drawn by a hash of the id.
SAMPLE_ROWS = 20_000


def labelled(docs: DataFrame, labels: DataFrame, label: str, limit: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, text, label`` of up to ``limit`` documents that have 0 or 1 in ``label``, stored.

    Where labels of a document differ the larger one counts; of rows with the same id one is taken.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(label).cast("int").alias("label")
    )
    drawn = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(rows.join(drawn, "doc_id").groupBy("doc_id", "label").agg(F.max("text").alias("text")), "labelled")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with a squared penalty, by Newton's method.

    With one class only, or no rows, the weights are zero and the intercept tells the smoothed rate.
    """
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    weights = np.zeros(features.shape[1] + 1)
    weights[-1] = np.log(rate / (1 - rate))
    if 0 < labels.sum() < len(labels):
        rows = np.hstack([features, np.ones((len(features), 1))])
        penalty = np.full(len(weights), ridge)
        penalty[-1] = 1e-6
        for _ in range(50):
            guess = sigmoid(rows @ weights)
            slope = rows.T @ (labels - guess) - penalty * weights
            curve = (rows * (guess * (1 - guess))[:, np.newaxis]).T @ rows + np.diag(penalty)
            step = np.linalg.solve(curve, slope)
            weights += step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
            if np.abs(step).max() < 1e-6:
                break
    return weights[:-1], float(weights[-1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
