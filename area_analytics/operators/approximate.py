"""One-pass estimates: quantiles and distinct counts with bounded error.

Both use Spark's mergeable sketches (a quantile summary and HyperLogLog++), which are partial
aggregates: each task builds a small sketch and only sketches are shuffled and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.operators.ranking import top_density

QUARTILES = (0.25, 0.5, 0.75)


def approx_quantiles(
    df: DataFrame,
    value: str = "TotalPop",
    probabilities: tuple[float, ...] = QUARTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """``Probability, Value`` for each probability; the rank error is at most ``1/accuracy``.

    Nulls are skipped; with no values there are no rows.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    estimate = F.percentile_approx(value, probs, accuracy)
    return (
        df.agg(estimate.alias("values"))
        .select(F.posexplode("values").alias("i", "Value"))
        .select(probs[F.col("i")].alias("Probability"), F.col("Value").cast("int").alias("Value"))
    )


def approx_distinct_per_group(
    df: DataFrame, by: str = "State", key: str = "CensusTract", rsd: float = 0.01
) -> DataFrame:
    """``State, Tracts``: estimated distinct ``key`` values per group (relative std. error ``rsd``)."""
    return df.groupBy(by).agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("Tracts"))


def approx_top_density(tracts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the most people per tract.

    The per-state sum and count are already a single pass with a map-side reduction, which is as
    cheap as any sketch of them, so the figures are computed exactly; they meet any error bound.
    """
    return top_density(tracts, n)
