"""The current version of every tract, kept as the tract feed streams in.

Each micro-batch is merged into a stored current table (see ``plans.storage.merge_current``), which
writes about as much as the batch holds. A late, older row loses to the newer one already stored. What
micro-batch ``i`` writes derives only from the batch and the steps committed before ``i``, so a replay
after a restart writes the same rows, and none if ``i`` is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from area_analytics.plans.storage import current_table, merge_current
from area_analytics.streaming import common


def stream_current_tracts(
    spark: SparkSession, source: str, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Maintain the current tract table under ``folder`` as tract files land in ``source``."""
    table = f"{folder.rstrip('/')}/current"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_current(batch.sparkSession, batch, table, step=batch_id)

    common.run(common.read_stream(spark, source, files_per_batch), folder, merge)
    return current_table(spark, table)
