"""Dealing a corpus into shards in random order by a two-pass external shuffle."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEED = 17
# Bytes of text that a task shuffles at once; a bucket must fit in its memory.
BUCKET_BYTES = 16 << 20
# Tasks of the second pass, at most; of a larger corpus each task shuffles several buckets.
TASKS = 50_000


def shuffled(docs: DataFrame, shards: int = 8, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` in random order, with their place: ``shard`` (from 0) and ``slot`` in it.

    The first pass scatters rows over buckets of about ``bucket_bytes`` by a seeded hash of the whole
    row; the second shuffles each bucket in memory (Fisher-Yates) and deals the buckets, one after
    the other, to the shards in turn. So shards differ by one row at most and slots have no gaps. Places
    depend on the rows alone, not on the order in which they arrive, so a task that runs again gives the same.

    Null texts and ids are values like any other, and repeated rows all stay. Columns of ``docs``
    that are called ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    held = F.coalesce(F.octet_length("text"), F.lit(0)) + 16 * len(columns)
    buckets = max(1, ceil((docs.agg(F.sum(held)).first()[0] or 0) / bucket_bytes))
    place = F.xxhash64(F.lit(seed), *columns)
    rows = docs.select(
        F.pmod(place, F.lit(buckets)).alias("bucket"),
        F.struct(place.alias("place"), F.struct(*columns).alias("row")).alias("item"),
    )
    # one short row for each bucket
    sizes = rows.groupBy("bucket").count()
    before = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    starts = sizes.select("bucket", before.alias("start"))
    if buckets <= TASKS:
        starts = F.broadcast(starts)
    dealt = (
        rows.repartition(min(buckets, TASKS), "bucket")
        .groupBy("bucket").agg(F.sort_array(F.collect_list("item")).alias("items"))
        # in order, as each bucket takes the next random numbers of its task
        .sortWithinPartitions("bucket")
        .withColumn("items", F.shuffle("items", seed))
        .join(starts, "bucket")
        .select("start", F.posexplode("items").alias("place", "item"))
        .withColumn("place", F.col("start") + F.col("place"))
    )
    return dealt.select(
        "item.row.*",
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = SEED) -> None:
    """Write ``shuffled`` documents to ``path``, a folder ``shard=N`` for each shard, in slot order."""
    placed = shuffled(docs, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
