"""Mixing the sources of a corpus to target sizes, in words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from area_analytics.llm.tables import broadcast_if_small, map_texts, stored
from area_analytics.llm.words import Words

SEED = 29
# Documents of a block, on average. A source's last block is dealt out document by document.
BLOCK_ROWS = 256
# Blocks of a source, at most; they are put in order by one task. Larger sources have larger blocks.
BLOCKS = 1_000_000
# Words of the mix that a task puts in order, about
TASK_WORDS = 20_000_000


def target_sizes(
    sizes: Sequence[int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> list[float]:
    """How much to take of each source, by ``weights`` that repeat in the order of the sources.

    Together they get ``share`` times all ``sizes``. No source gives over ``most`` times its size;
    what it can't give is shared by weight among the others, until none is above.
    """
    targets, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    left = share * sum(sizes)
    while open_:
        unit = left / sum(weights[k % len(weights)] for k in open_)
        full = [k for k in open_ if unit * weights[k % len(weights)] > most * sizes[k]]
        for k in full or open_:
            targets[k] = most * sizes[k] if full else unit * weights[k % len(weights)]
            left -= targets[k]
        open_ = [k for k in open_ if k not in full] if full else []
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` (blocks of each source) to ``shards``: one row of block counts for each shard.

    A tree over the shards: each node splits its blocks between its two halves by one multivariate
    hypergeometric draw. Every block goes to one shard, all shards get the same number of blocks (or
    one more), and their sources vary as if all blocks had been drawn from one urn.
    """
    if shards == 1:
        return quotas[np.newaxis]
    half = shards // 2
    total = int(quotas.sum())
    taken = total * half // shards
    left = rng.multivariate_hypergeometric(quotas, taken, method="marginals") if total else quotas
    return np.vstack([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def fill(entries: list[tuple[int, int]], room: float) -> list[int]:
    """Keys of ``entries`` (key, words) whose words come near ``room`` together, the longest first."""
    chosen, rest = [], []
    for key, words in sorted(entries, key=lambda e: (-e[1], e[0])):
        if words <= room:
            chosen.append(key)
            room -= words
        else:
            rest.append((words, key))
    if rest and min(rest)[0] < 2 * room:
        chosen.append(min(rest)[1])
    return chosen


class Mix:
    """Which documents a mix takes, how often, and for which shard.

    The documents of each source are dealt to blocks by a seeded hash. A source gives its blocks in
    random order until its target is met, then all of them once more in another order. The block that
    would exceed the target gives only some documents. Documents are taken whole, so a source's
    words differ from its target by less than a short document, where it has some.

    Null texts have no words; a null source is a source, the last one. Repeated rows are taken
    together. ``sources`` has a row for each source and is held by the driver; everything else about
    documents stays in tables. The same rows and seed give the same mix.
    """

    def __init__(self, docs: DataFrame, shards: int = 8, seed: int = SEED,
                 weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0):
        self.spark, self.seed = docs.sparkSession, seed

        def work(batch: pa.RecordBatch) -> dict:
            words = Words(batch.column("text")).counts
            return {c: batch.column(c) for c in ("doc_id", "source", "key")} | {"size": words}

        rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text", self._key().alias("key"))
        self.sizes = stored(map_texts(rows, work, "doc_id long, source string, key long, size long"), "mix-sizes")
        found = self.sizes.groupBy("source").agg(F.count("*"), F.sum("size")).collect()
        found.sort(key=lambda r: (r[0] is None, r[0]))
        targets = target_sizes([r[2] for r in found], weights, share, most)
        self.sources = F.broadcast(self.spark.createDataFrame(
            [(r[0], k, r[2], t, min(BLOCKS, -(-r[1] // BLOCK_ROWS))) for k, (r, t) in enumerate(zip(found, targets))],
            "source string, number int, source_size long, target double, blocks long",
        ))
        self.buckets = max(64, int(sum(targets) / shards / TASK_WORDS))
        self._draw(len(found), shards)

    def _key(self) -> Column:
        return F.xxhash64(F.lit(self.seed), F.col("doc_id").cast("long"), "text")

    def _placed(self, rows: DataFrame) -> DataFrame:
        """``rows``, with columns ``source`` and ``key``, and their source's plan and their block."""
        known = self.sources.withColumnRenamed("source", "known")
        return rows.join(known, F.col("source").eqNullSafe(F.col("known"))).drop("known").withColumn(
            "block", F.pmod("key", "blocks")
        )

    def _draw(self, sources: int, shards: int) -> None:
        blocks = self._placed(self.sizes).groupBy("number", "block").agg(
            F.sum("size").alias("size"), F.first("target").alias("target")
        )
        order = Window.partitionBy("number").orderBy("round", F.xxhash64(F.lit(self.seed), "round", "block"), "block")
        drawn = stored(
            blocks.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("round"))
            .withColumn("before", F.sum("size").over(order) - F.col("size"))
            .withColumn("rank", F.row_number().over(order) - 1)
            .where("before < target")
            .withColumn("part", F.expr("before + size > target")),
            "mix-blocks",
        )
        quotas = np.zeros(sources, dtype=np.int64)
        for number, count in drawn.groupBy("number").count().collect():
            quotas[number] = count
        dealt = split_quotas(quotas, shards, np.random.default_rng(self.seed))
        ends = self.spark.createDataFrame(
            [(k, column.tolist()) for k, column in enumerate(np.cumsum(dealt, axis=0).T)], "number int, ends array<long>"
        )
        shard = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
        self.drawn = (
            drawn.join(F.broadcast(ends), "number")
            .groupBy("number", "block")
            .agg(F.collect_list(F.struct("part", shard.alias("shard"))).alias("draws"))
        )
        # the documents of one block for each source, of which some are taken
        parted = drawn.where("part").select("number", "block", (F.col("target") - F.col("before")).alias("room"))
        entries = (
            self._placed(self.sizes).join(F.broadcast(parted), ["number", "block"])
            .groupBy("number", "room", "key").agg(F.sum("size").alias("size"))
        )

        def choose(block: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"key": fill(list(zip(block["key"], block["size"])), block["room"].iloc[0])}, dtype="int64")

        chosen = entries.groupBy("number", "room").applyInPandas(choose, "key long").distinct()
        self.chosen = stored(chosen.withColumn("chosen", F.lit(True)), "mix-chosen")

    def shards_of(self, rows: DataFrame) -> DataFrame:
        """``rows``, with ``source`` and ``key``, and ``shards``: one entry for each time a row is taken."""
        drawn = broadcast_if_small(stored(self.drawn, "mix-draws"), 48)
        draws = F.filter("draws", lambda d: ~d["part"] | F.col("chosen").isNotNull())
        return (
            self._placed(rows).join(drawn, ["number", "block"], "left").join(broadcast_if_small(self.chosen, 16), "key", "left")
            .withColumn("shards", F.coalesce(F.transform(draws, lambda d: d["shard"]), F.array().cast("array<int>")))
        )

    def documents(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken, shards`` of every document; sizes in words."""
        taken = F.col("size") * F.size("shards")
        return self.shards_of(self.sizes).select(
            "doc_id", "size", "source_size", "target", taken.alias("taken"), "shards"
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """The mix itself: each row of ``docs`` as often as it is taken, in random order within shards."""
        rows = docs.select(
            F.col("source").cast("string"), self._key().alias("key"), F.struct(*docs.columns).alias("row")
        )
        taken = self.shards_of(rows).select("row", "key", F.posexplode("shards").alias("time", "shard"))
        order = F.xxhash64(F.lit(self.seed), "key", "time")
        return taken.repartition("shard", F.pmod(order, F.lit(self.buckets))).sortWithinPartitions("shard", order).select("row.*")
