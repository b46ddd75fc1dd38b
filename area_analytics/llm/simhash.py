"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.components import connected_components, spanning
from area_analytics.llm.tables import broadcast_if_small, map_texts, numbered, stored

BITS = 64
SEED = 42
# Memory that a row of two or three numbers takes in a table that is copied to all tasks.
COPIED_ROW_BYTES = 72


def simhash(text: bytes, shingle: int = 4) -> int:
    """The fingerprint of a UTF-8 text, with A-Z taken as a-z.

    Each run of ``shingle`` words (repeats included, joined by one space) votes with its XXH64; a
    bit is set if over half of the hashes have it. A shorter text is one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed number) of every row of ``docs``."""

    def work(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        found = np.array([simhash(text, shingle) for text in texts], dtype=np.uint64)
        return {"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)}

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, fingerprint long")


def segments(distance: int, count: int) -> list[tuple[int, int, int]]:
    """Segments of a fingerprint as (first bit, bits, radius), for finding pairs up to ``distance``.

    The radii are such that two fingerprints within ``distance`` must be within the radius in one
    segment at least: with s segments, ``sum(radius + 1)`` is ``distance + 1``. More segments need
    fewer lookups but meet more chance candidates; the layout with the least work for ``count``
    fingerprints is taken. Every layout finds the same pairs.
    """

    def layout(parts: int) -> list[tuple[int, int, int]]:
        edges = [BITS * k // parts for k in range(parts + 1)]
        return [
            (low, high - low, (distance + 1 + k) // parts - 1)
            for k, (low, high) in enumerate(zip(edges, edges[1:]))
        ]

    def work(parts: int) -> float:
        return sum(
            sum(comb(bits, r) for r in range(radius + 1)) * (1 + 2 * count / 2**bits)
            for _, bits, radius in layout(parts)
        )

    return layout(min(range(2, max(2, distance) + 1), key=work)) if distance else [(0, BITS, 0)]


def _segment(k: int, low: int, bits: int, flip: Column) -> Column:
    """Segment ``k`` of the fingerprint with the bits of ``flip`` turned over."""
    value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << bits) - 1 if bits < BITS else -1))
    return F.struct(F.lit(k).alias("segment"), value.bitwiseXOR(flip).alias("value"))


def near_pairs(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """``a, b``: pairs of different fingerprints that differ in up to ``distance`` bits.

    ``distinct`` has one column ``fingerprint`` without repeats. A table per segment lists the
    fingerprints by that segment's value. Each fingerprint looks up its own value and all values
    within the segment's radius, and the pairs met are checked over all bits. Shuffled rows grow
    with the number of fingerprints; adaptive execution splits a value that very many share. Both
    sides are always shuffled: Spark takes their size for that of ``distinct``, although a fingerprint
    has dozens of lookups, and would copy them all to every task.
    """
    tables, lookups = [], []
    for k, (low, bits, radius) in enumerate(segments(distance, distinct.count())):
        ball = [sum(1 << i for i in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
        tables.append(_segment(k, low, bits, F.lit(0)))
        lookups.append(F.transform(F.lit(ball).cast("array<bigint>"), partial(_segment, k, low, bits)))
    table = distinct.select(F.col("fingerprint").alias("a"), F.inline(F.array(*tables)))
    lookup = distinct.select(F.col("fingerprint").alias("b"), F.inline(F.flatten(F.array(*lookups))))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return table.join(lookup.hint("merge"), ["segment", "value"]).where((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in up to ``distance`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links lead to. Null texts count as empty, and
    all texts without words are copies of each other. A row without ``doc_id`` links others but
    never names a component; repeated rows are copies. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(spanning(near_pairs(distinct.select("fingerprint"), distance)))
    grouped = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    grouped = stored(grouped, "grouped-fingerprints")
    smallest = stored(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest-ids")
    named = grouped.join(broadcast_if_small(smallest, COPIED_ROW_BYTES), "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Of rows with the same id, or of a group without any, one stays as well.
    """
    rows, row = numbered(docs)
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle, distance)
    named = found.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, F.col("doc_id").cast("long")), row)
    members = stored(named, "near-duplicates")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = stored(
        members.groupBy("component_id").agg(F.min_by(row, order).alias("first"), F.count("*").alias("n")).where("n > 1"),
        "first-of-duplicates",
    )
    dropped = stored(
        members.join(broadcast_if_small(first, COPIED_ROW_BYTES), "component_id").where(F.col(row) != F.col("first")).select(row), "dropped-rows"
    )
    return rows.join(broadcast_if_small(dropped, 16), row, "left_anti").select(docs.columns)
