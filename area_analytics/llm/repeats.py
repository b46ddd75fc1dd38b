"""Removing byte strings that stand more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.substrings import _slide
from area_analytics.llm.suffixes import sorted_suffixes
from area_analytics.llm.tables import broadcast_if_small, map_texts, stored
from area_analytics.llm.words import Texts, range_hashes

LENGTH = 400
# Suffixes that a task merges, about
PART_ROWS = 20_000
# Different stretches around one anchor that a task compares; the strings of more are counted by all tasks
CROWD = 1_000
_LAST = (1 << 63) - 1
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class Stretches:
    """Stretches of some texts, one for each anchor.

    Among the runs of a quarter of ``length`` bytes in a string of ``length`` bytes, the one with the
    smallest hash (the first such) is its anchor. Neighbouring strings mostly share theirs. A stretch
    is all strings with the same anchor: they start at ``starts`` to ``starts + counts - 1``. Equal
    strings have equal anchors, so strings need comparing only where two anchors are equal. ``keys``
    has the anchors' hashes and ``whole`` those of the stretches.
    """

    def __init__(self, texts: pa.Array, length: int = LENGTH):
        self.texts = texts = Texts(texts)
        self.length, self.run = length, max(1, length // 4)
        self.values = values = texts.byte_values()
        ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
        at = np.arange(len(values))
        self.runs = np.full(len(values), _NONE)
        inside = at[at + self.run <= ends]
        self.runs[inside] = range_hashes(values, inside, inside + self.run)
        least = _slide(self.runs, length - self.run + 1, True, _NONE)
        at = at[at + length <= ends]
        keys = least[at]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (at[1:] != at[:-1] + 1) | (self.runs[at[:-1]] == keys[:-1])
        first = np.flatnonzero(new)
        self.starts, self.keys = at[first], keys[first]
        self.counts = np.diff(np.append(first, len(at)))
        self.whole = range_hashes(values, self.starts, self.starts + self.counts - 1 + length)
        self.edges = np.searchsorted(self.starts, texts.offsets)

    def anchor(self, k: int) -> int:
        start = self.starts[k]
        return int(start + np.argmax(self.runs[start : start + self.length - self.run + 1] == self.keys[k]))


def _covered(group: list[tuple[int, bytes, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """(hash, first byte, byte after the last) of what is repeated in each stretch of ``group``.

    The group's stretches are different and have the same anchor; they stand in the order of what
    follows its start. Each comes as the bytes that it shares, from there, with a neighbour, what it
    is (its hash and whether it stands in several places), and its bytes with the anchor's place.
    """
    texts, starts, owners = [], [], []
    size = 0
    for k, (shared, note, text) in enumerate(group):
        anchor = int.from_bytes(note[9:13], "big")
        # strings that end beyond what is shared have no equal
        count = max(0, min(len(text), anchor + shared) - length + 1)
        starts.append(np.arange(size, size + count))
        owners.append(np.full(count, k))
        texts.append(text)
        size += len(text)
    values = Texts(pa.array([b"".join(texts)], pa.large_binary())).byte_values(2)
    at, owner = np.concatenate(starts), np.concatenate(owners)
    hashes = range_hashes(values, at, at + length)
    _, number, times = np.unique(hashes, return_inverse=True, return_counts=True)
    again, bases = times[number] > 1, np.cumsum([0, *map(len, texts)])
    for k, (_, note, text) in enumerate(group):
        own = slice(*np.searchsorted(owner, [k, k + 1]))
        mine = at[own][again[own]]
        if note[8]:
            yield int.from_bytes(note[:8], "big", signed=True), 0, len(text)
        elif len(mine):
            yield int.from_bytes(note[:8], "big", signed=True), int(mine[0] - bases[k]), int(mine[-1] - bases[k] + length)


def _compared(rows: DataFrame, length: int) -> DataFrame:
    """``whole, low, high``: which bytes of each stretch in ``rows`` are repeated, where some are."""
    least = max(1, length // 4)

    def work(suffixes: Iterator[tuple[int, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int]] = []
        group: list[list] = []
        for shared, suffix, note in chain(suffixes, [(0, b"", b"")]):
            if shared < least:
                if len(group) > 1 or (group and group[0][1][8]):
                    found.extend(_covered([tuple(g) for g in group], length))
                group = []
            elif group:
                group[-1][0] = max(group[-1][0], shared)
            group.append([shared if group else 0, note, note[13:] + suffix])
            if len(found) > 10_000:
                yield batch(found)
                found = []
        yield batch(found)

    def batch(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["whole", "low", "high"])

    parts = max(1, ceil(rows.count() / PART_ROWS))
    placed = rows.withColumn("part", F.pmod("key", F.lit(parts)).cast("int"))
    return sorted_suffixes(placed, parts, work, "whole long, low long, high long")


def _counted(rows: DataFrame, length: int) -> DataFrame:
    """``whole, low, high`` as ``_compared`` gives them, by counting the hashes of all strings.

    No task holds the stretches of an anchor together, however many there are.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part = batch.slice(start, 1_000)
                texts = Texts(part.column("bytes"))
                counts = np.diff(texts.offsets) - length + 1
                owner = np.repeat(np.arange(len(part)), counts)
                low = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = texts.offsets[owner] + low
                hashes = range_hashes(texts.byte_values(2), at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), part.column("whole").take(pa.array(owner)), pa.array(low)], ["string", "whole", "low"]
                )

    strings = stored(rows.select("whole", "bytes").mapInArrow(work, "string long, whole long, low long"), "strings")
    again = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    found = strings.join(again, "string").select("whole", "low", (F.col("low") + length).alias("high"))
    whole = rows.where("n > 1").select("whole", F.lit(0).cast("long"), F.lit(_LAST))
    return found.union(whole).groupBy("whole").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` of every row of ``docs``: its UTF-8 bytes without repeated ones.

    A byte goes if it is in a string of ``length`` bytes that also starts anywhere else, in another
    document or the same. No copy stays. ``spans`` has the first byte and the byte after the last of
    each cut, and ``kept`` the remaining bytes, which may be cut within a character. Null texts are
    empty; repeated rows repeat each other, and rows may share an id or have none.

    Most strings are decided by counting hashes: an anchor that stands once has no repeated string, and
    a stretch that stands twice has only such. The other stretches, at the borders of what documents
    share, are sorted as suffixes from their anchors on. What a suffix shares with its neighbours
    there bounds which of its strings can be repeated, and those are compared. Where an anchor has more
    than ``crowd`` different stretches, the hashes of all their strings are counted instead.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))))
    rows = docs.select(place.alias("at"), F.col("doc_id").cast("long"), "text")

    def mark(batch: pa.RecordBatch) -> dict:
        found = Stretches(batch.column("text"), length)
        ids = np.repeat(batch.column("at").to_numpy(), np.diff(found.edges))
        return {"at": ids, "key": found.keys.view(np.int64), "whole": found.whole.view(np.int64)}

    marks = stored(map_texts(rows.select("at", "text"), mark, "at long, key long, whole long"), "stretches")
    keys = marks.groupBy("key").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b")).where("n > 1")
    keys = stored(keys.select("key", (F.col("a") != F.col("b")).alias("mixed")), "repeated-anchors")
    repeated = stored(marks.join(broadcast_if_small(keys, 9), "key"), "repeated-stretches")

    def cut_out(batch: pa.RecordBatch) -> dict:
        found = Stretches(batch.column("text"), length)
        out: dict[str, list] = {"key": [], "whole": [], "anchor": [], "bytes": []}
        for k, wanted in enumerate(batch.column("keys")):
            low, high = found.edges[k], found.edges[k + 1]
            chosen = np.isin(found.keys[low:high], wanted.values.to_numpy().view(np.uint64))
            for j in (np.flatnonzero(chosen) + low).tolist():
                start = found.starts[j]
                out["key"].append(int(found.keys[j].view(np.int64)))
                out["whole"].append(int(found.whole[j].view(np.int64)))
                out["anchor"].append(found.anchor(j) - int(start))
                out["bytes"].append(found.texts.data[start : start + found.counts[j] - 1 + length].tobytes())
        return out

    mixed = stored(repeated.where("mixed").groupBy("at").agg(F.collect_set("key").alias("keys")), "mixed-keys")
    texts = rows.select("at", "text").join(mixed, "at").select("text", "keys")
    compared = stored(
        map_texts(texts, cut_out, "key long, whole long, anchor int, bytes binary")
        .groupBy("key", "whole", "anchor").agg(F.count("*").alias("n"), F.max("bytes").alias("bytes")),
        "compared-stretches",
    )
    crowded = stored(compared.groupBy("key").count().where(F.col("count") > crowd).select("key"), "crowded-anchors")
    few = compared.join(broadcast_if_small(crowded, 8), "key", "left_anti")
    many = compared.join(broadcast_if_small(crowded, 8), "key", "left_semi")
    found = _compared(few.select("key", *_suffix()), length).union(_counted(many, length))
    spans = found.union(
        repeated.where("NOT mixed").select("whole", F.lit(0).cast("long"), F.lit(_LAST)).distinct()
    )
    covers = stored(
        repeated.select("at", "whole").distinct().join(spans, "whole")
        .groupBy("at").agg(F.collect_list("whole").alias("wholes"), F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs")),
        "repeated-bytes",
    )

    def cut(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text")
        marked = np.flatnonzero(batch.column("wholes").is_valid().to_numpy(zero_copy_only=False))
        found = Stretches(texts.take(pa.array(marked)), length)
        kept, spans = texts.cast(pa.large_binary()).to_pylist(), [[] for _ in range(len(texts))]
        sizes = [len(text) for text in kept]
        for k, row in enumerate(marked.tolist()):
            whole, lows, highs = (batch.column(c)[row].values.to_numpy() for c in ("wholes", "lows", "highs"))
            order = np.argsort(whole)
            own = slice(found.edges[k], found.edges[k + 1])
            mine = found.whole[own].view(np.int64)
            at = order[np.minimum(np.searchsorted(whole, mine, sorter=order), len(order) - 1)]
            hit = whole[at] == mine
            start = (found.starts[own] - found.texts.offsets[k])[hit]
            full = found.counts[own][hit] - 1 + length
            change = np.zeros(sizes[row] + 1, dtype=np.int64)
            np.add.at(change, start + lows[at][hit], 1)
            np.add.at(change, start + np.minimum(highs[at][hit], full), -1)
            gone = np.cumsum(change[:-1]) > 0
            spans[row] = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
            kept[row] = np.frombuffer(kept[row], np.uint8)[~gone].tobytes()
        return {"doc_id": batch.column("doc_id"), "n_bytes": sizes, "spans": spans, "kept": kept}

    return map_texts(
        rows.join(covers, "at", "left").drop("at"), cut,
        "doc_id long, n_bytes long, spans array<bigint>, kept binary",
    )


def _suffix() -> list[Column]:
    """``suffix`` from the anchor on, and ``note``: hash, whether repeated, anchor, and bytes before it."""
    return [
        F.expr("substring(bytes, anchor + 1)").alias("suffix"),
        F.concat(
            F.unhex(F.lpad(F.hex("whole"), 16, "0")), F.unhex(F.when(F.col("n") > 1, "01").otherwise("00")),
            F.unhex(F.lpad(F.hex("anchor"), 8, "0")), F.expr("substring(bytes, 1, anchor)"),
        ).alias("note"),
    ]
