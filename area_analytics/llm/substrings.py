"""Removing passages that an earlier document, or the same one, already has."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.tables import map_texts, stored
from area_analytics.llm.words import Words, mix, range_hashes, slices

WINDOW = 20
# Counters of each row of the sketch. With fewer than the corpus has distinct passages more windows
# are counted exactly than need be; the result stays the same.
WIDTH = 1 << 27
ROWS = 2
# The sketch is merged in parts of so many counters.
PART = 1 << 17


def _slide(values: np.ndarray, n: int, least: bool, pad: int) -> np.ndarray:
    """The smallest (or largest) of each ``n`` consecutive values, ``pad`` standing after the end."""
    pick, done = (np.minimum if least else np.maximum), 1
    while done < n:
        step = min(done, n - done)
        moved = np.full_like(values, pad)
        moved[: max(0, len(values) - step)] = values[step:]
        values, done = pick(values, moved), done + step
    return values


class Windows:
    """The windows of ``window`` words of some texts, each with its key in the sketch.

    A window's key is the smallest hash of the runs of half its length in it. Equal windows have
    equal keys in different places, so a key stands at least as often as any of its windows. As
    neighbouring windows mostly share theirs, a sketch of keys is several times smaller than one of
    windows. ``hashes`` and ``others`` together tell windows apart.
    """

    def __init__(self, texts: pa.Array, window: int = WINDOW):
        self.words = Words(texts)
        (hashes, others), half = self.words.digests(), window // 2
        self.starts, self.hashes = self.words.sequences(hashes, window)
        self.others = range_hashes(others, self.starts, self.starts + window)
        at, runs = self.words.sequences(hashes, half)
        self.runs = np.full(len(hashes), np.uint64(0xFFFFFFFFFFFFFFFF))
        self.runs[at] = runs
        self.span = window - half + 1
        self.keys = _slide(self.runs, self.span, True, np.uint64(0xFFFFFFFFFFFFFFFF))[self.starts]

    def marked(self) -> np.ndarray:
        """Each key once for every place that some window takes it from."""
        taken = np.zeros(len(self.runs) + self.span, dtype=np.uint64)
        taken[self.starts + self.span - 1] = self.keys
        return self.runs[_slide(taken, self.span, False, np.uint64(0))[: len(self.runs)] == self.runs]


def _cells(keys: np.ndarray, width: int) -> list[np.ndarray]:
    return [(mix(keys + np.uint64(row)) % np.uint64(width)).astype(np.int64) for row in range(ROWS)]


def repeated_keys(docs: DataFrame, window: int = WINDOW, width: int = WIDTH) -> list[np.ndarray]:
    """A count-min sketch of window keys: for each row of counters, bits that tell which exceed one.

    Each task sketches its part of the corpus; the counters of all tasks are added part by part.
    Only the bits come to the driver: ``ROWS * width / 8`` bytes whatever the corpus's size.
    """
    part = min(PART, width)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sketch(held: list[np.ndarray]) -> pa.RecordBatch:
            cells = np.concatenate([
                cell + row * width for row, cell in enumerate(_cells(np.concatenate(held), width))
            ])
            cells.sort()
            cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])[: len(cells)]]
            parts, first = np.unique(cells // part, return_index=True)
            blobs = [c.astype(np.uint32).tobytes() for c in np.split(cells % part, first[1:])] if len(cells) else []
            return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(blobs, pa.binary())], ["part", "cells"])

        held, size = [], 0
        for batch in batches:
            for piece in slices(batch):
                held.append(Windows(piece.column("text"), window).marked())
                size += len(held[-1])
                if size > 1 << 21:
                    yield sketch(held)
                    held, size = [], 0
        if held:
            yield sketch(held)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts = None, np.zeros(part, dtype=np.uint8)
        for batch in batches:
            for number, cells in zip(batch.column("part").to_pylist(), batch.column("cells")):
                if number != at:
                    if at is not None:
                        yield _bits(at, counts)
                    at, counts = number, np.zeros(part, dtype=np.uint8)
                np.add.at(counts, np.frombuffer(cells.as_buffer(), np.uint32), 1)
                np.minimum(counts, 2, out=counts)
        if at is not None:
            yield _bits(at, counts)

    def _bits(at: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([at]), pa.array([np.packbits(counts > 1).tobytes()])], ["part", "bits"])

    merged = (
        docs.select("text").mapInArrow(count, "part long, cells binary")
        .repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part long, bits binary")
    )
    bits = np.zeros(ROWS * width // 8, dtype=np.uint8)
    for number, found in merged.collect():
        bits[number * part // 8 : (number + 1) * part // 8] = np.frombuffer(found, np.uint8)
    return list(bits.reshape(ROWS, -1))


def _contains(pairs: np.ndarray, hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the hashes stand in a row of ``pairs`` together with their other half."""
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    at, end = (np.searchsorted(pairs[:, 0], hashes, side=side) for side in ("left", "right"))
    found = np.zeros(len(hashes), dtype=bool)
    # one step, unless different windows share half of their hash
    while len(open_ := np.flatnonzero(~found & (at < end))):
        found[open_] = pairs[at[open_], 1] == others[open_]
        at[open_] += 1
    return found


def drop_repeats(docs: DataFrame, window: int = WINDOW, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_words, spans, kept`` of every row of ``docs``: its text without repeated passages.

    A word goes if it is in a run of ``window`` words that also starts earlier: in a document with a
    smaller id, or before in the same text. ``spans`` has the first word and the word after the last
    of each cut, and ``kept`` the remaining words, joined by one space.

    Windows that the sketch rules out are unique. The others are grouped by a 128-bit hash to find the
    first document that has each. Rows that share an id don't repeat each other. Rows without an id come
    last, each as a document of its own. Null texts have no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_keys(docs, window, width))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # rows without an id are told apart by a number, which must be stored to stay the same
    unnamed = stored(texts.where("doc_id IS NULL").withColumn("number", F.monotonically_increasing_id()), "rows-without-id")
    rows = texts.where("doc_id IS NOT NULL").withColumn("number", F.lit(None).cast("long")).union(unnamed)

    def suspects(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        found = Windows(texts, window)
        maybe = np.ones(len(found.keys), dtype=bool)
        for bits, cells in zip(shared.value, _cells(found.keys, width)):
            maybe &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
        return found.words, found.starts[maybe], found.hashes[maybe], found.others[maybe]

    def first_in_text(words: Words, starts: np.ndarray, hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
        order = np.lexsort((starts, others, hashes, words.text[starts]))
        first = np.zeros(len(starts), dtype=bool)
        first[order[:1]] = True
        for column in (words.text[starts], hashes, others):
            first[order[1:]] |= column[order[1:]] != column[order[:-1]]
        return first

    def emit(batch: pa.RecordBatch) -> dict:
        words, starts, hashes, others = suspects(batch.column("text"))
        first = first_in_text(words, starts, hashes, others)
        row = pa.array(words.text[starts[first]])
        return {"hash": hashes[first].view(np.int64), "other": others[first].view(np.int64)} | {c: batch.column(c).take(row) for c in ("doc_id", "number")}

    owners = (
        map_texts(rows, emit, "hash long, other long, doc_id long, number long")
        .groupBy("hash", "other").agg(F.min("doc_id").alias("owner"), F.min("number").alias("unnamed"))
        .withColumn("unnamed", F.when(F.col("owner").isNull(), F.col("unnamed")))
    )
    # hashes and their other halves in turn
    pairs = F.flatten(F.collect_list(F.array("hash", "other")))
    owned = owners.groupBy("owner", "unnamed").agg(pairs.alias("own"))
    same = F.col("doc_id").eqNullSafe(F.col("owner")) & F.col("number").eqNullSafe(F.col("unnamed"))

    def cut(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text")
        words, starts, hashes, others = suspects(texts)
        first = first_in_text(words, starts, hashes, others)
        own = batch.column("own")
        spans, kept = [], []
        edges = np.searchsorted(starts, words.first)
        for k, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            low, high = edges[k], edges[k + 1]
            count = int(words.counts[k])
            listed = own[k].values
            mine = listed.to_numpy().view(np.uint64) if listed is not None else np.zeros(0, np.uint64)
            owns = _contains(mine.reshape(-1, 2), hashes[low:high], others[low:high])
            again = starts[low:high][~(first[low:high] & owns)] - words.first[k]
            parts = text.split()
            if len(again):
                change = np.zeros(count + 1, dtype=np.int64)
                np.add.at(change, again, 1)
                np.add.at(change, again + window, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans.append(np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))))
                parts = [parts[j] for j in np.flatnonzero(~gone).tolist()]
            else:
                spans.append([])
            kept.append(b" ".join(parts).decode())
        return {"doc_id": batch.column("doc_id"), "n_words": words.counts, "spans": spans, "kept": kept}

    return map_texts(
        rows.join(owned, same, "left").select("doc_id", "text", "own"), cut,
        "doc_id long, n_words long, spans array<bigint>, kept string",
    )
