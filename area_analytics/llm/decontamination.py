"""Finding passages of benchmarks in training documents, and removing them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.tables import filter_texts, map_texts
from area_analytics.llm.words import ALPHANUMERIC, Words

WINDOW = 10
# Benchmark text of one broadcast set; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 16 << 20


class Passages:
    """The word windows of some benchmark items, to look up the windows of documents in.

    A window is ``window`` consecutive words; an item with fewer words is one window.
    """

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.names = [name for name, _ in items]
        self.window = window
        self.words = words = self._words(pa.array([text for _, text in items], pa.large_string()))
        hashes, lengths = words.hashes(), np.minimum(words.counts, window)
        self.tables = []
        for n in np.unique(lengths[lengths > 0]).tolist():
            starts, found = words.sequences(hashes, n)
            own = lengths[words.text[starts]] == n
            order = np.argsort(found[own], kind="stable")
            self.tables.append((n, found[own][order], starts[own][order]))

    @staticmethod
    def _words(texts: pa.Array) -> Words:
        return Words(texts, ALPHANUMERIC, lower=True)

    def find(self, texts: pa.Array) -> tuple[Words, np.ndarray, list[set[str]]]:
        """The words of ``texts``, which of them are hit, and the items found in each text."""
        words = self._words(texts)
        hashes, edges = words.hashes(), np.zeros(len(words.starts) + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in range(len(words))]
        for n, known, places in self.tables:
            starts, found = words.sequences(hashes, n)
            first = np.searchsorted(known, found)
            met = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == found)
            for start, low in zip(starts[met].tolist(), first[met].tolist()):
                window, k = words.run(start, n), low
                while k < len(known) and known[k] == known[low]:
                    if self.words.run(places[k], n) == window:
                        edges[start] += 1
                        edges[start + n] -= 1
                        items[words.text[start]].add(self.names[self.words.text[places[k]]])
                    k += 1
        return words, np.cumsum(edges[:-1]) > 0, items


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Passages]:
    """The benchmark in sets of bounded size, each read when it is needed."""
    held, size, blocks = [], 0, 0
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    for item in items.toLocalIterator():
        held.append((item[0] or "", item[1]))
        size += len(item[1])
        if size >= BLOCK_BYTES:
            yield Passages(held, window)
            held, size, blocks = [], 0, blocks + 1
    if held or not blocks:
        yield Passages(held, window)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, spans, items`` of every row of ``docs``.

    ``spans`` has the runs of words that also stand in a window of ``benchmark``, as first word and
    word after the last, and ``items`` the ids of the items they come from, sorted as text. Words are
    runs of digits, letters a-z (in either case) and non-ASCII characters. Null texts have no words,
    and benchmark rows without text or words match nothing. Repeated rows each get their result.
    """
    marked = docs.select(
        F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("array<bigint>").alias("spans"), F.lit(None).cast("array<string>").alias("items"),
    )
    for passages in _blocks(benchmark, window):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def work(batch: pa.RecordBatch, shared=shared) -> dict:
            words, hit, items = shared.value.find(batch.column("text"))
            spans = []
            for low, high, before in zip(words.first, words.first[1:], batch.column("spans").to_pylist()):
                mask = np.zeros(high - low + 2, dtype=np.int8)
                mask[1:-1] = hit[low:high]
                for a, b in zip((before or [])[::2], (before or [])[1::2]):
                    mask[a + 1 : b + 1] = 1
                spans.append(np.flatnonzero(np.diff(mask)))
            names = [sorted(found.union(had or [])) for found, had in zip(items, batch.column("items").to_pylist())]
            return {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "n_words": words.counts,
                    "spans": spans, "items": names}

        marked = map_texts(marked, work, "doc_id long, text string, n_words long, spans array<bigint>, items array<string>")
    return marked.drop("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that contain a window of ``benchmark``; see ``contamination``."""
    for passages in _blocks(benchmark, window):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def clean(texts: pa.Array, shared=shared) -> Iterable[bool]:
            return [not items for items in shared.value.find(texts)[2]]

        docs = filter_texts(docs, clean)
    return docs


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text`` of every row of ``docs``, without the words hit and what stands between them."""
    for passages in _blocks(benchmark, window):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def work(batch: pa.RecordBatch, shared=shared) -> dict:
            words, hit, _ = shared.value.find(batch.column("text"))
            return {"doc_id": batch.column("doc_id"), "text": words.without(hit)}

        docs = map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, text string")
    return docs
