"""Ranking documents for many queries at once, by one scan of their texts for the queries' words."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from area_analytics.llm.words import ALPHANUMERIC, LOWER, Words, slices

BEST = 10
# Text of the items that are searched for in one scan; more items take several scans.
BLOCK_BYTES = 1 << 20
# Terms of items that are added up at once
_CHUNK = 1 << 22
# Every byte in lower case, and a space for bytes that part terms
_GUARDED = np.where(ALPHANUMERIC[LOWER], LOWER, 0x20).astype(np.uint8)


class ItemTerms:
    """The terms of some items, and an automaton that finds them all in one pass over a text.

    Each pattern is a term between two spaces, and texts have spaces for all that isn't part of a
    term, so a term is never found inside a longer one. Items that share a name are one item.
    """

    def __init__(self, items: Iterable[tuple[str | None, str]]):
        terms: dict[str, set[int]] = {}
        names: dict[str | None, int] = {}
        for name, text in items:
            item = names.setdefault(name, len(names))
            for term in guarded(pa.array([text], pa.large_string()))[0].split():
                terms.setdefault(term, set()).add(item)
        self.names = list(names)
        self.items = np.array([item for own in terms.values() for item in sorted(own)], dtype=np.int64)
        self.first = np.cumsum([0, *(len(own) for own in terms.values())])
        self.automaton = ahocorasick.Automaton()
        for k, term in enumerate(terms):
            self.automaton.add_word(f" {term} ", k)
        self.automaton.make_automaton()

    def __len__(self) -> int:
        """The number of terms."""
        return len(self.first) - 1

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each pair of a text and a term that it has, and how often."""
        found = []
        if len(self):
            for k, text in enumerate(guarded(texts)):
                terms = np.fromiter((term for _, term in self.automaton.iter(text)), np.int64)
                found.append(terms + k * len(self))
        pairs, often = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
        return pairs // max(len(self), 1), pairs % max(len(self), 1), often


def guarded(texts: pa.Array) -> list[str]:
    """The texts in lower case (A-Z only), with a space for all between terms and at both ends."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    data = _GUARDED[words.raw]
    return [f" {data[a:b].tobytes().decode('utf-8', 'replace')} " for a, b in zip(words.offsets, words.offsets[1:])]


def _lengths(texts: pa.Array) -> np.ndarray:
    return Words(texts, ALPHANUMERIC, lower=True).counts


def _blocks(items: DataFrame) -> Iterator[ItemTerms]:
    """The items in sets of bounded size; rows of one item are never parted."""
    held, size = [], 0
    rows = items.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("name"), "text")
    for name, text in rows.orderBy("name").toLocalIterator():
        if size >= BLOCK_BYTES and name != held[-1][0]:
            yield ItemTerms(held)
            held, size = [], 0
        held.append((name, text))
        size += len(text)
    yield ItemTerms(held)


def _statistics(docs: DataFrame, shared) -> tuple[int, int, np.ndarray]:
    """The number of documents with terms, the number of their terms, and of documents with each item term."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        total = np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                lengths = _lengths(part.column("text"))
                total[-2:] += np.count_nonzero(lengths), lengths.sum()
                np.add.at(total, terms.count(part.column("text"))[1], 1)
        kept = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(total[kept])], ["term", "count"])

    counts = docs.select("text").mapInArrow(run, "term long, count long").groupBy("term").agg(F.sum("count").alias("count"))
    found = counts.toArrow()
    total = np.zeros(len(shared.value) + 2, dtype=np.int64)
    total[found.column("term").to_numpy()] = found.column("count").to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def _first(items: np.ndarray, scores: np.ndarray, ids: np.ndarray, known: np.ndarray, best: int) -> np.ndarray:
    """Which rows are among the ``best`` of their item."""
    order = np.lexsort((ids, known, -scores, items))
    new = np.concatenate([[True], np.diff(items[order]) != 0])[: len(order)]
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[rank < best]


def _scored(docs: DataFrame, shared, weights: np.ndarray, documents: int, length: int, best: int) -> DataFrame:
    """Each task's ``best`` documents for each item: ``item_id, doc_id, score``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        # the rows held (item, score, doc_id, whether there is one), and the score to reach for each item
        held = [np.zeros(0, np.int64)] * 4
        least = np.ones(len(terms.names), dtype=np.int64)
        rows = max(1, _CHUNK // max(len(terms.items), 1))
        for batch in batches:
            for part in (part.slice(k, rows) for part in slices(batch) for k in range(0, len(part), rows)):
                scores = _scores(part.column("text"), terms, weights, documents, length)
                text, item = np.nonzero(scores >= least)
                ids = part.column("doc_id")
                known = ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
                ids = ids.fill_null(0).to_numpy()
                held = [np.concatenate(both) for both in zip(held, (item, scores[text, item], ids[text], known[text]))]
                held = [column[chosen] for chosen in [_first(*held, best)] for column in held]
                full = np.flatnonzero(np.bincount(held[0], minlength=len(least)) == best)
                lowest = np.searchsorted(held[0], full, side="right") - 1
                least[full] = held[1][lowest]
        yield pa.RecordBatch.from_arrays([
            pa.array([terms.names[k] for k in held[0]], pa.string()),
            pa.array(held[2], mask=held[3] == 0), pa.array(held[1]),
        ], ["item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "item_id string, doc_id long, score long")


def _scores(texts: pa.Array, terms: ItemTerms, weights: np.ndarray, documents: int, length: int) -> np.ndarray:
    """The score of each text (row) for each item (column)."""
    text, term, often = terms.count(texts)
    size = 10 + 90 * _lengths(texts)[text] * documents // max(length, 1)
    value = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * size))
    scores = np.zeros(len(texts) * len(terms.names), dtype=np.int64)
    shares = terms.first[term + 1] - terms.first[term]
    pair = np.repeat(np.arange(len(term)), shares)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(shares) - shares, shares) + terms.first[term][pair]
    np.add.at(scores, text[pair] * len(terms.names) + terms.items[place], value[pair])
    return scores.reshape(len(texts), -1)


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of ``docs`` for each item's text.

    Terms are runs of digits, letters and non-ASCII characters; A-Z count as a-z. Documents score for each
    different term of the item that they have: more for a rare term, and for one that is frequent in a short
    text (BM25, in whole numbers). Only scores above 0 count; equal ones go by ascending ``doc_id``,
    null first.

    One scan counts how many documents have each term; a second one scores every document for every item,
    and each task keeps its best. Items are taken ``BLOCK_BYTES`` of text at a time. Null texts have no
    terms. Items without terms find nothing, rows with the same ``item_id`` are one item, and repeated
    documents each take a rank. An empty table on either side gives no rows; other columns are not read.
    """
    spark, found = docs.sparkSession, []
    for terms in _blocks(items):
        shared = spark.sparkContext.broadcast(terms)
        documents, length, holding = _statistics(docs, shared)
        weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64
        )
        found.append(_scored(docs, shared, weights, documents, length, best))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    order = [F.desc("score"), F.asc("doc_id")]
    # Many tasks bring their best for one item, so groups of them are ranked first.
    rows = rows.withColumn("group", F.spark_partition_id() % 64)
    for keys in (["item_id", "group"], ["item_id"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return rows.select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", "doc_id", "score")
