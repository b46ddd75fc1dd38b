"""Stretches of a text that repeat themselves word by word, found with an enhanced suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.tables import map_texts
from area_analytics.llm.words import Words, mix

SHORTEST = 12
# Suffixes that are tested at once
_CHUNK = 1 << 21


def suffix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes of ``symbols`` in order, and the ranks of all suffixes by their first 1, 2, 4 ... symbols.

    Suffixes that agree so far share a rank; only those are sorted again (prefix doubling). Each
    list of ranks ends with -1, for the empty suffix.
    """
    size, width = len(symbols), 1
    order = np.argsort(symbols, kind="stable")
    rank = np.full(size + 1, -1)
    new = np.concatenate([[True], np.diff(symbols[order]) != 0])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    levels = [rank]
    while True:
        heads = rank[order]
        tied = np.concatenate([heads[1:] == heads[:-1], [False]])
        tied[1:] |= tied[:-1]
        places = np.flatnonzero(tied)
        if not len(places):
            return order, levels
        suffixes = order[places]
        key = heads[places] * (size + 1) + rank[np.minimum(suffixes + width, size)] + 1
        again = np.argsort(key)
        order[places] = suffixes = suffixes[again]
        new = np.concatenate([[True], np.diff(key[again]) != 0])
        rank = rank.copy()
        rank[suffixes] = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
        levels.append(rank)
        width *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many symbols each suffix of ``order`` shares with the one before; -1 first and after the last."""
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][a] == levels[k][b]
        a[same] += 1 << k
        b[same] += 1 << k
    return np.concatenate([[-1], b - order[1:], [-1]])


def _nearest(shared: np.ndarray, step: int) -> np.ndarray:
    """For each place the next one towards ``step`` with a smaller value (to the left: or an equal one)."""
    found = np.arange(len(shared)) + step
    found[[0, -1]] = 0, len(shared) - 1
    waiting = np.arange(1, len(shared) - 1)
    while len(waiting):
        met = shared[found[waiting]]
        waiting = waiting[met > shared[waiting] if step < 0 else met >= shared[waiting]]
        found[waiting] = found[found[waiting]]
    return found


def branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square (a stretch twice in a row) whose period ends right after it.

    The suffixes at a square's two halves part after exactly one period, so they lie on both sides
    of a border whose common prefix is the period. Each border of the suffix array splits its interval
    in two; the suffixes ``i`` of the smaller side are asked whether ``i + period`` or ``i - period``
    is on the other side. That takes n log n questions (Stoye and Gusfield, 2002, without a tree).
    """
    order, levels = suffix_ranks(symbols)
    shared = common_prefixes(order, levels)
    place, size = levels[-1], len(symbols)
    left, right = _nearest(shared, -1), _nearest(shared, 1)
    border = np.flatnonzero(shared > 0)
    left, right = left[border], right[border]
    smaller = border - left <= right - border
    count = np.where(smaller, border - left, right - border)
    first = np.where(smaller, left, border)
    low, high = np.where(smaller, border, left), np.where(smaller, right, border)
    ends = np.cumsum(count)
    starts, periods = [], []
    at = 0
    while at < len(border):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + _CHUNK, side="right")))
        own = np.repeat(np.arange(at, to), count[at:to])
        suffix = order[first[own] + np.arange(len(own)) - (ends[own] - count[own] - base)]
        period = shared[border[own]]
        for other, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
            inside = np.flatnonzero((other >= 0) & (other < size))
            where = place[other[inside]]
            met = inside[(where >= low[own[inside]]) & (where < high[own[inside]])]
            starts.append(start[met])
            periods.append(period[met])
        at = to
    return np.concatenate([*starts, []]).astype(np.int64), np.concatenate([*periods, []]).astype(np.int64)


def _same_before(symbols: np.ndarray, a: int, b: int) -> int:
    """How many symbols right before ``a`` equal those right before ``b``, which is larger."""
    same, step = 0, 16
    while True:
        size = min(step, a - same)
        differ = np.flatnonzero(symbols[a - same - size : a - same] != symbols[b - same - size : b - same])
        if len(differ):
            return same + size - 1 - int(differ[-1])
        same += size
        if size < step:
            return same
        step *= 2


def runs(symbols: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each longest stretch that repeats its first ``period`` symbols.

    It has that many symbols twice, and ``shortest`` in all, at least; the period is its smallest.
    """
    starts, periods = branching_squares(symbols)
    # A square is the end of its run; turning it to the left as far as it repeats gives the whole run.
    for back in range(1, shortest - 1):
        asked = starts - back
        short = 2 * periods + back <= shortest
        fits = ~short | ((asked >= 0) & (symbols[asked] == symbols[asked + periods]))
        starts, periods = starts[fits], periods[fits]
    order = np.lexsort((periods, starts + 2 * periods))
    found, end = [], -1
    for start, period in zip(starts[order].tolist(), periods[order].tolist()):
        if start + 2 * period != end:
            end, here = start + 2 * period, []
        if any(period % other == 0 and begin <= start for begin, other in here):
            continue
        begin = start - _same_before(symbols, start, start + period)
        here.append((begin, period))
        found.append((begin, end - begin, period))
    return sorted(found)


def _suspects(words: Words, codes: np.ndarray, shortest: int) -> np.ndarray:
    """Which texts have half of ``shortest`` words twice, as every text with a run has."""
    starts, found = words.sequences(mix(codes.astype(np.uint64)), (shortest + 1) // 2)
    text = words.text[starts]
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    twice = (text[1:] == text[:-1]) & (found[1:] == found[:-1])
    marked = np.zeros(len(words), dtype=bool)
    marked[text[1:][twice]] = True
    return marked


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The words of each text that ``kept`` marks, joined by one space."""
    last = np.full(len(words), -1)
    last[words.text[kept]] = np.flatnonzero(kept)
    starts, ends = words.starts[kept], words.ends[kept].copy()
    followed = np.flatnonzero(kept) != last[words.text[kept]]
    data = np.append(words.raw, np.uint8(0))
    data[ends[followed]] = 0x20
    ends[followed] += 1
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts] += 1
    np.subtract.at(edges, ends, 1)
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    sizes = np.concatenate([[0], np.cumsum(inside)])[words.offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(sizes), pa.py_buffer(data[inside]))


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id, n_words, starts, lengths, periods, kept`` of every row of ``docs``.

    The three lists describe the text's runs by start, then period: stretches of ``shortest`` words or
    more that repeat their first ``period`` words at least once in whole, and that no neighbouring
    word continues. Words are what white space parts, numbered from 0. ``kept`` has the words, joined by
    one space, without those that only repeat: every word of a run after its first period.

    A null or empty text has no words and keeps an empty text. Repeated rows each get their result, an
    empty table gives none, and other columns are not read. A text is worked on as a whole, in some
    200 bytes for each word of a text that repeats itself.
    """

    def work(batch: pa.RecordBatch) -> dict:
        words = Words(batch.column("text"))
        codes = words.coded()[0]
        chosen = _suspects(words, codes, shortest)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(words))]
        kept = np.ones(len(codes), dtype=bool)
        places = np.flatnonzero(chosen[words.text])
        if len(places):
            # The words of different texts count as different, so no repeat crosses a border.
            own = words.text[places] * (codes.max() + 1) + codes[places]
            for start, length, period in runs(np.unique(own, return_inverse=True)[1], shortest):
                first = places[start]
                text = words.text[first]
                found[text].append((int(first - words.first[text]), length, period))
                kept[first + period : first + length] = False
        columns = {name: [[run[k] for run in own] for own in found] for k, name in enumerate(("starts", "lengths", "periods"))}
        return columns | {"doc_id": batch.column("doc_id"), "n_words": words.counts, "kept": joined(words, kept)}

    lists = ", ".join(f"{name} array<bigint>" for name in ("starts", "lengths", "periods"))
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_texts(rows, work, f"doc_id long, n_words long, {lists}, kept string")
