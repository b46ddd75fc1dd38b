"""Sorting suffixes that are spread over many tasks, without comparing known prefixes again."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RUN = "part int, shared array<int>, rests array<binary>, notes array<binary>"
# A task sorts so many bytes of suffixes at once.
RUN_BYTES = 16 << 20


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes ``a`` and ``b`` share, if they share ``known`` at least."""
    end, step = min(len(a), len(b)), 32
    while known < end and a[known : known + step] == b[known : known + step]:
        known, step = known + step, 2 * step
    if known >= end:
        return end
    while step > 1:
        step //= 2
        if a[known : known + step] == b[known : known + step]:
            known += step
    return min(known, end)


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted ``suffixes`` as what each shares with the one before, and its other bytes."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(suffixes, suffixes[1:]))][: len(suffixes)]
    return shared, [s[n:] for n, s in zip(shared, suffixes)]


def merged(runs: list[tuple[list[int], list[bytes], list]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge front-coded sorted runs with a loser tree: (shared with the one before, suffix, note).

    Each waiting suffix knows how much it shares with the last one that went out. Of two, the one that
    shares more is smaller; only if both share the same are bytes compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[bytes | None] = [None] * size
    shares, places = [0] * size, [-1] * size

    def advance(run: int) -> None:
        places[run] += 1
        if run < len(runs) and places[run] < len(runs[run][0]):
            shares[run] = runs[run][0][places[run]]
            heads[run] = (heads[run] or b"")[: shares[run]] + runs[run][1][places[run]]
        else:
            heads[run] = None

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser; the loser then knows what it shares with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        both = common_prefix(heads[a], heads[b], shares[a])
        winner, loser = (a, b) if heads[a][both : both + 1] <= heads[b][both : both + 1] else (b, a)
        shares[loser] = both
        return winner, loser

    for run in range(size):
        advance(run)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield shares[best], heads[best], runs[best][2][places[best]]
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def sorted_suffixes(rows: DataFrame, parts: int, work, schema: str) -> DataFrame:
    """``work`` on the sorted suffixes of each part; it gets what ``merged`` gives and returns batches.

    ``rows`` has the columns ``part`` (0 to ``parts`` - 1), ``suffix`` and ``note`` (bytes that go with
    it). Each task sorts its rows and sends every part a front-coded run; each part merges its runs.
    """

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("part", "suffix", "note"))):
                held.append(row)
                size += len(row[1]) + len(row[2])
                if size > RUN_BYTES:
                    yield runs(held)
                    held, size = [], 0
        yield runs(held)

    def runs(held: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        held.sort()
        found: dict[int, list] = {}
        for part, suffix, note in held:
            found.setdefault(part, []).append((suffix, note))
        coded = [front_coded([s for s, _ in own]) for own in found.values()]
        return pa.RecordBatch.from_arrays([
            pa.array(list(found), pa.int32()),
            pa.array([shared for shared, _ in coded], pa.list_(pa.int32())),
            pa.array([rests for _, rests in coded], pa.list_(pa.binary())),
            pa.array([[n for _, n in own] for own in found.values()], pa.list_(pa.binary())),
        ], ["part", "shared", "rests", "notes"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            for part, *run in zip(*(batch.column(c).to_pylist() for c in ("part", "shared", "rests", "notes"))):
                if part != at and held:
                    yield from work(merged(held))
                    held = []
                at = part
                held.append(tuple(run))
        if held:
            yield from work(merged(held))

    return (
        rows.select("part", "suffix", "note").mapInArrow(sort, _RUN)
        .repartition(parts, "part").sortWithinPartitions("part").mapInArrow(merge, schema)
    )
