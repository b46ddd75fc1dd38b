"""Runs of repeated words, against a plain search for every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from area_analytics.llm.periods import periodic_runs, runs
from area_analytics.llm.queries import run_summary
from tests.llm.rows import corpus, table


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= max(shortest - period, period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_search_for_every_period():
    rng = random.Random(3)
    for _ in range(600):
        symbols = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(1, 60))]
        unit = [rng.randrange(3) for _ in range(rng.randint(1, 9))]
        symbols += (unit * 12)[: rng.choice([0, rng.randint(1, 70)])]
        shortest = rng.choice([2, 5, 12])
        assert runs(np.array(symbols), shortest) == plain_runs(symbols, shortest)


def test_each_row_gets_its_runs_and_what_is_left(spark):
    again = " ".join(["left  right\tleft\nup"] * 5)
    rows = corpus(4) + [(k, text, *[None] * 5) for k, text in [(90, again), (91, again + " end " + again), (92, "so " * 30_000)]]
    expected = []
    for row in rows:
        words = (row[1] or "").split()
        # a single repeated word would take the plain search too long
        found = plain_runs(words, 12) if len(words) < 5000 else [(0, len(words), 1)]
        gone = {k for start, length, period in found for k in range(start + period, start + length)}
        expected.append((row[0], len(words), found, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = periodic_runs(table(spark, rows)).collect()
    got = [(r["doc_id"], r["n_words"], list(zip(r["starts"], r["lengths"], r["periods"])), r["kept"]) for r in got]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(len(found) for _, _, found, _ in expected) > 5


def test_the_summary_names_the_longest_run(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = [(1, "a b c " * 4 + "x " * 12 + "y " * 12, *[None] * 5), (2, None, *[None] * 5)]
    found = {r["doc_id"]: tuple(r)[1:] for r in run_summary(table(spark, rows)).collect()}
    assert found[1] == (3, 0, 12, 3, 4000, digest("0,12,3\n12,12,1\n24,12,1\n"), digest("a b c x y"))
    assert found[2] == (0, None, None, None, None, digest(""), digest(""))


def test_an_empty_table_gives_no_rows(spark):
    assert periodic_runs(table(spark, [])).count() == 0
