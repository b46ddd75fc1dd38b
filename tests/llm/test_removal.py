"""Removal of repeated passages, bytes and lines, against plain readings of the rules."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from area_analytics.llm.repeats import drop_repeated_bytes
from area_analytics.llm.substrings import drop_repeats
from area_analytics.llm.suffixes import common_prefix, front_coded, merged
from area_analytics.llm.templates import drop_templates
from area_analytics.llm.words import Words
from tests.llm.rows import corpus, table


def kept_of(items, starts, length):
    gone = [False] * len(items)
    for start in starts:
        gone[start : start + length] = [True] * length
    return [x for x, g in zip(items, gone) if not g]


def bag(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("length, crowd", [(40, 1000), (100, 1000), (100, 2)])
def test_repeated_bytes_match_a_count_of_all_strings(spark, seed, length, crowd):
    rows = corpus(seed)
    texts = [(r[1] or "").encode() for r in rows]
    counts = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    expected = [
        (r[0], len(t), bytes(kept_of(t, [k for k in range(len(t) - length + 1) if counts[t[k : k + length]] > 1], length)))
        for r, t in zip(rows, texts)
    ]
    found = drop_repeated_bytes(table(spark, rows), length, crowd).select("doc_id", "n_bytes", "kept").collect()
    assert bag((a, b, bytes(c)) for a, b, c in found) == bag(expected)


@pytest.mark.parametrize("width", [1 << 10, 1 << 20])
def test_repeated_passages_keep_the_first_whatever_the_sketch_holds(spark, width):
    # each id stands once here; a small sketch only leaves more windows to count
    rows = [r for k, r in enumerate(corpus(3)) if r[0] is not None and r[0] == k]
    seen, expected = set(), []
    for row in rows:
        words, starts = (row[1] or "").split(), []
        for k in range(len(words) - 7):
            window = tuple(words[k : k + 8])
            starts += [k] if window in seen else []
            seen.add(window)
        expected.append((row[0], len(words), " ".join(kept_of(words, starts, 8))))
    found = drop_repeats(table(spark, rows), 8, width).select("doc_id", "n_words", "kept").collect()
    assert bag(map(tuple, found)) == bag(expected)


def test_rows_with_the_same_id_do_not_repeat_each_other(spark):
    text = " ".join(f"w{k}" for k in range(12))
    rows = [(1, text) + (None,) * 5] * 2 + [(2, text) + (None,) * 5]
    found = drop_repeats(table(spark, rows), 5, 1 << 12).select("doc_id", "kept").collect()
    assert bag(map(tuple, found)) == [(1, text), (1, text), (2, "")]


def test_words_made_to_share_a_polynomial_hash_are_told_apart(spark):
    word, twin = "a", "b"
    for _ in range(11):
        word, twin = word + twin, twin + word
    own = Words(pa.array([f"{word} {twin}"], pa.large_string())).hashes()
    assert own[0] == own[1]
    texts = [" ".join([*(f"w{k}" for k in range(9)), last]) for last in (word, twin)]
    rows = [(k, text, *[None] * 5) for k, text in enumerate(texts)]
    found = drop_repeats(table(spark, rows), 10, 1 << 12).select("doc_id", "kept").collect()
    assert bag(map(tuple, found)) == bag(enumerate(texts))


def test_rows_without_an_id_repeat_each_other(spark):
    text, other = (" ".join(f"{c}{k}" for k in range(12)) for c in "wv")
    rows = [(None, text) + (None,) * 5] * 3 + [(None, other) + (None,) * 5, (2, other) + (None,) * 5]
    found = drop_repeats(table(spark, rows), 5, 1 << 12).select("doc_id", "kept").collect()
    assert bag(map(tuple, found)) == bag([(None, text), (None, ""), (None, ""), (None, ""), (2, other)])


def test_lines_of_a_template_go_and_others_stay(spark):
    # made-up log lines: a name and a number vary
    names = ["ann", "bob", "cy", "dee", "eve", "flo"]
    rows = [(k, f"own line {'xyzuvw'[k]} here\nuser 10{k} signed in as {n} from the office\n\nlast {n}", *[None] * 5)
            for k, n in enumerate(names)] + [(9, None, *[None] * 5), (10, "", *[None] * 5), (None, "user 7", *[None] * 5)]
    found = {r["doc_id"]: r for r in drop_templates(table(spark, rows), depth=2, documents=6, fixed=0.8).collect()}
    assert found[0]["kept"] == "own line x here\n\nlast ann" and found[0]["dropped"] == [1] and found[0]["n_lines"] == 3
    assert found[9]["kept"] == "" and found[10]["n_lines"] == 0 and found[None]["kept"] == "user 7"
    few = drop_templates(table(spark, rows), depth=2, documents=7, fixed=0.8).where("size(dropped) > 0")
    assert few.count() == 0


def kept_lines(spark, texts):
    rows = [(k, text, *[None] * 5) for k, text in enumerate(texts)]
    return {r["doc_id"]: r["kept"] for r in drop_templates(table(spark, rows)).collect()}


def test_templates_that_share_their_first_words_all_go(spark):
    # made-up notices of equal length and start, among more prose that starts the same
    name = lambda k: "".join("abcdefghij"[int(c)] for c in f"{k:03}")
    texts = [f"this page was written by {name(k)} for our readers" for k in range(12)]
    texts += [f"this page was last seen in {name(k)} by robots" for k in range(12)]
    texts += ["this page was made with love and green tea"] * 2
    texts += [f"this page was {' '.join(name(100 + 7 * k + j) for j in range(7))}" for k in range(40)]
    texts += ["\n".join(["this page was never meant to be so long"] * 50)]
    found = kept_lines(spark, texts)
    assert {k for k, kept in found.items() if not kept} == set(range(24))
    assert all(found[k] == texts[k] for k in range(24, len(texts)))


def test_a_line_in_enough_documents_goes_whatever_else_starts_alike(spark):
    same = "it was a pleasure to have you here today"
    texts = [f"own{'abcdefghijkl'[k]} text\n{same}" for k in range(12)]
    texts += [f"it was a {' '.join(f'{a}{b}' for b in 'qrstuv')}" for a in "abcdefghijklmnopqrstuvwxyz"]
    found = kept_lines(spark, texts)
    assert all(found[k] == texts[k].split("\n")[0] for k in range(12))


def test_short_lines_that_only_start_alike_stay(spark):
    texts = [f"It was a {word}" for word in "dream storm feast night shame start joke trap gift song test lie".split()]
    assert kept_lines(spark, texts) == dict(enumerate(texts))


def test_lines_of_copied_documents_stay(spark):
    rng = random.Random(8)
    lines = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(40)]
    near = ["\n".join([*lines[:k], lines[k] + " indeed", *lines[k + 1 :]]) for k in range(15)]
    texts = ["\n".join(lines)] * 12 + near
    assert kept_lines(spark, texts) == dict(enumerate(texts))


@pytest.mark.parametrize("drop", [drop_repeated_bytes, drop_repeats, drop_templates])
def test_an_empty_table_gives_an_empty_result(spark, drop):
    assert drop(table(spark, [])).count() == 0


def test_merged_runs_are_sorted_with_what_neighbours_share():
    runs = [sorted(t.encode() for t in part) for part in (["banana", "band", "b"], ["ban", "band", ""], ["zoo", "bandana"], [])]
    found = list(merged([(*front_coded(run), run) for run in runs]))
    everything = sorted(s for run in runs for s in run)
    assert [s for _, s, _ in found] == everything == [note for _, _, note in found]
    assert [n for n, _, _ in found][1:] == [common_prefix(a, b) for a, b in zip(everything, everything[1:])]
    assert common_prefix(b"x" * 1000 + b"a", b"x" * 1000 + b"b", 3) == 1000
