"""Fingerprints and near duplicates, and benchmark passages, against plain computations."""

from __future__ import annotations

import random
import re
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from area_analytics.llm.components import connected_components, spanning
from area_analytics.llm.decontamination import contamination, cut_contaminated, drop_contaminated
from area_analytics.llm import minhash
from area_analytics.llm.minhash import fingerprints, likeness, marks, packed, smallest_hashes
from area_analytics.llm.simhash import drop_near_duplicates, near_duplicates, near_pairs, segments, simhash
from area_analytics.llm.words import Words, mix
from tests.llm.rows import corpus, table


def plain_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_is_the_majority_of_shingle_hashes():
    for row in corpus():
        assert simhash((row[1] or "").encode()) == plain_simhash(row[1] or "")


@pytest.mark.parametrize("distance", [1, 3, 4, 6])
def test_near_pairs_miss_no_pair(spark, distance):
    values = [0]
    for k in range(150):  # chains of prints a few bits apart
        values.append(values[-1] ^ (1 << (7 * k) % 63) ^ (1 << (11 * k) % 63) ^ (k % 5 == 0) * 0x5555)
    values = sorted(set(values))
    found = near_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance).distinct().collect()
    assert sorted(map(tuple, found)) == [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance]
    for count in (10, 10**6, 10**10):
        parts = segments(distance, count)
        assert sum(bits for _, bits, _ in parts) == 64 and sum(r + 1 for *_, r in parts) == distance + 1


def test_lookups_of_fingerprints_are_not_copied_to_all_tasks(spark):
    plan = near_pairs(spark.range(1000).toDF("fingerprint"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_reach_along_chains(spark):
    links = [(k, k + 1) for k in range(30)] + [(50, 49), (49, 70), (5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(k, 0) for k in range(1, 31)] + [(50, 49), (70, 49)]


def test_links_of_a_crowd_are_thinned_out(spark):
    crowd = [(a, b) for a in range(20) for b in range(a + 1, 20)] + [(30, 31)]
    kept = spanning(spark.createDataFrame(crowd, "a long, b long").coalesce(1))
    assert kept.count() == 20
    assert sorted(map(tuple, connected_components(kept).collect())) == [(k, 0) for k in range(1, 20)] + [(31, 30)]


def test_near_duplicates_name_the_smallest_id(spark):
    rows = corpus()
    found = near_duplicates(table(spark, rows)).collect()
    groups: list[list[tuple]] = []  # each row joins all groups that it is near to
    for doc_id, text, *_ in rows:
        row = (plain_simhash(text or ""), doc_id)
        near = [g for g in groups if any((row[0] ^ other).bit_count() <= 4 for other, _ in g)]
        groups = [g for g in groups if g not in near] + [[row, *(r for g in near for r in g)]]
    expected = [
        (i, f - (f >> 63 << 64), min((j for _, j in g if j is not None), default=None)) for g in groups for f, i in g
    ]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    kept = [r["doc_id"] for r in drop_near_duplicates(table(spark, rows)).collect()]
    assert set(kept) - {None} == {c for _, _, c in found if c is not None}
    assert near_duplicates(table(spark, [])).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    texts = [" ".join(f"{c}{k}" for k in range(30)) for c in "xyz"]
    rows = [(i, texts[t], *[None] * 5) for i, t in [(5, 0), (5, 0), (3, 0), (3, 0), (None, 0), (None, 1), (None, 1), (3, 2)]]
    kept = drop_near_duplicates(table(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(3, texts[0]), (None, texts[1]), (3, texts[2])], key=repr)


def test_columns_of_any_name_survive(spark):
    rows = table(spark, corpus()).withColumnRenamed("shard", "_row").withColumn("_row_", F.lit("mine"))
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns and kept.where("_row = 'x' OR _row IS NULL").where("_row_ = 'mine'").count() == kept.count()


def test_texts_without_spaces_are_compared_by_characters(spark):
    # made-up runs of characters
    rng = random.Random(9)
    first, other = ("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(1000)) for _ in range(2))
    edited = first[:500] + other[:500]
    texts = [first, first[:990] + other[:10], edited, other]
    prints = fingerprints(table(spark, [(k, t, *[None] * 5) for k, t in enumerate(texts)]))
    pairs = prints.where("doc_id = 0").toDF("a", "x").join(prints.toDF("b", "y")).select("b", likeness("x", "y")).collect()
    found = dict(map(tuple, pairs))
    assert found[0] == 1 and found[1] > 0.9 and 0.2 < found[2] < 0.45 and found[3] < 0.1


def test_only_long_words_are_parted_into_characters():
    # made-up texts: long words at both ends, next to each other across texts, and with characters of several bytes
    texts = ["x" * 40, "é" * 33 + " kurz 東京" + "\n" + "ab" * 20, "", " ", "z" * 32, "y" * 33 + "\t", "東" * 11, "end"]
    words = Words(pa.array(texts))
    minhash._part_long_words(words)
    expected = [
        [part for word in re.findall(r"[^\x20\x09-\x0D]+", text) for part in (word if len(word.encode()) > 32 else [word])]
        for text in texts
    ]
    assert [[w.decode() for w in words.run(a, n)] for a, n in zip(words.first, words.counts)] == expected
    assert words.text.tolist() == [k for k, parts in enumerate(expected) for _ in parts]


def test_many_short_texts_are_hashed_in_parts(monkeypatch):
    texts = pa.array([f"text {k}" for k in range(2500)])
    whole, sizes = packed(smallest_hashes(texts)), []
    monkeypatch.setattr(minhash, "smallest_hashes", lambda part: sizes.append(len(part)) or smallest_hashes(part))
    assert marks(texts) == whole
    assert max(sizes) <= 1000


def test_long_texts_are_hashed_in_parts(monkeypatch):
    texts = pa.array([" ".join(f"w{k * j}" for j in range(2000)) for k in range(60)] + ["", None, "long " * 100_000, "end"])
    whole, sizes = packed(smallest_hashes(texts.fill_null(""))), []
    monkeypatch.setattr(minhash, "smallest_hashes", lambda part: sizes.append((len(part), part.nbytes)) or smallest_hashes(part))
    assert marks(texts) == whole and marks(texts[:0]) == []
    assert all(rows == 1 or size < 300_000 for rows, size in sizes)  # only a text that is longer by itself takes more


def test_empty_bins_are_filled_from_the_first_full_one_that_they_try(monkeypatch):
    texts = ["", "word", "a b c d e f g", " ".join(f"w{k}" for k in range(40)), " ".join(f"w{k}" for k in range(900))]
    sparse = []
    monkeypatch.setattr(minhash, "densified", lambda low: sparse.append(low) or low)
    smallest_hashes(pa.array(texts))
    monkeypatch.undo()
    low, calls = sparse[0], []
    filled = minhash.densified(low)
    assert len(minhash.densified(low[:0])) == 0
    tried = lambda column, attempt: int(minhash.mix(np.array([column * 1_000_003 + attempt], dtype=np.uint64))[0]) % 512
    empty = np.uint64(2**64 - 1)
    for row, found in zip(low, filled):
        for column in range(0, 512, 7):
            first = next(at for at in count(1) if row[tried(column, at)] != empty)
            assert found[column] == (row[column] if row[column] != empty else row[tried(column, first)])
    monkeypatch.setattr(minhash, "mix", lambda values: calls.append(len(values)) or mix(values))
    minhash.densified(low)
    assert sum(calls) <= low.size  # no text needs one attempt after the other


def test_likeness_is_near_the_share_of_common_shingles(spark):
    rows = [r for r in corpus() if r[0] is not None and r[1]]
    shingles = {r[0]: {tuple(r[1].split()[k : k + 5]) for k in range(max(1, len(r[1].split()) - 4))} for r in rows}
    prints = fingerprints(table(spark, rows).dropDuplicates(["doc_id"]))
    pairs = prints.toDF("a", "x").join(prints.toDF("b", "y")).select("a", "b", likeness("x", "y")).collect()
    errors = [like - len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) for a, b, like in pairs]
    assert max(map(abs, errors)) < 0.15 and abs(sum(errors) / len(errors)) < 0.01
    nothing, blank, word = packed(smallest_hashes(pa.array(["", " \n", "word"])))
    assert nothing == blank != word and len(word) == 256


def plain_hits(text: str | None, items: dict[str, str | None], window: int):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, met = words(text), set(), set()
    for name, item in items.items():
        item = words(item)
        n = min(window, len(item))
        windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
        for k in range(len(own) - n + 1):
            if tuple(own[k : k + n]) in windows:
                hit |= set(range(k, k + n))
                met.add(name)
    return len(own), sorted(hit), sorted(met)


def test_contamination_finds_every_window(spark, monkeypatch):
    rows = corpus()
    items = {"10": rows[1][1][-200:].upper(), "9": rows[6][1], "7": "seven-word, ITEM", "3": None, "4": "", "5": "?!"}
    rows.append((99, "A seven word  item", *[None] * 5))
    bench = spark.createDataFrame([(int(k), v) for k, v in items.items()], "item_id long, text string")
    expected = sorted((repr(r[0]), *plain_hits(r[1], items, 6)) for r in rows)
    for size in (1 << 20, 50):  # one broadcast set, and several passes
        monkeypatch.setattr("area_analytics.llm.decontamination.BLOCK_BYTES", size)
        found = contamination(table(spark, rows), bench, 6).collect()
        spread = [(repr(i), n, [k for a, b in zip(s[::2], s[1::2]) for k in range(a, b)], m) for i, n, s, m in found]
        assert sorted(spread) == expected
        clean = drop_contaminated(table(spark, rows), bench, 6)
        assert clean.count() == sum(not e[2] for e in expected) and clean.columns == table(spark, []).columns
    cut = cut_contaminated(table(spark, rows), bench, 6).where("doc_id = 99").first()
    assert cut["text"] == "A "
    nothing = bench.where(F.lit(False))
    assert contamination(table(spark, rows), nothing).where("size(spans) > 0").count() == 0
