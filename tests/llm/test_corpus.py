"""Mixing, sharding and the classifiers."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from area_analytics.llm.labels import fit_logistic
from area_analytics.llm.mixing import Mix, fill, split_quotas, target_sizes
from area_analytics.llm.quality import drop_poor, quality
from area_analytics.llm.sharding import shuffled, write_shards
from area_analytics.llm.toxicity import maximal_segments, toxicity, train
from tests.llm.rows import corpus, prose, table


def test_targets_follow_weights_up_to_the_limit():
    assert target_sizes([100, 100, 100]) == pytest.approx([200.0, 500 / 3, 250 / 3])
    assert target_sizes([10, 1000, 1000, 0]) == pytest.approx([20, 1996.6667, 998.3333, 0], abs=0.01)
    assert target_sizes([]) == [] and target_sizes([0, 0]) == [0, 0]


def test_quotas_are_dealt_whole_and_evenly():
    dealt = split_quotas(np.array([70, 3, 0, 28]), 8, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == [70, 3, 0, 28] and set(dealt.sum(axis=1)) <= {12, 13}
    assert split_quotas(np.zeros(2, np.int64), 3, np.random.default_rng(1)).sum() == 0


def test_fill_comes_near_the_room():
    assert sorted(fill([(1, 50), (2, 30), (3, 15), (4, 5)], 52)) == [1]
    assert sum({1: 50, 2: 30, 3: 15}[k] for k in fill([(1, 50), (2, 30), (3, 15)], 47)) == 45


def test_mix_meets_targets_with_whole_documents(spark):
    rng = random.Random(4)
    rows = [(k, prose(rng, rng.randint(1, 40)), None, "abca"[k % 4], 0, None, None) for k in range(1500)] + corpus()
    docs = table(spark, rows)
    found = Mix(docs, shards=4).documents().collect()
    assert len(found) == len(rows)
    taken, target = Counter(), {}
    for row in found:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        taken[row["target"]] += row["taken"]
        target[row["target"]] = row["target"]
    for value in target:
        assert taken[value] == pytest.approx(value, abs=60)
    again = Mix(docs.repartition(5), shards=4)
    assert sorted(again.documents().collect(), key=repr) == sorted(found, key=repr)
    mixed = again.rows(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r["shards"]) for r in found)
    assert Mix(table(spark, [])).documents().count() == 0


@pytest.mark.parametrize("bucket", [500, 1 << 24])
def test_shards_hold_all_rows_evenly_in_new_order(spark, bucket):
    rows = corpus()
    found = shuffled(table(spark, rows), 4, bucket_bytes=bucket).collect()
    assert Counter((r["doc_id"], r["text"], r["size"]) for r in found) == Counter((r[0], r[1], r[6]) for r in rows)
    places = sorted((r["shard"], r["slot"]) for r in found)
    sizes = Counter(s for s, _ in places)
    assert places == [(s, k) for s in range(4) for k in range(sizes[s])] and max(sizes.values()) - min(sizes.values()) <= 1
    assert shuffled(table(spark, []), 4).count() == 0


def test_places_do_not_depend_on_the_order_of_arrival(spark):
    docs = table(spark, [(k, f"text {k}", *[None] * 5) for k in range(300)])
    places = [
        sorted((r["doc_id"], r["shard"], r["slot"]) for r in shuffled(rows, 3, bucket_bytes=2_000).collect())
        for rows in (docs, docs.orderBy(F.desc("doc_id")), docs.repartition(11, "text"))
    ]
    assert places[0] == places[1] == places[2] and places[0] != [(k, k % 3, k // 3) for k in range(300)]


def test_written_shards_read_back(spark, scratch):
    write_shards(table(spark, corpus()), f"{scratch}/shards", 3)
    assert spark.read.parquet(f"{scratch}/shards").groupBy("shard").count().count() == 3


def test_segments_are_those_of_an_exhaustive_search():
    rng = random.Random(2)
    for _ in range(200):
        scores = np.array([rng.choice([-3, -2, -1, 1, 2, 4]) for _ in range(12)], dtype=float)
        found, rest = maximal_segments(scores), [(0, 12)]
        expected = []
        while rest:  # the best segment, then the same on either side of it
            low, high = rest.pop()
            best = max(((scores[a:b].sum(), -(b - a), a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
            if best[0] > 0:
                expected.append((best[2], best[3], best[0]))
                rest += [(low, best[2]), (best[3], high)]
        assert sum(s for *_, s in found) == pytest.approx(sum(s for *_, s in expected))
        assert max((s for *_, s in found), default=0) == max((s for *_, s in expected), default=0)


def best_parts(scores, low, high):
    """The best segment between ``low`` and ``high``, then the same on either side of it."""
    if low >= high:
        return []
    best, a, b = max((scores[a:b].sum(), a, b) for a in range(low, high) for b in range(a + 1, high + 1))
    return [*best_parts(scores, low, a), (a, b), *best_parts(scores, b, high)] if best > 0 else []


def test_every_segment_is_found_in_one_pass():
    rng = np.random.default_rng(3)
    for size in (1, 9, 30):
        for _ in range(60):
            scores = rng.normal(-0.1, 1, size)
            assert [(a, b) for a, b, _ in maximal_segments(scores)] == best_parts(scores, 0, size)
    # mostly falling sums, as ordinary texts have; looking at every earlier segment again would take minutes
    start = time.monotonic()
    assert len(maximal_segments(np.tile([0.5, -1.0], 200_000))) == 200_000
    assert time.monotonic() - start < 20


def labelled_rows(rng: random.Random, bad) -> tuple[list, list]:
    rows, labels = [], []
    for k in range(400):
        text, marked = prose(rng, rng.randint(10, 80)), k % 5 == 0
        rows.append((k, bad(text, rng) if marked else text, "en", "abc"[k % 3], 0, None, None))
        labels.append((k, int(not marked), int(marked)))
    return rows, labels


def test_toxic_documents_are_found_among_held_out_ones(spark):
    # made-up insults
    insult = lambda text, rng: " ".join(w + rng.choice(["", " zorkface", " blethead"]) for w in text.split()) + " zorkface blethead"
    rows, labels = labelled_rows(random.Random(5), insult)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    docs = table(spark, rows + corpus()[-8:])
    model = train(docs, known.where("doc_id % 3 > 0"))
    found = {r["doc_id"]: r for r in toxicity(docs, model).collect() if r["doc_id"] is not None}
    right = [(found[k]["score"] >= 0.7) == bool(toxic) for k, _, toxic in labels if k % 3 == 0]
    assert sum(right) / len(right) > 0.95
    assert found[0]["spans"] and toxicity(docs, train(docs, known.limit(0))).where("score >= 0.7").count() == 0


def test_poor_documents_are_found_and_sites_count(spark):
    shout = lambda text, rng: " ".join(w.upper() + "!!" for w in text.split())
    rows, labels = labelled_rows(random.Random(6), shout)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    docs = table(spark, rows)
    found = {r["doc_id"]: r for r in quality(docs, known.where("doc_id % 3 > 0")).collect()}
    right = [(found[k]["score"] >= 0.5) == bool(good) for k, good, _ in labels if k % 3 == 0]
    assert sum(right) / len(right) > 0.95 and all(0 < r["host_rate"] < 1 for r in found.values())
    kept = drop_poor(docs, known)
    assert kept.columns == docs.columns and 310 <= kept.count() <= 330
    assert quality(table(spark, corpus()), known.limit(0)).count() == len(corpus())
    assert quality(table(spark, []), known).count() == 0


def test_poor_rows_go_by_themselves_whatever_their_ids(spark):
    shout = lambda text, rng: " ".join(w.upper() + "!!" for w in text.split())
    rng = random.Random(7)
    rows, labels = labelled_rows(rng, shout)
    good = prose(rng, 60)
    more = [(i, t, "en", "a", 0, None, "more") for i in (1000, None) for t in (good, shout(good, rng))]
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = drop_poor(table(spark, rows + more), known).where("size = 'more'").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1000, good), (None, good)], key=repr)


def test_logistic_fit_without_one_class_is_flat():
    weights, bias = fit_logistic(np.ones((3, 2)), np.zeros(3))
    assert not weights.any() and bias < 0
