"""Ranked search against a plain computation of every document's score for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from area_analytics.llm import search as module
from area_analytics.llm.search import ItemTerms, search
from tests.llm.rows import corpus, table

ITEM = "item_id long, text string, doc_id string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(documents, items, best):
    counted = [(name, Counter(terms(text))) for name, text in documents]
    n = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    found = []
    for item in {name for name, _ in items}:
        own = {term for name, text in items if name == item for term in terms(text)}
        scores = []
        for name, c in counted:
            size = 10 + 90 * sum(c.values()) * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size))
                for t in own if t in c
            )
            scores += [(-score, name is not None, name or 0, name)] if score > 0 else []
        found += [(item, k + 1, row[3], -row[0]) for k, row in enumerate(sorted(scores, key=lambda r: r[:3])[:best])]
    return sorted(found, key=repr)


@pytest.mark.parametrize("block, chunk", [(1 << 20, 1 << 22), (1, 1)])
def test_search_equals_scoring_every_document(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(module, "BLOCK_BYTES", block)
    monkeypatch.setattr(module, "_CHUNK", chunk)
    rows = corpus(6)
    items = [
        (1, "The river, the RIVERa and a Stonec!", "x"), (2, rows[5][1][:200], None), (3, None, None), (4, " .,\n", None),
        (5, "élanb windd élanb", None), (None, "seveni word ab", None), (2, "market marketa ärgere Ärgere", None), (7, "nowhere", None),
    ]
    found = search(table(spark, rows), spark.createDataFrame(items, ITEM), best=4)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search([r[:2] for r in rows], [i[:2] for i in items], 4)


def test_terms_count_whole_words_only_also_next_to_each_other():
    found = ItemTerms([("a", "go going")]).count(pa.array(["go go GO-go outgoing going", "", "gone"], pa.large_string()))
    assert [column.tolist() for column in found] == [[0, 0], [0, 1], [4, 1]]


def test_empty_tables_find_nothing(spark):
    items = spark.createDataFrame([(1, "the river", None)], ITEM)
    assert search(table(spark, []), items).count() == 0
    assert search(table(spark, corpus(1)), items.limit(0)).count() == 0
