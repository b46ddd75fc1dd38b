"""The whole pipeline over a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import corpus, prose, table


def test_pipeline_keeps_good_documents_once_and_mixes_them(spark, scratch):
    rng = random.Random(1)
    good = [prose(rng, 60) for _ in range(60)]
    poor = [" ".join(w.upper() + "!!" for w in prose(rng, 60).split()) for _ in range(30)]
    leaked = good[0] + " " + prose(rng, 30)
    texts = [*good, *poor, *good[1:9], leaked]
    rows = [(k, t, "en", "ab"[k % 2], len(t), None, None) for k, t in enumerate(texts)]
    odd = [(None, None, None, None, None, None, None), (500, "", "en", None, 0, None, None), *corpus()[-3:]]
    docs = table(spark, rows + odd)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, int(not 60 <= k < 90), 0) for k in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, good[0])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    left = {r["doc_id"] for r in found.collect()}
    assert not left & {0, *range(60, 90), *range(90, 99)}
    assert len(left & set(range(1, 60))) > 40


def test_pipeline_of_empty_tables_is_empty(spark, scratch):
    table(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
