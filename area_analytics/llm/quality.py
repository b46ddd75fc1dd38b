"""Classifying documents by quality from their own style and the sites they come from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.labels import SAMPLE_ROWS, fit_logistic, labelled, sigmoid
from area_analytics.llm.tables import broadcast_if_small, map_texts, numbered, stored
from area_analytics.llm.words import Words

# Kinds of bytes: other ASCII, white space, digits, upper and lower case, sentence marks, non-ASCII
_KINDS = np.zeros(256, dtype=np.int64)
_KINDS[list(b" \t\n\r\x0b\x0c")] = 1
_KINDS[list(b"0123456789")] = 2
_KINDS[0x41:0x5B] = 3
_KINDS[0x61:0x7B] = 4
_KINDS[list(b".,;:?'\"-")] = 5
_KINDS[0x80:] = 6

FEATURES = 49 + 4


def style(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text: how often kinds of bytes follow each other, and repetition."""
    words = Words(texts)
    kinds, owner = _KINDS[words.data], np.repeat(np.arange(len(words)), np.diff(words.offsets))
    same = owner[:-1] == owner[1:]
    pairs = np.bincount((owner[:-1] * 49 + kinds[:-1] * 7 + kinds[1:])[same], minlength=49 * len(words))
    pairs = pairs.reshape(-1, 49) / np.maximum(1, np.diff(words.offsets))[:, np.newaxis]
    hashes, count = words.hashes(), np.maximum(1, words.counts)
    echo = np.bincount(words.text[1:][(hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])], minlength=len(words))
    order = np.lexsort((hashes, words.text))
    ranked, text = hashes[order], words.text[order]
    again = np.bincount(text[1:][(ranked[1:] == ranked[:-1]) & (text[1:] == text[:-1])], minlength=len(words))
    length = np.diff(words.offsets) / count
    shape = np.column_stack([echo / count, again / count, np.log1p(words.counts), np.log1p(length)])
    return np.hstack([np.sqrt(pairs), shape])


def _logit(p: Column) -> Column:
    return F.log(p) - F.log(1 - p)


def quality(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", sample: int = SAMPLE_ROWS,
    name: str = "doc_id",
) -> DataFrame:
    """``doc_id, evidence, host_rate, path_rate, score`` of every row of ``docs``.

    ``evidence`` is what a logistic regression on the text's style says alone: the chance that the
    document is good. It is fitted on up to ``sample`` rows of ``labels`` (``doc_id, quality``).
    ``host_rate`` is the posterior share of good documents at the document's ``host``, shrunk toward
    the share in the whole corpus, and ``path_rate`` that of the host's ``path``, shrunk toward the
    host's; both leave the document itself out. How strongly they are shrunk is estimated from how
    much sites differ (empirical Bayes), so sites with few documents tell little. ``score`` weighs the
    evidence against the path's rate instead of the corpus's.

    Rows are reported by the column ``name``, a whole number, as ``doc_id``.
    Null and empty texts are judged as texts without words; rows with a null host or path form a site
    of their own. Repeated rows count each. Without labels all evidence is one half.
    """
    fitted = labelled(docs, labels, "quality", sample)

    def features(batch: pa.RecordBatch) -> dict:
        return {"label": batch.column("label"), "style": list(style(batch.column("text")))}

    rows = map_texts(fitted.select("label", "text"), features, "label int, style array<double>").toArrow()
    known = rows["style"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    centre, spread = (known.mean(axis=0), known.std(axis=0) + 0.01) if len(known) else (0.0, 1.0)
    weights, bias = fit_logistic((known - centre) / spread, rows["label"].to_numpy().astype(float))

    def work(batch: pa.RecordBatch) -> dict:
        evidence = sigmoid((style(batch.column("text")) - centre) / spread @ weights + bias)
        return {c: batch.column(c) for c in ("doc_id", "host", "path")} | {"evidence": np.clip(evidence, 1e-6, 1 - 1e-6)}

    texts = docs.select(
        F.col(name).cast("long").alias("doc_id"), "text", F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path")
    )
    marked = stored(map_texts(texts, work, "doc_id long, host string, path string, evidence double"), "quality-evidence")
    return _with_sites(marked)


def _strength(sites: DataFrame, mean: Column) -> float:
    """How many documents the level above is worth, from the spread of site rates around ``mean``.

    The spread that is left after what chance explains in sites of that many documents is real.
    """
    gap = F.pow(F.col("good") / F.col("count") - mean, 2)
    chance = mean * (1 - mean)
    totals = sites.where("count > 1").agg(
        F.sum(F.col("count") * gap), F.sum(chance), F.sum(F.col("count") * chance)
    ).first()
    if not totals[2]:
        return 100.0
    real = max(totals[0] - totals[1], 0.0) / totals[2]
    return float(np.clip(1 / max(real, 1e-6) - 1, 1.0, 10_000.0))


def _with_sites(marked: DataFrame) -> DataFrame:
    paths = stored(marked.groupBy("host", "path").agg(F.count("*").alias("count"), F.sum("evidence").alias("good")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("count").alias("count"), F.sum("good").alias("good"))
    count, good = paths.agg(F.sum("count"), F.sum("good")).first()
    mean = F.lit((good or 0.0) / count if count else 0.5)
    above = _strength(hosts, mean)
    hosts = hosts.select(
        F.col("host").alias("at_host"), F.col("count").alias("host_count"), F.col("good").alias("host_good"),
        ((F.col("good") + above * mean) / (F.col("count") + above)).alias("host_mean"),
    )
    sites = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("at_host"))).drop("at_host"), "sites")
    within = _strength(sites, F.col("host_mean"))
    sites = sites.withColumnsRenamed({"host": "at_host", "path": "at_path"})
    host_rate = (F.col("host_good") - F.col("evidence") + above * mean) / (F.col("host_count") - 1 + above)
    path_rate = (F.col("good") - F.col("evidence") + within * F.col("host_rate")) / (F.col("count") - 1 + within)
    here = F.col("host").eqNullSafe(F.col("at_host")) & F.col("path").eqNullSafe(F.col("at_path"))
    odds = _logit(F.col("evidence")) + _logit(F.col("path_rate")) - _logit(mean)
    return (
        marked.join(broadcast_if_small(sites, 200), here)
        .withColumn("host_rate", host_rate).withColumn("path_rate", path_rate)
        .select("doc_id", "evidence", "host_rate", "path_rate", (1 / (1 + F.exp(-odds))).alias("score"))
    )


def drop_poor(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose ``quality`` score is below ``least``, whatever their ids."""
    rows, row = numbered(docs)
    poor = stored(quality(rows, labels, name=row).where(F.col("score") < least).select(F.col("doc_id").alias(row)), "poor")
    return rows.join(broadcast_if_small(poor, 16), row, "left_anti").select(docs.columns)
