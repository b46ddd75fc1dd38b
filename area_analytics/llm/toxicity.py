"""Finding toxic passages: runs of words that labelled toxic documents use more than others."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.labels import SAMPLE_ROWS, fit_logistic, labelled, sigmoid
from area_analytics.llm.tables import map_texts
from area_analytics.llm.words import ALPHANUMERIC, Words, range_hashes

# Bytes at the start of a word that make its stem
STEM = 4
# Documents that the stem's rate is worth for a word's, and the corpus's for a stem's
PRIOR = 4.0
# Taken off every word's log-odds, so that ordinary text has a falling sum
DRIFT = 1.0
# A passage is reported if so few like it are expected in an ordinary document of that length.
EXPECTED = 0.05


def _hashed(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    words = Words(texts, ALPHANUMERIC, lower=True)
    stems = range_hashes(words.byte_values(1), words.starts, np.minimum(words.ends, words.starts + STEM))
    return words, words.hashes(), stems


@dataclass
class Counts:
    """In how many toxic and other documents each hash (of a word or a stem) stands."""

    hashes: np.ndarray
    toxic: np.ndarray
    other: np.ndarray

    def rate(self, hashes: np.ndarray, prior: np.ndarray | float, own: np.ndarray | None) -> np.ndarray:
        """The posterior share of toxic documents among those with each hash (Dirichlet prior).

        ``own`` has the label of the document that each hash comes from if that was counted, too; it
        is left out then.
        """
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        toxic, other = self.toxic[at] * known, self.other[at] * known
        if own is not None:
            toxic, other = np.maximum(toxic - own, 0), np.maximum(other - (1 - own), 0)
        return (toxic + PRIOR * prior) / (toxic + other + PRIOR)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, sum) of ``scores``, in linear time.

    Ruzzo and Tompa, 1999: each segment's sum can't be raised by making it longer or shorter, and
    segments don't overlap. Only positive scores can start or end one, so the others are skipped. Each
    segment found so far knows the last one before it that starts from a lower sum, which spares
    looking at those between again.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []
    for k in np.flatnonzero(scores > 0).tolist():
        start, low, high = k, sums[k], sums[k + 1]
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        else:
            j = -1
        found.append((start, k + 1, low, high, j))
    return [(a, b, float(high - low)) for a, b, low, high, _ in found]


@dataclass
class Toxicity:
    """Word log-odds, and what the best passage of an ordinary document of n words scores.

    That maximum has an extreme-value distribution: ``scale * n * exp(-decay * s)`` passages with a
    score of ``s`` or more are expected. ``slopes`` and ``bias`` turn its logarithm, for the two best
    passages, into a probability.
    """

    words: Counts
    stems: Counts
    base: float
    decay: float = 1.0
    scale: float = 1.0
    slopes: np.ndarray = field(default_factory=lambda: np.zeros(2))
    bias: float = 0.0

    def passages(self, texts: pa.Array, labels: np.ndarray | None = None) -> tuple[Words, list[list]]:
        words, hashes, stems = _hashed(texts)
        own = None if labels is None else labels[words.text]
        rate = self.words.rate(hashes, self.stems.rate(stems, self.base, own), own)
        odds = np.log(rate / (1 - rate)) - np.log(self.base / (1 - self.base)) - DRIFT
        return words, [maximal_segments(odds[a:b]) for a, b in zip(words.first, words.first[1:])]

    def surprise(self, best: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Minus the logarithm of how many passages as good as ``best`` are expected in ``count`` words."""
        return self.decay * best - np.log(self.scale * np.maximum(count, 1))[:, np.newaxis]


def _best(segments: list[list]) -> np.ndarray:
    """The scores of each text's two best passages."""
    scores = [sorted((s for _, _, s in found), reverse=True)[:2] for found in segments]
    return np.array([found + [0.0] * (2 - len(found)) for found in scores]).reshape(-1, 2)


def _fit_extremes(best: np.ndarray, count: np.ndarray) -> tuple[float, float]:
    """``decay`` and ``scale`` of the extreme-value law that make the maxima ``best`` likeliest."""
    if not len(best) or not best.any():
        return 1.0, 1.0
    low, high = 0.05, 20.0
    for _ in range(60):
        decay = (low + high) / 2
        weight = np.maximum(count, 1) * np.exp(-decay * best)
        if 1 / decay - best.mean() + (best * weight).sum() / weight.sum() > 0:
            low = decay
        else:
            high = decay
    return decay, len(best) / float((np.maximum(count, 1) * np.exp(-decay * best)).sum())


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> Toxicity:
    """Fit on up to ``sample`` documents of ``docs`` that ``labels`` has (``doc_id, toxic``).

    Each document is scored without its own words' counts when the extreme-value law and the
    probability are fitted, so they hold for new documents.
    """
    fitted = labelled(docs, labels, "toxic", sample).select("label", "text")

    def count(batch: pa.RecordBatch) -> dict:
        words, hashes, stems = _hashed(batch.column("text"))
        label = batch.column("label").to_numpy()[words.text].astype(np.int64)
        rows = []
        for kind, found in ((0, hashes), (1, stems)):
            order = np.lexsort((words.text, found))
            text, found = words.text[order], found[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
            known, at = np.unique(found[new], return_inverse=True)
            toxic = np.bincount(at, label[order][new], len(known)).astype(np.int64)
            rows.append((np.full(len(known), kind), known.view(np.int64), toxic, np.bincount(at, minlength=len(known)) - toxic))
        return dict(zip(("kind", "hash", "toxic", "other"), map(np.concatenate, zip(*rows))))

    # as many rows as the labelled sample has words
    counts = (
        map_texts(fitted, count, "kind int, hash long, toxic long, other long")
        .groupBy("kind", "hash").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toArrow()
    )
    tables = []
    for kind in (0, 1):
        rows = counts.filter(pc.equal(counts["kind"], kind))
        hashes = rows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        columns = [hashes, *(rows[c].to_numpy().astype(np.float32) for c in ("toxic", "other"))]
        tables.append(Counts(*(c[order] if len(c) else np.zeros(1, c.dtype) for c in columns)))
    total, toxic = fitted.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    model = Toxicity(*tables, base=(toxic + 0.5) / (total + 1))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict:
        label = batch.column("label").to_numpy()
        words, segments = shared.value.passages(batch.column("text"), label)
        return {"label": label, "best": list(_best(segments)), "count": words.counts}

    rows = map_texts(fitted, score, "label int, best array<double>, count long").toArrow()
    best = rows["best"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    words, label = (rows[c].to_numpy().astype(float) for c in ("count", "label"))
    model.decay, model.scale = _fit_extremes(best[label == 0, 0], words[label == 0])
    model.slopes, model.bias = fit_logistic(model.surprise(best, words), label, ridge=0.01)
    return model


def toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """``doc_id, score, spans`` of every row of ``docs``: how likely it is toxic, and where.

    ``spans`` has the first word and the word after the last of each significant passage, best first.
    The score comes from the two best passages, weighed against what a text of that length has by chance.
    Null and empty texts have no passage and get the low score of that. Repeated rows get the same.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> dict:
        model = shared.value
        words, segments = model.passages(batch.column("text"))
        score = sigmoid(model.surprise(_best(segments), words.counts) @ model.slopes + model.bias)
        least = (np.log(model.scale * np.maximum(words.counts, 1)) - np.log(EXPECTED)) / model.decay
        spans = [
            [edge for a, b, s in sorted(found, key=lambda f: -f[2]) if s >= low for edge in (a, b)]
            for found, low in zip(segments, least)
        ]
        return {"doc_id": batch.column("doc_id"), "score": score, "spans": spans}

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_texts(rows, work, "doc_id long, score double, spans array<bigint>")
