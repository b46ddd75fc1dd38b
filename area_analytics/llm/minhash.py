"""Small fingerprints of texts that tell how much two texts have in common."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from area_analytics.llm.tables import map_texts
from area_analytics.llm.words import Words, mix, slices

BINS = 512
# Low-order bits that are kept of each bin's smallest hash
BITS = 4
SHINGLE = 5
# A longer word, in bytes, counts as so many words of one character: scripts without spaces have such.
LONG = 32
# Texts that are hashed at once: each takes some 20 KB for its bins, however short it is.
ROWS = 1000
# Bytes of text that are hashed at once; the arrays for it take some 60 times as much memory.
HASHED_BYTES = 1 << 18
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def smallest_hashes(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """One-permutation MinHash: each text's smallest shingle hash in each of ``BINS`` bins.

    A shingle is ``shingle`` consecutive words; a shorter text is one shingle, and so is a text
    without words. Of words longer than ``LONG`` each character counts as a word. Each shingle is hashed
    once; the first bits choose the bin.
    """
    words = Words(texts)
    _part_long_words(words)
    hashes = words.hashes()
    starts, found = words.sequences(hashes, shingle)
    text = words.text[starts]
    low = np.full(len(words) * BINS, _EMPTY)
    np.minimum.at(low, text * BINS + (found >> np.uint64(64 - 9)).astype(np.int64), found)
    low = low.reshape(-1, BINS)
    for k in np.flatnonzero(words.counts < shingle):
        whole = b" ".join(words.run(words.first[k], words.counts[k]))
        value = mix(np.array([hash_bytes(whole)], dtype=np.uint64))
        low[k, int(value[0] >> np.uint64(64 - 9))] = value[0]
    return densified(low)


def _part_long_words(words: Words) -> None:
    """Take the characters of words that are longer than ``LONG`` as words."""
    long = np.flatnonzero(words.ends - words.starts > LONG)
    if not len(long):
        return
    edges = np.zeros(len(words.data) + 1, dtype=np.int8)
    edges[words.starts[long]] += 1
    edges[words.ends[long]] -= 1
    begins = (np.cumsum(edges[:-1], dtype=np.int8) > 0) & ((words.data & 0xC0) != 0x80)
    begins[words.starts] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(words.data))
    ends[np.searchsorted(starts, words.ends) - 1] = words.ends
    words.starts, words.ends = starts, ends
    words.first = np.searchsorted(starts, words.offsets)
    words.counts = np.diff(words.first)
    words.text = np.repeat(np.arange(len(words)), words.counts)


def hash_bytes(text: bytes) -> int:
    """A hash of a short text: its bytes as digits of a number, modulo 2**64."""
    value = len(text) + 1
    for byte in text:
        value = (value * 0x100000001B3 + byte + 1) & 0xFFFFFFFFFFFFFFFF
    return value


def _tried(column: np.ndarray, attempt: np.ndarray) -> np.ndarray:
    """The bin that an empty bin tries at the given attempt, from 1 on."""
    return (mix((column * 1_000_003 + attempt).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)


@lru_cache(maxsize=1)
def _first_attempts() -> np.ndarray:
    """For each bin, as a row, the attempt at which each empty bin first tries it; half a megabyte."""
    unmet = np.iinfo(np.uint16).max
    column = np.arange(BINS)
    first = np.full(BINS * BINS, unmet, dtype=np.uint16)
    start = 1
    while first.max() == unmet:
        attempt = np.arange(start, start + BINS)[:, None]
        at = _tried(column, attempt) * BINS + column
        np.minimum.at(first, at.ravel(), np.repeat(attempt.astype(np.uint16), BINS))
        start += BINS
    return first.reshape(BINS, BINS)


def densified(low: np.ndarray) -> np.ndarray:
    """Fill each empty bin from a full one (optimal densification, Shrivastava 2017).

    An empty bin tries bins in an order of its own, the same for every text, until it meets a full
    one, so texts with equal full bins fill their empty ones alike. A short text has few full bins and
    would need many attempts, so the attempt that succeeds is looked up.
    """
    full = low != _EMPTY
    first = _first_attempts()
    attempts = np.empty(low.shape, dtype=np.uint16)
    for k, bins in enumerate(full):
        attempts[k] = first[bins].min(axis=0)
    row, column = np.nonzero(~full)
    out = low.copy()
    out[row, column] = low[row, _tried(column, attempts[row, column])]
    return out


def packed(low: np.ndarray) -> list[bytes]:
    """The last ``BITS`` bits of every bin, two bins in a byte.

    The bin's number is hashed in first. Else copies of one hash, of which short texts have many,
    would agree by chance all together.
    """
    codes = (mix(low + np.arange(BINS, dtype=np.uint64)) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return [row.tobytes() for row in codes[:, ::2] << BITS | codes[:, 1::2]]


def marks(texts: pa.Array) -> list[bytes]:
    """The fingerprint of each text; up to ``ROWS`` texts, or ``HASHED_BYTES`` of text, are hashed at a time."""
    found = []
    for part in slices(pa.record_batch([texts], names=["text"]), limit=HASHED_BYTES):
        for k in range(0, len(part), ROWS):
            found += packed(smallest_hashes(part.column("text").slice(k, ROWS)))
    return found


def fingerprints(docs: DataFrame, columns: Sequence[str] = ("text",), keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and, for each text column, ``{column}_fingerprint`` of every row of ``docs``.

    Fingerprints have ``BINS * BITS / 8`` bytes whatever the text's length. Equal texts have equal
    ones. A null text counts as empty, and empty texts are like each other and unlike all others.
    """
    names = [f"{c}_fingerprint" for c in columns]

    def work(batch: pa.RecordBatch) -> dict:
        found = {n: marks(batch.column(c).fill_null("")) for n, c in zip(names, texts)}
        return found | {c: batch.column(c) for c in keep}

    kept = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep]
    texts = ["text", *(f"text_{k}" for k in range(1, len(columns)))]
    rows = docs.select(*keep, *(F.col(c).alias(t) for c, t in zip(columns, texts)))
    return map_texts(rows, work, ", ".join(kept + [f"{n} binary" for n in names]))


@pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The estimated share of shingles that two fingerprints' texts have in common, 0 to 1.

    Bins of unlike texts agree in ``BITS`` bits by chance once in ``2**BITS``; that is taken off.
    """
    if not len(a):
        return pd.Series([], dtype=float)
    differ = np.frombuffer(b"".join(a), np.uint8) ^ np.frombuffer(b"".join(b), np.uint8)
    equal = (((differ & 15) == 0).astype(np.int64) + (differ < 16)).reshape(len(a), -1).sum(axis=1) / BINS
    chance = 1 / (1 << BITS)
    return pd.Series(np.clip((equal - chance) / (1 - chance), 0.0, 1.0))
