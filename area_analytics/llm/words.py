"""Words of many texts as flat arrays, with hashes of every word and word sequence.

The Python tasks of this package take an Arrow batch of texts, cut it into slices of bounded size
and work on all words of a slice at once. A text's words never run into the next text's.

Hashes are polynomial: with ``P`` odd, the hash of the bytes ``[a, b)`` is a difference of two
running sums divided by ``P**a``, so hashes of all words, or of all sequences of n words, take one
pass whatever n is. They depend on nothing but the hashed bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that are worked on at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
SPACES = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
# Bytes of the words [^\x20\x09-\x0D]+
UNSPACED = ~SPACES
# Bytes of lower-case words of digits, a-z and every non-ASCII character
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
# Every byte with A-Z mapped to a-z
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=8)
def _byte_values(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed * 1000 + 7))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """P**0 .. P**size and the inverses of both, modulo 2**64."""
    up, down = np.full(size + 1, _BASE), np.full(size + 1, np.uint64(pow(int(_BASE), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:end]`` for each pair of ``starts`` and ``ends``."""
    size = 1 << max(10, int(len(values)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Texts:
    """Several texts as one array of bytes; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        raw = raw[offsets[0] : offsets[-1]]
        self.raw = raw
        self.data = LOWER[raw] if lower else raw
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def byte_values(self, seed: int = 0) -> np.ndarray:
        return _byte_values(seed)[self.data]


class Words(Texts):
    """The words of several texts: word k is ``data[starts[k]:ends[k]]``, in reading order, and
    text i has the words ``first[i]`` to ``first[i + 1]``. ``kind`` says which bytes make words."""

    def __init__(self, texts: pa.Array, kind: np.ndarray = UNSPACED, lower: bool = False):
        super().__init__(texts, lower)
        self.kind = kind
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = kind[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self)), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A hash of each word's bytes."""
        return range_hashes(self.byte_values(seed), self.starts, self.ends)

    def coded(self) -> tuple[np.ndarray, list[bytes]]:
        """A number for each word, the same for equal words only, and the word that each number stands for."""
        sizes = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int64)
        column = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self.starts), [None, pa.py_buffer(sizes), pa.py_buffer(self.data[self.kind[self.data]])]
        ).dictionary_encode()
        return column.indices.to_numpy(zero_copy_only=False).astype(np.int64), column.dictionary.to_pylist()

    def digests(self) -> np.ndarray:
        """Two hashes of each word, as two rows: together 128 bits (XXH3), which different words don't share."""
        codes, known = self.coded()
        found = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, known)), dtype=">u8").astype(np.uint64)
        return found.reshape(-1, 2).T[:, codes]

    def sequences(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of ``n`` words of one text starts, and its hash."""
        at = np.flatnonzero(np.arange(len(self.starts)) + n <= self.first[self.text + 1])
        return at, range_hashes(hashes, at, at + n)

    def run(self, k: int, n: int) -> list[bytes]:
        """``n`` words from word ``k`` on."""
        return [self.data[a:b].tobytes() for a, b in zip(self.starts[k : k + n], self.ends[k : k + n])]

    def without(self, cut: np.ndarray) -> list[str]:
        """The texts without the words that ``cut`` marks and what stands between two such words."""
        gone = np.zeros(len(self.data) + 1, dtype=np.int64)
        ends = self.ends.copy()
        joined = cut[:-1] & cut[1:] & (self.text[:-1] == self.text[1:])
        ends[:-1][joined] = self.starts[1:][joined]
        np.add.at(gone, self.starts[cut], 1)
        np.add.at(gone, ends[cut], -1)
        kept = np.cumsum(gone[:-1]) == 0
        return [
            self.raw[a:b][kept[a:b]].tobytes().decode("utf-8", "replace")
            for a, b in zip(self.offsets, self.offsets[1:])
        ]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts have up to ``limit`` bytes; null texts become empty."""
    at = batch.schema.get_field_index(column)
    texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
    batch = batch.set_column(at, column, texts)
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        base = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end
