"""Personal data in texts: mail and network addresses, card and phone numbers.

Patterns find what is written in full. A skip-chain conditional random field adds what they miss: a
number without its country code, say, where the same number stands in full elsewhere in the document.
Its nodes are the words with a digit or an @. Neighbouring nodes are linked, and so is each node with the
last one of the same digits or letters; linked nodes tend to have fitting labels.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.tables import map_texts
from area_analytics.llm.words import Words, slices

KINDS = ("email", "ip", "card", "phone")
# Documents that the field's weights are learned from, about, and features that get a weight, at most
SAMPLE_ROWS = 20_000
FEATURES = 20_000
# How sure the field must be of a span
CERTAIN = 0.8
# Messages go along all links so often.
ROUNDS = 20
# Seen counts are mixed with so many made-up ones that say nothing.
_PRIOR = 5.0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_DIGITS = re.compile(r"[0-9]")
_NO_DIGITS = re.compile(r"[^0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")
_MARKS = np.isin(np.arange(256), list(b"0123456789@"))

Span = tuple[int, int, int]


def _is_card(digits: str) -> bool:
    """12 to 19 digits with a right check digit (Luhn)."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _is_ip(text: str) -> bool:
    """Four numbers up to 255."""
    parts = [part.lstrip("0") for part in text.split(".")]
    return _IP.fullmatch(text) is not None and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def written_in_full(text: str) -> list[Span]:
    """``(start, kind, end)`` of what the patterns find, by start; kinds are numbered as in ``KINDS``."""
    found, after = [], 0
    for match in _DOMAIN.finditer(text):
        before = text[after : match.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            found.append((match.start() - local, 0, match.end()))
        after = match.end() if local else match.start() + 1
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m.group())]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(_NO_DIGITS.sub("", m.group()))]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGITS.sub("", m.group())) <= 15]
    return sorted(found)


class Nodes:
    """The words of some texts that have a digit or an @, with their features, links and known labels.

    Labels are 0 for none and 1 for the first of ``KINDS``, and so on.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        marks = np.concatenate([[0], np.cumsum(_MARKS[words.data])])
        at = np.flatnonzero(marks[words.ends] > marks[words.starts])
        letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        self.text = words.text[at]
        self.full: dict[int, list[Span]] = {}
        self.starts, self.ends, self.labels = (np.zeros(len(at), dtype=np.int64) for _ in range(3))
        self.words: list[str] = []
        self.features: list[tuple[str, str]] = []
        self.neighbours = np.flatnonzero((np.diff(at) == 1) & (np.diff(self.text) == 0))
        links, last = [], {}
        for k, (word, text) in enumerate(zip(at.tolist(), self.text.tolist())):
            if text not in self.full:
                self.full[text] = written_in_full(texts[text].as_py())
                last, spans, known = {}, self.full[text], 0
            whole = words.data[words.starts[word] : words.ends[word]].tobytes().decode("utf-8", "replace")
            start = int(letters[words.starts[word]] - letters[words.offsets[text]]) + len(whole) - len(whole.lstrip(_EDGES))
            core = whole.strip(_EDGES)
            self.starts[k], self.ends[k] = start, start + len(core)
            self.words.append(core)
            before = words.run(word - 1, 1)[0].decode("utf-8", "replace").strip(_EDGES).lower() if word > words.first[text] else ""
            self.features.append((_shape(core), f"after {before}"))
            while known < len(spans) and spans[known][2] <= start:
                known += 1
            self.labels[k] = max((kind + 1 for a, kind, b in spans[known : known + 8] if a < self.ends[k] and start < b), default=0)
            form = _form(core)
            if form in last:
                links.append((last[form], k))
            if form:
                last[form] = k
        self.same = np.array(links, dtype=np.int64).reshape(-1, 2)


def _shape(word: str) -> str:
    """A word with its digits as 9 and its letters as a; in words with letters every run counts once."""
    shape = _DIGITS.sub("9", word)
    short = _LETTERS.sub("a", shape)
    return (re.sub("9+", "9", short) if short != shape else shape)[:40]


def _form(word: str) -> str:
    """What words must share to be linked: the last seven digits, or all letters where there are some."""
    if _LETTERS.search(word):
        return word.lower() if len(word) >= 7 else ""
    return digits[-7:] if len(digits := _NO_DIGITS.sub("", word)) >= 7 else ""


@dataclass
class Field:
    """The weights (log potentials) of the random field; labels index their last axes."""

    prior: np.ndarray
    features: dict[str, np.ndarray]
    neighbours: np.ndarray
    same: np.ndarray

    def beliefs(self, nodes: Nodes) -> np.ndarray:
        """How likely each node has each label, by loopy belief propagation; known labels are fixed."""
        own = np.tile(self.prior, (len(nodes.text), 1))
        for k, names in enumerate(nodes.features):
            for name in names:
                if name in self.features:
                    own[k] += self.features[name]
        own[nodes.labels > 0] = -50.0
        own[nodes.labels > 0, nodes.labels[nodes.labels > 0]] = 0.0
        first = np.concatenate([nodes.neighbours, nodes.same[:, 0]])
        second = np.concatenate([nodes.neighbours + 1, nodes.same[:, 1]])
        weights = np.repeat([self.neighbours, self.same], [len(nodes.neighbours), len(nodes.same)], axis=0)
        source, target = np.concatenate([first, second]), np.concatenate([second, first])
        weights = np.concatenate([weights, weights.transpose(0, 2, 1)])
        message, total = np.zeros((len(source), len(self.prior))), own
        for _ in range(ROUNDS):
            back = np.roll(message, len(first), axis=0)
            sent = _log_sum((total[source] - back)[:, :, np.newaxis] + weights)
            message = (message + sent - sent.max(axis=1, keepdims=True)) / 2
            total = own.copy()
            np.add.at(total, target, message)
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)


def _log_sum(values: np.ndarray) -> np.ndarray:
    top = values.max(axis=1, keepdims=True)
    return (np.log(np.exp(values - top).sum(axis=1, keepdims=True)) + top)[:, 0]


def train(docs: DataFrame, rows: int = SAMPLE_ROWS) -> Field:
    """Learn a ``Field`` from what the patterns find in about ``rows`` of ``docs``, drawn by a hash.

    Each factor is fitted on its own (piecewise training): its weight says how much more often labels
    go with a feature, or with each other, than by chance. The ``FEATURES`` most frequent features count.
    """
    share = min(1.0, rows / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < int(share * (1 << 20))) if share < 1 else docs
    labels = len(KINDS) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], int] = defaultdict(int)
        for batch in batches:
            for part in slices(batch):
                nodes = Nodes(part.column("text"))
                known = nodes.labels.tolist()
                for label, names in zip(known, nodes.features):
                    for name in ("", *names):
                        counts[name, label] += 1
                for name, first, second in (
                    ("neighbours", nodes.neighbours, nodes.neighbours + 1), ("same", nodes.same[:, 0], nodes.same[:, 1])
                ):
                    for a, b in zip(nodes.labels[first].tolist(), nodes.labels[second].tolist()):
                        counts[name, a * labels + b] += 1
        yield pa.RecordBatch.from_arrays([
            pa.array([name for name, _ in counts], pa.string()), pa.array([label for _, label in counts], pa.int64()),
            pa.array(list(counts.values()), pa.int64()),
        ], ["name", "label", "n"])

    seen = drawn.select("text").mapInArrow(run, "name string, label long, n long")
    totals = seen.groupBy("name").agg(*(
        F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(str(k)) for k in range(labels * labels)
    ))
    ranked = totals.orderBy(F.desc(sum(F.col(str(k)) for k in range(labels))), "name")
    special = totals.where(F.col("name").isin("", "neighbours", "same"))
    found = {row[0]: np.array(row[1:], dtype=float) for row in ranked.limit(FEATURES).union(special).collect()}
    prior = found.pop("", np.zeros(labels * labels))[:labels]
    prior = (prior + _PRIOR * np.eye(labels)[0] + 0.1) / (prior.sum() + _PRIOR + 0.1 * labels)
    pairs = [found.pop(name, np.zeros(labels * labels)).reshape(labels, labels) for name in ("neighbours", "same")]
    pairs[1] = (pairs[1] + pairs[1].T) / 2
    features = {
        name: np.log((n[:labels] + _PRIOR * prior) / (n[:labels].sum() + _PRIOR) / prior) for name, n in found.items()
    }
    return Field(np.log(prior), features, *(_association(n, prior) for n in pairs))


def _association(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """How much more often than by chance two labels are linked, as a logarithm."""
    counts = counts + _PRIOR * np.diag(prior) + _PRIOR * np.outer(prior, prior)
    return np.log(counts * counts.sum() / np.outer(counts.sum(axis=1), counts.sum(axis=0)))


def _added(nodes: Nodes, beliefs: np.ndarray) -> Iterator[tuple[int, Span]]:
    """The text and the span of each piece of personal data that only the field finds.

    Neighbouring parts of a number are one span, up to its most digits, and a span must be whole: an
    address in range, a card number with a right check digit, or seven digits of a phone number.
    """
    label = np.where(beliefs.max(axis=1) >= CERTAIN, beliefs.argmax(axis=1), 0)
    label[nodes.labels > 0] = 0
    joined = set((nodes.neighbours + 1).tolist())
    k = 0
    while k < len(label):
        kind, end, digits = int(label[k]) - 1, k + 1, _NO_DIGITS.sub("", nodes.words[k])
        most = {2: 19, 3: 15}.get(kind, 0)
        while end < len(label) and end in joined and label[end] == label[k]:
            more = _NO_DIGITS.sub("", nodes.words[end])
            if len(digits) + len(more) > most:
                break
            digits, end = digits + more, end + 1
        whole = {0: "@" in nodes.words[k], 1: _is_ip(nodes.words[k]), 2: _is_card(digits), 3: 7 <= len(digits) <= 15}
        if whole.get(kind, False):
            yield int(nodes.text[k]), (int(nodes.starts[k]), kind, int(nodes.ends[end - 1]))
        k = end


def _find(texts: pa.Array, field: Field) -> list[list[tuple[int, int, int, bool]]]:
    """The spans of each text, and whether a pattern finds them."""
    nodes = Nodes(texts)
    spans: list[list[tuple[int, int, int, bool]]] = [[] for _ in range(len(texts))]
    for text, full in nodes.full.items():
        spans[text] = [(*span, True) for span in full]
    for text, span in _added(nodes, field.beliefs(nodes)):
        spans[text] = sorted([*spans[text], (*span, False)])
    return spans


def personal_data(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """``doc_id, kinds, starts, ends, in_full`` of every row of ``docs``.

    The lists describe the text's spans of personal data, by start: their kind (one of ``KINDS``), first
    character and the one after the last, and whether a pattern finds them or only ``field``, which is
    learned from ``docs`` unless it is given. Spans of different kinds may overlap.

    Null and empty texts have no spans. Repeated rows each get their result, an empty table gives none,
    and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field or train(docs))

    def work(batch: pa.RecordBatch) -> dict:
        spans = _find(batch.column("text"), shared.value)
        return {
            "doc_id": batch.column("doc_id"), "kinds": [[KINDS[kind] for _, kind, _, _ in own] for own in spans],
            "starts": [[start for start, _, _, _ in own] for own in spans],
            "ends": [[end for _, _, end, _ in own] for own in spans],
            "in_full": [[full for _, _, _, full in own] for own in spans],
        }

    return map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), work,
        "doc_id long, kinds array<string>, starts array<bigint>, ends array<bigint>, in_full array<boolean>",
    )


def masked(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """``doc_id, text`` of every row of ``docs``, with ``[email]`` and so on in place of personal data.

    Of overlapping spans the first gives its name. Null texts become empty; see ``personal_data``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field or train(docs))

    def work(batch: pa.RecordBatch) -> dict:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), _find(batch.column("text"), shared.value)):
            pieces, at = [], 0
            for start, kind, end, _ in spans:
                if start >= at:
                    pieces += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            out.append("".join([*pieces, text[at:]]))
        return {"doc_id": batch.column("doc_id"), "text": out}

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, text string")
