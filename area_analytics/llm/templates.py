"""Removing boilerplate lines: templates that recur across documents, filled in differently."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.simhash import near_duplicates
from area_analytics.llm.tables import broadcast_if_small, map_texts, stored
from area_analytics.llm.words import SPACES, Words, range_hashes

# Levels of the tree below the number of tokens: leading tokens that lines of a leaf have in common
DEPTH = 3
# Documents that a line or its template must stand in
DOCUMENTS = 10
# Share of a line's tokens after the leading ones that its template must fix
FIXED = 0.5
_FIELD = np.uint64(1)


class Lines:
    """The lines of some texts that have words, with their leaf in the tree.

    A leaf holds lines with as many tokens and the same first ``depth`` ones. A token with a digit is
    a field and equal to any other such.
    """

    def __init__(self, texts: pa.Array, depth: int = DEPTH):
        self.words = words = Words(texts)
        digits = np.concatenate([[0], np.cumsum((words.data >= 0x30) & (words.data <= 0x39))])
        self.tokens = np.where(digits[words.ends] > digits[words.starts], _FIELD, words.hashes())
        line = np.concatenate([[0], np.cumsum(words.data == 0x0A)])[words.starts]
        new = np.ones(len(line), dtype=bool)
        new[1:] = (line[1:] != line[:-1]) | (words.text[1:] != words.text[:-1])
        self.first = np.flatnonzero(new)
        self.ends = np.append(self.first[1:], len(line))
        self.text = words.text[self.first]
        counts = self.ends - self.first
        # hashes of sequences mix in how long they are
        lead = range_hashes(self.tokens, self.first, np.minimum(self.ends, self.first + depth))
        self.leaves = (lead * np.uint64(31) + counts.astype(np.uint64)).view(np.int64)
        self.hashes = range_hashes(self.tokens, self.first, self.ends).view(np.int64)


def _marks(rows: DataFrame, depth: int) -> DataFrame:
    """``doc, line, leaf, share``: each line of each text once, and its share of the text's words."""

    def work(batch: pa.RecordBatch) -> dict:
        lines = Lines(batch.column("text"), depth)
        order = np.lexsort((lines.hashes, lines.text))
        text, line = lines.text[order], lines.hashes[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
        first = np.flatnonzero(new)
        words = np.add.reduceat((lines.ends - lines.first)[order], first) if len(first) else first
        return {
            "doc": batch.column("doc").to_numpy()[text[first]], "line": line[first],
            "leaf": lines.leaves[order][first], "share": words / lines.words.counts[text[first]],
        }

    return stored(
        map_texts(rows.select("doc", "text"), work, "doc long, line long, leaf long, share double")
        .dropDuplicates(["doc", "line"]),
        "lines",
    )


def _templates(rows: DataFrame, counts: DataFrame, depth: int, documents: int, fixed: float) -> DataFrame:
    """``line, key``: the template that each line would follow, where its tokens are common enough.

    A template is what a line's most common tokens at their places in the leaf are: the share
    ``fixed`` of those after the leading ones, and no fewer than there are leading ones.
    """
    often = stored(counts.groupBy("leaf").agg(F.sum("n").alias("n")).where(F.col("n") >= documents), "recurring-leaves")

    def work(batch: pa.RecordBatch) -> dict:
        lines = Lines(batch.column("text"), depth)
        rest = lines.ends - lines.first - depth
        needed = np.maximum(depth, np.ceil(fixed * rest)).astype(np.int64)
        # where all tokens are needed, only equal lines follow the same template
        chosen = np.flatnonzero(needed < rest)
        chosen = chosen[np.unique(lines.hashes[chosen], return_index=True)[1]]
        tokens = [lines.tokens[a + depth : b].view(np.int64) for a, b in zip(lines.first[chosen], lines.ends[chosen])]
        return {"leaf": lines.leaves[chosen], "line": lines.hashes[chosen], "needed": needed[chosen], "tokens": tokens}

    lines = stored(
        map_texts(rows.select("text"), work, "leaf long, line long, needed int, tokens array<bigint>")
        .join(broadcast_if_small(often.select("leaf"), 8), "leaf").distinct(),
        "recurring-lines",
    )
    placed = lines.join(counts.select("line", "n"), "line").select("leaf", "line", "needed", "n", F.posexplode("tokens").alias("place", "token"))
    at = ["leaf", "place", "token"]
    common = stored(placed.groupBy(at).agg(F.sum("n").alias("times")).where(F.col("times") >= documents), "common-tokens")
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("times")).alias("rank"), "place", "token")))
    return (
        placed.drop("n").join(broadcast_if_small(common, 32), at)
        .groupBy("leaf", "line", "needed").agg(ranked.alias("tokens")).where("size(tokens) >= needed")
        .select("line", F.xxhash64("leaf", F.slice("tokens", F.lit(1), F.col("needed"))).alias("key"))
    )


def _recurring(marks: DataFrame, keys: DataFrame, documents: int) -> DataFrame:
    """``line``: the lines of ``keys`` whose key stands in ``documents`` different ``doc`` or more."""
    found = stored(
        marks.join(broadcast_if_small(keys, 16), "line").select("key", "doc").distinct()
        .groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= documents),
        "recurring-keys",
    )
    return stored(keys.join(broadcast_if_small(found.select("key"), 8), "key").select("line").distinct(), "boilerplate")


def _with_lines(marks: DataFrame, recurring: DataFrame) -> DataFrame:
    return marks.join(broadcast_if_small(recurring, 8), "line")


def boilerplate(rows: DataFrame, depth: int = DEPTH, documents: int = DOCUMENTS, fixed: float = FIXED) -> DataFrame:
    """``doc, line``: the boilerplate lines of each text of ``rows``, which has ``doc``, a hash of ``text``.

    A line is boilerplate if it stands in ``documents`` different documents or more, or if as many have
    lines of its template; a leaf of the tree can have any number of templates. Copies of a document
    count once, and so do near copies: those are looked for among the texts that would lose over half
    of their words, as no others could make each other's lines recur.
    """
    marks = _marks(rows, depth)
    counts = stored(marks.groupBy("line").agg(F.first("leaf").alias("leaf"), F.count("*").alias("n")), "line-counts")
    same = counts.where(F.col("n") >= documents).select("line", F.col("line").alias("key"))
    keys = stored(same.union(_templates(rows, counts, depth, documents, fixed)), "line-keys")
    recurring = _recurring(marks, keys, documents)
    emptied = stored(
        _with_lines(marks, recurring).groupBy("doc").agg(F.sum("share").alias("share")).where("share > 0.5").select("doc"),
        "emptied-documents",
    )
    if not emptied.isEmpty():
        texts = rows.join(broadcast_if_small(emptied, 8), "doc").select(F.col("doc").alias("doc_id"), "text")
        groups = stored(
            near_duplicates(texts).select(F.col("doc_id").alias("doc"), F.col("component_id").alias("group")).distinct(),
            "copied-documents",
        )
        once = marks.join(broadcast_if_small(groups, 16), "doc", "left").select("line", F.coalesce("group", "doc").alias("doc"))
        recurring = _recurring(once, keys.join(broadcast_if_small(recurring, 8), "line"), documents)
    return _with_lines(marks, recurring).select("doc", "line")


def drop_templates(docs: DataFrame, depth: int = DEPTH, documents: int = DOCUMENTS, fixed: float = FIXED) -> DataFrame:
    """``doc_id, n_lines, dropped, kept`` of every row of ``docs``: its text without boilerplate lines.

    Lines that recur in ``documents`` different documents or more go, also filled in differently; see
    ``boilerplate``. ``n_lines`` counts lines with words, ``dropped`` has the places of those dropped
    among them, and ``kept`` the other lines unchanged. Null texts have no lines.
    """
    rows = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("doc"), F.col("doc_id").cast("long"), "text")
    own = stored(
        boilerplate(rows, depth, documents, fixed).groupBy("doc").agg(F.collect_set("line").alias("lines")),
        "boilerplate-of-documents",
    )

    def cut(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text")
        found = Lines(texts, depth)
        edges = np.searchsorted(found.text, np.arange(len(texts) + 1))
        kept, dropped = texts.to_pylist(), [[] for _ in range(len(texts))]
        for k, known in enumerate(batch.column("lines")):
            if known.is_valid:
                gone = np.isin(found.hashes[edges[k] : edges[k + 1]], known.values.to_numpy())
                dropped[k] = np.flatnonzero(gone)
                flags = iter(gone.tolist())
                kept[k] = "\n".join(
                    line for line in kept[k].split("\n") if not _has_words(line) or not next(flags)
                )
        return {"doc_id": batch.column("doc_id"), "n_lines": np.diff(edges), "dropped": dropped, "kept": kept}

    return map_texts(
        rows.join(broadcast_if_small(own, 16 + 8 * F.size("lines")), "doc", "left").drop("doc"), cut,
        "doc_id long, n_lines long, dropped array<bigint>, kept string",
    )


_BLANK = bytes(np.flatnonzero(SPACES).tolist()).decode()


def _has_words(line: str) -> bool:
    return bool(line.strip(_BLANK))
