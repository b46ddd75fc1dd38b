"""Small made-up corpora for the tests of text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"


def prose(rng: random.Random, count: int) -> str:
    """Made-up text of ``count`` words, with accents, line breaks and capitals."""
    words = ["the", "river", "Ärger", "stone", "élan", "green", "of", "light", "a", "market", "Wind", "seven"]
    return "".join(rng.choice(words) + rng.choice("abcdefghij") + rng.choice([" ", " ", " ", "\n", ".  "]) for _ in range(count))


def corpus(seed: int = 1, count: int = 40) -> list[tuple]:
    """Texts with shared passages, copies, near copies and odd rows: null, empty, one word, long,
    repeated rows, a null id and source, and columns with names that operators use themselves."""
    rng = random.Random(seed)
    passage = prose(rng, 90)
    texts: list[str | None] = []
    for k in range(count):
        text = prose(rng, rng.choice([3, 30, 120]))
        texts.append([text, text + passage, passage[:300] + text, text][k % 4])
    texts += [texts[1], texts[1].replace("river", "brook", 1), texts[5] * 2, None, "", " \n\t", "word", "ab " * 700]
    rows = [
        (k, t, ["en", None, "de"][k % 3], ["one", "two", "three", None, "one", "one"][k % 6], len(t or ""), "x", None)
        for k, t in enumerate(texts)
    ]
    return rows + [rows[2], rows[2], (None, texts[3], None, "two", 0, None, None), (None, None, None, None, None, None, None)]


def table(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
