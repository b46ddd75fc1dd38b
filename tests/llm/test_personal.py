"""Personal data: the patterns against plain ones, and what the random field adds."""

from __future__ import annotations

import random
import re

import pytest

from area_analytics.llm.personal import KINDS, masked, personal_data, train, written_in_full
from tests.llm.rows import corpus, table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_right(kind, text):
    digits = [int(d) for d in re.sub("[^0-9]", "", text)]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        odd = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(odd) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text) if is_right(kind, m.group())]
    return sorted(found)


def test_patterns_find_what_plain_ones_find():
    # made-up pieces of addresses and numbers
    pieces = ["a@b.c", "@", ".", "+", "1", "25", "%", "a", " ", "-", "(", ")", "é", "@x.y", "192.", "1.2.3.4", "4111 1111", "79927398713", "+1 "]
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        assert written_in_full(text) == plain(text)


@pytest.mark.parametrize("text", ["a" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "@x.y " * 200_000, "+1 " + "( " * 500_000])
def test_long_texts_take_no_more_than_one_pass(text):
    assert len(written_in_full(text)) <= len(text) // 8


# made up for the test: nobody has these numbers and addresses
FULL = "Call +1 (499) 555-6503 or mail jo@example.com."


@pytest.fixture(scope="module")
def field(spark):
    number = "+1 (4{0:02}) 555-1{0:02}3"
    text = f"In 19{{0:02}} word {{0}} {number} and x{{0}}@example.com {{0}}.5 or {number} again"
    rows = [(k, text.format(k), *[None] * 5) for k in range(90)]
    return train(table(spark, rows))


def test_a_number_written_in_full_marks_its_other_forms(spark, field):
    texts = [f"{FULL} Or 499 555-6503, é 4995556503. In 2016 were 12 of 3.5.", "In 4995556503 ways", None, ""]
    rows = [(k, text, *[None] * 5) for k, text in enumerate(texts)] + [(0, texts[0], *[None] * 5)]
    found = sorted((r["doc_id"], [(texts[r["doc_id"]][a:b], kind, full) for a, b, kind, full in zip(r["starts"], r["ends"], r["kinds"], r["in_full"])])
                   for r in personal_data(table(spark, rows), field).collect())
    assert found[0] == found[1] and found[2:] == [(1, []), (2, []), (3, [])]
    assert found[0][1][:2] == [("+1 (499) 555-6503", "phone", True), ("jo@example.com", "email", True)]
    assert [text for text, kind, full in found[0][1][2:] if kind == "phone" and not full] == ["499 555-6503", "4995556503"]
    assert len(found[0][1]) == 4


def test_masked_texts_name_the_kind_only(spark, field):
    rows = [(1, FULL, *[None] * 5), (2, None, *[None] * 5), (3, "nothing here", *[None] * 5)]
    assert sorted(map(tuple, masked(table(spark, rows), field).collect())) == [(1, "Call [phone] or mail [email]."), (2, ""), (3, "nothing here")]


def test_every_row_keeps_what_the_patterns_find(spark):
    rows = corpus(7) + [(70, FULL * 3, *[None] * 5)]
    got = [(r["doc_id"], [(a, KINDS.index(k), b) for a, k, b, full in zip(r["starts"], r["kinds"], r["ends"], r["in_full"]) if full])
           for r in personal_data(table(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted([(r[0], plain(r[1] or "")) for r in rows], key=repr)
    assert personal_data(table(spark, [])).count() == 0
