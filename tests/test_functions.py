"""Column functions: population parsing, CSV splitting and null tokens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from area_analytics.functions import null_if_token, parse_int32, split_csv_line, strip_line_marks
from area_analytics.operators.cleaning import cast_int

POPULATION_TEXTS = [
    ("5581", 5581),
    ("500.9", 500),
    ("12.7", 12),
    ("-12.7", -12),
    ("12e3", 12000),
    ("1.5E2", 150),
    (" 0012 ", 12),
    ("\t42\n", 42),
    ("\r\x0b\f7 ", 7),
    (" -5 ", -5),
    ("-0", 0),
    ("000000001", 1),
    ("999999999", 999999999),
    ("1234567890", 1234567890),
    ("0000000000012", 12),
    ("1 2", None),
    ("+-3", None),
    (".9", 0),
    ("7.", 7),
    ("+8", 8),
    ("0", 0),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("2147483647.99", 2147483647),
    ("2147483648", None),
    ("3000000000", None),
    ("1e10", None),
    ("NA", None),
    ("n/a", None),
    ("N.A.", None),
    ("-", None),
    ("abc", None),
    ("1,204", None),
    ("", None),
    (" ", None),
    ("NaN", None),
    ("Infinity", None),
    (None, None),
]


def test_parse_int32(spark):
    df = spark.createDataFrame([(t,) for t, _ in POPULATION_TEXTS], "t string")
    got = [r[0] for r in df.select(parse_int32("t")).collect()]
    assert got == [v for _, v in POPULATION_TEXTS]


def test_cast_int_fail_mode_raises_on_unreadable_text(spark):
    good = spark.createDataFrame([("12.7",), (None,)], "TotalPop string")
    assert [r[0] for r in cast_int(good, on_error="fail").collect()] == [12, None]
    bad = spark.createDataFrame([("12",), ("abc",)], "TotalPop string")
    with pytest.raises(Exception, match="not a 32-bit integer"):
        cast_int(bad, on_error="fail").collect()
    with pytest.raises(ValueError):
        cast_int(good, on_error="ignore")


CSV_LINES = [
    ("a,b,c", ["a", "b", "c"]),
    ('1,"Ember, West",3', ["1", "Ember, West", "3"]),
    ('1,"say ""hi""",3', ["1", 'say "hi"', "3"]),
    ("1,,3,", ["1", "", "3", ""]),
    (",", ["", ""]),
    ("", [""]),
    ('"only"', ["only"]),
    ('1,"a,b,c",""', ["1", "a,b,c", ""]),
]


def test_split_csv_line(spark):
    df = spark.createDataFrame([(t,) for t, _ in CSV_LINES], "t string")
    got = [r[0] for r in df.select(split_csv_line("t")).collect()]
    assert got == [v for _, v in CSV_LINES]


def test_strip_line_marks_and_null_tokens(spark):
    df = spark.createDataFrame([("﻿CensusId,State\r",), ("x\r\r",), ("a\rb",)], "t string")
    got = [r[0] for r in df.select(strip_line_marks("t")).collect()]
    assert got == ["CensusId,State", "x\r", "a\rb"]
    tokens = spark.createDataFrame(
        [(t,) for t in ["", " ", "NA", "N/A", "NULL", "null", "na", "  ", "N.A.", "0"]], "t string"
    )
    kept = [r[0] for r in tokens.select(null_if_token("t")).collect()]
    assert kept == [None] * 6 + ["na", "  ", "N.A.", "0"]


@pytest.mark.parametrize("text, value", [
    ("0.9999999999999999999", 0), ("2147483647.9999999999999999999", 2147483647), ("-2147483648.9", -2147483648),
    ("2147483648", None), (".5", 0), ("-.5", 0), ("00012.", 12), ("12e3", 12000), ("1.9999999999999999999999e1", 19),
    ("123456e-4", 12), ("0.00012e5", 12), ("0e999999999999", 0), ("1e999999999999", None), ("1e-999999999999", 0),
    ("1e10", None), ("0000000000000000000000000000000000000000000007.5", 7), ("e5", None), (".", None), ("-12.7", -12),
])
def test_population_text_is_cut_without_rounding(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_int32("t")).first()[0] == value
