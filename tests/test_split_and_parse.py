"""Splitting, number parsing and URL decoding rules on small hand-built values."""

from __future__ import annotations

import urllib.parse

import pytest

from tagatlas.functions.numbers import parse_decimal, parse_integer
from tagatlas.functions.split import COMMA, WHITESPACE_RUN, split_keep_inner_empty, split_nonempty, split_width
from tagatlas.functions.urls import url_decode_or_raw

WORD_CASES = [
    ("Sun sun sun.", ["Sun", "sun", "sun."], ["Sun", "sun", "sun."]),
    ("  a b  ", ["", "a", "b"], ["a", "b"]),
    ("", [""], []),
    (" ", [], []),
    ("a\tb\u000bc", ["a", "b", "c"], ["a", "b", "c"]),
    ("a b", ["a b"], ["a b"]),
    ("x\f\ry\r", ["x", "y"], ["x", "y"]),
]

TAG_CASES = [
    ("", [""], []),
    (",", [], []),
    (",,", [], []),
    ("beach,,", ["beach"], ["beach"]),
    ("a,,b,", ["a", "", "b"], ["a", "b"]),
    ("zoo,zoo,art", ["zoo", "zoo", "art"], ["zoo", "zoo", "art"]),
    (",x", ["", "x"], ["x"]),
]


def _java_split(text: str, sep_regex: str) -> list[str]:
    """Brute-force model of the classic split: cut at every match, drop trailing empties."""
    import re

    if text == "":
        return [""]
    parts = re.split(sep_regex, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("text,classic,default", WORD_CASES)
def test_word_split_rules(spark, text, classic, default):
    row = spark.createDataFrame([(text,)], "v string").select(
        split_keep_inner_empty("v", WHITESPACE_RUN).alias("c"), split_nonempty("v", WHITESPACE_RUN).alias("d")
    ).first()
    assert row["c"] == classic
    assert row["d"] == default
    assert classic == _java_split(text, "[ \t\n\x0b\f\r]+")


@pytest.mark.parametrize("text,classic,default", TAG_CASES)
def test_tag_split_rules(spark, text, classic, default):
    row = spark.createDataFrame([(text,)], "v string").select(
        split_keep_inner_empty("v", COMMA).alias("c"), split_nonempty("v", COMMA).alias("d")
    ).first()
    assert row["c"] == classic == _java_split(text, ",")
    assert row["d"] == default


def test_record_width(spark):
    rows = ["", "\t\t", "a", "a\tb", "a\t\tb\t\t", "\ta", "a\t\r", "a\t\t\n", "\t\r\t"]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "v string")
           .select(split_width("v")).collect()]
    assert got == [1, 0, 1, 2, 3, 2, 2, 3, 2]


def test_decimal_parsing(spark):
    cases = {
        "1": 1.0, " 4.2": 4.2, "4.2 ": 4.2, "-130.609924": -130.609924, "1.": 1.0, ".5": 0.5, "+3": 3.0,
        "2e3": 2000.0, "1E-2": 0.01, "95": 95.0,
        "": None, "east": None, "12,5": None, "-": None, "nan": None, "inf": None, "Infinity": None,
        "1e400": None, "1d": None, "0x1p3": None, "1 2": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_decimal("s").alias("d")).collect()}
    assert got == cases


def test_integer_parsing(spark):
    cases = {"16": 16, "+5": 5, "-7": -7, "high": None, "": None, " 4": None, "4.0": None,
             "99999999999": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["i"] for r in df.select("s", parse_integer("s", "int").alias("i")).collect()}
    assert got == cases


def _decode_model(tag: str) -> str:
    """'+' to space, %XX to bytes read as UTF-8 (bad sequences to U+FFFD); a bad '%' keeps the tag raw."""
    import re

    if re.search(r"%(?![0-9A-Fa-f]{2})", tag):
        return tag
    return urllib.parse.unquote_plus(tag, encoding="utf-8", errors="replace")


def test_url_decoding_matches_model(spark):
    tags = ["new+york", "new%20york", "caf%C3%A9", "100%", "a%2Cb", "%zz", "%C3", "%C3+%A9", "café",
            "%e2%82%ac", "x%4", "plain", "%F0%9F%98%80"]
    df = spark.createDataFrame([(t,) for t in tags], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", url_decode_or_raw("t").alias("d")).collect()}
    assert got == {t: _decode_model(t) for t in tags}
    assert got["new+york"] == got["new%20york"] == "new york"
