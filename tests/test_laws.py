"""Laws the jobs must keep on the real tables, and splitting rules against a model on generated text."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagatlas.functions.split import (
    COMMA,
    WHITESPACE_RUN,
    has_width,
    split_keep_inner_empty,
    split_nonempty,
    split_width,
)
from tagatlas.operators.counts import word_count
from tagatlas.operators.geo import assign_region
from tagatlas.operators.tokens import explode_words
from tagatlas.plans import geocode, photos, tags


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_word_count_total_equals_word_rows(spark, tables_dir):
    text = spark.read.parquet(f"{tables_dir}/text_lines.parquet")
    total = word_count(text).agg(F.sum("n")).first()[0]
    assert total == explode_words(text).count()


def test_per_region_line_counts_add_up(spark, tables_dir):
    valid = photos.parse_photo_lines_from_tables(spark, tables_dir).count()
    per = geocode.photos_per_country_from_tables(spark, tables_dir).collect()
    assert sum(r["n_lines"] for r in per) == valid
    assert all(r["n_photos"] <= r["n_lines"] for r in per)
    unlocated = next((r["n_lines"] for r in per if r["country"] is None), 0)
    reasons = geocode.unlocated_breakdown_from_tables(spark, tables_dir).collect()
    assert sum(r["n"] for r in reasons) == unlocated


def test_tag_count_total_equals_located_tag_rows(spark, tables_dir):
    total = tags.tag_counts_per_country_from_tables(spark, tables_dir).agg(F.sum("n")).first()[0]
    located = geocode.located_photos_from_tables(spark, tables_dir).select("file_name", "line_offset")
    exploded = tags.explode_tags_from_tables(spark, tables_dir).join(located, ["file_name", "line_offset"])
    assert total == exploded.count()


def test_removing_a_box_that_wins_nowhere_changes_nothing(spark, tables_dir):
    lines = photos.photo_lines(spark, tables_dir)
    boxes = spark.read.parquet(f"{tables_dir}/country_boxes.parquet")
    base = geocode.reverse_geocode(lines, boxes)
    winners = {r[0] for r in base.select("region_id").distinct().collect() if r[0] is not None}
    losers = sorted(r[0] for r in boxes.select("region_id").collect() if r[0] not in winners)[:20]
    fewer = boxes.filter(~F.col("region_id").isin(losers))
    assert {tuple(r) for r in base.collect()} == {tuple(r) for r in geocode.reverse_geocode(lines, fewer).collect()}


def test_quarantine_and_parse_partition_the_input(spark, tables_dir):
    lines = photos.photo_lines(spark, tables_dir)
    assert photos.parse_photo_lines_from_tables(spark, tables_dir).count() + \
        photos.invalid_photo_lines_from_tables(spark, tables_dir).count() == lines.count()


def _classic_split(text: str, sep: str) -> list[str]:
    if text == "":
        return [""]
    parts = re.split(sep, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


ALPHABET = st.sampled_from(["a", "b", "é", " ", "\t", "\n", "\x0b", "\f", "\r", " ", ",", "%"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=8))
def test_split_rules_match_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(
        split_keep_inner_empty("v", WHITESPACE_RUN).alias("wc"),
        split_nonempty("v", WHITESPACE_RUN).alias("wd"),
        split_keep_inner_empty("v", COMMA).alias("tc"),
        split_nonempty("v", COMMA).alias("td"),
        split_width("v", ",").alias("n"),
        has_width("v", 3, ",").alias("is3"),
    ).collect()
    for text, r in zip(texts, rows):
        ws = "[ \t\n\x0b\f\r]+"
        assert r["wc"] == _classic_split(text, ws)
        assert r["wd"] == [w for w in re.split(ws, text) if w]
        assert r["tc"] == _classic_split(text, ",")
        assert r["td"] == [t for t in text.split(",") if t]
        assert r["n"] == len(_classic_split(text, ","))
        assert r["is3"] == (len(_classic_split(text, ",")) == 3)


def test_geocode_matches_on_generated_points(spark):
    from hypothesis import HealthCheck

    from tests.test_geo import brute_force, points_df
    from tests.fixtures import REGIONS, regions_df

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(st.floats(-30, 30), st.floats(-30, 200)), min_size=1, max_size=30))
    def check(pts):
        rows = [(i, lat, lon) for i, (lat, lon) in enumerate(pts)]
        got = {}
        for r in assign_region(points_df(spark, rows), regions_df(spark), cell_deg=3.0).collect():
            got.setdefault(r["pid"], []).append(None if r["country"] is None else (r["country"], r["region_id"]))
        assert got == brute_force(rows, REGIONS)

    check()


_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _decimal_model(text: str):
    """A finite float when the trimmed text is a plain decimal spelling, else None."""
    import math

    t = text.strip(" \t\n\x0b\f\r")
    if not _DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _integer_model(text: str, bits: int = 64):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


NUMBER_TEXT = st.text(alphabet=st.sampled_from(list("0123456789.+-eE xn\tf")), max_size=10)


@settings(max_examples=60, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=20))
def test_number_parsing_matches_model(spark, texts):
    from tagatlas.functions.numbers import parse_decimal, parse_integer

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(parse_decimal("v").alias("d"), parse_integer("v").alias("i")).collect()
    for text, r in zip(texts, rows):
        assert r["d"] == _decimal_model(text), text
        assert r["i"] == _integer_model(text), text
