"""Every table-folder job against its plain SQL statement, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import re
import urllib.parse

import pytest

from tagatlas.plans import  search, tags, words


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _decode_model(tag: str) -> str:
    if re.search(r"%(?![0-9A-Fa-f]{2})", tag):
        return tag
    return urllib.parse.unquote_plus(tag, encoding="utf-8", errors="replace")


def test_decoded_tags_follow_model(spark, tables_dir):
    raw = {(r[0], r[1], r[3]): r[4] for r in tags.explode_tags_from_tables(spark, tables_dir).collect()}
    decoded = {(r[0], r[1], r[3]): r[4] for r in tags.explode_tags_decoded_from_tables(spark, tables_dir).collect()}
    assert raw.keys() == decoded.keys()
    assert all(decoded[k] == _decode_model(v) for k, v in raw.items())


def test_decoded_top_tags_count_alike_spellings_together(spark, tables_dir):
    from pyspark.sql import functions as F

    from tagatlas.functions.urls import url_decode_or_raw
    from tagatlas.operators.ranking import top_k

    counts = tags.tag_counts_per_country_from_tables(spark, tables_dir)
    merged = counts.groupBy("country", url_decode_or_raw("tag").alias("tag")).agg(F.sum("n").alias("n"))
    want = {tuple(r) for r in top_k(merged, 3).select("country", "tag", "n", "pos").collect()}
    got = {tuple(r) for r in tags.top_tags_decoded_from_tables(spark, tables_dir).collect()}
    assert got == want


def test_approx_queries_within_bounds(spark, tables_dir):
    exact = {(r[0], r[1]): r[2] for r in tags.tag_counts_per_country_from_tables(spark, tables_dir).collect()}
    approx = tags.approx_top_tags_from_tables(spark, tables_dir).collect()
    for r in approx:
        total = sum(n for (c, _), n in exact.items() if c == r["country"])
        assert abs(r["est_n"] - exact[(r["country"], r["tag"])]) <= 0.001 * total
    wc = {r[0]: r[1] for r in words.word_count_from_tables(spark, tables_dir).collect()}
    total = sum(wc.values())
    hh = {r[0]: r[1] for r in words.approx_word_heavy_hitters_from_tables(spark, tables_dir).collect()}
    assert {w for w, n in wc.items() if n >= 0.001 * total} <= set(hh)
    assert all(wc[w] >= (0.001 - 0.0001) * total and abs(e - wc[w]) <= 0.0001 * total for w, e in hh.items())
