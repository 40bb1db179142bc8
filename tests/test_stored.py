"""Stored partial counts: merging laws, compaction, appending batches once, code checks."""

from __future__ import annotations

import pytest

from tagatlas.operators.counts import compact_batches, merge_counts
from tagatlas.plans.stored import (
    compact_store,
    incremental_count_merge,
    region_code_lookup,
    rerank_stored_counts,
    stale_codes,
    store_and_reload,
)
from tagatlas.plans.tags import tag_counts_per_country
from tagatlas.sources.counts import read_batches
from tests.fixtures import photo_lines_df, regions_df

BATCHES = [
    (1, "WEST", "zoo", 2), (1, "WEST", "zoo", 1), (1, "WEST", "zoo", 1), (1, "WEST", "", 4),
    (2, "WEST", "Zoo", 1), (2, "WEST", "zoo", 5), (2, "GONE", "x", 7), (2, "EAST", "sea", 3), (2, "EAST", "sea", 3),
]


@pytest.fixture()
def batches(spark):
    return spark.createDataFrame(BATCHES, "batch_id long, country string, tag string, n long")


def test_merge_sums_every_row(spark, batches):
    got = {(r["country"], r["tag"]): r["n"] for r in merge_counts(batches).collect()}
    assert got == {("WEST", "zoo"): 9, ("WEST", ""): 4, ("WEST", "Zoo"): 1, ("GONE", "x"): 7, ("EAST", "sea"): 6}


def test_merge_is_order_free_and_compaction_preserves_it(spark, batches):
    one = batches.filter("batch_id = 1")
    two = batches.filter("batch_id = 2")
    a = {tuple(r) for r in merge_counts(one, two).collect()}
    b = {tuple(r) for r in merge_counts(two, one).collect()}
    c = {tuple(r) for r in merge_counts(compact_batches(batches)).collect()}
    assert a == b == c == {tuple(r) for r in merge_counts(batches).collect()}
    assert compact_batches(batches).count() == 6


def test_compacted_store_version(spark, batches, scratch):
    back = compact_store(batches, f"{scratch}/v2")
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in compact_batches(batches).collect()}


def test_rerank_and_first_by_tag(spark, batches):
    top = {(r["country"], r["tag"]): r["pos"] for r in rerank_stored_counts(batches, 2).collect()}
    assert top == {("WEST", "zoo"): 1, ("WEST", ""): 2, ("GONE", "x"): 1, ("EAST", "sea"): 1}
    first = {(r["country"], r["tag"]): r["pos"] for r in rerank_stored_counts(batches, 2, order="key").collect()}
    assert first[("WEST", "")] == 1 and first[("WEST", "Zoo")] == 2


def test_store_and_reload_keeps_bytes(spark, scratch):
    counts = spark.createDataFrame([("XX", "", 1), ("YY", "café \t%", 2)], "country string, tag string, n long")
    back = store_and_reload(spark, counts, f"{scratch}/c")
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in counts.collect()}
    assert back.schema.simpleString() == "struct<country:string,tag:string,n:bigint>"


def test_code_lookup_and_stale_codes(spark, batches):
    regions = regions_df(spark)
    lookup = {r["country"]: r["region_id"] for r in region_code_lookup(batches, regions).collect()}
    assert lookup == {"WEST": 0, "EAST": 1, "GONE": None}
    stale = [tuple(r) for r in stale_codes(batches, regions).collect()]
    assert stale == [("GONE", 1, 7)]


def test_incremental_merge_adds_the_batch_once(spark, batches, scratch):
    lines = photo_lines_df(spark)
    regions = regions_df(spark)
    store = f"{scratch}/store"
    first = {tuple(r) for r in incremental_count_merge(spark, batches, lines, regions, store).collect()}
    again = {tuple(r) for r in incremental_count_merge(spark, batches, lines, regions, store).collect()}
    assert first == again
    expected = merge_counts(batches, tag_counts_per_country(lines, regions))
    assert first == {tuple(r) for r in expected.collect()}
    stored = read_batches(spark, store)
    assert stored.select("batch_id").distinct().collect()[0]["batch_id"] == 3
    assert {tuple(r) for r in batches.collect()} == set(BATCHES)
    more = photo_lines_df(spark).filter("line_offset = 0")
    incremental_count_merge(spark, batches, more, regions, store)
    assert sorted(r[0] for r in read_batches(spark, store).select("batch_id").distinct().collect()) == [3, 4]
