"""Merging deliveries into the photo catalogue, in any order, again and after stops."""

from __future__ import annotations

import itertools
import os

import pytest

from tagatlas.plans.journeys import photo_catalog_merge_job
from tagatlas.sources.catalog import CATALOG_COLUMNS, deliver_photos, fold_catalog, read_catalog, read_rejects
from tests.fixtures import record

LINES = "file_name string, line_offset bigint, line string"
# Photo 1 comes three times; its latest line has an empty title. One photo_id is no number.
DELIVERIES = [
    [("b.tsv", 10, record(f0="1", f6="second")), ("b.tsv", 90, "broken\tline"), ("b.tsv", 95, record(f0="x1"))],
    [("a.tsv", 700, record(f0="1", f6="first")), ("a.tsv", 800, record(f0="2", f6="only"))],
    [("b.tsv", 20, record(f0="1", f6="", f2="new name")), ("b.tsv", 30, "")],
]
PHOTOS = [(1, "b.tsv", 20, "new name", ""), (2, "a.tsv", 800, "ada", "only")]
REJECTS = [("b.tsv", 30, ""), ("b.tsv", 90, "broken\tline"), ("b.tsv", 95, record(f0="x1"))]


def photos(df) -> list[tuple]:
    return sorted(map(tuple, df.select("photo_id", "file_name", "line_offset", "user_nickname", "title").collect()))


def rejects(spark, folder) -> list[tuple]:
    return sorted(map(tuple, read_rejects(spark, folder).collect()))


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_deliveries_in_any_order_give_one_catalogue(spark, scratch, order):
    for i in [*order, order[0]]:  # the first one is merged again at the end
        got = photo_catalog_merge_job(spark, spark.createDataFrame(DELIVERIES[i], LINES), f"{scratch}/catalog")
    assert got.columns == CATALOG_COLUMNS
    assert photos(got) == PHOTOS
    assert rejects(spark, f"{scratch}/catalog") == REJECTS


def test_merge_works_after_a_stop_at_any_point(spark, scratch):
    folder = f"{scratch}/catalog"
    for lines in DELIVERIES:
        deliver_photos(spark.createDataFrame(lines, LINES), folder)
    assert photos(read_catalog(spark, folder)) == PHOTOS
    fold_catalog(spark, folder)
    (folded,) = os.listdir(f"{folder}/folded")
    (snapshot,) = [name for name in os.listdir(f"{folder}/lines") if "snapshot" in name]
    # Stopped before the folded list was complete: snapshot and deliveries are read side by side.
    os.rename(f"{folder}/folded/{folded}/_SUCCESS", f"{scratch}/list-done")
    assert photos(read_catalog(spark, folder)) == PHOTOS
    # Stopped while the snapshot was written: it is not read at all.
    os.rename(f"{folder}/lines/{snapshot}/_SUCCESS", f"{scratch}/snapshot-done")
    assert photos(read_catalog(spark, folder)) == PHOTOS
    fold_catalog(spark, folder)
    assert photos(read_catalog(spark, folder)) == PHOTOS
    assert rejects(spark, folder) == REJECTS


def test_empty_catalogue_and_empty_delivery(spark, scratch):
    assert read_catalog(spark, f"{scratch}/none").collect() == []
    got = photo_catalog_merge_job(spark, spark.createDataFrame([], LINES), f"{scratch}/catalog")
    assert got.collect() == [] and rejects(spark, f"{scratch}/catalog") == []
