"""Stored counts survive stopped writes, and unusual keys, boxes and tags come back unchanged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tagatlas.functions.urls import url_decode_or_raw
from tagatlas.operators.geo import assign_region, prepare_regions
from tagatlas.plans.photos import unusable_coordinate_lines
from tagatlas.plans.stored import incremental_count_merge, write_sharded_counts
from tagatlas.schemas import REGION_SCHEMA
from tagatlas.sources.counts import append_batch, store_batches
from tagatlas.sources.regions import read_regions, write_regions
from tagatlas.streaming.counts import compact_counts, current_counts
from tests.fixtures import photo_line, regions_df

COUNTS = "country string, tag string, n bigint"


def _total(df) -> int:
    return df.agg(F.sum("n")).first()[0]


def test_half_committed_batch_is_counted_again(spark, scratch):
    counts = spark.createDataFrame([("A", "x", 4), ("B", "y", 6)], COUNTS)
    append_batch(spark, counts, scratch, "k")
    os.rename(f"{scratch}/batch_id=0/_SUCCESS", f"{scratch}/unfinished")
    assert append_batch(spark, counts, scratch, "k") == 1
    assert _total(store_batches(spark, scratch)) == 10
    assert append_batch(spark, counts, scratch, "k") == 1


def test_new_text_under_old_keys_is_counted(spark, scratch):
    stored = spark.createDataFrame([], f"batch_id bigint, {COUNTS}")
    for n, tag in enumerate(("old", "new"), 1):
        lines = spark.createDataFrame([("f", 0, photo_line(1, 2.0, 5.0, tag))], "file_name string, line_offset bigint, line string")
        assert _total(incremental_count_merge(spark, stored, lines, regions_df(spark), scratch)) == n


def test_compaction_stops_before_an_unfinished_epoch(spark, scratch):
    for epoch, n in enumerate((5, 7, 9)):
        spark.createDataFrame([("A", "x", n)], COUNTS).write.parquet(f"{scratch}/s/epoch={epoch}")
    os.rename(f"{scratch}/s/epoch=1/_SUCCESS", f"{scratch}/marker")
    assert compact_counts(spark, f"{scratch}/s", f"{scratch}/b", ["country", "tag"]) == 0
    os.rename(f"{scratch}/marker", f"{scratch}/s/epoch=1/_SUCCESS")
    assert _total(current_counts(spark, f"{scratch}/s", ["country", "tag"], base_dir=f"{scratch}/b")) == 21


def test_sharded_counts_return_unusual_keys_unchanged(spark, scratch):
    rows = [("A,B", "x", 1), ("C", "t\tab", 2), ("D", "next\u0085line", 3), ("E", "sep\u2028arator", 4)]
    got = write_sharded_counts(spark, spark.createDataFrame(rows, COUNTS), f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == rows
    assert spark.read.option("lineSep", "\n").text(f"{scratch}/out").count() == 4


def test_percent_without_two_hex_digits_stays_raw(spark):
    tags = ["100%+cotton", "a%-0b", "caf%C3%A9", "new+york"]
    df = spark.createDataFrame([(t,) for t in tags], "tag string").select(url_decode_or_raw("tag"))
    assert [r[0] for r in df.collect()] == ["100%+cotton", "a%-0b", "caf\u00e9", "new york"]


def test_box_with_infinite_edge_matches(spark):
    boxes = spark.createDataFrame([(0, "N", -180.0, 60.0, 180.0, float("inf"), 0.0, 90.0)], REGION_SCHEMA)
    points = spark.createDataFrame([(70.0, 5.0), (10.0, 5.0)], "lat double, lon double")
    assert {r["lat"]: r["country"] for r in assign_region(points, boxes).collect()} == {70.0: "N", 10.0: None}


def test_code_with_outer_spaces_survives_csv(spark, scratch):
    write_regions(spark.createDataFrame([(0, " A ", 0.0, 0.0, 1.0, 1.0, 0.5, 0.5)], REGION_SCHEMA), f"{scratch}/csv")
    assert read_regions(spark, f"{scratch}/csv").first()["code"] == " A "


def test_many_boxes_in_one_cell_are_not_broadcast(spark):
    boxes = spark.range(5000).select(
        F.col("id").cast("int").alias("region_id"), F.concat(F.lit("R"), "id").alias("code"), F.lit(0.0).alias("min_lon"),
        F.lit(0.0).alias("min_lat"), F.lit(1.0).alias("max_lon"), F.lit(1.0).alias("max_lat"),
        (F.col("id") / 5000).alias("centre_lon"), F.lit(0.5).alias("centre_lat"))
    index = prepare_regions(boxes, max_broadcast_rows=1000)
    assert not index.broadcast
    points = spark.createDataFrame([(0.5, 0.2), (0.5, 5.0)], "lat double, lon double")
    assert {r["lon"]: r["country"] for r in assign_region(points, index).collect()} == {0.2: "R1000", 5.0: None}


def test_unusable_coordinates_are_listed_as_written(spark):
    lines = spark.createDataFrame([("f", 0, photo_line(1, 2.0, 5.0, "a")), ("f", 9, photo_line(2, None, 5.0, "b"))],
                                  "file_name string, line_offset bigint, line string")
    assert [tuple(r) for r in unusable_coordinate_lines(lines).collect()] == [("f", 9, 2, "", "5.0")]
