"""Region box CSV loading and the box audit."""

from __future__ import annotations

import os

import pytest

from tagatlas.sources.regions import read_regions, region_box_audit, write_regions
from tests.fixtures import REGIONS, regions_df

HEADER = "region_id,code,min_lon,min_lat,max_lon,max_lat,centre_lon,centre_lat\n"


def load(spark, scratch, body):
    path = os.path.join(scratch, "boxes.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + body)
    return read_regions(spark, path)


def test_round_trip_keeps_ids_and_values(spark, scratch):
    regions = regions_df(spark)
    write_regions(regions, os.path.join(scratch, "out"))
    back = read_regions(spark, os.path.join(scratch, "out"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(REGIONS)


def test_ids_are_kept_as_written(spark, scratch):
    rows = load(spark, scratch, "7,AA,0,0,1,1,0.5,0.5\n3,BB,0.1,0.2,0.30000000000000004,1e-3,0,0\n").collect()
    assert [(r["region_id"], r["max_lon"]) for r in rows] == [(7, 1.0), (3, 0.30000000000000004)]


@pytest.mark.parametrize("body", [
    "0,AA,0,0,1,1,0.5\n",             # a field short
    "0,AA,0,0,1,1,0.5,0.5,9\n",       # a field too many
    "0,AA,0,0,1,x,0.5,0.5\n",         # a value that does not parse
    "0,AA,0,0,1,,0.5,0.5\n",          # an empty value
    "zero,AA,0,0,1,1,0.5,0.5\n",      # a non-integer id
])
def test_malformed_box_lines_fail_the_load(spark, scratch, body):
    with pytest.raises(Exception):
        load(spark, scratch, "1,BB,0,0,1,1,0.5,0.5\n" + body).collect()


def test_box_audit(spark):
    from tagatlas.schemas import REGION_SCHEMA

    boxes = spark.createDataFrame(
        REGIONS + [(4, "WRAP", 170.0, -10.0, 180.0, 10.0, 175.0, 0.0), (5, "LINE", 1.0, 1.0, 1.0, 2.0, 9.0, 9.0)],
        REGION_SCHEMA,
    )
    got = {r["region_id"]: (r["kind"], r["code_rows"], r["centre_inside"]) for r in region_box_audit(boxes).collect()}
    assert got == {
        0: ("area", 1, True), 1: ("area", 1, True), 2: ("point", 1, True), 3: ("empty", 2, False),
        4: ("area", 2, True), 5: ("line", 1, False),
    }
