"""Reverse geocoding: fixture expectations, a brute-force model, and plan shape."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tagatlas.operators.geo import (
    ambiguous_points,
    assign_region,
    containing_regions,
    locate,
    prepare_regions,
    with_region_id,
)
from tagatlas.schemas import REGION_SCHEMA
from tests.fixtures import PHOTOS, REGIONS, regions_df
from tests.plan_text import plan_text


def points_df(spark, pts):
    return spark.createDataFrame(pts, "pid long, lat double, lon double")


def brute_force(points, regions):
    """Linear scan over every box, as a per-point lookup would do it."""
    out = {}
    for pid, lat, lon in points:
        best = None
        for rid, code, mnlon, mnlat, mxlon, mxlat, clon, clat in regions:
            if lat is None or lon is None or not (math.isfinite(lat) and math.isfinite(lon)):
                continue
            if mnlat <= lat <= mxlat and mnlon <= lon <= mxlon:
                d = math.sqrt((clat - lat) * (clat - lat) + (clon - lon) * (clon - lon))
                if best is None or (d, rid) < best[:2]:
                    best = (d, rid, code)
        out.setdefault(pid, []).append(None if best is None else (best[2], best[1]))
    return out


def test_fixture_photos(spark):
    pts = points_df(spark, [(p, lat, lon) for p, lon, lat, _, _ in PHOTOS])
    got = {r["pid"]: r["country"] for r in assign_region(pts, regions_df(spark)).collect()}
    assert got == {p: c for p, _, _, _, c in PHOTOS}


@pytest.mark.parametrize("cell_deg", [0.7, 10.0, 45.0])
def test_matches_brute_force_with_odd_points(spark, cell_deg):
    rng = random.Random(7)
    regions = list(REGIONS) + [
        (10 + i, f"R{i}", x, y, x + rng.choice([0, 0.5, 3, 40]), y + rng.choice([0, 0.5, 3, 30]),
         x + rng.random(), y + rng.random())
        for i, (x, y) in enumerate((rng.uniform(-180, 170), rng.uniform(-90, 80)) for _ in range(60))
    ] + [(99, "HUGE", -1e6, -1e6, 1e6, 1e6, 0.0, 0.0)]
    pts = [(i, rng.uniform(-95, 95), rng.uniform(-185, 185)) for i in range(400)]
    pts += [(1000 + i, float(r[3]), float(r[2])) for i, r in enumerate(regions)]  # exact box corners
    pts += [(2000, None, 1.0), (2001, float("nan"), 1.0), (2002, 1.0, float("inf")), (2003, 5000.0, 5000.0),
            (2004, 5.0, 8.0), (2004, 5.0, 8.0)]  # repeated row
    reg = spark.createDataFrame(regions, REGION_SCHEMA)
    got = {}
    for r in assign_region(points_df(spark, pts), reg, cell_deg=cell_deg).collect():
        got.setdefault(r["pid"], []).append(None if r["country"] is None else (r["country"], r["region_id"]))
    assert got == brute_force(pts, regions)


def test_locate_and_containing_agree(spark):
    pts = points_df(spark, [(p, lat, lon) for p, lon, lat, _, _ in PHOTOS] + [(2, 5.0, 7.0)])
    reg = regions_df(spark)
    located = {(r["pid"], r["country"]) for r in locate(pts, reg).collect()}
    assert located == {(p, c) for p, _, _, _, c in PHOTOS if c is not None}
    assert locate(pts, reg).count() == 8  # repeated point kept
    boxes = containing_regions(pts, reg).collect()
    by_pid = {}
    for r in boxes:
        by_pid.setdefault(r["pid"], []).append((r["dist"], r["region_id"], r["code"]))
    for pid, country in located:
        assert min(by_pid[pid])[2] == country
    assert {r["pid"] for r in boxes if r["code"] == "WRAP"} == set()


def test_ambiguous_points_and_ties(spark):
    pts = points_df(spark, [(3, 5.0, 8.0), (2, 5.0, 7.0), (1, 5.0, 2.0)])
    got = {r["pid"]: (r["n_boxes"], r["country"], r["tied"]) for r in ambiguous_points(pts, regions_df(spark)).collect()}
    assert got == {3: (2, "WEST", True), 2: (2, "WEST", False)}


def test_region_id_lookup(spark):
    reg = spark.createDataFrame(REGIONS + [(7, "EAST", 0.0, 0.0, 1.0, 1.0, 0.5, 0.5)], REGION_SCHEMA)
    df = spark.createDataFrame([("EAST",), ("WEST",), ("NOPE",), ("east",)], "country string")
    got = {r["country"]: r["region_id"] for r in with_region_id(df, reg).collect()}
    assert got == {"EAST": 1, "WEST": 0, "NOPE": None, "east": None}


def test_lookup_plan_is_broadcast_without_udf(spark):
    pts = points_df(spark, [(1, 1.0, 1.0)])
    plan = plan_text(assign_region(pts, regions_df(spark)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_located_only_computes_lookup_once(spark):
    pts = points_df(spark, [(1, 1.0, 1.0)])
    plan = plan_text(locate(pts, regions_df(spark)), "extended").split("== Optimized Logical Plan ==")[1]
    plan = plan.split("== Physical Plan ==")[0]
    assert plan.count("array_min") == 1


def test_shuffle_join_path_equals_broadcast_path(spark):
    from tagatlas.operators.geo import with_candidates

    pts = points_df(spark, [(p, lat, lon) for p, lon, lat, _, _ in PHOTOS] + [(2, 5.0, 7.0)])
    reg = regions_df(spark)
    small = with_candidates(pts, reg, max_broadcast_rows=1)
    assert "BroadcastHashJoin" not in plan_text(small)
    big = assign_region(pts, reg)
    from pyspark.sql import functions as F

    got = {(r["pid"], r["c"]) for r in small.select("pid", F.array_min("_tg_candidates")["code"].alias("c")).collect()}
    assert got == {(r["pid"], r["country"]) for r in big.collect()}


def test_only_located_filters_geocoded_rows(spark):
    from tagatlas.operators.geo import only_located

    pts = points_df(spark, [(p, lat, lon) for p, lon, lat, _, _ in PHOTOS])
    got = {r["pid"] for r in only_located(assign_region(pts, regions_df(spark))).collect()}
    assert got == {p for p, _, _, _, c in PHOTOS if c is not None}


def test_a_hundred_thousand_boxes_in_one_place(spark):
    """Small boxes side by side, one large box over all of them, and boxes of a single point."""
    side = 316
    step = 1.0 / side
    n = F.col("id")
    row, col = F.floor(n / side), n % side
    small = spark.range(side * side).select(
        n.cast("int").alias("region_id"), F.concat(F.lit("S"), n).alias("code"),
        (col * step).alias("min_lon"), (row * step).alias("min_lat"),
        ((col + 1) * step).alias("max_lon"), ((row + 1) * step).alias("max_lat"),
        ((col + 0.5) * step).alias("centre_lon"), ((row + 0.5) * step).alias("centre_lat"))
    large = spark.createDataFrame([(900_000, "ALL", -20.0, -20.0, 20.0, 20.0, 15.0, 15.0),
                                   (900_001, "DOT", 0.25, 0.25, 0.25, 0.25, 0.25, 0.25)], REGION_SCHEMA)
    index = prepare_regions(small.unionByName(large))
    assert len(index.grids) > 1
    assert index.grids[-1].cells.agg(F.max(F.size("_tg_boxes"))).first()[0] < 500
    spots = [(i, (7 * i % side + 0.5) * step, (3 * i % side + 0.5) * step) for i in range(1000)]
    extra = [(5000, 10.0, 10.0), (5001, 0.25, 0.25), (5002, 50.0, 50.0), (5003, None, 1.0)]
    points = spark.createDataFrame(spots + extra, "id int, lat double, lon double")
    got = {r["id"]: r["country"] for r in assign_region(points, index).collect()}
    assert len(got) == 1004
    assert all(got[i] == f"S{(7 * i % side) * side + 3 * i % side}" for i in range(1000))
    assert [got[i] for i in range(5000, 5004)] == ["ALL", "DOT", None, None]
    within = containing_regions(points.where("id = 5001"), index).select("code").collect()
    assert {"ALL", "DOT"} < {r["code"] for r in within}
