"""Moves between regions, areas of busy cells, and the operators below them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tagatlas.operators.components import connected_components
from tagatlas.operators.sequences import with_previous
from tagatlas.plans.journeys import photo_hotspots, photo_trips, region_moves
from tests.fixtures import record, regions_df

LINES = "file_name string, line_offset bigint, line string"


def test_one_dominant_owner_is_spread_over_tasks(spark, monkeypatch):
    rng = random.Random(5)
    rows = [("busy" if rng.random() < 0.9 else f"u{rng.randint(0, 5)}", rng.randint(0, 400), rng.choice("xyz"))
            for _ in range(3000)]
    stored, whole = [], "spark.sql.adaptive.coalescePartitions.enabled"  # else so few rows form one range
    spark.conf.set(whole, "false")
    read = type(spark.read).parquet
    monkeypatch.setattr(type(spark.read), "parquet", lambda self, path: stored.append(path) or read(self, path))
    got = with_previous(spark.createDataFrame(rows, "owner string, at int, v string"), "owner", ["at", "v"], "v")
    monkeypatch.undo()
    spark.conf.unset(whole)
    spans = spark.read.parquet(stored[-1]).where("owner = 'busy'").groupBy("_tg_span").count().collect()
    assert len(spans) >= 4 and max(r["count"] for r in spans) < 1500
    want = []
    for owner in {r[0] for r in rows}:
        own = sorted(r[1:] for r in rows if r[0] == owner)
        want += [(owner, *row, before) for row, before in zip(own, [None, *(v for _, v in own)])]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_a_null_value_is_carried_as_null_and_first_rows_have_none(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", 3, "y"), ("b", 1, "z")]
    got = with_previous(spark.createDataFrame(rows, "o string, at int, v string"), "o", ["at"], "v").collect()
    assert {(r["o"], r["at"]): r["previous"] for r in got} == {("a", 1): None, ("a", 2): "x", ("a", 3): None, ("b", 1): None}


def test_moves_ignore_copies_unlocated_and_undated_photos(spark):
    west, east, nowhere = ("2", "5"), ("14", "5"), ("50", "50")  # lon, lat
    photos = [("u1", "2020-01-01", "1", west), ("u1", "2020-01-02", "2", nowhere), ("u1", "2020-01-03", "3", east),
              ("u1", "2020-01-03", "3", east), ("u1", "", "4", west), ("u1", "2020-01-04", "5", west),
              ("u1", "2020-01-05", "6", east), ("u2", "2020-01-01", "7", west), ("u2", "2020-01-02", "8", east)]
    lines = [("f", i, record(f0=photo, f1=user, f3=taken, f10=lon, f11=lat))
             for i, (user, taken, photo, (lon, lat)) in enumerate(photos)]
    got = region_moves(spark.createDataFrame(lines, LINES), regions_df(spark)).collect()
    assert sorted(map(tuple, got)) == [("EAST", "WEST", 1, 1), ("WEST", "EAST", 3, 2)]


def test_components_follow_chains_of_any_length(spark):
    rng = random.Random(6)
    edges = [(i, i + 1) for i in range(1000, 1600)] + [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(120)]
    edges += [(7, 7), (900, 900), (5000, 4000), (5000, 4000)]
    rng.shuffle(edges)
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(got) == len(parent)
    assert {r["node"]: r["component"] for r in got} == {n: root(n) for n in parent}


def _snake(length: int, rows: int) -> list[tuple[int, int]]:
    """Cells of one winding path: rows two cells apart, joined at alternating ends."""
    path = []
    for r in range(rows):
        across = list(range(length))
        path += [(4 * r, x) for x in (across if r % 2 == 0 else across[::-1])]
        path += [(4 * r + step, length - 1 if r % 2 == 0 else 0) for step in (1, 2, 3)]
    return path[:-3]


def test_a_winding_area_of_hundreds_of_cells_is_one(spark):
    cells = [(y - 40, x - 30) for y, x in _snake(60, 6)]
    far = [(100, 200), (101, 201), (120, -300)]  # two that touch at a corner, and one alone
    rows = [(f"{(x + 0.5) / 2}", f"{(y + 0.5) / 2}", p) for y, x in cells + far for p in range(2)]
    lines = [("f", i, record(f0=str(10 * i + p), f1=f"u{p}", f10=lon, f11=lat)) for i, (lon, lat, p) in enumerate(rows)]
    lines += [("g", i, line) for _, i, line in lines[:50]]  # repeated lines change nothing
    lines += [("h", 0, record(f0="5", f10="80", f11="80")), ("h", 1, record(f0="6", f10="500", f11="1"))]
    got = photo_hotspots(spark.createDataFrame(lines, LINES), 2).collect()
    assert sorted(map(tuple, got)) == sorted([
        (*min(cells), len(cells), 2 * len(cells), 2), (100, 200, 2, 4, 2), (120, -300, 1, 2, 2)])
    assert photo_hotspots(spark.createDataFrame([], LINES)).collect() == []


def test_trips_split_after_a_longer_pause_only(spark):
    times = ["2020-02-28 12:00:00.0", "2020-02-29 12:00:00", "2020-03-01 12:00:01", "2020-03-01 12:00:01",
             "2021-02-29 10:00:00", "2020-03-01 24:00:00", "", "2020-03-01", "2020-03-02 x2:00:00"]
    photos = [(i, "u1", taken, lat, lon) for i, (taken, lat, lon) in enumerate(zip(
        times, [5.0, 5.0, 50.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0], [14.0, 2.0, 50.0, 14.0, 2.0, 2.0, 2.0, 2.0, 2.0]))]
    photos += [(100 + i, "busy", f"2020-01-{1 + i % 28:02} 00:00:00", None, None) for i in range(500)]
    photos += [(900, "busy", "2020-02-03 00:00:00", 5.0, 2.0)]
    table = spark.createDataFrame(photos, "photo_id bigint, user_id string, date_taken string, lat double, lon double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the busy owner spans several tasks
    try:
        got = sorted(map(tuple, photo_trips(table, regions_df(spark)).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == [("busy", "2020-01-01 00:00:00", "2020-01-28 00:00:00", 500, ""),
                   ("busy", "2020-02-03 00:00:00", "2020-02-03 00:00:00", 1, "WEST"),
                   ("u1", "2020-02-28 12:00:00", "2020-02-29 12:00:00", 2, "EAST,WEST"),
                   ("u1", "2020-03-01 12:00:01", "2020-03-01 12:00:01", 2, "EAST")]
