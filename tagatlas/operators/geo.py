"""Reverse geocoding: which region box contains a point, and which of them wins.

A box contains a point when ``min_lat <= lat <= max_lat`` and
``min_lon <= lon <= max_lon``: edges are inclusive and longitude never wraps,
so a box with ``min > max`` on either axis contains nothing and a point box
contains only its own point. Among containing boxes the winner has the least
planar distance (in degrees, double precision) from its stored centre; an exact
tie goes to the lowest ``region_id``. A null, NaN or infinite coordinate is in
no box.

Plan. Boxes are spread over a grid of ``cell_deg``-degree cells (each box is
listed in every cell it touches) and collected into one row per cell. Points
compute their own cell and left-join that table, which is broadcast after a
size check, so the point side is never shuffled and every input row yields
exactly one output row (duplicates included) without needing a row id. The
candidate boxes of the cell are then filtered by exact containment and the
winner is ``array_min`` over ``struct(dist, region_id, code)``, which also gives
the id tie-break. Cell keys are clamped to the coordinate range, so the grid is
bounded whatever the box extents, and a far-out point meets the edge cells and
is still tested exactly.

Many boxes in one place would make that cell's row long for every point in it.
Where a cell is crowded, boxes are therefore spread over several grids by their
size: each lies in the finest grid whose cells are at least as large as itself, and
so in four cells at most. Points then look into every grid in use.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast

DEFAULT_CELL_DEG = 10.0
# Boxes in one cell from which on finer grids are used, each with cells that much smaller than the last.
DEFAULT_MAX_CELL_BOXES, GRID_STEP, FINER_GRIDS = 500, 8, 6
_CANDS = "_tg_candidates"
_CELL_LAT = "_tg_cell_lat"
_CELL_LON = "_tg_cell_lon"
_BOXES = "_tg_boxes"
# Cell keys for unusable points in a shuffle join: below every real cell, spread over many values.
_NO_CELL = -(10**9)
_NO_CELL_SPREAD = 4096


def _cell(value: Column, cell_deg: float, limit: float) -> Column:
    lo = math.floor(-limit / cell_deg)
    hi = math.floor(limit / cell_deg)
    scaled = F.least(F.greatest(value / F.lit(cell_deg), F.lit(float(lo))), F.lit(float(hi)))
    return F.floor(scaled).cast("bigint")


def _finite(c: Column) -> Column:
    return F.abs(c) < F.lit(float("inf"))


def cell_boxes(regions: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per grid cell and box touching it; boxes that can contain no point are left out."""
    if not cell_deg > 0:
        raise ValueError(f"cell_deg must be positive, got {cell_deg}")
    edges = ("min_lat", "max_lat", "min_lon", "max_lon")
    boxes = regions.filter((F.col("min_lat") <= F.col("max_lat")) & (F.col("min_lon") <= F.col("max_lon")))
    for c in edges:
        boxes = boxes.filter(~F.isnan(c))
    box = F.struct("region_id", "code", *edges, "centre_lat", "centre_lon")

    def cells(axis: str, limit: float) -> Column:
        low, high = F.col(f"min_{axis}"), F.col(f"max_{axis}")
        return F.explode(F.sequence(_cell(low, cell_deg, limit), _cell(high, cell_deg, limit)))

    per_lat = boxes.select(box.alias("box"), cells("lat", 90.0).alias(_CELL_LAT), "min_lon", "max_lon")
    return per_lat.select("box", _CELL_LAT, cells("lon", 180.0).alias(_CELL_LON))


def region_grid(regions: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per grid cell: the boxes touching it, as an array of box structs."""
    return cell_boxes(regions, cell_deg).groupBy(_CELL_LAT, _CELL_LON).agg(F.collect_list("box").alias(_BOXES))


@dataclass(frozen=True)
class Grid:
    """Boxes by cell, broadcast when small."""

    cells: DataFrame
    broadcast: bool
    cell_deg: float


@dataclass(frozen=True)
class RegionIndex:
    """Boxes prepared for lookups, already size-checked.

    Build it once with ``prepare_regions`` when the same boxes serve many
    lookups, such as every micro-batch of a stream.
    """

    grids: tuple[Grid, ...]

    @property
    def broadcast(self) -> bool:
        return all(grid.broadcast for grid in self.grids)


def prepare_regions(
    regions: DataFrame,
    cell_deg: float = DEFAULT_CELL_DEG,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_cell_boxes: int = DEFAULT_MAX_CELL_BOXES,
) -> RegionIndex:
    """Spread ``regions`` over one grid, or over several if a cell holds more than ``max_cell_boxes``.

    Grids are broadcast while they have at most ``max_broadcast_rows`` boxes.
    """
    per_cell = cell_boxes(regions, cell_deg).groupBy(_CELL_LAT, _CELL_LON).agg(F.count(F.lit(1)).alias("n"))
    rows, most = per_cell.agg(F.sum("n"), F.max("n")).first()
    if (most or 0) <= max_cell_boxes:
        cells, small = region_grid(regions, cell_deg), (rows or 0) <= max_broadcast_rows
        return RegionIndex((Grid(F.broadcast(cells) if small else cells, small, cell_deg),))
    extent = F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon"))
    sizes = [cell_deg / GRID_STEP**level for level in range(1, FINER_GRIDS + 1)]
    level = sum((extent <= size).cast("int") for size in sizes)  # finer grids whose cells are large enough
    grids = []
    for found in sorted(r[0] for r in regions.select(F.coalesce(level, F.lit(0))).distinct().collect()):
        boxes, size = regions.where(F.coalesce(level, F.lit(0)) == found), cell_deg / GRID_STEP**found
        cells, small = bounded_broadcast(region_grid(boxes, size), max_broadcast_rows, measured=cell_boxes(boxes, size))
        grids.append(Grid(cells, small, size))
    return RegionIndex(tuple(grids))


def with_candidates(
    points: DataFrame,
    regions: DataFrame | RegionIndex,
    *,
    lat: str = "lat",
    lon: str = "lon",
    cell_deg: float = DEFAULT_CELL_DEG,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """``points`` plus a hidden array of containing boxes as ``struct(dist, region_id, code)``.

    Internal building block of the public operators below; the array is null or
    empty when no box contains the point. ``regions`` is a box table or a
    prepared ``RegionIndex``.
    """
    index = regions if isinstance(regions, RegionIndex) else prepare_regions(regions, cell_deg, max_broadcast_rows)
    plat, plon = F.col(lat), F.col(lon)

    def scored(b: Column) -> Column:
        dlat = b["centre_lat"] - plat
        dlon = b["centre_lon"] - plon
        return F.struct(
            F.sqrt(dlat * dlat + dlon * dlon).alias("dist"),
            b["region_id"].alias("region_id"),
            b["code"].alias("code"),
        )

    inside = F.filter(
        F.col(_BOXES),
        lambda b: (b["min_lat"] <= plat) & (plat <= b["max_lat"]) & (b["min_lon"] <= plon) & (plon <= b["max_lon"]),
    )
    found, names = points, [f"{_CANDS}_{i}" for i in range(len(index.grids))]
    for i, grid in enumerate(index.grids):
        found = _join_cells(found, grid, plat, plon, points.columns).select(
            *points.columns, *names[:i], F.transform(inside, scored).alias(names[i]))
    if len(names) == 1:
        return found.withColumnRenamed(names[0], _CANDS)
    return found.select(*points.columns, F.flatten(F.filter(F.array(*names), lambda c: c.isNotNull())).alias(_CANDS))


def _join_cells(points: DataFrame, grid: Grid, plat: Column, plon: Column, row: list[str]) -> DataFrame:
    """Every point with the boxes of its cell, or null."""
    ok = _finite(plat) & _finite(plon)
    if grid.broadcast:
        no_cell_lat, no_cell_lon = F.lit(None).cast("bigint"), F.lit(None).cast("bigint")
    else:
        # Shuffle join: rows without a usable point would all share the null key
        # and land in one task, so they are spread over cell keys outside the grid.
        no_cell_lat = F.lit(_NO_CELL).cast("bigint")
        no_cell_lon = F.lit(_NO_CELL) - F.pmod(F.xxhash64(*row), F.lit(_NO_CELL_SPREAD))
    keyed = points.withColumns(
        {
            _CELL_LAT: F.when(ok, _cell(plat, grid.cell_deg, 90.0)).otherwise(no_cell_lat),
            _CELL_LON: F.when(ok, _cell(plon, grid.cell_deg, 180.0)).otherwise(no_cell_lon),
        }
    )
    return keyed.join(grid.cells, [_CELL_LAT, _CELL_LON], "left")


def assign_region(
    points: DataFrame,
    regions: DataFrame | RegionIndex,
    *,
    lat: str = "lat",
    lon: str = "lon",
    code_col: str = "country",
    id_col: str = "region_id",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Every input row with the winning box's code and id, both null when no box contains it."""
    cands = with_candidates(points, regions, lat=lat, lon=lon, cell_deg=cell_deg)
    best = F.array_min(F.col(_CANDS))
    return cands.select(
        *points.columns, best["code"].alias(code_col), best["region_id"].alias(id_col)
    )


def locate(
    points: DataFrame,
    regions: DataFrame | RegionIndex,
    *,
    lat: str = "lat",
    lon: str = "lon",
    code_col: str = "country",
    id_col: str = "region_id",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Only the rows some box contains, with the winner's code and id.

    The winner is produced by a generator over a zero-or-one element array rather
    than a filter on it, so the optimizer cannot copy the lookup into a pushed
    down predicate and evaluate it twice.
    """
    cands = with_candidates(points, regions, lat=lat, lon=lon, cell_deg=cell_deg)
    best = F.array_min(F.col(_CANDS))
    hits = cands.select(*points.columns, F.explode(F.filter(F.array(best), lambda x: x.isNotNull())).alias("_hit"))
    return hits.select(*points.columns, F.col("_hit.code").alias(code_col), F.col("_hit.region_id").alias(id_col))


def containing_regions(
    points: DataFrame,
    regions: DataFrame | RegionIndex,
    *,
    lat: str = "lat",
    lon: str = "lon",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """One row per (point row, containing box): the point's columns plus region_id, code, dist."""
    cands = with_candidates(points, regions, lat=lat, lon=lon, cell_deg=cell_deg)
    return cands.select(*points.columns, F.explode(_CANDS).alias("_box")).select(
        *points.columns, "_box.region_id", "_box.code", "_box.dist"
    )


def ambiguous_points(
    points: DataFrame,
    regions: DataFrame | RegionIndex,
    *,
    lat: str = "lat",
    lon: str = "lon",
    code_col: str = "country",
    id_col: str = "region_id",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Rows contained in two or more boxes: n_boxes, the winner, and whether an exact distance tie decided it."""
    cands = with_candidates(points, regions, lat=lat, lon=lon, cell_deg=cell_deg)
    cand = F.col(_CANDS)
    best = F.array_min(cand)
    tied = F.exists(cand, lambda c: (c["dist"] == best["dist"]) & (c["region_id"] != best["region_id"]))
    return cands.filter(F.size(cand) >= 2).select(
        *points.columns,
        F.size(cand).cast("int").alias("n_boxes"),
        best["code"].alias(code_col),
        best["region_id"].alias(id_col),
        tied.alias("tied"),
    )


def code_to_region_id(regions: DataFrame) -> DataFrame:
    """``code, region_id``: the lowest id among the boxes carrying each code."""
    return regions.groupBy("code").agg(F.min("region_id").alias("region_id"))


def with_region_id(
    df: DataFrame,
    regions: DataFrame,
    *,
    code_col: str = "country",
    id_col: str = "region_id",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add the region id of each row's code (exact match), null for a code no box carries."""
    lookup = code_to_region_id(regions).withColumnRenamed("code", "_tg_code").withColumnRenamed("region_id", id_col)
    lookup, _ = bounded_broadcast(lookup, max_broadcast_rows)
    joined = df.join(lookup, df[code_col] == lookup["_tg_code"], "left")
    return joined.drop("_tg_code")


def only_located(geocoded: DataFrame, *, code_col: str = "country") -> DataFrame:
    """Rows of an already geocoded table that some box contains."""
    return geocoded.filter(F.col(code_col).isNotNull())
