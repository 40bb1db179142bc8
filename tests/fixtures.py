"""Small hand-built inputs: photo records, region boxes and photos over them.

All rows are made up for the tests; host names use the reserved example domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagatlas.schemas import REGION_SCHEMA

# A valid record: 23 fields.
VALID_FIELDS = [
    "1", "u1", "ada", "2024-01-01 10:00:00", "1704103200", "cam", "A+title", "",
    "zoo,zoo,art", "", "2", "5", "16", "http://example.org/p/1", "http://example.org/d/1",
    "Attribution", "http://example.org/l", "10", "2", "aa", "bb", "jpg", "0",
]


def record(**changes) -> str:
    """A tab-joined record with some fields replaced by name-position pairs (f0=..., f22=...)."""
    fields = list(VALID_FIELDS)
    for key, value in changes.items():
        fields[int(key[1:])] = value
    return "\t".join(fields)


# Boxes: WEST has the lower id but the later name, so a tie broken by code would pick wrongly.
REGIONS = [
    (0, "WEST", 0.0, 0.0, 10.0, 10.0, 5.0, 5.0),
    (1, "EAST", 6.0, 0.0, 16.0, 10.0, 11.0, 5.0),
    (2, "DOT", 20.0, 20.0, 20.0, 20.0, 20.0, 20.0),
    (3, "WRAP", 170.0, -10.0, -170.0, 10.0, 180.0, 0.0),
]

# photo_id, lon, lat, user_tags, expected country
PHOTOS = [
    (1, 2.0, 5.0, "zoo,zoo,art", "WEST"),
    (2, 7.0, 5.0, "zoo,beach", "WEST"),
    (3, 8.0, 5.0, "beach,,", "WEST"),
    (4, 9.0, 5.0, "new+york,caf%C3%A9", "EAST"),
    (5, 16.0, 10.0, "new%20york,,sea", "EAST"),
    (6, 20.0, 20.0, "", "DOT"),
    (7, 175.0, 0.0, "island", None),
    (8, 50.0, 50.0, "lost", None),
    (9, 3.0, 3.0, ",", "WEST"),
    (10, None, None, "nogeo", None),
]


def regions_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(REGIONS, REGION_SCHEMA)


def photo_line(photo_id: int, lon, lat, tags: str) -> str:
    return record(f0=str(photo_id), f8=tags, f10="" if lon is None else repr(lon), f11="" if lat is None else repr(lat))


def photo_lines_df(spark: SparkSession, extra: list[str] | None = None) -> DataFrame:
    lines = [photo_line(p, lon, lat, tags) for p, lon, lat, tags, _ in PHOTOS] + (extra or [])
    rows = [("photos/test.tsv", i * 1000, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_offset bigint, line string")
