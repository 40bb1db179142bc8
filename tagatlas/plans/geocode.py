"""Per-line geocoding reports over the valid photo lines and the typed photo export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.numbers import finite_or_null
from tagatlas.functions.split import COMMA, TAB, split_nonempty
from tagatlas.operators.geo import ambiguous_points, assign_region, containing_regions, locate
from tagatlas.plans.photos import VALID_PHOTO_LINES_SQL, photo_lines
from tagatlas.session import read_table, table_path
from tagatlas.sources.photos import select_photo_fields, type_all_lines

KEY = ["file_name", "line_offset", "photo_id"]

# SQL: every (valid line, containing box) pair with its distance from the box's stored centre.
CONTAINING_BOXES_SQL = f"""
SELECT v.file_name, v.line_offset, v.photo_id, b.region_id, b.code,
       sqrt((b.centre_lat - v.lat) * (b.centre_lat - v.lat) + (b.centre_lon - v.lon) * (b.centre_lon - v.lon)) AS dist
FROM ({VALID_PHOTO_LINES_SQL}) v
JOIN country_boxes b
  ON v.lat BETWEEN b.min_lat AND b.max_lat AND v.lon BETWEEN b.min_lon AND b.max_lon
"""

# SQL: each valid line with its winning box (least distance, then lowest region_id), or nulls.
REVERSE_GEOCODE_SQL = f"""
WITH c AS ({CONTAINING_BOXES_SQL}),
best AS (
  SELECT file_name, line_offset, code, region_id FROM c
  QUALIFY row_number() OVER (PARTITION BY file_name, line_offset ORDER BY dist, region_id) = 1
)
SELECT v.file_name, v.line_offset, v.photo_id, v.lat, v.lon, best.code AS country, best.region_id
FROM ({VALID_PHOTO_LINES_SQL}) v
LEFT JOIN best ON v.file_name = best.file_name AND v.line_offset = best.line_offset
"""

LOCATED_PHOTOS_SQL = f"SELECT * FROM ({REVERSE_GEOCODE_SQL}) g WHERE country IS NOT NULL"

AMBIGUOUS_LOCATIONS_SQL = f"""
WITH c AS ({CONTAINING_BOXES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_offset ORDER BY dist, region_id) AS r,
         count(*) OVER (PARTITION BY file_name, line_offset) AS n_boxes,
         count(*) OVER (PARTITION BY file_name, line_offset, dist) AS same_dist
  FROM c
)
SELECT file_name, line_offset, photo_id, CAST(n_boxes AS INTEGER) AS n_boxes, code AS country, region_id,
       same_dist > 1 AS tied
FROM ranked WHERE r = 1 AND n_boxes >= 2
"""

PHOTOS_PER_COUNTRY_SQL = f"""
SELECT country, count(*) AS n_lines, count(DISTINCT photo_id) AS n_photos
FROM ({REVERSE_GEOCODE_SQL}) g GROUP BY country
"""

UNLOCATED_BREAKDOWN_SQL = f"""
WITH g AS ({REVERSE_GEOCODE_SQL}),
raw AS (
  SELECT file_name, line_offset, string_split(line, chr(9)) AS p FROM photo_lines
)
SELECT CASE WHEN raw.p[11] = '' OR raw.p[12] = '' THEN 'missing'
            WHEN g.lat IS NULL OR g.lon IS NULL THEN 'unparseable'
            ELSE 'outside' END AS reason,
       count(*) AS n
FROM g JOIN raw ON g.file_name = raw.file_name AND g.line_offset = raw.line_offset
WHERE g.country IS NULL
GROUP BY 1
"""

# SQL: every typed export row with its winning box and its tag field; non-finite coordinates locate nowhere.
TYPED_GEOCODED_SQL = """
WITH m AS (
  SELECT row_number() OVER () AS rid, photo_id, user_tags,
         CASE WHEN isfinite(lat) THEN lat END AS lat, CASE WHEN isfinite(lon) THEN lon END AS lon,
         lat AS lat_raw, lon AS lon_raw
  FROM photo_meta
), c AS (
  SELECT m.rid, b.code, b.region_id,
         sqrt((b.centre_lat - m.lat) * (b.centre_lat - m.lat) + (b.centre_lon - m.lon) * (b.centre_lon - m.lon)) AS dist
  FROM m JOIN country_boxes b ON m.lat BETWEEN b.min_lat AND b.max_lat AND m.lon BETWEEN b.min_lon AND b.max_lon
), best AS (
  SELECT rid, code, region_id FROM c QUALIFY row_number() OVER (PARTITION BY rid ORDER BY dist, region_id) = 1
)
SELECT m.photo_id, m.lat_raw AS lat, m.lon_raw AS lon, m.user_tags, best.code AS country, best.region_id
FROM m LEFT JOIN best ON m.rid = best.rid
"""

GEOCODE_TYPED_PHOTOS_SQL = f"SELECT photo_id, lat, lon, country, region_id FROM ({TYPED_GEOCODED_SQL}) g"


def country_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "country_boxes"))


def line_points(lines: DataFrame) -> DataFrame:
    """Valid lines reduced to the columns geocoding needs: file_name, line_offset, photo_id, lat, lon."""
    return select_photo_fields(lines, ["photo_id", "lat", "lon"])


def reverse_geocode(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Each valid line with its winning region: file_name, line_offset, photo_id, lat, lon, country, region_id."""
    return assign_region(line_points(lines), regions)


def located_lines(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Only the valid lines some box contains, with their region."""
    return locate(line_points(lines), regions)


def containing_boxes(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Every (valid line, containing box) with the distance from the box's stored centre."""
    return containing_regions(line_points(lines), regions).select(*KEY, "region_id", "code", "dist")


def ambiguous_locations(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Valid lines in two or more boxes, their winner, and whether an exact tie decided it."""
    return ambiguous_points(line_points(lines), regions).select(
        *KEY, "n_boxes", "country", "region_id", "tied"
    )


def photos_per_country(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Valid lines and distinct photo ids per region; unlocated lines form the null-country row.

    Spark plans the distinct count in two aggregation steps: first distinct
    (country, photo_id) pairs, combined within each task and shuffled on both
    columns, then per-country totals; no task holds a region's whole id set.
    """
    geo = reverse_geocode(lines, regions).select("country", "photo_id")
    return geo.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("photo_id").alias("n_photos")
    )


def unlocated_breakdown(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Unlocated valid lines by reason: 'missing', 'unparseable' or 'outside'."""
    fields = select_photo_fields(lines, ["photo_id", "lat", "lon"], keep=("file_name", "line_offset", "line"))
    parts = F.split(F.col("line"), TAB, -1)
    points = fields.select(
        "file_name", "line_offset", "photo_id", "lat", "lon",
        ((F.get(parts, 10) == "") | (F.get(parts, 11) == "")).alias("_missing"),
    )
    geo = assign_region(points, regions)
    reason = (
        F.when(F.col("_missing"), "missing")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "unparseable")
        .otherwise("outside")
    )
    return geo.filter(F.col("country").isNull()).groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def typed_points(photo_meta: DataFrame) -> DataFrame:
    """Typed export rows with NaN and infinite coordinates treated as missing for lookups."""
    return photo_meta.withColumns({"_lat": finite_or_null("lat"), "_lon": finite_or_null("lon")})


def geocode_typed_photos(photo_meta: DataFrame, regions: DataFrame) -> DataFrame:
    """Every typed export row with its region by the nearest-centre rule (nulls when unlocated)."""
    pts = typed_points(photo_meta.select("photo_id", "lat", "lon"))
    return assign_region(pts, regions, lat="_lat", lon="_lon").select("photo_id", "lat", "lon", "country", "region_id")


def reverse_geocode_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning region of every valid photo line."""
    return reverse_geocode(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))


def located_photos_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid photo lines that fall in some box."""
    return located_lines(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))


def containing_boxes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every containing box of every valid photo line."""
    return containing_boxes(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))


def ambiguous_locations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid photo lines decided among several boxes."""
    return ambiguous_locations(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))


def photos_per_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct photos per region."""
    return photos_per_country(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))


def unlocated_breakdown_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why unlocated valid photo lines got no region."""
    return unlocated_breakdown(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))


def geocode_typed_photos_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region of every row of the typed photo export."""
    meta = read_table(spark, tables_dir, "photo_meta")
    return geocode_typed_photos(meta, country_boxes(spark, tables_dir))


REGION_BOX_AUDIT_SQL = """
SELECT region_id, code,
       CASE WHEN min_lon > max_lon OR min_lat > max_lat THEN 'empty'
            WHEN min_lon = max_lon AND min_lat = max_lat THEN 'point'
            WHEN min_lon = max_lon OR min_lat = max_lat THEN 'line'
            ELSE 'area' END AS kind,
       count(*) OVER (PARTITION BY code) AS code_rows,
       centre_lon BETWEEN min_lon AND max_lon AND centre_lat BETWEEN min_lat AND max_lat AS centre_inside
FROM country_boxes
"""


def region_box_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, code multiplicity and centre check of every region box."""
    from tagatlas.sources.regions import region_box_audit

    return region_box_audit(country_boxes(spark, tables_dir))


# SQL: per source file, lines, valid records, located records and tag occurrences of located records.
INGEST_QUALITY_PER_FILE_SQL = f"""
WITH g AS ({REVERSE_GEOCODE_SQL}),
v AS ({VALID_PHOTO_LINES_SQL}),
lines AS (SELECT file_name, count(*) AS n_lines FROM photo_lines GROUP BY file_name),
valid AS (
  SELECT g.file_name, count(*) AS n_valid, count(g.country) AS n_located,
         sum(CASE WHEN g.country IS NULL THEN 0
                  ELSE len(list_filter(string_split(v.user_tags, ','), lambda x: x <> '')) END) AS n_tags
  FROM g JOIN v ON g.file_name = v.file_name AND g.line_offset = v.line_offset
  GROUP BY g.file_name
)
SELECT lines.file_name, lines.n_lines, coalesce(valid.n_valid, 0) AS n_valid,
       coalesce(valid.n_located, 0) AS n_located, CAST(coalesce(valid.n_tags, 0) AS BIGINT) AS n_tags
FROM lines LEFT JOIN valid ON lines.file_name = valid.file_name
"""


def ingest_quality_per_file(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Per source file: lines, valid records, located records and tag occurrences on located records.

    One pass over the lines: malformed ones stay, without fields, and everything is
    summed per file with partial aggregation, so a file holding most of the lines
    costs one partial row per task.
    """
    typed = type_all_lines(lines).select("file_name", "user_id", "lat", "lon", "user_tags")
    placed = assign_region(typed, regions)
    tags = F.when(F.col("country").isNotNull(), F.size(split_nonempty("user_tags", COMMA))).otherwise(F.lit(0))
    return placed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("user_id").alias("n_valid"),  # every valid line has this field, if only an empty one
        F.count("country").alias("n_located"),
        F.sum(tags).cast("bigint").alias("n_tags"),
    )


def ingest_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, valid and located records, and tag occurrences per photo source file."""
    return ingest_quality_per_file(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))


REGION_LOOKUP_POINTS_SQL = """
SELECT p.*, b.code AS country, b.region_id
FROM named_points p
LEFT JOIN LATERAL (
  SELECT code, region_id FROM country_boxes
  WHERE p.lat BETWEEN min_lat AND max_lat AND p.lon BETWEEN min_lon AND max_lon
  ORDER BY sqrt((centre_lat - p.lat) * (centre_lat - p.lat) + (centre_lon - p.lon) * (centre_lon - p.lon)), region_id
  LIMIT 1
) b ON true
"""


def region_lookup_points_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region of each named point; null where no box contains it or a coordinate is missing."""
    points = read_table(spark, tables_dir, "named_points").select("point_id", "name", "lat", "lon")
    return assign_region(points, country_boxes(spark, tables_dir))
