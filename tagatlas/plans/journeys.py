"""Where photos gather and how their owners move: a catalogue of photos, hotspots, moves, trips and visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.operators.components import connected_components
from tagatlas.operators.geo import assign_region, locate
from tagatlas.operators.joins import bounded_broadcast
from tagatlas.operators.sequences import cut_sequences, previous_value, running_max, with_previous
from tagatlas.plans.geocode import REVERSE_GEOCODE_SQL, country_boxes
from tagatlas.plans.photos import VALID_PHOTO_LINES_SQL, photo_lines
from tagatlas.schemas import PHOTO_COLUMNS
from tagatlas.session import new_run_dir
from tagatlas.sources.catalog import deliver_photos, fold_catalog, read_catalog
from tagatlas.sources.photos import select_photo_fields

PHOTO_CATALOG_SQL = f"""
SELECT photo_id, file_name, line_offset, {", ".join(PHOTO_COLUMNS[1:])} FROM ({VALID_PHOTO_LINES_SQL}) v
WHERE photo_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY file_name DESC, line_offset DESC) = 1
"""

REGION_MOVES_SQL = f"""
WITH p AS (
  SELECT DISTINCT v.user_id, v.date_taken, v.photo_id, g.country
  FROM ({VALID_PHOTO_LINES_SQL}) v
  JOIN ({REVERSE_GEOCODE_SQL}) g ON v.file_name = g.file_name AND v.line_offset = g.line_offset
  WHERE g.country IS NOT NULL AND v.date_taken <> ''
), s AS (
  SELECT user_id, country AS to_country,
         lag(country) OVER (PARTITION BY user_id ORDER BY date_taken, photo_id NULLS FIRST, country) AS from_country
  FROM p
)
SELECT from_country, to_country, count(*) AS n_moves, count(DISTINCT user_id) AS n_owners
FROM s WHERE from_country <> to_country GROUP BY ALL
"""

PHOTO_HOTSPOTS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT DISTINCT CAST(floor(2 * lat) AS INTEGER) AS y, CAST(floor(2 * lon) AS INTEGER) AS x, photo_id, user_id
  FROM ({VALID_PHOTO_LINES_SQL}) v
  WHERE photo_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), busy AS (
  SELECT y, x FROM p GROUP BY y, x HAVING count(DISTINCT photo_id) >= 5
), reach AS (
  SELECT y, x, y AS y0, x AS x0 FROM busy
  UNION
  SELECT b.y, b.x, r.y0, r.x0 FROM reach r JOIN busy b ON abs(b.y - r.y) <= 1 AND abs(b.x - r.x) <= 1
), area AS (
  SELECT y, x, min((y0, x0)) AS first_cell FROM reach GROUP BY y, x
)
SELECT first_cell[1] AS cell_lat, first_cell[2] AS cell_lon, count(DISTINCT (y, x)) AS n_cells,
       count(DISTINCT photo_id) AS n_photos, count(DISTINCT user_id) AS n_owners
FROM area JOIN p USING (y, x) GROUP BY first_cell
"""


_LOCATED_CATALOG_SQL = f"""
SELECT p.*, g.country FROM ({PHOTO_CATALOG_SQL}) p
JOIN ({REVERSE_GEOCODE_SQL}) g ON p.file_name = g.file_name AND p.line_offset = g.line_offset
"""
PHOTO_TRIPS_SQL = f"""
WITH p AS (
  SELECT user_id, photo_id, country, date_taken[1:19] AS taken,
         try_strptime(date_taken[1:19], '%Y-%m-%d %H:%M:%S') AS t FROM ({_LOCATED_CATALOG_SQL}) c
), s AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts
  FROM p WHERE t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t, photo_id)
), n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t, photo_id) AS trip FROM s)
SELECT user_id, min(taken) AS started, max(taken) AS ended, count(*) AS n_photos,
       coalesce(string_agg(DISTINCT country, ',' ORDER BY country), '') AS countries
FROM n GROUP BY user_id, trip
"""
REGION_VISITORS_SQL = f"""
WITH d AS (
  SELECT user_id, country, count(DISTINCT date_taken[1:10]) AS days, count(*) AS photos
  FROM ({_LOCATED_CATALOG_SQL}) c WHERE country IS NOT NULL GROUP BY ALL
), k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY days DESC, country) = 1 AS local FROM d)
SELECT country, count(*) FILTER (local) AS local_owners, count(*) FILTER (NOT local) AS visitor_owners,
       CAST(coalesce(sum(photos) FILTER (local), 0) AS BIGINT) AS local_photos,
       CAST(coalesce(sum(photos) FILTER (NOT local), 0) AS BIGINT) AS visitor_photos
FROM k GROUP BY country
"""
WRITTEN_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def photo_catalog_merge_job(spark: SparkSession, lines: DataFrame, catalog_dir: str) -> DataFrame:
    """Merge photo lines into the catalogue in ``catalog_dir`` and return it: one typed record per photo.

    The latest delivery of a photo wins. Malformed lines and lines without a
    photo_id go to the catalogue's rejects. Running again, after a stop or after
    success, or with the deliveries in another order, gives the same catalogue.
    """
    deliver_photos(lines, catalog_dir)
    fold_catalog(spark, catalog_dir)
    return read_catalog(spark, catalog_dir)


def region_moves(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """``from_country, to_country, n_moves, n_owners``: how often owners' next located photo lies in another region.

    An owner's photos are ordered by date_taken, then photo_id, then region. Copies
    of a photo stand side by side there and are no move. Lines without a date or a
    region play no part.
    """
    fields = select_photo_fields(lines, ["user_id", "date_taken", "photo_id", "lat", "lon"], keep=())
    photos = locate(fields.where("date_taken <> ''"), regions).select("user_id", "date_taken", "photo_id", "country")
    moves = with_previous(photos, "user_id", ["date_taken", "photo_id", "country"], "country", out="from_country")
    return (moves.where("from_country <> country").groupBy("from_country", F.col("country").alias("to_country"))
            .agg(F.count(F.lit(1)).alias("n_moves"), F.count_distinct("user_id").alias("n_owners")))


def _cell_id(lat: Column, lon: Column) -> Column:
    """One number for a map cell, which orders cells by latitude, then longitude."""
    return lat.cast("bigint") * F.lit(1 << 32) + lon.cast("bigint") + F.lit(1 << 31)


def photo_hotspots(lines: DataFrame, min_photos: int = 5, *, cells_per_degree: int = 2) -> DataFrame:
    """``cell_lat, cell_lon, n_cells, n_photos, n_owners``: the areas where photos gather.

    A cell of the map is busy with ``min_photos`` different photos in it. Busy cells
    that touch, at a corner too, form one area with all that touch them in turn. An
    area is named by its first cell. Repeated lines change nothing.
    """
    spark = lines.sparkSession
    fields = select_photo_fields(lines, ["photo_id", "user_id", "lat", "lon"], keep=())
    usable = fields.where("photo_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    lat, lon = (F.floor(F.col(c) * cells_per_degree) for c in ("lat", "lon"))
    path = new_run_dir(spark, "photo-cells")
    usable.select(_cell_id(lat, lon).alias("cell"), "photo_id", "user_id").distinct().write.parquet(path)
    photos = spark.read.parquet(path)

    path = new_run_dir(spark, "busy-cells")
    (photos.groupBy("cell").agg(F.count_distinct("photo_id").alias("n")).where(F.col("n") >= min_photos)
     .select("cell").write.parquet(path))
    busy = spark.read.parquet(path)
    # Four of the eight neighbours are enough: the others see this cell as theirs.
    steps = F.array(*[F.lit((dy << 32) + dx) for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))])
    touching = busy.select(F.col("cell").alias("a"), F.explode(F.transform(steps, lambda s: F.col("cell") + s)).alias("b"))
    areas = connected_components(touching.join(busy.withColumnRenamed("cell", "b"), "b", "left_semi"))
    named = busy.join(areas.withColumnRenamed("node", "cell"), "cell", "left").select(
        "cell", F.coalesce("component", "cell").alias("area"))
    named, _ = bounded_broadcast(named)
    return (photos.join(named, "cell").groupBy("area")
            .agg(*[F.count_distinct(c).alias(n) for c, n in (("cell", "n_cells"), ("photo_id", "n_photos"), ("user_id", "n_owners"))])
            .select(F.shiftright("area", 32).cast("int").alias("cell_lat"),
                    (F.col("area").bitwiseAND(F.lit((1 << 32) - 1)) - F.lit(1 << 31)).cast("int").alias("cell_lon"),
                    "n_cells", "n_photos", "n_owners"))


def _written_seconds(text: Column) -> Column:
    """Seconds since 1970 of a time as written, free of time zones; null unless it is a real date and time."""
    day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("bigint")
    hours, minutes, seconds = (F.substring(text, at, 2).try_cast("bigint") for at in (12, 15, 18))
    return F.when(text.rlike(WRITTEN_TIME), day * 86400 + hours * 3600 + minutes * 60 + seconds)


def photo_trips(photos: DataFrame, regions: DataFrame, pause_hours: float = 24) -> DataFrame:
    """``user_id, started, ended, n_photos, countries``: each owner's photos split wherever they paused for longer.

    ``photos`` is a catalogue, one row per photo. Photos whose date_taken does not
    begin with a real date and time are left out. A gap of exactly ``pause_hours``
    does not split. ``countries`` lists the trip's regions in order, '' if none.
    """
    taken = F.substring("date_taken", 1, 19)
    timed = photos.select("user_id", "photo_id", "lat", "lon", taken.alias("taken"), _written_seconds(taken).alias("at"))
    placed = assign_region(timed.where("at IS NOT NULL"), regions).select("user_id", "photo_id", "taken", "at", "country")
    order = ["at", "photo_id"]
    cut = previous_value(cut_sequences(placed, "user_id", order), "user_id", order, "at", "before")
    begins = F.col("before").isNull() | (F.col("at") - F.col("before") > pause_hours * 3600)
    trips = running_max(cut.withColumn("begin", F.when(begins, F.col("at"))), "user_id", order, "begin", "trip")
    return trips.groupBy("user_id", "trip").agg(
        F.min("taken").alias("started"), F.max("taken").alias("ended"), F.count(F.lit(1)).alias("n_photos"),
        F.array_join(F.array_sort(F.collect_set("country")), ",").alias("countries")).drop("trip")


def region_visitors(photos: DataFrame, regions: DataFrame) -> DataFrame:
    """``country, local_owners, visitor_owners, local_photos, visitor_photos`` over a catalogue of photos.

    An owner is a local of the region where their photos cover the most days, the
    lowest code if several do, and a visitor in all others. Unlocated photos play no part.
    """
    located = locate(photos.select("user_id", "lat", "lon", F.substring("date_taken", 1, 10).alias("day")), regions)
    stays = located.groupBy("user_id", "country").agg(F.count_distinct("day").alias("days"), F.count(F.lit(1)).alias("photos"))
    # One row per region that an owner has been to.
    home = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("days"), F.asc("country"))) == 1
    kinds = stays.withColumn("local", home)

    def total(value: Column, local: bool) -> Column:
        return F.sum(F.when(F.col("local") == local, value).otherwise(F.lit(0))).cast("bigint")

    return kinds.groupBy("country").agg(*[
        total(value, local).alias(f"{kind}_{what}") for what, value in (("owners", F.lit(1)), ("photos", F.col("photos")))
        for kind, local in (("local", True), ("visitor", False))])


# Runs over a folder of tables, with default options.

def photo_catalog_merge_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The photo lines merged into a new catalogue."""
    return photo_catalog_merge_job(spark, photo_lines(spark, tables_dir), new_run_dir(spark, "catalog"))


def region_moves_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between regions over all photo owners."""
    return region_moves(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))


def photo_hotspots_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas of half-degree cells with at least 5 photos each."""
    return photo_hotspots(photo_lines(spark, tables_dir))


def photo_trips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of every owner in the photo catalogue, split at pauses of over a day."""
    return photo_trips(photo_catalog_merge_from_tables(spark, tables_dir), country_boxes(spark, tables_dir))


def region_visitors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locals and visitors of each region in the photo catalogue."""
    return region_visitors(photo_catalog_merge_from_tables(spark, tables_dir), country_boxes(spark, tables_dir))
