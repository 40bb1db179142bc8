"""A photo catalogue: one typed record per photo, kept up to date by merging deliveries.

Deliveries overlap: the same photo arrives again, often changed and often in
another file. The latest delivery of a photo wins, that is the line with the
greatest ``(file_name, line_offset)``. Because the winner is a maximum, merging
needs no order and no memory of what was merged before: deliveries can be merged
in any order, again, or after a stop, and the catalogue comes out the same.

Layout of a catalogue folder:

- ``lines/part=delivery-<id>``: the typed lines of one merge as they came, rejected
  lines apart (``rejected=true``). A merge reads its input once and shuffles nothing.
- ``lines/part=snapshot-<id>``: the catalogue with one row per photo, and the rejects.
- ``folded/<id>``: the names of the parts that a snapshot makes superfluous.

Only folders whose write has finished count. A snapshot whose ``folded`` list is
missing is read beside the folders it came from, which changes nothing. Folded
folders are not read again; removing them is left to whoever keeps the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.schemas import PHOTO_COLUMNS, PHOTO_FIELDS
from tagatlas.sources.files import committed_folders, new_folder
from tagatlas.sources.photos import type_all_lines

CATALOG_COLUMNS = ["photo_id", "file_name", "line_offset", *PHOTO_COLUMNS[1:]]
REJECT_COLUMNS = ["file_name", "line_offset", "line"]
_STORED = ("file_name STRING, line_offset BIGINT, line STRING, " + ", ".join(f"{n} {t}" for n, t in PHOTO_FIELDS)
           + ", part STRING, rejected BOOLEAN")
DELIVERY, SNAPSHOT = "part=delivery-", "part=snapshot-"


def _live_parts(spark: SparkSession, catalog_dir: str) -> list[str]:
    """Folders of finished deliveries and snapshots that no later snapshot has taken in."""
    root = catalog_dir.rstrip("/")
    lists = committed_folders(spark, f"{root}/folded/*")
    folded = {r["value"] for r in spark.read.text(lists).collect()} if lists else set()
    return [f for f in committed_folders(spark, f"{root}/lines/part=*") if f.rsplit("/", 1)[1] not in folded]


def _stored_lines(spark: SparkSession, parts: list[str], rejected: bool) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], _STORED)
    stored = spark.read.schema(_STORED).option("basePath", parts[0].rsplit("/", 1)[0]).parquet(*parts)
    return stored.where(F.col("rejected") == rejected)


def _latest(photos: DataFrame) -> DataFrame:
    """One row per photo_id. Tasks keep one row per photo each, so copies do not pile up in the shuffle."""
    newest = F.max(F.struct("file_name", "line_offset", *PHOTO_COLUMNS[1:])).alias("_newest")
    return photos.groupBy("photo_id").agg(newest).select("photo_id", "_newest.*")


def deliver_photos(lines: DataFrame, catalog_dir: str) -> None:
    """Merge photo lines (file_name, line_offset, line) into a catalogue, which may be new."""
    typed = type_all_lines(lines)
    rejected = F.col("photo_id").isNull()  # malformed lines have no typed field at all
    (typed.withColumns({"rejected": rejected, "line": F.when(rejected, F.col("line"))})
     .write.partitionBy("rejected").parquet(new_folder(f"{catalog_dir.rstrip('/')}/lines", DELIVERY)))


def read_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The catalogue: photo_id, file_name and line_offset of its latest line, and that line's other fields."""
    parts = _live_parts(spark, catalog_dir)
    photos = _stored_lines(spark, parts, rejected=False)
    # A lone snapshot holds each photo once.
    alone = len(parts) == 1 and f"/{SNAPSHOT}" in parts[0]
    return (photos if alone else _latest(photos)).select(*CATALOG_COLUMNS)


def read_rejects(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every delivered line that is malformed or has no photo_id, once and unchanged: file_name, line_offset, line."""
    return _stored_lines(spark, _live_parts(spark, catalog_dir), rejected=True).select(*REJECT_COLUMNS).distinct()


def fold_catalog(spark: SparkSession, catalog_dir: str) -> None:
    """Write the catalogue as a snapshot with one row per photo, so that later reads need not merge again."""
    root, parts = catalog_dir.rstrip("/"), _live_parts(spark, catalog_dir)
    photos, rejects = (_stored_lines(spark, parts, rejected) for rejected in (False, True))
    snapshot = _latest(photos).withColumn("rejected", F.lit(False)).unionByName(
        rejects.select(*REJECT_COLUMNS).distinct().withColumn("rejected", F.lit(True)), allowMissingColumns=True)
    snapshot.write.partitionBy("rejected").parquet(new_folder(f"{root}/lines", SNAPSHOT))
    names = [(f.rsplit("/", 1)[1],) for f in parts]
    spark.createDataFrame(names, "value string").write.text(new_folder(f"{root}/folded"))
