"""Region boxes for reverse geocoding.

A region table holds ordered bounding boxes: ``region_id`` (declaration order;
the lower id wins an exact distance tie), an opaque ``code``, inclusive edges
and a stored centre used for distances. A region that crosses the antimeridian
is given as several rows sharing one code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.schemas import REGION_COLUMNS, REGION_SCHEMA


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Load boxes from headed CSV with the declared schema; any malformed line fails the read.

    ``FAILFAST`` rejects wrong field counts and values that do not parse; a
    filter rejects empty values, since every column of a box is required.
    ``region_id`` is kept as written, never renumbered from file order.
    """
    df = (
        spark.read.schema(REGION_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
    complete = F.lit(True)
    for c in REGION_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return df.filter(
        F.when(complete, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed region box with region_id "),
                                   F.coalesce(F.col("region_id").cast("string"), F.lit("null"))))
        )
    )


def write_regions(regions: DataFrame, path: str) -> None:
    """Write boxes as headed CSV, the format ``read_regions`` loads."""
    regions.select(*REGION_COLUMNS).coalesce(1).write.mode("errorifexists").option("header", "true").option(
        "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def region_box_audit(regions: DataFrame) -> DataFrame:
    """Classify each box and count rows sharing its code.

    kind: 'empty' (min above max on either axis: never matches), 'point', 'line'
    (exactly one axis degenerate) or 'area'. code_rows: boxes with the same code.
    centre_inside: whether the stored centre lies within the box, edges included.
    """
    lon_eq = F.col("min_lon") == F.col("max_lon")
    lat_eq = F.col("min_lat") == F.col("max_lat")
    kind = (
        F.when((F.col("min_lon") > F.col("max_lon")) | (F.col("min_lat") > F.col("max_lat")), "empty")
        .when(lon_eq & lat_eq, "point")
        .when(lon_eq | lat_eq, "line")
        .otherwise("area")
    )
    inside = (
        F.col("centre_lon").between(F.col("min_lon"), F.col("max_lon"))
        & F.col("centre_lat").between(F.col("min_lat"), F.col("max_lat"))
    )
    code_rows = F.count(F.lit(1)).over(Window.partitionBy("code"))
    return regions.select(
        "region_id", "code", kind.alias("kind"), code_rows.alias("code_rows"), inside.alias("centre_inside")
    )
