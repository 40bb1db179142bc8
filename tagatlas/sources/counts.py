"""Stored count tables.

Two layouts:

- A **count table** ``(country, tag, n)``: the full output of a counting stage,
  stored as Parquet so a later stage can rank it without recounting.
- A **batch store**: partial counts appended batch by batch, one folder
  ``batch_id=<id>`` per batch. Totals are the sum over all batches. Each batch
  row carries the ``batch_key`` of the input it came from; appending the same
  input again is a no-op, so a rerun after a stop or after success never adds a
  batch twice, and earlier batches are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.schemas import COUNT_SCHEMA
from tagatlas.sources.files import committed_folders, matching_folders

BATCH_FOLDERS = "batch_id=*"
BATCH_ROW_SCHEMA = "country STRING, tag STRING, n BIGINT, batch_key STRING"


def write_counts(counts: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Store a count table as Parquet at a new path."""
    counts.select("country", "tag", F.col("n").cast("bigint").alias("n")).write.mode(mode).parquet(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored count table back with its declared schema."""
    return spark.read.schema(COUNT_SCHEMA).parquet(path)


def read_batches(spark: SparkSession, store_path: str) -> DataFrame | None:
    """All finished batches of a store as ``batch_id, country, tag, n, batch_key``; None when the store is empty."""
    folders = committed_folders(spark, f"{store_path.rstrip('/')}/{BATCH_FOLDERS}")
    if not folders:
        return None
    df = spark.read.option("basePath", store_path).parquet(*folders)
    return df.select(F.col("batch_id").cast("bigint").alias("batch_id"), "country", "tag",
                     F.col("n").cast("bigint").alias("n"), "batch_key")


def store_batches(spark: SparkSession, store_path: str, earlier: DataFrame | None = None) -> DataFrame:
    """Every partial count: ``earlier`` batches (``batch_id, country, tag, n``) plus the store's own."""
    own = read_batches(spark, store_path)
    parts = [d.select("batch_id", "country", "tag", "n") for d in (earlier, own) if d is not None]
    if not parts:
        return spark.createDataFrame([], "batch_id BIGINT, country STRING, tag STRING, n BIGINT")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_batch(
    spark: SparkSession,
    counts: DataFrame,
    store_path: str,
    batch_key: str,
    *,
    earlier: DataFrame | None = None,
) -> int:
    """Append ``counts`` (country, tag, n) as one new batch unless ``batch_key`` is already stored.

    Returns the batch id used. A new id is one above every id in ``earlier`` and
    every folder of the store, so an unfinished batch is neither read nor touched.
    """
    own = read_batches(spark, store_path)
    if own is not None:
        seen = own.filter(F.col("batch_key") == batch_key).select("batch_id").limit(1).collect()
        if seen:
            return int(seen[0]["batch_id"])
    folders = matching_folders(spark, f"{store_path.rstrip('/')}/{BATCH_FOLDERS}")
    ids = [int(f.rsplit("=", 1)[1]) for f in folders]
    if earlier is not None and (top := earlier.agg(F.max("batch_id")).first()[0]) is not None:
        ids.append(int(top))
    batch_id = max(ids, default=-1) + 1
    (
        counts.select("country", "tag", F.col("n").cast("bigint").alias("n"))
        .withColumn("batch_key", F.lit(batch_key))
        .write.mode("errorifexists")
        .parquet(f"{store_path.rstrip('/')}/batch_id={batch_id}")
    )
    return batch_id


def fingerprint_columns(key_cols: list[str]) -> list:
    """Aggregates whose values together fingerprint a set of rows, independent of order."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*key_cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*key_cols).cast("decimal(38,0)")).alias("h2"),
    ]


def fingerprint_text(values: dict) -> str:
    return f"{values['rows']}-{values['h1']}-{values['h2']}"
