"""Text output: ``key<TAB>value`` lines in a new folder, as a fixed number of sorted shards.

Every writer refuses an existing folder (``errorifexists``). Shards follow the
classic reducer layout: each key lands in exactly one shard, and the lines of a
shard are sorted. Spark skips empty partitions when writing, so a shard with no
rows is added afterwards as an empty part file; the folder then holds exactly
the requested number of part files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.sources.files import list_files, refuse_existing


def pair_line(key: Column | str, value: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(k, F.lit("\t"), v.cast("string"))


def on_one_line(c: Column | str) -> Column:
    """Text with its tabs and line breaks percent-encoded, so that it cannot split a written line."""
    out = F.col(c) if isinstance(c, str) else c
    for char, code in (("\t", "%09"), ("\n", "%0A"), ("\r", "%0D")):
        out = F.replace(out, F.lit(char), F.lit(code))
    return out


def _top_up_shards(spark: SparkSession, path: str, shards: int) -> None:
    """Add empty part files until the folder holds ``shards`` of them.

    Every non-empty partition wrote one non-empty file. Of the empty partitions
    only partition 0 leaves a file (an empty one, kept for the folder's format);
    file listings skip zero-length files, so that file is recognised by the
    absence of a non-empty ``part-00000-`` file from the same write.
    """
    listed = [r["path"] for r in list_files(spark, path, "part-*").select("path").collect()]
    first_kept = any(p.rsplit("/", 1)[-1].startswith("part-00000-") for p in listed)
    present = len(listed) + (0 if first_kept else 1)
    empty = spark.createDataFrame([], "value STRING")
    for _ in range(shards - present):
        empty.coalesce(1).write.mode("append").text(path)


def shard_sorted(df: DataFrame, *, shards: int, by: list[str], order: list[Column | str]) -> DataFrame:
    """``df`` hash-partitioned on ``by`` into ``shards`` partitions, each sorted by ``order``."""
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    return df.repartition(shards, *by).sortWithinPartitions(*order)


def write_sharded(
    df: DataFrame,
    path: str,
    line: Column,
    *,
    shards: int,
    by: list[str],
    order: list[Column | str],
) -> None:
    """Write ``line`` per row into exactly ``shards`` files under a new folder.

    Rows are hash-partitioned on ``by`` (each key in one shard) and sorted within
    each shard by ``order``. With ``shards == 1`` the file is totally ordered:
    the sort runs in parallel into a checkpoint, then the sorted partitions are
    concatenated in order into one file.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    spark = df.sparkSession
    refuse_existing(spark, path)
    if shards == 1:
        from pyspark import StorageLevel

        from tagatlas.session import shared_dir

        shared_dir(spark)
        # Persisting first lets the checkpoint write reuse the sorted blocks
        # instead of running the sort a second time.
        sorted_lines = df.orderBy(*order).select(line.alias("value")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ordered = sorted_lines.checkpoint()
            ordered.coalesce(1).write.mode("errorifexists").text(path)
        finally:
            sorted_lines.unpersist()
    else:
        shard_sorted(df, shards=shards, by=by, order=order).select(line.alias("value")).write.mode(
            "errorifexists"
        ).text(path)
    _top_up_shards(spark, path, shards)


def write_pairs(
    df: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str,
    *,
    shards: int | None = None,
    by: list[str] | None = None,
    order: list[Column | str] | None = None,
) -> None:
    """Write ``key<TAB>value`` lines (value in decimal) to a new folder.

    Without ``shards`` Spark picks the file count; with it the layout of
    ``write_sharded`` applies, sharding on ``by`` and sorting on ``order``.
    """
    line = pair_line(key, value)
    if shards is None:
        df.select(line.alias("value")).write.mode("errorifexists").text(path)
        return
    write_sharded(df, path, line, shards=shards, by=by or [], order=order or [])


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>value`` lines back, split at the first tab: key, value as text."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))
