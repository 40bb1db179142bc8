"""Continuously maintained top K tags per region.

Running totals per (country, tag) are kept by Spark's stateful streaming
aggregation (state in the checkpoint) and emitted in update mode: each
micro-batch delivers only the keys whose totals changed. Totals never
decrease, so the new top K of a region is always contained in the previous
top K plus the changed keys: a tag outside both kept its total while at least
K others only rose. Each epoch therefore ranks that small candidate set and
writes the result as its own snapshot; the latest snapshot is the current
answer. A replayed epoch restores the state of the epoch before it and
rewrites the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagatlas.operators.ranking import check_k, top_k
from tagatlas.operators.tokens import explode_tags
from tagatlas.plans.tags import located_tag_lines
from tagatlas.schemas import PHOTO_LINE_SCHEMA
from tagatlas.streaming.common import EPOCH_COL, epoch_path, latest_partition, read_stream, start

RANKED_COLUMNS = ["country", "tag", "n", "pos"]


def _snapshot_before(spark: SparkSession, topk_dir: str, epoch_id: int | None) -> DataFrame | None:
    last = latest_partition(spark, topk_dir, EPOCH_COL, below=epoch_id)
    if last is None:
        return None
    return spark.read.parquet(topk_dir).filter(F.col(EPOCH_COL) == last).select(*RANKED_COLUMNS)


def start_top_tags(
    spark: SparkSession,
    source_dir: str,
    regions: DataFrame,
    topk_dir: str,
    checkpoint_dir: str,
    k: int = 3,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the K most used tags per region of arriving photo lines (malformed lines skipped)."""
    check_k(k)
    stream = read_stream(spark, source_dir, PHOTO_LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    located = located_tag_lines(stream, regions)
    tags = explode_tags(located, "user_tags", keep=["country"], with_pos=False)
    totals = tags.groupBy("country", "tag").agg(F.count(F.lit(1)).alias("n"))

    def handle(updated: DataFrame, epoch_id: int) -> None:
        changed = updated.select("country", "tag", F.col("n").cast("bigint").alias("n"))
        prev = _snapshot_before(spark, topk_dir, epoch_id)
        candidates = changed
        if prev is not None:
            kept = prev.select("country", "tag", "n").join(changed, ["country", "tag"], "left_anti")
            candidates = kept.unionByName(changed)
        ranked = top_k(candidates, k, by=["country"], key="tag").select(*RANKED_COLUMNS)
        ranked.write.mode("overwrite").parquet(epoch_path(topk_dir, epoch_id))

    return start(totals, handle, checkpoint_dir, name="top_tags", available_now=available_now, output_mode="update")


def current_top_tags(spark: SparkSession, topk_dir: str) -> DataFrame:
    """The latest snapshot: ``country, tag, n, pos``."""
    snap = _snapshot_before(spark, topk_dir, None)
    return snap if snap is not None else spark.createDataFrame([], "country STRING, tag STRING, n BIGINT, pos BIGINT")
