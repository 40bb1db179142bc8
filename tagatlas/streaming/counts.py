"""Continuously updated counts: tags per region and words.

Each micro-batch's partial counts (combined within the batch) are stored as
one batch of a count store, keyed by the epoch id; the current counts are the
merge of all stored batches. No streaming state is kept, so the job restarts
from its checkpoint alone, and the store can be compacted like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagatlas.operators.counts import merge_counts, word_count
from tagatlas.operators.geo import prepare_regions
from tagatlas.plans.tags import tag_counts_per_country
from tagatlas.schemas import PHOTO_LINE_SCHEMA, TEXT_LINE_SCHEMA
from tagatlas.sources.files import committed_folders, new_folder
from tagatlas.streaming.common import EPOCH_COL, epoch_path, partition_values, read_stream, start

BASE_COL = "upto"


def start_tag_counts(
    spark: SparkSession,
    source_dir: str,
    regions: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count tags per region of arriving photo lines (malformed lines skipped) into ``store_dir``."""
    stream = read_stream(spark, source_dir, PHOTO_LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    index = prepare_regions(regions)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        counts = tag_counts_per_country(batch, index)
        counts.write.mode("overwrite").parquet(epoch_path(store_dir, epoch_id))

    return start(stream, handle, checkpoint_dir, name="tag_counts", available_now=available_now)


def _latest_base(spark: SparkSession, base_dir: str | None, columns: list[str]) -> tuple[DataFrame | None, int]:
    """The newest finished snapshot and the last epoch it covers (-1 when there is none)."""
    folders = committed_folders(spark, f"{base_dir.rstrip('/')}/{BASE_COL}=*/*") if base_dir else []
    if not folders:
        return None, -1
    upto, newest = max((int(f.rsplit("/", 2)[1].split("=")[1]), f) for f in folders)
    return spark.read.parquet(newest).select(*columns), upto


def _epochs(spark: SparkSession, store_dir: str, epochs: list[int], columns: list[str]) -> DataFrame | None:
    return spark.read.parquet(*[epoch_path(store_dir, e) for e in epochs]).select(*columns) if epochs else None


def current_counts(
    spark: SparkSession, store_dir: str, keys: list[str], *, base_dir: str | None = None
) -> DataFrame | None:
    """Counts over every finished epoch: the newest finished snapshot plus the epochs after it.

    Epochs that a snapshot covers are not read, so reading cost stays bounded by
    the epochs since the last compaction.
    """
    columns = [*keys, "n"]
    base, upto = _latest_base(spark, base_dir, columns)
    later = [e for e in partition_values(spark, store_dir, EPOCH_COL, finished=True) if e > upto]
    parts = [p for p in (base, _epochs(spark, store_dir, later, columns)) if p is not None]
    return merge_counts(*parts, keys=keys) if parts else None


def compact_counts(spark: SparkSession, store_dir: str, base_dir: str, keys: list[str]) -> int | None:
    """Fold the finished epochs into a new snapshot in ``base_dir/upto=<last epoch>``.

    An epoch still being written ends the fold, so that no later read takes it
    for covered. Every snapshot gets a folder of its own and counts only once its
    write has finished, so a stop at any point changes no total. Epochs written
    meanwhile by the running stream are left for the next compaction. Returns
    the last epoch covered, or None when there is nothing to compact.
    """
    finished = set(partition_values(spark, store_dir, EPOCH_COL, finished=True))
    unfinished = set(partition_values(spark, store_dir, EPOCH_COL)) - finished
    last = max((e for e in finished if e < min(unfinished, default=e + 1)), default=None)
    if last is None:
        return None
    columns = [*keys, "n"]
    base, upto = _latest_base(spark, base_dir, columns)
    if last > upto:
        added = _epochs(spark, store_dir, [e for e in finished if upto < e <= last], columns)
        parts = [p for p in (base, added) if p is not None]
        merge_counts(*parts, keys=keys).write.parquet(new_folder(f"{base_dir.rstrip('/')}/{BASE_COL}={int(last)}"))
    return int(last)


def current_tag_counts(spark: SparkSession, store_dir: str, base_dir: str | None = None) -> DataFrame:
    """``country, tag, n``: the counts of everything processed so far."""
    out = current_counts(spark, store_dir, ["country", "tag"], base_dir=base_dir)
    return out if out is not None else spark.createDataFrame([], "country STRING, tag STRING, n BIGINT")


def start_word_count(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count words of arriving text lines into ``store_dir``."""
    stream = read_stream(spark, source_dir, TEXT_LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        word_count(batch, "value").write.mode("overwrite").parquet(epoch_path(store_dir, epoch_id))

    return start(stream, handle, checkpoint_dir, name="word_count", available_now=available_now)


def current_word_counts(spark: SparkSession, store_dir: str, base_dir: str | None = None) -> DataFrame:
    """``word, n``: the counts of everything processed so far."""
    out = current_counts(spark, store_dir, ["word"], base_dir=base_dir)
    return out if out is not None else spark.createDataFrame([], "word STRING, n BIGINT")
