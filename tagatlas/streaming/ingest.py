"""Continuous photo ingestion: typed valid records to one table, malformed lines to a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagatlas.schemas import PHOTO_LINE_SCHEMA, TYPED_PHOTO_SCHEMA
from tagatlas.sources.photos import malformed_lines, parse_photo_lines
from tagatlas.streaming.common import epoch_path, read_epochs, read_stream, start

QUARANTINE_COLUMNS = ["file_name", "line_offset", "n_fields", "line"]


def start_photo_ingest(
    spark: SparkSession,
    source_dir: str,
    typed_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest Parquet files of ``file_name, line_offset, line`` rows as they arrive.

    Each micro-batch is split by the record rule into typed rows and
    quarantined lines, each written to its epoch's folder; every input row
    lands in exactly one of the two tables.
    """
    stream = read_stream(spark, source_dir, PHOTO_LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            parse_photo_lines(batch, on_malformed="drop").write.mode("overwrite").parquet(
                epoch_path(typed_dir, epoch_id)
            )
            malformed_lines(batch).write.mode("overwrite").parquet(epoch_path(quarantine_dir, epoch_id))
        finally:
            batch.unpersist()

    return start(stream, handle, checkpoint_dir, name="photo_ingest", available_now=available_now)


def typed_table(spark: SparkSession, typed_dir: str) -> DataFrame:
    """The typed table written so far."""
    cols = [c.split()[0] for c in TYPED_PHOTO_SCHEMA.split(", ")]
    df = read_epochs(spark, typed_dir, cols)
    return df if df is not None else spark.createDataFrame([], TYPED_PHOTO_SCHEMA)


def quarantine_table(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    df = read_epochs(spark, quarantine_dir, QUARANTINE_COLUMNS)
    return df if df is not None else spark.createDataFrame(
        [], "file_name STRING, line_offset BIGINT, n_fields INT, line STRING"
    )
