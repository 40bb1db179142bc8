"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagatlas.sources.files import committed_folders, matching_folders

EPOCH_COL = "epoch"


def epoch_path(table_dir: str, epoch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{EPOCH_COL}={int(epoch_id)}"


def read_stream(spark: SparkSession, source_dir: str, schema: str, *, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source_dir)


def start(stream: DataFrame, handler, checkpoint_dir: str, *, name: str, available_now: bool = True,
          output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` with ``handler(batch_df, epoch_id)`` per micro-batch.

    ``available_now`` processes everything that has arrived, in as many
    micro-batches as the source limits allow, and then stops; otherwise the
    query keeps running and picks up new files as they land.
    """
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_epochs(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame | None:
    """All epoch folders of a streaming output table, without the epoch column; None when empty."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(table_dir).select(*columns)
    except AnalysisException:
        return None


def latest_partition(spark: SparkSession, table_dir: str, column: str, below: int | None = None) -> int | None:
    """Largest number of a finished ``column=<n>`` folder under ``table_dir`` (optionally below a bound).

    A folder whose write is under way or was stopped does not count. Only folder
    names are listed: no Spark job runs and no file is opened.
    """
    values = [n for n in partition_values(spark, table_dir, column, finished=True) if below is None or n < below]
    return max(values, default=None)


def partition_values(spark: SparkSession, table_dir: str, column: str, finished: bool = False) -> list[int]:
    """The numbers of all ``column=<n>`` folders under ``table_dir``, or of those whose write has finished."""
    find = committed_folders if finished else matching_folders
    return [int(f.rsplit("=", 1)[1]) for f in find(spark, f"{table_dir.rstrip('/')}/{column}=*")]
