"""Text input: one row per line of every file under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, *, with_file: bool = False) -> DataFrame:
    """Read every text file under ``path`` (recursively) as rows of ``value``.

    Lines end at a line feed, a carriage return, or both together; the ending is
    not part of the value. With ``with_file`` the source file path is added as
    ``file_name``. File splitting and parallel reads are Spark's own, so one large
    file is still read by many tasks.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("file_name"), "value")
    return df
