"""File listing through Spark's own file sources, so it works on any cluster file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per non-empty data file under ``path`` (hidden ``_``/``.`` files excluded): path, length.

    Only file metadata is read; file contents are never loaded.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length")


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern on the cluster's file system."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose Spark write has finished.

    The ``_SUCCESS`` marker is written last, after every data file has been
    committed, so a write stopped midway is never mistaken for a complete table.
    """
    return [p.rsplit("/", 1)[0] for p in matching_folders(spark, f"{pattern.rstrip('/')}/_SUCCESS")]


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished."""
    return bool(committed_folders(spark, path))


def new_folder(parent: str, prefix: str = "") -> str:
    """A path under ``parent`` that no earlier write has used, finished or not."""
    return f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise before any work is done if an output path exists already."""
    for path in paths:
        if matching_folders(spark, path.rstrip("/")):
            raise FileExistsError(f"output path already exists: {path}")
