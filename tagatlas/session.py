"""Where jobs keep their intermediate files.

Jobs that stage data (stored counts, sorted runs, stream checkpoints) write into
the shared folder the cluster names in ``spark.checkpoint.dir``. Only when that
setting is missing does a folder under the session's warehouse directory take its
place, and it is then registered as the checkpoint directory, so that
``DataFrame.checkpoint()`` and the jobs agree on one location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_WORK_SUBDIR = "tagatlas-work"


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (a remote session)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data, registering it as the checkpoint dir."""
    sc = _context(spark)
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir() if sc is not None else None
        if current:
            return current.rstrip("/")
        if sc is not None and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/{_WORK_SUBDIR}"
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:16]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table called ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """A Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))
