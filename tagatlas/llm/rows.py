"""Reading the text tables, and running a function over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows handled at once inside a task, so that what is built from a batch stays small.
SLICE_ROWS = 500


def read_texts(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_vocabulary(folder: str, file_name: str) -> bytes:
    """The bytes of a vocabulary file, read where the job starts and sent to the tasks from there."""
    return Path(folder, file_name).read_bytes()


def hash_fold(doc_id: str, folds: int) -> Column:
    """The fold 0..folds-1 of a row: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def sliced(batch: pa.RecordBatch, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def map_texts(docs: DataFrame, measure: Callable[[], Callable[[list[str]], dict]], fields: str,
              keep: list[str] | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per row: the ``keep`` columns (default doc_id) and the values ``measure`` finds in its text.

    ``measure`` is called once per task and returns a function from a list of
    texts (null texts arrive as '') to a dict of equally long columns named as
    in ``fields``. Every other column of ``docs`` is dropped before the task.
    """
    keep = keep or ["doc_id"]
    kept = docs.select(*keep)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields), fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = measure()
        for whole in batches:
            for part in sliced(whole, slice_rows):
                found = find([t or "" for t in part.column(len(keep)).to_pylist()])
                columns = {name: part.column(i) for i, name in enumerate(keep)}
                columns |= {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in found.items()}
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(*keep, F.col("text").alias("__text")).mapInArrow(run, schema)


def filter_by_text(docs: DataFrame, accept: Callable[[], Callable[[list[str]], np.ndarray]]) -> DataFrame:
    """The rows of ``docs``, unchanged and with all columns, whose text ``accept`` says yes to."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decide = accept()
        for whole in batches:
            for part in sliced(whole):
                yield part.filter(pa.array(np.asarray(decide([t or "" for t in part.column(at).to_pylist()]), bool)))

    return docs.mapInArrow(run, docs.schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, rows_per_class: int,
                    max_chars: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``rows_per_class`` training rows of each class.

    ``training`` says which doc_ids may be learned from. The rows are the ones
    whose id hashes lowest, so the choice does not depend on file order; texts
    over ``max_chars`` characters are not used for fitting. The choice is among
    the labelled ids whose text is in ``docs`` and short enough, so a class is
    only short of rows if ``docs`` is. One scan finds these ids, another the texts.
    """
    docs = docs.where(F.length("text") <= max_chars).select("doc_id", "text")
    usable = (labels.where(training & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("__label")).distinct()
              .join(docs.select("doc_id"), "doc_id", "left_semi"))
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("__label") == c).orderBy(order, "doc_id").limit(rows_per_class) for c in (0, 1)]
    ids = chosen[0].unionByName(chosen[1])
    found = docs.join(F.broadcast(ids), "doc_id").collect()
    found.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [r["text"] for r in found], np.array([r["__label"] for r in found], np.float32)
