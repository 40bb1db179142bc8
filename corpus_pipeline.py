"""Cleaning a text corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run``
stores every stage's result in the cluster's shared folder before the next one
starts. All stages but the last return the columns of ``documents``. The tables
``labels`` and ``benchmark`` are read from ``tables_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm import bpe, decontamination, minhash, quality, toxicity
from tagatlas.llm.rows import read_texts, read_vocabulary
from tagatlas.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit(docs, read_texts(spark, tables_dir, "labels"), F.lit(True)))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_texts(spark, tables_dir, "labels"), F.lit(True)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_texts(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of what is left: doc_id, ids (little-endian 32-bit) and n_tokens."""
    return bpe.encode_texts(docs, read_vocabulary(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send ``documents`` through all stages and return what the last one gives."""
    docs = read_texts(spark, tables_dir)
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
