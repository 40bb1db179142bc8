"""The corpus pipeline as a whole: what its stages drop, keep and return."""

from __future__ import annotations

import numpy as np
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tagatlas.llm.bpe import SPLIT_PATTERN, parse_ranks
from tests.llm.test_texts import vocabulary


def test_pipeline_filters_and_encodes_what_is_left(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "labels"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, small_dir).collect()}
    assert 0 < len(got) < len(texts) and got.keys() <= texts.keys()
    assert len({texts[i] for i in got}) == len(got)  # one of each group of exact copies
    bad = {r["doc_id"] for r in labels.where("toxic = 1 OR quality = 0").collect()}
    assert not bad & got.keys()
    ranks = {piece: rank for rank, piece in enumerate(parse_ranks(vocabulary("byte_bpe_50k.tiktoken")))}
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, row in got.items():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["n_tokens"] and own.decode(ids) == texts[i]


def test_stages_keep_all_columns_and_empty_tables_pass_through(spark, small_dir, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").where(F.lit(False)).write.parquet(f"{scratch}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
    assert corpus_pipeline.run(spark, scratch).collect() == []
