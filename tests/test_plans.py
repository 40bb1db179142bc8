"""Plan shape of the main jobs: pruned scans, no Python in the hot path, one shuffle before ranking."""

from __future__ import annotations

import re

from tagatlas.plans import stored, tags, words
from tests.plan_text import plan_text


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_tag_job_reads_only_the_line_column(spark, small_dir):
    plan = plan_text(tags.tag_counts_per_country_from_tables(spark, small_dir))
    schemas = read_schemas(plan)
    assert "struct<line:string>" in schemas
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan


def test_typed_job_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(tags.top_tags_typed_from_tables(spark, small_dir))
    assert "struct<user_tags:string,lon:double,lat:double>" in read_schemas(plan) or \
        "struct<lon:double,lat:double,user_tags:string>" in read_schemas(plan)
    assert "WindowGroupLimit" in plan


def test_word_count_reads_only_value(spark, small_dir):
    plan = plan_text(words.word_count_from_tables(spark, small_dir))
    assert read_schemas(plan) == ["struct<value:string>"]
    assert plan.count("HashAggregate") >= 2  # partial before the exchange, final after


def test_rerank_reads_only_stored_counts(spark, small_dir):
    plan = plan_text(stored.rerank_stored_counts_from_tables(spark, small_dir))
    assert read_schemas(plan) == ["struct<country:string,tag:string,n:bigint>"]
    assert "tag_count_batches" in plan
