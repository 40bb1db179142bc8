"""Stored counts and rankings are the same after a stop at any point."""

from __future__ import annotations

import os

import pytest

from tagatlas.plans.tags import top_tags, top_tags_combined_job, top_tags_job, top_tags_parity_job, top_tags_staged_job
from tagatlas.streaming.counts import compact_counts, current_counts
from tagatlas.streaming.ranking import current_top_tags
from tests.fixtures import photo_lines_df, regions_df

COUNTS = "country string, tag string, n bigint"


def totals(spark, scratch) -> list[tuple]:
    found = current_counts(spark, f"{scratch}/store", ["country", "tag"], base_dir=f"{scratch}/base")
    return sorted(map(tuple, found.collect()))


def test_a_stopped_compaction_changes_no_total(spark, scratch):
    for epoch, rows in enumerate(([("A", "x", 5), ("A", "y", 1)], [("A", "x", 7)], [("B", "x", 4)])):
        spark.createDataFrame(rows, COUNTS).write.parquet(f"{scratch}/store/epoch={epoch}")
    want = [("A", "x", 12), ("A", "y", 1), ("B", "x", 4)]
    assert compact_counts(spark, f"{scratch}/store", f"{scratch}/base", ["country", "tag"]) == 2
    (snapshot,) = os.listdir(f"{scratch}/base/upto=2")
    os.rename(f"{scratch}/base/upto=2/{snapshot}/_SUCCESS", f"{scratch}/done")  # as if stopped while writing
    assert totals(spark, scratch) == want
    for _ in range(2):
        assert compact_counts(spark, f"{scratch}/store", f"{scratch}/base", ["country", "tag"]) == 2
        assert totals(spark, scratch) == want
    assert len(os.listdir(f"{scratch}/base/upto=2")) == 2  # the second call had nothing new to fold
    spark.createDataFrame([("A", "x", 100)], COUNTS).write.parquet(f"{scratch}/store/epoch=3")
    os.rename(f"{scratch}/store/epoch=3/_SUCCESS", f"{scratch}/epoch-done")
    assert totals(spark, scratch) == want  # an epoch counts once it is complete


def test_current_top_tags_ignore_an_unfinished_epoch(spark, scratch):
    schema = f"{COUNTS}, pos bigint"
    spark.createDataFrame([("A", "x", 5, 1)], schema).write.parquet(f"{scratch}/top/epoch=0")
    os.makedirs(f"{scratch}/top/epoch=1/_temporary")
    assert [tuple(r) for r in current_top_tags(spark, f"{scratch}/top").collect()] == [("A", "x", 5, 1)]


def _marker(counts: str) -> str:
    (found,) = [os.path.join(d, "_SUCCESS") for d, _, names in os.walk(counts) if "_SUCCESS" in names]
    return found


def test_staged_job_reuses_complete_counts_and_counts_again_after_a_stop(spark, scratch):
    lines, regions = photo_lines_df(spark), regions_df(spark)
    run = lambda out, **options: top_tags_staged_job(spark, lines, regions, 2, counts_path=f"{scratch}/counts",
                                                     out_dir=f"{scratch}/{out}", **options)
    want = sorted(map(tuple, top_tags(lines, regions, 2).collect()))
    assert sorted(map(tuple, run("a").collect())) == want
    first = _marker(f"{scratch}/counts")
    assert sorted(map(tuple, run("b").collect())) == want and _marker(f"{scratch}/counts") == first
    os.rename(first, f"{scratch}/marker")  # as if stopped while the counts were written
    assert sorted(map(tuple, run("c").collect())) == want and _marker(f"{scratch}/counts") != first
    with pytest.raises(ValueError, match="another input"):
        run("d", on_malformed="drop")


@pytest.mark.parametrize("job", [top_tags_job, top_tags_parity_job, top_tags_combined_job, top_tags_staged_job])
def test_strict_coordinates_stop_every_tag_job(spark, scratch, job):
    staged = {"counts_path": f"{scratch}/counts"} if job is top_tags_staged_job else {}
    with pytest.raises(Exception, match="unusable coordinates"):
        job(spark, photo_lines_df(spark), regions_df(spark), 2, out_dir=f"{scratch}/out", on_bad_coord="fail", **staged)
    assert not os.path.exists(f"{scratch}/out") and not os.path.exists(f"{scratch}/counts")
