"""Streaming jobs over files that arrive in rounds, with a stop and restart between rounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagatlas.operators.counts import word_count
from tagatlas.plans.tags import tag_counts_per_country, top_tags
from tagatlas.sources.photos import malformed_lines, parse_photo_lines
from tagatlas.streaming import counts, ingest, ranking
from tests.conftest import as_multiset
from tests.fixtures import photo_lines_df, regions_df


def arrive(df, inbox, parts):
    """Write the rows of each part (a filter on line_offset) as a new file in the inbox."""
    for cond in parts:
        df.filter(cond).coalesce(1).write.mode("append").parquet(inbox)


def lines(spark):
    # The fixture lines plus a malformed one and a repeat of the first line under a new offset.
    base = photo_lines_df(spark, extra=["broken line"])
    first = base.filter("line_offset = 0").withColumn("line_offset", F.lit(99000).cast("bigint"))
    return base.unionByName(first)


ROUND_ONE = ["line_offset < 3000", "line_offset >= 3000 AND line_offset < 6000"]
ROUND_TWO = ["line_offset >= 6000"]


def test_ingest_survives_restart(spark, scratch):
    df = lines(spark)
    arrive(df, f"{scratch}/in", ROUND_ONE)
    run = lambda: ingest.start_photo_ingest(spark, f"{scratch}/in", f"{scratch}/typed", f"{scratch}/bad",
                                            f"{scratch}/ck", max_files_per_trigger=1)
    run().awaitTermination()
    run().awaitTermination()  # a restart with nothing new adds nothing
    arrive(df, f"{scratch}/in", ROUND_TWO)
    run().awaitTermination()
    assert as_multiset(ingest.typed_table(spark, f"{scratch}/typed").collect()) == as_multiset(
        parse_photo_lines(df).collect())
    assert as_multiset(ingest.quarantine_table(spark, f"{scratch}/bad").collect()) == as_multiset(
        malformed_lines(df).collect())


def test_tag_counts_and_top_tags_survive_restart(spark, scratch):
    df = lines(spark)
    regions = regions_df(spark)
    arrive(df, f"{scratch}/in", ROUND_ONE)
    start_counts = lambda: counts.start_tag_counts(spark, f"{scratch}/in", regions, f"{scratch}/store",
                                                   f"{scratch}/ck1", max_files_per_trigger=1)
    start_top = lambda: ranking.start_top_tags(spark, f"{scratch}/in", regions, f"{scratch}/topk",
                                               f"{scratch}/ck2", 2, max_files_per_trigger=1)
    start_counts().awaitTermination()
    start_top().awaitTermination()
    arrive(df, f"{scratch}/in", ROUND_TWO)
    start_counts().awaitTermination()
    start_top().awaitTermination()
    assert as_multiset(counts.current_tag_counts(spark, f"{scratch}/store").collect()) == as_multiset(
        tag_counts_per_country(df, regions).collect())
    assert as_multiset(ranking.current_top_tags(spark, f"{scratch}/topk").collect()) == as_multiset(
        top_tags(df, regions, 2).collect())


def test_top_tags_follow_a_changing_leader(spark, scratch):
    regions = regions_df(spark)
    from tests.fixtures import photo_line

    def batch(offset, tags_list):
        rows = [("s.tsv", offset + i, photo_line(i, 2.0, 5.0, t)) for i, t in enumerate(tags_list)]
        return spark.createDataFrame(rows, "file_name string, line_offset bigint, line string")

    rounds = [batch(0, ["a,a,b"]), batch(100, ["c,c,c"]), batch(200, ["b,b,b,b"])]
    start = lambda: ranking.start_top_tags(spark, f"{scratch}/in", regions, f"{scratch}/topk", f"{scratch}/ck", 1)
    for r in rounds:
        r.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start().awaitTermination()
    got = [tuple(r) for r in ranking.current_top_tags(spark, f"{scratch}/topk").collect()]
    assert got == [("WEST", "b", 5, 1)]


def test_word_counts_survive_restart(spark, scratch):
    rows = [("t.txt", i, v) for i, v in enumerate(["a b a", "", " c\ta", "b", "a b"])]
    df = spark.createDataFrame(rows, "file_name string, line_offset bigint, value string")
    arrive(df, f"{scratch}/in", ["line_offset < 2", "line_offset >= 2"])
    start = lambda: counts.start_word_count(spark, f"{scratch}/in", f"{scratch}/store", f"{scratch}/ck",
                                            max_files_per_trigger=1)
    start().awaitTermination()
    start().awaitTermination()
    assert as_multiset(counts.current_word_counts(spark, f"{scratch}/store").collect()) == as_multiset(
        word_count(df).collect())


def test_compacted_counts_equal_uncompacted(spark, scratch):
    rows = [("t.txt", i, v) for i, v in enumerate(["a b a", "c", "a", "b b", "d a"])]
    df = spark.createDataFrame(rows, "file_name string, line_offset bigint, value string")
    store, base = f"{scratch}/store", f"{scratch}/base"
    start = lambda: counts.start_word_count(spark, f"{scratch}/in", store, f"{scratch}/ck", max_files_per_trigger=1)
    arrive(df, f"{scratch}/in", ["line_offset < 2", "line_offset = 2"])
    start().awaitTermination()
    assert counts.compact_counts(spark, store, base, ["word"]) == 1
    assert counts.compact_counts(spark, store, base, ["word"]) == 1
    arrive(df, f"{scratch}/in", ["line_offset > 2"])
    start().awaitTermination()
    want = as_multiset(word_count(df).collect())
    assert as_multiset(counts.current_word_counts(spark, store, base).collect()) == want
    assert as_multiset(counts.current_word_counts(spark, store).collect()) == want
    counts.compact_counts(spark, store, base, ["word"])
    assert as_multiset(counts.current_word_counts(spark, store, base).collect()) == want
