"""Jobs over stored partial tag counts: merge, compact, rerank, audit and append new batches.

The store holds rows ``batch_id, country, tag, n``; a key may repeat within a
batch and across batches, and every row is a partial count to be added. Keys
compare exactly: case and encoding are kept, '' is a tag like any other and
codes no region carries are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators.counts import compact_batches, merge_counts
from tagatlas.operators.geo import code_to_region_id, with_region_id
from tagatlas.operators.joins import bounded_broadcast
from tagatlas.operators.ranking import check_k, top_k, with_label
from tagatlas.plans.geocode import country_boxes
from tagatlas.plans.photos import photo_lines
from tagatlas.plans.tags import DEFAULT_K, TAG_COUNTS_PER_COUNTRY_SQL, tag_counts_per_country
from tagatlas.session import new_run_dir, read_table
from tagatlas.sources.counts import (
    append_batch,
    fingerprint_columns,
    fingerprint_text,
    read_counts,
    store_batches,
    write_counts,
)
from tagatlas.sources.files import refuse_existing
from tagatlas.sources.sinks import on_one_line, pair_line, write_sharded
from tagatlas.functions.labels import pair_label

MERGE_PARTIAL_COUNTS_SQL = "SELECT country, tag, CAST(sum(n) AS BIGINT) AS n FROM tag_count_batches GROUP BY country, tag"
STORED_COUNTS_COMPACTION_SQL = (
    "SELECT batch_id, country, tag, CAST(sum(n) AS BIGINT) AS n FROM tag_count_batches GROUP BY batch_id, country, tag"
)
RERANK_STORED_COUNTS_SQL = f"""
SELECT country, tag, n, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, tag) AS pos FROM ({MERGE_PARTIAL_COUNTS_SQL}) m
) r WHERE pos <= {DEFAULT_K}
"""
FIRST_K_STORED_BY_TAG_SQL = f"""
SELECT country, tag, n, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY tag) AS pos FROM ({MERGE_PARTIAL_COUNTS_SQL}) m
) r WHERE pos <= {DEFAULT_K}
"""
RANKED_LABELS_SQL = f"SELECT '(' || country || ',' || tag || ')' AS label, n, country, pos FROM ({RERANK_STORED_COUNTS_SQL}) r"
REGION_CODE_LOOKUP_SQL = """
SELECT c.country, b.region_id FROM (SELECT DISTINCT country FROM tag_count_batches) c
LEFT JOIN (SELECT code, min(region_id) AS region_id FROM country_boxes GROUP BY code) b ON c.country = b.code
"""
STALE_CODES_IN_STORED_COUNTS_SQL = """
SELECT country, count(*) AS n_rows, CAST(sum(n) AS BIGINT) AS n_total FROM tag_count_batches
WHERE country NOT IN (SELECT code FROM country_boxes) GROUP BY country
"""
INCREMENTAL_COUNT_MERGE_SQL = f"""
SELECT country, tag, CAST(sum(n) AS BIGINT) AS n FROM (
  SELECT country, tag, n FROM tag_count_batches UNION ALL SELECT country, tag, n FROM ({TAG_COUNTS_PER_COUNTRY_SQL}) t
) u GROUP BY country, tag
"""
RERANK_AFTER_INCREMENT_SQL = f"""
SELECT country, tag, n, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, tag) AS pos FROM ({INCREMENTAL_COUNT_MERGE_SQL}) m
) r WHERE pos <= {DEFAULT_K}
"""
STORED_COUNTS_CHECK_SQL = f"""
SELECT country, tag, coalesce(s.n, 0) AS stored_n, coalesce(f.n, 0) AS fresh_n
FROM ({MERGE_PARTIAL_COUNTS_SQL}) s FULL JOIN ({TAG_COUNTS_PER_COUNTRY_SQL}) f USING (country, tag)
WHERE coalesce(s.n, 0) <> coalesce(f.n, 0)
"""
SHARDED_SORTED_COUNTS_SQL = MERGE_PARTIAL_COUNTS_SQL
TAG_COUNTS_STORE_RELOAD_SQL = MERGE_PARTIAL_COUNTS_SQL


def tag_count_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tag_count_batches").select("batch_id", "country", "tag", "n")


def merge_partial_counts(batches: DataFrame) -> DataFrame:
    """One row per distinct (country, tag) with n summed over every row of every batch."""
    return merge_counts(batches)


def rerank_stored_counts(batches: DataFrame, k: int = DEFAULT_K, *, order: str = "count") -> DataFrame:
    """Merge the partial counts, then keep the K tags per region (by count, or first K by tag)."""
    check_k(k)
    return top_k(merge_counts(batches), k, by=["country"], key="tag", order=order).select(
        "country", "tag", "n", "pos"
    )


def ranked_labels(ranked: DataFrame) -> DataFrame:
    """``label, n, country, pos`` with label '(country,tag)', unescaped."""
    return with_label(ranked).select("label", "n", "country", "pos")


def compact_store(batches: DataFrame, out_path: str) -> DataFrame:
    """Write the compacted store (one row per batch, country, tag) as a new version at ``out_path``.

    Written partitioned by batch_id, so each batch stays a separately
    replaceable unit; returns the new version read back.
    """
    compacted = compact_batches(batches)
    compacted.write.mode("errorifexists").partitionBy("batch_id").parquet(out_path)
    spark = batches.sparkSession
    return spark.read.parquet(out_path).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "country", "tag", "n"
    )


def region_code_lookup(batches: DataFrame, regions: DataFrame) -> DataFrame:
    """Each distinct stored code with the lowest region id carrying it, or null."""
    codes = batches.select("country").distinct()
    return with_region_id(codes, regions).select("country", "region_id")


def stale_codes(batches: DataFrame, regions: DataFrame) -> DataFrame:
    """Stored codes no box carries, with their row count and summed n.

    Rows are aggregated per code first, so only one partial row per code and
    task meets the (broadcast) code list in an anti join.
    """
    per_code = batches.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("n").cast("bigint").alias("n_total")
    )
    known, _ = bounded_broadcast(code_to_region_id(regions).select(F.col("code").alias("country")))
    return per_code.join(known, "country", "left_anti")


def store_and_reload(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Write a count table to a new path and read it back with the declared schema."""
    write_counts(counts, path)
    return read_counts(spark, path)


def write_sharded_counts(spark: SparkSession, counts: DataFrame, out_dir: str, *, shards: int = 3) -> DataFrame:
    """``(country,tag)<TAB>n`` lines in ``shards`` files: each country in one, sorted by country then tag.

    The counts are stored once as a table; the lines are written from it, and it
    is returned. Tabs and line breaks inside a code or tag are percent-encoded in the lines only.
    """
    refuse_existing(spark, out_dir)
    kept = store_and_reload(spark, counts, new_run_dir(spark, "counts"))
    write_sharded(
        kept, out_dir, pair_line(pair_label(on_one_line("country"), on_one_line("tag")), "n"),
        shards=shards, by=["country"], order=["country", "tag"],
    )
    return kept


def incremental_count_merge(
    spark: SparkSession,
    stored: DataFrame,
    new_lines: DataFrame,
    regions: DataFrame,
    store_path: str,
    *,
    batch_key: str | None = None,
) -> DataFrame:
    """Append the tag counts of newly arrived photo lines as one new batch and return updated totals.

    ``stored`` holds the earlier batches (left unchanged); new batches go to
    ``store_path``. The batch key defaults to a fingerprint of the new lines'
    names, offsets and texts, so running again for the same input, after a
    stop or after success, adds nothing. The fingerprint is observed during the
    counting pass itself, and the (small) counts are staged in the shared folder
    until the key is known, so the new lines are read once. Returns
    ``country, tag, n`` over all batches.
    """
    if batch_key is None:
        obs = Observation("new_lines")
        observed = new_lines.observe(obs, *fingerprint_columns(["file_name", "line_offset", "line"]))
        stage = new_run_dir(spark, "new_counts")
        write_counts(tag_counts_per_country(observed, regions), stage)
        new_counts = read_counts(spark, stage)
        batch_key = fingerprint_text(obs.get)
    else:
        new_counts = tag_counts_per_country(new_lines, regions)
    append_batch(spark, new_counts, store_path, batch_key, earlier=stored)
    return merge_counts(store_batches(spark, store_path, earlier=stored))


def check_stored_counts(batches: DataFrame, lines: DataFrame, regions: DataFrame) -> DataFrame:
    """``country, tag, stored_n, fresh_n`` wherever the stored counts differ from a new count of the photo lines.

    Both sides are added up in one aggregation, each in its own column, so neither
    needs to be complete before they meet. A pair missing on one side counts 0 there.
    """
    fresh = tag_counts_per_country(lines, regions)
    none = F.lit(0).cast("bigint")
    sides = batches.select("country", "tag", F.col("n").alias("stored_n"), none.alias("fresh_n")).unionByName(
        fresh.select("country", "tag", none.alias("stored_n"), F.col("n").alias("fresh_n")))
    totals = sides.groupBy("country", "tag").agg(F.sum("stored_n").alias("stored_n"), F.sum("fresh_n").alias("fresh_n"))
    return totals.where("stored_n <> fresh_n")


# Runs over a folder of tables, with default options.

def stored_counts_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored counts and the photo lines disagree."""
    return check_stored_counts(tag_count_batches(spark, tables_dir), photo_lines(spark, tables_dir),
                               country_boxes(spark, tables_dir))


def merge_partial_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per (country, tag) over all stored batches."""
    return merge_partial_counts(tag_count_batches(spark, tables_dir))


def stored_counts_compaction_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store compacted to one row per batch and key, written as a new version."""
    return compact_store(tag_count_batches(spark, tables_dir), new_run_dir(spark, "compacted_counts"))


def rerank_stored_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 tags per region of the merged stored counts."""
    return rerank_stored_counts(tag_count_batches(spark, tables_dir), DEFAULT_K)


def first_k_stored_by_tag_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 3 tags by tag order per region of the merged stored counts."""
    return rerank_stored_counts(tag_count_batches(spark, tables_dir), DEFAULT_K, order="key")


def ranked_labels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'(country,tag)' labels of the reranked stored counts."""
    return ranked_labels(rerank_stored_counts(tag_count_batches(spark, tables_dir), DEFAULT_K))


def region_code_lookup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region id of every code in the stored counts."""
    return region_code_lookup(tag_count_batches(spark, tables_dir), country_boxes(spark, tables_dir))


def stale_codes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored codes that no region box carries."""
    return stale_codes(tag_count_batches(spark, tables_dir), country_boxes(spark, tables_dir))


def tag_counts_store_reload_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged stored counts written to a new path and read back."""
    counts = merge_partial_counts(tag_count_batches(spark, tables_dir))
    return store_and_reload(spark, counts, new_run_dir(spark, "stored_counts"))


def sharded_sorted_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged stored counts written as three sorted shards and read back."""
    counts = merge_partial_counts(tag_count_batches(spark, tables_dir))
    return write_sharded_counts(spark, counts, new_run_dir(spark, "sharded_counts"))


def incremental_count_merge_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts plus the photo lines' counts appended as a new batch."""
    return incremental_count_merge(
        spark, tag_count_batches(spark, tables_dir), photo_lines(spark, tables_dir),
        country_boxes(spark, tables_dir), new_run_dir(spark, "count_store"),
    )


def rerank_after_increment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 tags per region after the photo lines were merged into the stored counts."""
    totals = incremental_count_merge_from_tables(spark, tables_dir)
    return top_k(totals, DEFAULT_K, by=["country"], key="tag").select("country", "tag", "n", "pos")
