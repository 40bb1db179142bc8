"""Tag jobs: count tags per region over located photo lines and rank the top K.

The one-pass plan is: parse only the fields needed (lat, lon, tags) from each
valid line, locate it with the broadcast grid lookup, explode its tags, count
per (country, tag) with a partial aggregate before the shuffle, then rank per
country with a partial group limit before the second, much smaller shuffle.
Only located lines reach the tag explosion. Written output is
``(country,tag)<TAB>n`` lines in three shards, each country in one shard, lines
ordered by country then rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.labels import pair_label
from tagatlas.operators.counts import count_by, tag_counts
from tagatlas.operators.geo import locate
from tagatlas.operators.ranking import check_k, summarize, top_k
from tagatlas.operators.sketches import approx_top_k
from tagatlas.operators.tokens import explode_tags
from tagatlas.plans.geocode import REVERSE_GEOCODE_SQL, TYPED_GEOCODED_SQL, country_boxes, typed_points
from tagatlas.plans.photos import VALID_PHOTO_LINES_SQL, photo_lines
from tagatlas.session import new_run_dir, read_table
from tagatlas.sources.counts import fingerprint_columns, fingerprint_text, read_counts, write_counts
from tagatlas.sources.files import committed_folders, matching_folders, new_folder, refuse_existing
from tagatlas.sources.photos import COORDINATE_MODES, select_photo_fields
from tagatlas.sources.sinks import on_one_line, pair_line, write_sharded

DEFAULT_K = 3
OUTPUT_SHARDS = 3
COUNTED_INPUT = "input="

# SQL: valid lines with their winning region (null when unlocated) and raw tag fields.
_GEOCODED_TAG_LINES_SQL = f"""
SELECT v.file_name, v.line_offset, v.user_id, v.user_tags, v.machine_tags, g.country
FROM ({VALID_PHOTO_LINES_SQL}) v
JOIN ({REVERSE_GEOCODE_SQL}) g ON v.file_name = g.file_name AND v.line_offset = g.line_offset
"""

_DROP_EMPTY_TAGS = "list_filter(string_split({c}, ','), lambda x: x <> '')"
_KEEP_INNER_EMPTY_TAGS = (
    "CASE WHEN {c} = '' THEN [''] WHEN rtrim({c}, ',') = '' THEN [] "
    "ELSE string_split(rtrim({c}, ','), ',') END"
)


def _counts_sql(split: str, col: str = "user_tags") -> str:
    return f"""
SELECT country, tag, count(*) AS n FROM (
  SELECT country, unnest({split.format(c=col)}) AS tag
  FROM ({_GEOCODED_TAG_LINES_SQL}) l WHERE country IS NOT NULL
) t GROUP BY country, tag
"""


def _top_sql(counts_sql: str, k: int, order: str = "n DESC, tag", group: str = "country") -> str:
    return f"""
SELECT * FROM (
  SELECT {group}, tag, n, row_number() OVER (PARTITION BY {group} ORDER BY {order}) AS pos FROM ({counts_sql}) c
) r WHERE pos <= {k}
"""


TAG_COUNTS_PER_COUNTRY_SQL = _counts_sql(_DROP_EMPTY_TAGS)
TAG_COUNTS_PARITY_SQL = _counts_sql(_KEEP_INNER_EMPTY_TAGS)
TOP_TAGS_SQL = _top_sql(TAG_COUNTS_PER_COUNTRY_SQL, DEFAULT_K)
TOP_TAGS_PARITY_SQL = _top_sql(TAG_COUNTS_PARITY_SQL, DEFAULT_K, order="tag")
TOP_MACHINE_TAGS_SQL = _top_sql(_counts_sql(_DROP_EMPTY_TAGS, "machine_tags"), DEFAULT_K)
COUNTRY_TAG_SUMMARY_SQL = f"""
SELECT country, string_agg(tag || '[' || CAST(n AS VARCHAR) || ']', ',' ORDER BY pos) AS summary
FROM ({TOP_TAGS_SQL}) r GROUP BY country
"""
COUNTRY_SUMMARY_PARITY_SQL = f"""
SELECT country, string_agg(tag || '[' || CAST(n AS VARCHAR) || ']', ',' ORDER BY pos) AS summary
FROM ({TOP_TAGS_PARITY_SQL}) r GROUP BY country
"""
TOP_TAGS_GLOBAL_SQL = f"""
SELECT tag, n, pos FROM (
  SELECT tag, n, row_number() OVER (ORDER BY n DESC, tag) AS pos FROM (
    SELECT tag, count(*) AS n FROM (
      SELECT unnest({_DROP_EMPTY_TAGS.format(c='user_tags')}) AS tag FROM ({VALID_PHOTO_LINES_SQL}) v
    ) t GROUP BY tag
  ) c
) r WHERE pos <= 10
"""
TOP_TAGS_PER_USER_SQL = _top_sql(
    f"""SELECT user_id, tag, count(*) AS n FROM (
      SELECT user_id, unnest({_DROP_EMPTY_TAGS.format(c='user_tags')}) AS tag FROM ({VALID_PHOTO_LINES_SQL}) v
    ) t GROUP BY user_id, tag""",
    DEFAULT_K,
    group="user_id",
)
TAG_COUNTS_TYPED_SQL = f"""
SELECT country, tag, count(*) AS n FROM (
  SELECT country, unnest(list_filter(string_split(user_tags, ','), lambda x: x <> '')) AS tag
  FROM ({TYPED_GEOCODED_SQL}) g WHERE country IS NOT NULL
) t GROUP BY country, tag
"""
TOP_TAGS_TYPED_SQL = _top_sql(TAG_COUNTS_TYPED_SQL, DEFAULT_K)


def located_tag_lines(
    lines: DataFrame,
    regions: DataFrame,
    *,
    col: str = "user_tags",
    on_malformed: str = "drop",
    on_bad_coord: str = "null",
) -> DataFrame:
    """Valid lines some box contains: country plus the raw tag field ``col``.

    Lines without usable coordinates are unlocated; with ``on_bad_coord='fail'`` any such line raises.
    """
    if on_bad_coord not in COORDINATE_MODES:
        raise ValueError(f"on_bad_coord must be one of {COORDINATE_MODES}, got {on_bad_coord!r}")
    fields = select_photo_fields(lines, ["lat", "lon", col], keep=(), on_malformed=on_malformed)
    if on_bad_coord == "fail":
        usable = F.col("lat").isNotNull() & F.col("lon").isNotNull()
        fields = fields.filter(F.when(usable, F.lit(True)).otherwise(
            F.raise_error(F.lit("a photo line has unusable coordinates"))))
    return locate(fields, regions).select("country", col)


def tag_counts_per_country(
    lines: DataFrame,
    regions: DataFrame,
    *,
    col: str = "user_tags",
    keep_empty: bool = False,
    decode: bool = False,
    on_malformed: str = "drop",
    on_bad_coord: str = "null",
) -> DataFrame:
    """``country, tag, n`` over located valid lines: occurrences, repeated tags and lines counted again."""
    located = located_tag_lines(lines, regions, col=col, on_malformed=on_malformed, on_bad_coord=on_bad_coord)
    return tag_counts(located, col, by=["country"], keep_empty=keep_empty, decode=decode)


def top_tags(
    lines: DataFrame,
    regions: DataFrame,
    k: int = DEFAULT_K,
    *,
    order: str = "count",
    col: str = "user_tags",
    keep_empty: bool = False,
    decode: bool = False,
    on_malformed: str = "drop",
    on_bad_coord: str = "null",
) -> DataFrame:
    """``country, tag, n, pos``: the K tags per region by count (or, with order='key', the first K by tag)."""
    check_k(k)
    counts = tag_counts_per_country(
        lines, regions, col=col, keep_empty=keep_empty, decode=decode, on_malformed=on_malformed,
        on_bad_coord=on_bad_coord,
    )
    return top_k(counts, k, by=["country"], key="tag", order=order).select("country", "tag", "n", "pos")


def write_ranked(ranked: DataFrame, out_dir: str, *, shards: int = OUTPUT_SHARDS) -> None:
    """``(country,tag)<TAB>n`` lines in ``shards`` files, each country in one, ordered by country then pos.

    Tabs and line breaks that URL-decoding put into a tag are percent-encoded again.
    """
    write_sharded(
        ranked,
        out_dir,
        pair_line(pair_label("country", on_one_line("tag")), "n"),
        shards=shards,
        by=["country"],
        order=["country", "pos"],
    )


def _ranked_then_written(ranked: DataFrame, out_dir: str, shards: int) -> DataFrame:
    """Store the ranking once as a table in the shared folder, then write the text shards from it.

    The ranking is tiny next to the input; storing it first computes it exactly
    once, cuts the lineage, and means a malformed line in fail mode stops the
    job before any output folder exists.
    """
    spark = ranked.sparkSession
    refuse_existing(spark, out_dir)
    stage = new_run_dir(spark, "ranked")
    ranked.write.parquet(stage)
    result = spark.read.schema("country STRING, tag STRING, n BIGINT, pos BIGINT").parquet(stage)
    write_ranked(result, out_dir, shards=shards)
    return result


def top_tags_job(
    spark: SparkSession,
    lines: DataFrame,
    regions: DataFrame,
    k: int = DEFAULT_K,
    *,
    out_dir: str,
    on_malformed: str = "fail",
    order: str = "count",
    keep_empty: bool = False,
    decode: bool = False,
    col: str = "user_tags",
    shards: int = OUTPUT_SHARDS,
    on_bad_coord: str = "null",
) -> DataFrame:
    """Whole job: raw lines and boxes to the ranked rows, also written as labelled text shards.

    ``k < 1`` is rejected before any input is read; by default one malformed line
    fails the job and nothing is written; ``on_malformed='drop'`` skips them.
    An existing output folder is refused before any work.
    """
    check_k(k)
    refuse_existing(spark, out_dir)
    ranked = top_tags(
        lines, regions, k, order=order, col=col, keep_empty=keep_empty, decode=decode, on_malformed=on_malformed,
        on_bad_coord=on_bad_coord,
    )
    return _ranked_then_written(ranked, out_dir, shards)


def top_tags_parity_job(spark: SparkSession, lines: DataFrame, regions: DataFrame, k: int = DEFAULT_K, *,
                        out_dir: str, on_malformed: str = "fail", on_bad_coord: str = "null") -> DataFrame:
    """The K alphabetically first tags per region with exact counts, empty tags kept (classic output)."""
    return top_tags_job(spark, lines, regions, k, out_dir=out_dir, on_malformed=on_malformed,
                        on_bad_coord=on_bad_coord, order="key", keep_empty=True)


def top_tags_combined_job(spark: SparkSession, lines: DataFrame, regions: DataFrame, k: int = DEFAULT_K, *,
                          out_dir: str, on_malformed: str = "fail", on_bad_coord: str = "null") -> DataFrame:
    """The one-pass job whose partial counts are combined inside each task.

    Spark adds up a task's occurrences before the shuffle and merges the partial
    counts by adding them, so this is ``top_tags_job`` itself.
    """
    return top_tags_job(spark, lines, regions, k, out_dir=out_dir, on_malformed=on_malformed, on_bad_coord=on_bad_coord)


def top_tags_staged_job(
    spark: SparkSession,
    lines: DataFrame,
    regions: DataFrame,
    k: int = DEFAULT_K,
    *,
    counts_path: str,
    out_dir: str,
    on_malformed: str = "fail",
    on_bad_coord: str = "null",
) -> DataFrame:
    """Two stages: store the full per-region counts, then rank them from storage only.

    The counts lie in a folder of ``counts_path`` that is named after the lines, the
    regions and the options they come from, so name and counts are complete together
    or not at all. A rerun for the same input reuses complete counts, wherever the
    last run stopped, and counts anew beside unfinished ones. Counts of another
    input, or a folder that holds anything else, stay untouched and raise. If stage
    one fails, stage two never starts and no output folder is created.
    """
    check_k(k)
    refuse_existing(spark, out_dir)
    columns = fingerprint_columns(lines.columns)
    boxes = fingerprint_text(regions.agg(*fingerprint_columns(regions.columns)).first().asDict())
    root, options = f"{counts_path.rstrip('/')}/{COUNTED_INPUT}", f"{boxes}_{on_malformed}_{on_bad_coord}"
    complete = committed_folders(spark, f"{root}*/*")
    if complete:
        counted = f"{COUNTED_INPUT}{fingerprint_text(lines.agg(*columns).first().asDict())}_{options}"
        complete = [f for f in complete if f.rstrip("/").split("/")[-2] == counted]
        if not complete:
            raise ValueError(f"{counts_path} holds the counts of another input")
        folder = complete[0]
    else:
        if not matching_folders(spark, f"{root}*"):
            refuse_existing(spark, counts_path)
        # What was read is known only after counting, so the counts wait in the shared folder until then.
        seen, stage = Observation("lines"), new_run_dir(spark, "counts")
        counts = tag_counts_per_country(lines.observe(seen, *columns), regions, on_malformed=on_malformed,
                                        on_bad_coord=on_bad_coord)
        write_counts(counts, stage)
        folder = new_folder(f"{root}{fingerprint_text(seen.get)}_{options}")
        write_counts(read_counts(spark, stage), folder)
    ranked = top_k(read_counts(spark, folder), k, by=["country"], key="tag").select("country", "tag", "n", "pos")
    return _ranked_then_written(ranked, out_dir, OUTPUT_SHARDS)


def typed_tag_counts(photo_meta: DataFrame, regions: DataFrame) -> DataFrame:
    """``country, tag, n`` over the typed export: rows located by their typed coordinates."""
    pts = typed_points(photo_meta.select("lat", "lon", "user_tags"))
    located = locate(pts, regions, lat="_lat", lon="_lon").select("country", "user_tags")
    return tag_counts(located, "user_tags", by=["country"])


def top_tags_typed(photo_meta: DataFrame, regions: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    check_k(k)
    return top_k(typed_tag_counts(photo_meta, regions), k, by=["country"], key="tag").select(
        "country", "tag", "n", "pos"
    )


def top_tags_global(lines: DataFrame, k: int = 10) -> DataFrame:
    """``tag, n, pos``: the K most used tags over all valid lines, located or not."""
    check_k(k)
    fields = select_photo_fields(lines, ["user_tags"], keep=())
    counts = count_by(explode_tags(fields, "user_tags", with_pos=False), ["tag"])
    return top_k(counts, k, by=[], key="tag").select("tag", "n", "pos")


def top_tags_per_user(lines: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``user_id, tag, n, pos``: each owner's K most used tags over all valid lines."""
    check_k(k)
    fields = select_photo_fields(lines, ["user_id", "user_tags"], keep=())
    counts = tag_counts(fields, "user_tags", by=["user_id"])
    return top_k(counts, k, by=["user_id"], key="tag").select("user_id", "tag", "n", "pos")


def approx_top_tags(lines: DataFrame, regions: DataFrame, k: int = 10, *, eps: float = 0.001) -> DataFrame:
    """``country, tag, est_n, pos``: per region the K tags with the largest estimates, each within eps*N_c."""
    located = located_tag_lines(lines, regions)
    tags = explode_tags(located, "user_tags", keep=["country"], with_pos=False)
    ranked = approx_top_k(tags, k, by="country", item="tag", eps=eps)
    return ranked.select("country", "tag", F.col("est").alias("est_n"), "pos")


# Runs over a folder of tables, with default options.

def tag_counts_per_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences per region over the located valid photo lines."""
    return tag_counts_per_country(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))


def tag_counts_parity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag counts per region with inner empty tags kept (classic split rule)."""
    return tag_counts_per_country(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir), keep_empty=True)


def top_tags_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 tags per region (drop mode), also written as text shards to a new run folder."""
    return top_tags_job(spark, photo_lines(spark, tables_dir), country_boxes(spark, tables_dir), DEFAULT_K,
                        out_dir=new_run_dir(spark, "top_tags"), on_malformed="drop")


def top_tags_parity_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 3 tags by tag order per region, empty tags kept (drop mode), written as text shards."""
    return top_tags_parity_job(spark, photo_lines(spark, tables_dir), country_boxes(spark, tables_dir), DEFAULT_K,
                               out_dir=new_run_dir(spark, "top_tags_parity"), on_malformed="drop")


def top_tags_combined_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 tags per region from weighted partial counts (drop mode), written as text shards."""
    return top_tags_combined_job(spark, photo_lines(spark, tables_dir), country_boxes(spark, tables_dir),
                                 DEFAULT_K, out_dir=new_run_dir(spark, "top_tags_combined"), on_malformed="drop")


def top_tags_staged_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 tags per region through a stored count table (drop mode)."""
    run = new_run_dir(spark, "top_tags_staged")
    return top_tags_staged_job(spark, photo_lines(spark, tables_dir), country_boxes(spark, tables_dir), DEFAULT_K,
                               counts_path=f"{run}/counts", out_dir=f"{run}/out", on_malformed="drop")


def top_tags_typed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 tags per region over the typed photo export."""
    meta = read_table(spark, tables_dir, "photo_meta")
    return top_tags_typed(meta, country_boxes(spark, tables_dir))


def tag_counts_typed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag counts per region over the typed photo export."""
    meta = read_table(spark, tables_dir, "photo_meta")
    return typed_tag_counts(meta, country_boxes(spark, tables_dir))


def top_tags_decoded_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 URL-decoded tags per region."""
    return top_tags(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir), DEFAULT_K, decode=True)


def top_machine_tags_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 machine tags per region."""
    return top_tags(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir), DEFAULT_K, col="machine_tags")


def top_tags_global_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 tags over all valid photo lines."""
    return top_tags_global(photo_lines(spark, tables_dir), 10)


def top_tags_per_user_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 tags of each photo owner."""
    return top_tags_per_user(photo_lines(spark, tables_dir), DEFAULT_K)


def country_tag_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 'tag[n],tag[n]' line per region from its top 3 tags."""
    ranked = top_tags(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir), DEFAULT_K)
    return summarize(ranked)


def country_summary_parity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 'tag[n],tag[n]' line per region from its first 3 tags by tag order, empty tags kept."""
    ranked = top_tags(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir), DEFAULT_K,
                      order="key", keep_empty=True)
    return summarize(ranked)


def approx_top_tags_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top 10 tags per region with count error at most 0.001 of the region's tags."""
    return approx_top_tags(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir), 10, eps=0.001)


EXPLODE_TAGS_SQL = f"""
SELECT file_name, line_offset, photo_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS tag
FROM (SELECT file_name, line_offset, photo_id, {_DROP_EMPTY_TAGS.format(c='user_tags')} AS t
      FROM ({VALID_PHOTO_LINES_SQL}) v) x
"""
EXPLODE_TAGS_PARITY_SQL = f"""
SELECT file_name, line_offset, photo_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS tag
FROM (SELECT file_name, line_offset, photo_id, {_KEEP_INNER_EMPTY_TAGS.format(c='user_tags')} AS t
      FROM ({VALID_PHOTO_LINES_SQL}) v) x
"""


def line_tags(lines: DataFrame, *, keep_empty: bool = False, decode: bool = False) -> DataFrame:
    """One row per tag of each valid line: file_name, line_offset, photo_id, pos, tag."""
    fields = select_photo_fields(lines, ["photo_id", "user_tags"])
    return explode_tags(
        fields, "user_tags", keep=["file_name", "line_offset", "photo_id"], keep_empty=keep_empty, decode=decode
    )


def explode_tags_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences of each valid photo line, raw, empty tags dropped."""
    return line_tags(photo_lines(spark, tables_dir))


def explode_tags_parity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags of each valid photo line under the classic split rule (inner empty tags kept)."""
    return line_tags(photo_lines(spark, tables_dir), keep_empty=True)


def explode_tags_decoded_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences of each valid photo line, URL-decoded after splitting."""
    return line_tags(photo_lines(spark, tables_dir), decode=True)

