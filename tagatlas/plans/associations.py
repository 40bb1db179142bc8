"""What tags say beyond their counts: related tags, distinctive tags, trends, and the region of unlocated photos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.functions.split import COMMA, split_nonempty
from tagatlas.operators.geo import locate
from tagatlas.operators.joins import bounded_broadcast
from tagatlas.operators.ranking import check_k, top_k
from tagatlas.operators.tokens import explode_tags
from tagatlas.plans.geocode import REVERSE_GEOCODE_SQL, country_boxes
from tagatlas.plans.photos import VALID_PHOTO_LINES_SQL, photo_lines
from tagatlas.plans.tags import TAG_COUNTS_PER_COUNTRY_SQL, tag_counts_per_country
from tagatlas.session import new_run_dir
from tagatlas.sources.counts import read_counts, write_counts
from tagatlas.sources.photos import select_photo_fields

# Tags of one line that are paired within one row; longer lists are cut into blocks of this size.
BLOCK_TAGS = 64
# Tags whose gains in all regions are copied to every executor, and tags of unlocated photos that one task scores.
MAX_BROADCAST_TAGS, TASK_TAGS = 20_000, 50_000
UPLOAD_SECONDS = "^[0-9]{1,11}$"

_TAGS = "list_filter(string_split(user_tags, ','), lambda x: x <> '')"
RELATED_TAGS_SQL = f"""
WITH t AS (
  SELECT file_name, line_offset, unnest(list_distinct({_TAGS})) AS tag FROM ({VALID_PHOTO_LINES_SQL}) v
), pairs AS (
  SELECT a.tag, b.tag AS related, count(*) AS n
  FROM t a JOIN t b ON a.file_name = b.file_name AND a.line_offset = b.line_offset AND a.tag <> b.tag GROUP BY ALL
)
SELECT tag, related, n, row_number() OVER (PARTITION BY tag ORDER BY n DESC, related) AS pos FROM pairs QUALIFY pos <= 5
"""

DISTINCTIVE_TAGS_SQL = f"""
WITH c AS ({TAG_COUNTS_PER_COUNTRY_SQL}), s AS (
  SELECT *, count(*) OVER (PARTITION BY tag) AS n_countries, (SELECT count(DISTINCT country) FROM c) AS countries FROM c
), scored AS (
  SELECT country, tag, n, n_countries, round(n * ln(countries / n_countries), 6) AS score FROM s
)
SELECT *, row_number() OVER (PARTITION BY country ORDER BY score DESC, n DESC, tag) AS pos FROM scored QUALIFY pos <= 3
"""

TAG_TRENDS_SQL = f"""
WITH t AS (
  SELECT g.country, CAST(year(make_timestamp(CAST(v.date_uploaded AS BIGINT) * 1000000)) AS INTEGER) AS year,
         unnest({_TAGS.replace("user_tags", "v.user_tags")}) AS tag
  FROM ({VALID_PHOTO_LINES_SQL}) v
  JOIN ({REVERSE_GEOCODE_SQL}) g ON v.file_name = g.file_name AND v.line_offset = g.line_offset
  WHERE g.country IS NOT NULL AND regexp_full_match(v.date_uploaded, '[0-9]{{1,11}}')
), c AS (SELECT country, year, tag, count(*) AS n FROM t GROUP BY ALL), grown AS (
  SELECT c.*, coalesce(p.n, 0) AS prev_n FROM c
  LEFT JOIN c p ON c.country = p.country AND c.tag = p.tag AND c.year = p.year + 1 WHERE c.n > coalesce(p.n, 0)
)
SELECT *, row_number() OVER (PARTITION BY country, year ORDER BY n - prev_n DESC, tag) AS pos FROM grown QUALIFY pos <= 3
"""

REGION_GUESS_SQL = f"""
WITH l AS (
  SELECT v.file_name, v.line_offset, v.photo_id, v.lat, v.lon, g.country, {_TAGS.replace("user_tags", "v.user_tags")} AS tags
  FROM ({VALID_PHOTO_LINES_SQL}) v
  JOIN ({REVERSE_GEOCODE_SQL}) g ON v.file_name = g.file_name AND v.line_offset = g.line_offset
), trained AS (SELECT country, tags FROM l WHERE country IS NOT NULL AND len(tags) > 0),
counts AS (SELECT country, tag, count(*) AS n FROM (SELECT country, unnest(tags) AS tag FROM trained) GROUP BY ALL),
regions AS (
  SELECT country, ln(count(*) / (SELECT count(*) FROM trained)) AS share, sum(len(tags)) AS total FROM trained GROUP BY ALL
), words AS (SELECT DISTINCT tag FROM counts), asked AS (
  SELECT file_name, line_offset, photo_id, tag FROM (
    SELECT file_name, line_offset, photo_id, unnest(tags) AS tag FROM l WHERE lat IS NULL OR lon IS NULL
  ) JOIN words USING (tag)
), scores AS (
  SELECT a.file_name, a.line_offset, a.photo_id, r.country,
         round(r.share + sum(ln((coalesce(c.n, 0) + 1) / (r.total + (SELECT count(*) FROM words)))), 6) AS score
  FROM asked a CROSS JOIN regions r LEFT JOIN counts c ON c.country = r.country AND c.tag = a.tag
  GROUP BY a.file_name, a.line_offset, a.photo_id, r.country, r.share
)
SELECT file_name, line_offset, photo_id, country AS guess, score FROM scores
QUALIFY row_number() OVER (PARTITION BY file_name, line_offset ORDER BY score DESC, country) = 1
"""


def related_tags(lines: DataFrame, k: int = 5) -> DataFrame:
    """``tag, related, n, pos``: for each tag the K others that share the most valid lines with it.

    A tag repeated on a line counts once there; repeated lines count again. The tags
    of a line are sorted and cut into blocks, and equal pairs of blocks are counted
    first. That exchange combines lines with the same few tags, and deals out the
    pairs of a line with thousands of them over all tasks. Each pair is counted once,
    in its sorted order, and mirrored at the end.
    """
    check_k(k)
    tags = F.array_sort(F.array_distinct(split_nonempty("user_tags", COMMA))).alias("tags")
    lists = select_photo_fields(lines, ["user_tags"], keep=()).select(tags).where(F.size("tags") > 1)
    last = F.floor((F.size("tags") - 1) / BLOCK_TAGS).cast("int")  # number of the last block, from 0

    def block(i: str) -> Column:
        return F.slice("tags", F.col(i) * BLOCK_TAGS + 1, BLOCK_TAGS)

    blocks = (lists.select("tags", F.explode(F.sequence(F.lit(0), last)).alias("i"))
              .select("tags", "i", F.explode(F.sequence("i", last)).alias("j"))
              .select(block("i").alias("left"), F.when(F.col("i") < F.col("j"), block("j")).alias("right"))
              .groupBy("left", "right").agg(F.count(F.lit(1)).alias("lines")))
    after = F.coalesce("right", F.slice("left", F.col("at") + 2, F.lit(BLOCK_TAGS)))
    pairs = (blocks.select("left", "right", "lines", F.posexplode("left").alias("at", "a"))
             .select("a", F.explode(after).alias("b"), "lines").groupBy("a", "b").agg(F.sum("lines").alias("n")))
    both = F.explode(F.array(F.struct(F.col("a").alias("tag"), F.col("b").alias("related")),
                             F.struct(F.col("b").alias("tag"), F.col("a").alias("related"))))
    mirrored = pairs.select(both.alias("pair"), "n").select("pair.*", "n")
    return top_k(mirrored, k, by=["tag"], key="related").select("tag", "related", "n", "pos")


def distinctive_tags(lines: DataFrame, regions: DataFrame, k: int = 3) -> DataFrame:
    """``country, tag, n, n_countries, score, pos``: the K tags most characteristic of each region.

    The score is n * ln(R / n_countries), with R the number of regions that have any
    tag: a tag used in every region scores 0. Ties go to the larger n, then the tag.
    """
    check_k(k)
    spark = lines.sparkSession
    path = new_run_dir(spark, "tag-counts")
    write_counts(tag_counts_per_country(lines, regions), path)
    counts = read_counts(spark, path)
    n_regions = counts.select("country").distinct().count()
    # A tag has one row per region, so its window stays small.
    spread = counts.withColumn("n_countries", F.count(F.lit(1)).over(Window.partitionBy("tag")))
    scored = spread.withColumn("score", F.round(F.col("n") * F.log(F.lit(float(n_regions)) / F.col("n_countries")), 6))
    best = Window.partitionBy("country").orderBy(F.desc("score"), F.desc("n"), F.asc("tag"))
    return (scored.withColumn("pos", F.row_number().over(best).cast("bigint")).where(F.col("pos") <= k)
            .select("country", "tag", "n", "n_countries", "score", "pos"))


def tag_trends(lines: DataFrame, regions: DataFrame, k: int = 3) -> DataFrame:
    """``country, year, tag, n, prev_n, pos``: per region and upload year, the K tags that grew most over the year before.

    Years are UTC calendar years; a year without the tag counts as 0. Lines whose
    upload time is not 1 to 11 digits are left out. Only tags that grew are ranked.
    """
    check_k(k)
    fields = select_photo_fields(lines, ["lat", "lon", "date_uploaded", "user_tags"], keep=())
    located = locate(fields.where(F.col("date_uploaded").rlike(UPLOAD_SECONDS)), regions)
    day = F.floor(F.col("date_uploaded").cast("bigint") / 86400).cast("int")  # free of the session's time zone
    dated = located.select("country", F.year(F.date_add(F.lit("1970-01-01").cast("date"), day)).alias("year"), "user_tags")
    counts = (explode_tags(dated, "user_tags", keep=["country", "year"], with_pos=False)
              .groupBy("country", "year", "tag").agg(F.count(F.lit(1)).alias("n")))
    by_year = Window.partitionBy("country", "tag").orderBy("year")
    before = F.lag(F.struct("year", "n")).over(by_year)
    grown = (counts.withColumn("before", before)
             .withColumn("prev_n", F.when(F.col("before.year") == F.col("year") - 1, F.col("before.n")).otherwise(F.lit(0)))
             .withColumn("growth", F.col("n") - F.col("prev_n")).where("growth > 0"))
    ranked = top_k(grown, k, by=["country", "year"], key="tag", value="growth")
    return ranked.select("country", "year", "tag", "n", F.col("prev_n").cast("bigint").alias("prev_n"), "pos")


def region_guess(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """``file_name, line_offset, photo_id, guess, score``: the likeliest region of photos without usable coordinates.

    A naive Bayes model of tags per region, learned from the located lines: the log
    of the region's share of lines, plus for each known tag the log of its smoothed
    frequency there. Ties go to the lowest code. Lines without a known tag have no row.

    Equal tag fields are scored once. Each tag carries its gains in all regions as one
    array, so a field is a single row with one array per tag and never a row per region.
    """
    spark = lines.sparkSession
    fields = select_photo_fields(lines, ["photo_id", "lat", "lon", "user_tags"]).where("user_tags <> ''")
    tags = split_nonempty("user_tags", COMMA)
    # Beside its tags every training line has one null tag, which counts lines.
    seen = locate(fields, regions).select("country", tags.alias("tags")).where(F.size("tags") > 0)
    seen = seen.select("country", F.explode(F.concat("tags", F.array(F.lit(None).cast("string")))).alias("tag"))
    path = new_run_dir(spark, "tag-model")
    write_counts(seen.groupBy("country", "tag").agg(F.count(F.lit(1)).alias("n")), path)
    counts = read_counts(spark, path)
    known = counts.where(F.col("tag").isNotNull())
    vocabulary, n_lines = known.select("tag").distinct().count(), F.sum("lines").over(Window.partitionBy())
    sizes = counts.groupBy("country").agg(F.sum(F.when(F.col("tag").isNull(), F.col("n"))).alias("lines"),
                                          F.sum(F.when(F.col("tag").isNotNull(), F.col("n"))).alias("tags"))
    sizes = sizes.select(F.struct(F.col("country").alias("code"), F.log(F.col("lines") / n_lines).alias("share"),
                                  F.log(F.col("tags") + F.lit(vocabulary)).alias("size")).alias("region"))
    every = F.broadcast(sizes.agg(F.array_sort(F.collect_list("region")).alias("regions")))  # one row

    used = known.groupBy("tag").agg(F.map_from_entries(F.collect_list(F.struct("country", "n"))).alias("n"))
    gains = used.crossJoin(every).select("tag", F.transform(
        "regions", lambda r: F.log(F.coalesce(F.col("n")[r["code"]], F.lit(0)) + F.lit(1))).alias("gains"))
    gains, _ = bounded_broadcast(gains, MAX_BROADCAST_TAGS)

    unlocated = fields.where("lat IS NULL OR lon IS NULL").select("file_name", "line_offset", "photo_id", "user_tags")
    path = new_run_dir(spark, "tag-fields")
    unlocated.select("user_tags").distinct().select("user_tags", F.size(tags).alias("length")).write.parquet(path)
    asked = spark.read.schema("user_tags string, length int").parquet(path)
    # The fields are short but their arrays are not, so the tasks are measured by the number of arrays.
    tasks = (asked.agg(F.sum("length")).first()[0] or 0) // TASK_TAGS + 1
    words = asked.repartition(tasks, "user_tags").select("user_tags", F.explode(tags).alias("tag"))
    times = words.groupBy("user_tags", "tag").agg(F.count(F.lit(1)).alias("times"))
    found = times.join(gains, "tag").groupBy("user_tags").agg(
        F.sum("times").alias("known"), F.collect_list(F.struct("times", "gains")).alias("found"))

    total = F.aggregate("found", F.transform("regions", lambda r: F.lit(0.0)), lambda so_far, tag: F.zip_with(
        so_far, tag["gains"], lambda a, gain: a + tag["times"] * gain))
    costs = F.zip_with("regions", "total", lambda r, gain: F.struct(
        (-F.round(r["share"] - F.col("known") * r["size"] + gain, 6)).alias("cost"), r["code"].alias("code")))
    guesses = (found.crossJoin(every).select("user_tags", "known", "regions", total.alias("total"))
               .select("user_tags", F.array_min(costs).alias("best")))
    return unlocated.join(guesses, "user_tags").select(
        "file_name", "line_offset", "photo_id", F.col("best.code").alias("guess"), (-F.col("best.cost")).alias("score"))


# Runs over a folder of tables, with default options.

def related_tags_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 tags used most with each tag."""
    return related_tags(photo_lines(spark, tables_dir))


def distinctive_tags_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 most characteristic tags of each region."""
    return distinctive_tags(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))


def tag_trends_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 tags that grew most in each region and upload year."""
    return tag_trends(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))


def region_guess_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest region of each photo line without usable coordinates."""
    return region_guess(photo_lines(spark, tables_dir), country_boxes(spark, tables_dir))
