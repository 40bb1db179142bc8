"""Finding photos by words, and phrases in plain text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.functions.split import COMMA, WHITESPACE_RUN, split_nonempty
from tagatlas.functions.urls import url_decode_or_raw
from tagatlas.plans.journeys import photo_catalog_merge_from_tables
from tagatlas.session import new_run_dir, read_table

INDEX_COLUMNS = ["word", "photo_id", "n_title", "n_description", "n_tags"]
# Photos whose words one task counts, and rows of the index that one task sorts and writes.
TASK_PHOTOS, TASK_ROWS = 25_000, 500_000

_WORDS = r"list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')"
TEXT_PHRASES_SQL = f"""
WITH l AS (SELECT {_WORDS} AS w FROM text_lines),
words AS (SELECT word, count(*) AS c FROM (SELECT unnest(w) AS word FROM l) GROUP BY word),
pairs AS (
  SELECT p[1] AS word, p[2] AS next_word, count(*) AS n
  FROM (SELECT unnest(list_transform(range(1, len(w)), lambda i: [w[i], w[i + 1]])) AS p FROM l) GROUP BY ALL
)
SELECT word, next_word, n, round(ln(n * (SELECT sum(c) FROM words) / (a.c * b.c)), 6) AS score
FROM pairs JOIN words a USING (word) JOIN words b ON b.word = next_word WHERE n >= 5 AND score > 0
"""


def _words(text: Column) -> Column:
    return F.coalesce(split_nonempty(F.lower(text), WHITESPACE_RUN), F.array().cast("array<string>"))


def photo_search_index_job(photos: DataFrame, index_dir: str) -> DataFrame:
    """Write an index of the words in titles, descriptions and tags to ``index_dir``, and return it.

    ``photos`` is a catalogue, one row per photo. Texts are URL-decoded and put in
    lower case; punctuation stays with its word. One row per word and photo says how
    often the word occurs in each kind of text. Files hold ranges of words in order,
    and a frequent word spreads over several, so that looking up one word reads few
    of them and no task writes all of a common one. The number of tasks follows the
    number of photos and of rows, so that each needs the same memory however many there are.
    """
    spark = photos.sparkSession
    tags = F.transform(split_nonempty("user_tags", COMMA), url_decode_or_raw)
    texts = {"n_title": url_decode_or_raw("title"), "n_description": url_decode_or_raw("description"),
             "n_tags": F.array_join(tags, " ")}

    def labelled(kind: str, text: Column) -> Column:
        return F.transform(_words(text), lambda w: F.struct(w.alias("word"), F.lit(kind).alias("kind")))

    found = F.concat(*[labelled(kind, text) for kind, text in texts.items()])
    # Dealt out by photo, all words of a photo are counted where its texts are.
    dealt = photos.select("photo_id", "title", "description", "user_tags").repartition(
        photos.count() // TASK_PHOTOS + 1, "photo_id")
    counts = dealt.select("photo_id", F.explode(found).alias("found")).groupBy("found.word", "photo_id").agg(
        *[F.count(F.when(F.col("found.kind") == kind, 1)).alias(kind) for kind in texts])
    path = new_run_dir(spark, "photo-words")
    counts.select(*INDEX_COLUMNS).write.parquet(path)  # finding the ranges reads its input once more
    rows = spark.read.schema(counts.select(*INDEX_COLUMNS).schema).parquet(path)
    (rows.repartitionByRange(rows.count() // TASK_ROWS + 1, "word", "photo_id").sortWithinPartitions("word", "photo_id")
     .write.parquet(index_dir))
    return spark.read.parquet(index_dir)


def find_photos(spark: SparkSession, index_dir: str, word: str) -> DataFrame:
    """The rows of one word, in any case. Only files whose range of words includes it are read."""
    return spark.read.parquet(index_dir).where(F.col("word") == F.lower(F.lit(word)))


def text_phrases(lines: DataFrame, min_n: int = 5) -> DataFrame:
    """``word, next_word, n, score``: neighbouring words that stand together more often than chance.

    The score is ln(n * N / (c(word) * c(next_word))), with N the number of all words
    and c that of one. Each word is counted together with the word after it, or with
    none at a line's end, so one pass gives pairs and single words.
    """
    spark = lines.sparkSession
    words = split_nonempty("value", WHITESPACE_RUN)
    after = F.concat(F.slice("words", 2, F.size("words")), F.array(F.lit(None).cast("string")))
    pairs = lines.select(words.alias("words")).where(F.size("words") > 0).select(
        F.inline(F.arrays_zip(F.col("words").alias("word"), after.alias("next_word"))))
    path = new_run_dir(spark, "word-pairs")
    pairs.toDF("word", "next_word").groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("n")).first()[0] or 0
    single = counts.groupBy("word").agg(F.sum("n").alias("c"))
    ratio = F.col("n") * F.lit(float(total)) / (F.col("c").cast("double") * F.col("next_c"))
    return (counts.where((F.col("n") >= min_n) & F.col("next_word").isNotNull()).join(single, "word")
            .join(single.toDF("next_word", "next_c"), "next_word")
            .select("word", "next_word", "n", F.round(F.log(ratio), 6).alias("score")).where("score > 0"))


def photo_search_index_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index of the photo catalogue, written to a new folder."""
    return photo_search_index_job(photo_catalog_merge_from_tables(spark, tables_dir), new_run_dir(spark, "search-index"))


def text_phrases_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of two words that occur at least 5 times in the text lines."""
    return text_phrases(read_table(spark, tables_dir, "text_lines").select("value"))
