"""Word jobs: count words of text lines, rank them, and write word<TAB>n output.

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return, compared exactly. Counting is a
partial aggregate in every task followed by one shuffle on the word, so a
dominant word is combined before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.operators.counts import merge_counts, word_count
from tagatlas.operators.ranking import check_k, top_k
from tagatlas.operators.sketches import heavy_hitters
from tagatlas.operators.tokens import explode_words
from tagatlas.session import new_run_dir, read_table
from tagatlas.sources.sinks import pair_line, read_pairs, write_pairs, write_sharded

# SQL: white space runs as the word separator, spelled out (\s in some engines omits \x0B).
_WS_RE = "'[ \\t\\n\\x0B\\f\\r]+'"
_WORDS = f"list_filter(regexp_split_to_array({{c}}, {_WS_RE}), lambda x: x <> '')"
_WORDS_KEEP_INNER_EMPTY = (
    f"CASE WHEN {{c}} = '' THEN [''] "
    f"WHEN regexp_replace({{c}}, {_WS_RE} || '$', '') = '' THEN [] "
    f"ELSE regexp_split_to_array(regexp_replace({{c}}, {_WS_RE} || '$', ''), {_WS_RE}) END"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_WORDS.format(c='value')}) AS word FROM text_lines) w GROUP BY word
"""
WORD_COUNT_PARITY_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest({_WORDS_KEEP_INNER_EMPTY.format(c='value')}) AS word FROM text_lines
) w GROUP BY word
"""
EXPLODE_WORDS_SQL = f"""
SELECT file_name, line_offset, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT file_name, line_offset, {_WORDS.format(c='value')} AS w FROM text_lines) t
"""
EXPLODE_WORDS_PARITY_SQL = f"""
SELECT file_name, line_offset, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT file_name, line_offset, {_WORDS_KEEP_INNER_EMPTY.format(c='value')} AS w FROM text_lines) t
"""
WORD_COUNT_DOCUMENTS_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_WORDS.format(c='text')}) AS word FROM documents) w GROUP BY word
"""
TOP_K_WORDS_SQL = f"""
SELECT word, n, pos FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS pos FROM ({WORD_COUNT_SQL}) c
) r WHERE pos <= 10
"""
TOP_K_WORDS_PER_LANG_SQL = f"""
SELECT lang, word, n, pos FROM (
  SELECT lang, word, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS pos FROM (
    SELECT lang, word, count(*) AS n FROM (
      SELECT lang, unnest({_WORDS.format(c='text')}) AS word FROM documents
    ) w GROUP BY lang, word
  ) c
) r WHERE pos <= 3
"""
TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name, word, n, pos FROM (
  SELECT file_name, word, n, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS pos FROM (
    SELECT file_name, word, count(*) AS n FROM (
      SELECT file_name, unnest({_WORDS.format(c='value')}) AS word FROM text_lines
    ) w GROUP BY file_name, word
  ) c
) r WHERE pos <= 5
"""
KEY_VALUE_TEXT_SINK_SQL = f"SELECT word AS key, CAST(n AS VARCHAR) AS value FROM ({WORD_COUNT_SQL}) c"


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def word_count_job(spark: SparkSession, lines: DataFrame, out_dir: str, *, col: str = "value") -> DataFrame:
    """Count every word and write ``word<TAB>n`` lines to one file in binary order of word.

    The sort runs in parallel; only the final concatenation into one file is a
    single task. Returns the counts read back from the written file.
    """
    counts = word_count(lines, col)
    write_sharded(counts, out_dir, pair_line("word", "n"), shards=1, by=["word"], order=["word"])
    return read_pairs(spark, out_dir).select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("n"))


def word_count_sharded_job(
    spark: SparkSession, lines: DataFrame, out_dir: str, *, shards: int = 3, col: str = "value"
) -> DataFrame:
    """Word count written as ``shards`` files of ``word<TAB>n``, each word in one shard, each shard sorted.

    Partial counts of every task are added before the exchange (Spark's partial
    aggregate), so the result does not depend on how lines are split into tasks.
    """
    counts = word_count(lines, col)
    write_sharded(counts, out_dir, pair_line("word", "n"), shards=shards, by=["word"], order=["word"])
    return read_pairs(spark, out_dir).select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("n"))


def word_count_partial_merge(
    spark: SparkSession, lines: DataFrame, store_dir: str, *, batch_col: str = "file_name", col: str = "value"
) -> DataFrame:
    """Count words per ``batch_col`` value, store those partial counts, then merge them by word.

    The stored table keeps ``batch_col`` as a plain column (not one folder per
    value, which would mean millions of folders for millions of files); the
    merge adds partial counts by weight and equals a single count over all
    lines, whatever the grouping into batches.
    """
    partial = word_count(lines, col, by=[batch_col])
    partial.write.mode("errorifexists").parquet(store_dir)
    stored = spark.read.parquet(store_dir)
    return merge_counts(stored, keys=["word"])


def write_word_pairs(spark: SparkSession, counts: DataFrame, out_dir: str) -> DataFrame:
    """Write ``word<TAB>n`` pairs to a new folder (fails if it exists); return the lines read back."""
    write_pairs(counts, out_dir, "word", "n")
    return read_pairs(spark, out_dir)


def top_k_words(lines: DataFrame, k: int = 10, *, col: str = "value") -> DataFrame:
    check_k(k)
    return top_k(word_count(lines, col), k, by=[], key="word").select("word", "n", "pos")


def top_k_words_per_group(df: DataFrame, k: int, *, by: str, col: str) -> DataFrame:
    check_k(k)
    counts = word_count(df, col, by=[by])
    return top_k(counts, k, by=[by], key="word").select(by, "word", "n", "pos")


# Runs over a folder of tables, with default options.

def word_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all text lines."""
    return word_count(text_lines(spark, tables_dir))


def word_count_parity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts under the classic split rule (leading white space or an empty line gives an empty word)."""
    return word_count(text_lines(spark, tables_dir), keep_empty=True)


def explode_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence of every text line, with its position."""
    return explode_words(text_lines(spark, tables_dir), keep=["file_name", "line_offset"])


def explode_words_parity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of every text line under the classic split rule."""
    return explode_words(text_lines(spark, tables_dir), keep=["file_name", "line_offset"], keep_empty=True)


def word_count_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word of the documents' text."""
    return word_count(documents(spark, tables_dir), "text")


def top_k_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most frequent words over all text lines."""
    return top_k_words(text_lines(spark, tables_dir), 10)


def top_k_words_per_lang_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 most frequent words of each document language."""
    return top_k_words_per_group(documents(spark, tables_dir), 3, by="lang", col="text")


def top_words_per_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 most frequent words of each text file."""
    return top_k_words_per_group(text_lines(spark, tables_dir), 5, by="file_name", col="value")


def word_count_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count written as one sorted file in a new run folder."""
    return word_count_job(spark, text_lines(spark, tables_dir), new_run_dir(spark, "word_count"))


def word_count_sharded_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count written as three sorted shards in a new run folder."""
    return word_count_sharded_job(spark, text_lines(spark, tables_dir), new_run_dir(spark, "word_count_sharded"))


def word_count_partial_merge_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts stored per text file, then merged."""
    return word_count_partial_merge(spark, text_lines(spark, tables_dir), new_run_dir(spark, "word_partials"))


def key_value_text_sink_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as key<TAB>value lines to a new folder and read back."""
    return write_word_pairs(spark, word_count(text_lines(spark, tables_dir)), new_run_dir(spark, "pairs"))


def approx_word_heavy_hitters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all occurrences, counts within 0.01% of the total."""
    words = explode_words(text_lines(spark, tables_dir), with_pos=False)
    return heavy_hitters(words, "word", phi=0.001, eps=0.0001).withColumnRenamed("est", "est_n")
