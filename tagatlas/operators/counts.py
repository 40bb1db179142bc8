"""Counting: words, tags per group, and merging of partial counts.

Every count is a ``groupBy(...).agg(count)``, which Spark runs as a partial
aggregate inside each task followed by a final aggregate after the shuffle, so
a hot key (one dominant word, one user repeating the same tags) is combined
before it is shuffled and never piles up in one task. Counts are BIGINT.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.operators.tokens import explode_tags, explode_words


def count_by(df: DataFrame, keys: list[str] | tuple[str, ...], *, out: str = "n") -> DataFrame:
    """Occurrences per distinct key: ``keys..., n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def word_count(
    df: DataFrame,
    col: str = "value",
    *,
    by: list[str] | tuple[str, ...] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """``by..., word, n`` over the words of ``col`` (see ``explode_words``)."""
    words = explode_words(df, col, keep=list(by), keep_empty=keep_empty, with_pos=False)
    return count_by(words, [*by, "word"])


def tag_counts(
    df: DataFrame,
    col: str = "user_tags",
    *,
    by: list[str] | tuple[str, ...] = ("country",),
    keep_empty: bool = False,
    decode: bool = False,
) -> DataFrame:
    """``by..., tag, n``: occurrences (not distinct photos) of each tag per group."""
    tags = explode_tags(df, col, keep=list(by), keep_empty=keep_empty, decode=decode, with_pos=False)
    return count_by(tags, [*by, "tag"])


def merge_counts(
    *counts: DataFrame,
    keys: list[str] | tuple[str, ...] = ("country", "tag"),
    value: str = "n",
) -> DataFrame:
    """Add partial counts by their weights: one row per distinct key with the summed value.

    Associative and commutative over inputs; the sum of ``value`` is preserved.
    """
    if not counts:
        raise ValueError("merge_counts needs at least one count table")
    parts = [c.select(*keys, F.col(value).cast("bigint").alias(value)) for c in counts]
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def compact_batches(batches: DataFrame, keys: list[str] | tuple[str, ...] = ("country", "tag")) -> DataFrame:
    """One row per (batch_id, key) with the batch's summed count; batch boundaries are kept."""
    return merge_counts(batches, keys=["batch_id", *keys])
