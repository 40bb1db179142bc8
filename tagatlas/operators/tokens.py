"""One row per word or tag occurrence.

``pos`` is the 1-based position among the pieces kept for that row. The
default rule drops empty pieces; ``keep_empty=True`` applies the classic
line-splitting rule (trailing empty pieces removed, inner ones kept, an empty
input gives one empty piece). Exploding is a generator inside the scan's
whole-stage code, so no row leaves the task it was read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.split import COMMA, WHITESPACE_RUN, split_keep_inner_empty, split_nonempty
from tagatlas.functions.urls import url_decode_or_raw


def _pieces(col: str, pattern: str, keep_empty: bool):
    return split_keep_inner_empty(col, pattern) if keep_empty else split_nonempty(col, pattern)


def explode_words(
    df: DataFrame,
    col: str = "value",
    *,
    keep: list[str] | tuple[str, ...] = (),
    keep_empty: bool = False,
    word_col: str = "word",
    with_pos: bool = True,
) -> DataFrame:
    """Words: maximal runs of characters other than space, \\t, \\n, \\x0B, \\f and \\r.

    Case and punctuation are kept; a no-break space belongs to its word. A null
    value has no words.
    """
    pieces = _pieces(col, WHITESPACE_RUN, keep_empty)
    if with_pos:
        return df.select(*keep, F.posexplode(pieces).alias("_pos", word_col)).select(
            *keep, (F.col("_pos") + 1).cast("int").alias("pos"), word_col
        )
    return df.select(*keep, F.explode(pieces).alias(word_col))


def explode_tags(
    df: DataFrame,
    col: str = "user_tags",
    *,
    keep: list[str] | tuple[str, ...] = (),
    keep_empty: bool = False,
    decode: bool = False,
    tag_col: str = "tag",
    with_pos: bool = True,
) -> DataFrame:
    """Tags of a comma-separated field, raw as written unless ``decode``.

    With ``decode`` each tag is URL-decoded after splitting, so an encoded comma
    stays inside its tag; a tag with a bad ``%`` sequence stays raw. Nothing is
    trimmed or case-folded. A null field has no tags.
    """
    pieces = _pieces(col, COMMA, keep_empty)
    if with_pos:
        out = df.select(*keep, F.posexplode(pieces).alias("_pos", tag_col)).select(
            *keep, (F.col("_pos") + 1).cast("int").alias("pos"), tag_col
        )
    else:
        out = df.select(*keep, F.explode(pieces).alias(tag_col))
    if decode:
        out = out.withColumn(tag_col, url_decode_or_raw(tag_col))
    return out
