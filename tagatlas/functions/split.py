"""Splitting rules for words, tags and tab-separated records.

Two rules are offered:

- ``split_nonempty``: every piece between separators, empty pieces dropped. This
  is the default for words and tags.
- ``split_keep_inner_empty``: the classic line-splitting rule of Java's
  ``String.split``: pieces are cut at every separator match, trailing empty
  pieces are removed, all other empty pieces are kept, and an empty input gives
  one empty piece. A line that starts with white space therefore yields a
  leading empty word, and a tag field ``'a,,b,'`` yields ``a``, ``''``, ``b``.

Spark's ``split`` keeps trailing empty pieces, so the second rule trims them
with ``slice`` up to the last non-empty piece.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space between words: space, tab, line feed, vertical tab, form feed,
# carriage return (Java's \s class). Other Unicode spaces belong to words.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
# A literal tab (not the escape sequence): single-character patterns take the fast split path.
TAB = "\t"
COMMA = ","


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_nonempty(c: Column | str, pattern: str) -> Column:
    """Array of the non-empty pieces of ``c`` split at matches of ``pattern``; null stays null."""
    return F.filter(F.split(_as_col(c), pattern, -1), lambda x: x != "")


def _last_nonempty(parts: Column) -> Column:
    """1-based index of the last non-empty element, 0 when there is none."""
    return F.coalesce(
        F.array_max(F.transform(parts, lambda x, i: F.when(x == "", F.lit(0)).otherwise(i + 1))),
        F.lit(0),
    )


def split_keep_inner_empty(c: Column | str, pattern: str) -> Column:
    """Pieces of ``c`` with trailing empty pieces removed and inner empty pieces kept.

    An empty input gives ``['']``; an input made only of separators gives ``[]``.
    """
    col = _as_col(c)
    parts = F.split(col, pattern, -1)
    return F.when(col == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, _last_nonempty(parts)))


def _check_literal(sep: str) -> None:
    if len(sep.encode("utf-8")) != 1 or sep in ".$|()[{^?*+\\":
        raise ValueError("need a one-byte separator that is not a regex metacharacter")


def _trailing(col: Column, sep: str) -> Column:
    """Number of separator characters at the end of ``col`` (one byte each)."""
    return F.octet_length(col) - F.octet_length(F.rtrim(col, F.lit(sep)))


def split_width(c: Column | str, sep: str = TAB) -> Column:
    """Number of pieces under ``split_keep_inner_empty`` for a one-byte literal separator.

    An empty value has 1 piece, a value made only of separators 0. The value is
    split on the literal character (no regular expression) and the trailing
    separators are subtracted.
    """
    _check_literal(sep)
    col = _as_col(c)
    trailing = _trailing(col, sep)
    only_separators = (trailing == F.octet_length(col)) & (F.octet_length(col) > 0)
    pieces = F.size(F.split(col, sep, -1)) - trailing
    return (pieces - F.when(only_separators, F.lit(1)).otherwise(F.lit(0))).cast("int")


def has_width(c: Column | str, width: int, sep: str = TAB) -> Column:
    """Whether ``split_width`` equals ``width`` (at least 2); cheaper, for filters on every row."""
    if width < 2:
        raise ValueError("has_width needs a width of at least 2")
    _check_literal(sep)
    col = _as_col(c)
    return F.size(F.split(col, sep, -1)) - _trailing(col, sep) == width
