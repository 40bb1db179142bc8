"""Text forms of ranked rows: the ``(country,tag)`` key and ``tag[n]`` summary items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_label(group: Column | str, key: Column | str) -> Column:
    """``'(' + group + ',' + key + ')'`` with no spaces, quoting or escaping."""
    group, key = (F.col(c) if isinstance(c, str) else c for c in (group, key))
    return F.concat(F.lit("("), group, F.lit(","), key, F.lit(")"))


def summary_item(key: str, value: str) -> Column:
    """``key + '[' + value + ']'``, the element of a one-line summary."""
    return F.concat(F.col(key), F.lit("["), F.col(value).cast("string"), F.lit("]"))
