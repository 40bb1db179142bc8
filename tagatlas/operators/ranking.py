"""Top K per group, one-line summaries and text labels.

``top_k`` numbers the rows of each group with ``row_number`` and keeps
``pos <= k``: ties never add rows and a group with fewer rows keeps all of
them. Two orders are offered: ``'count'`` (value descending, then key
ascending in binary order) and ``'key'`` (key ascending: the first K keys
alphabetically, with their counts).

Plan. For ``k`` up to Spark's window group limit threshold the optimizer puts a
partial ``WindowGroupLimit`` before the shuffle, so each task forwards at most
``k`` rows per group and a group holding a third of all rows still shuffles
only ``k`` rows per task. Beyond that threshold the same effect is built
explicitly: rows are first ranked within (group, hash bucket of key) and only
each bucket's top ``k`` are ranked again per group. Without groups the global
top ``k`` uses ``orderBy().limit()``, which Spark runs as a per-task top-K and a
merge of at most ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.labels import pair_label, summary_item

ORDERS = ("count", "key")
# Hash buckets per group for the two-level ranking of large k.
SPLIT_BUCKETS = 64


def check_k(k: int) -> int:
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer of at least 1, got {k!r}")
    return k


def _ordering(order: str, key: str, value: str) -> list[Column]:
    if order == "count":
        return [F.col(value).desc(), F.col(key).asc()]
    if order == "key":
        return [F.col(key).asc(), F.col(value).desc()]
    raise ValueError(f"order must be one of {ORDERS}, got {order!r}")


def _group_limit_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))


def top_k(
    df: DataFrame,
    k: int,
    *,
    by: list[str] | tuple[str, ...] = ("country",),
    key: str = "tag",
    value: str = "n",
    order: str = "count",
    pos_col: str = "pos",
) -> DataFrame:
    """Rows with ``pos <= k`` per group of ``by``, ``pos`` a BIGINT from 1."""
    check_k(k)
    ordering = _ordering(order, key, value)
    by = list(by)
    if not by:
        head = df.orderBy(*ordering).limit(k)
        w = Window.orderBy(*ordering)
        return head.withColumn(pos_col, F.row_number().over(w).cast("bigint"))
    if k > _group_limit_threshold(df):
        bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(SPLIT_BUCKETS))
        wb = Window.partitionBy(*by, "_tg_bucket").orderBy(*ordering)
        df = (
            df.withColumn("_tg_bucket", bucket)
            .withColumn("_tg_rank", F.row_number().over(wb))
            .filter(F.col("_tg_rank") <= k)
            .drop("_tg_bucket", "_tg_rank")
        )
    w = Window.partitionBy(*by).orderBy(*ordering)
    return df.withColumn(pos_col, F.row_number().over(w).cast("bigint")).filter(F.col(pos_col) <= k)


def summarize(
    ranked: DataFrame,
    *,
    by: str = "country",
    key: str = "tag",
    value: str = "n",
    pos_col: str = "pos",
    out: str = "summary",
) -> DataFrame:
    """One row per group: ``key[value]`` items in ascending ``pos``, joined by ','.

    Groups hold at most ``k`` ranked rows, so the collected list is bounded by k.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(pos_col).alias("p"), summary_item(key, value).alias("s"))))
    return ranked.groupBy(by).agg(F.array_join(F.transform(items, lambda x: x["s"]), ",").alias(out))


def with_label(ranked: DataFrame, *, group: str = "country", key: str = "tag", out: str = "label") -> DataFrame:
    """Add ``'(' + group + ',' + key + ')'``, the key written by the text jobs."""
    return ranked.withColumn(out, pair_label(group, key))
