"""Ordered sequences per owner, however long one of them is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.session import new_run_dir

_SPAN, _LAST, _CARRIED = "_tg_span", "_tg_last", "_tg_carried"


def cut_sequences(df: DataFrame, by: str, order: list[str]) -> DataFrame:
    """``df`` with its sequences, one per ``by``, cut into numbered spans in the given order.

    All rows are dealt out in ranges of (by, order), so a long sequence becomes
    several spans of about equal size that several tasks handle. The spans are
    stored, since all that is computed on them has to see the same ones.
    """
    spark = df.sparkSession
    rows, spans = new_run_dir(spark, "rows"), new_run_dir(spark, "spans")
    df.write.parquet(rows)  # finding the ranges reads its input once more
    (spark.read.schema(df.schema).parquet(rows).repartitionByRange(by, *order)
     .withColumn(_SPAN, F.spark_partition_id()).write.parquet(spans))
    return spark.read.parquet(spans)


def _carry(cut: DataFrame, by: str, last: Column) -> DataFrame:
    """``cut`` with the latest ``last`` that is not null among the spans before each row's own."""
    ends = cut.groupBy(by, _SPAN).agg(last.alias(_LAST))
    before = Window.partitionBy(by).orderBy(_SPAN).rowsBetween(Window.unboundedPreceding, -1)  # a row per span
    carried = ends.select(by, _SPAN, F.last(_LAST, ignorenulls=True).over(before).alias(_CARRIED))
    return cut.join(carried.where(F.col(_CARRIED).isNotNull()), [by, _SPAN], "left")


def previous_value(cut: DataFrame, by: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add the ``value`` of the row before to cut sequences; null for a first row."""
    boxed = F.struct(value)  # tells a null value from no row
    within = cut.withColumn("_tg_before", F.lag(boxed).over(Window.partitionBy(by, _SPAN).orderBy(*order)))
    return _carry(within, by, F.max_by(boxed, F.struct(*order))).select(
        *cut.columns, F.coalesce("_tg_before", _CARRIED)[value].alias(out))


def running_max(cut: DataFrame, by: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add the largest ``value`` at or before each row to cut sequences, for values that never fall."""
    so_far = Window.partitionBy(by, _SPAN).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = cut.withColumn("_tg_before", F.max(value).over(so_far))
    return _carry(within, by, F.max(value)).select(*cut.columns, F.coalesce("_tg_before", _CARRIED).alias(out))


def with_previous(df: DataFrame, by: str, order: list[str], value: str, *, out: str = "previous") -> DataFrame:
    """Add the ``value`` of the row before, within each ``by`` and in the given order; null for a first row.

    ``by`` must not be null. Rows that are equal in all of ``order`` may stand in
    either order.
    """
    return previous_value(cut_sequences(df, by, order), by, order, value, out).drop(_SPAN)
