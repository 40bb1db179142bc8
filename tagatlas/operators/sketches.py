"""Approximate frequent items with a guaranteed error bound, for inputs with too many distinct items to count all.

Counting is left to Spark's ``approx_top_k`` aggregate: each task keeps a bounded
sketch per group, and only sketches are shuffled and merged, instead of one row
per distinct item.

Guarantee: with ``N`` occurrences in a group, the estimate ``est`` of an item with
true count ``n`` satisfies ``n <= est <= n + eps*N``, whatever the partitioning.
Groups with at most ``1/eps`` distinct items are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.operators.ranking import check_k, top_k

# A sketch of t tracked items is off by at most 2.625 / t of its rows. Twice as many are tracked, because it
# withholds items whose count may lie within its error.
_TRACKED_PER_EPS = 5.25
_MOST_TRACKED = 1_000_000


def _largest(item: str, eps: float, share: float) -> Column:
    """An array of (item, count) structs holding every item above ``share`` of the group's rows, and maybe others."""
    tracked = math.ceil(_TRACKED_PER_EPS / eps)
    if not 0 < eps < 1 or tracked > _MOST_TRACKED:
        raise ValueError(f"eps must lie in [{_TRACKED_PER_EPS / _MOST_TRACKED}, 1), got {eps}")
    # Estimates are at most eps/2 too high, so no more items than this can come before one above the share.
    most = min(tracked, math.ceil(1 / (share - eps / 2)))
    return F.call_function("approx_top_k", F.col(item), F.lit(most), F.lit(tracked))


def _items(found: DataFrame, item: str, *keep: str) -> DataFrame:
    return found.select(*keep, F.explode("__found").alias("__one")).select(
        *keep, F.col("__one.item").alias(item), F.col("__one.count").alias("est"))


def frequent_items(
    df: DataFrame,
    item: str,
    *,
    eps: float,
    by: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """``by..., item, est`` with ``n <= est <= n + eps*N_group``, at most ``2/eps`` items per group.

    Items absent from the result have ``n <= eps*N_group``.
    """
    return _items(df.groupBy(*by).agg(_largest(item, eps, eps).alias("__found")), item, *by)


def heavy_hitters(df: DataFrame, item: str, *, phi: float, eps: float) -> DataFrame:
    """Items making up at least a share ``phi`` of all rows, with estimates ``est``.

    Every item with ``n >= phi*N`` is reported and none with ``n < (phi-eps)*N``;
    ``n <= est <= n + eps*N``. ``N`` is counted in the same pass.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError(f"need 0 < eps < phi <= 1, got phi={phi}, eps={eps}")
    found = df.agg(F.count(F.lit(1)).alias("__total"), _largest(item, eps, phi).alias("__found"))
    return _items(found, item, "__total").where(F.col("est") >= phi * F.col("__total")).select(item, "est")


def approx_top_k(
    df: DataFrame,
    k: int,
    *,
    by: str,
    item: str,
    eps: float,
    pos_col: str = "pos",
) -> DataFrame:
    """Per group, the ``k`` items with the largest estimates (ties by item), counts within eps*N_group.

    An item with ``n >= m_k + 2*eps*N`` is always reported and none with
    ``n < m_k - 2*eps*N``, where ``m_k`` is the group's k-th largest true count.
    """
    check_k(k)
    if k * eps > 1:
        raise ValueError("eps too large for k: need 1/eps >= k")
    est = frequent_items(df, item, eps=eps, by=[by])
    return top_k(est, k, by=[by], key=item, value="est", pos_col=pos_col)
