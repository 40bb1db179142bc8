"""Broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension-like table we are willing to copy to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, measured: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """``df`` marked for broadcast when ``measured`` (default: itself) has at most ``max_rows`` rows, else unchanged.

    ``measured`` serves tables whose rows gather others, such as arrays: pass the
    rows before they are gathered. Counting stops at ``max_rows + 1`` and no row
    reaches the caller. Beyond the bound the join stays a shuffle join, which
    adaptive execution can split when keys are skewed.
    """
    small = (df if measured is None else measured).limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df) if small else df), small
