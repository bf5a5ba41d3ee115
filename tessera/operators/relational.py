"""Generic relational helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A table of at most this many rows may be sent to every task.
BROADCAST_ROWS = 100_000


def top_k(df: DataFrame, order: Sequence[Column], limit: int | None) -> DataFrame:
    """Sort by ``order`` and keep the first ``limit`` rows (all rows when ``limit`` is None).

    With a limit Spark plans a per-partition top-k followed by a final merge
    (``TakeOrderedAndProject``), so only ``limit`` rows per task are shuffled.
    """
    ordered = df.orderBy(*order)
    return ordered if limit is None else ordered.limit(limit)


def broadcast_if_small(df: DataFrame, bound: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if ``bound``, which has at least as many rows, is small enough.

    ``bound`` is a table that is cheap to count, such as the dimension that
    ``df`` was filtered or grouped from.  Beyond the limit Spark picks the join.
    """
    return F.broadcast(df) if bound.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
