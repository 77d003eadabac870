"""Left joins of large tables that neither move rows needlessly nor gather them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 500_000  # rows of a few columns that every executor can hold


def broadcast_if_short(table: DataFrame, rows: int = SHORT) -> DataFrame:
    """``table`` marked for broadcast if it is counted to have at most ``rows`` rows, else as it is.

    The count runs at once.  A longer table is joined by a shuffle, as Spark sees fit.
    """
    return F.broadcast(table) if table.count() <= rows else table


def join_spread(left: DataFrame, right: DataFrame, key: Column, right_key: str, spread: str) -> DataFrame:
    """Left join on ``key``; rows whose key is null match nothing and are dealt by column ``spread``.

    A plain join would send all rows without a key to one task.
    """
    return left.join(right, (F.coalesce(key, F.col(spread)) == F.col(right_key)) & key.isNotNull(), "left")
