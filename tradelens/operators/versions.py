"""Latest-version selection over versioned rows (order prices, stock snapshots)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep_ties: bool = True) -> DataFrame:
    """Rows with the greatest ``order`` values per ``keys``.

    With ``keep_ties`` every row tied on the order columns is kept (``rank``); otherwise one
    row is kept (``row_number``, which then needs a unique order).  Spark plans the
    rank-1 filter as a per-partition group limit before the window, so only the top rows
    of each key are sorted and kept.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    fn = F.rank() if keep_ties else F.row_number()
    return df.withColumn("_v_rank", fn.over(w)).where(F.col("_v_rank") == 1).drop("_v_rank")


def latest_order_versions(trade_orders: DataFrame, distinct: bool = True) -> DataFrame:
    """Current price version of each sales order; every version tied on both keys is kept.

    Exact repeat rows count once.  They are removed among the latest versions, whose rows are
    already together by order, so the table is shuffled once.  Pass ``distinct=False`` when the
    input has no repeats.
    """
    latest = latest_version(trade_orders, ["order_id"], ["version_date", "day_version"])
    return latest.dropDuplicates() if distinct else latest


def top_snapshot_version(stock: DataFrame) -> DataFrame:
    """Highest version per (snapshot_date, location_id, item_id)."""
    return latest_version(stock, ["snapshot_date", "location_id", "item_id"], ["version"], keep_ties=False)
