"""Dense ranking of a large column without a single-task window.

A dense rank is the position of a value among the column's distinct values.  The
distinct values are sorted across partitions by range (Spark samples the boundaries), each
value is tagged with its partition, and that split is written out so every later step
sees the same one.  Each partition's offset is the count of values in the partitions
before it (a window over one row per partition), and the rank is that offset plus the
value's position inside its own partition.  No task ever holds more than one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.sources.mart import materialize


def dense_rank(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col``: the dense rank of its ``keys`` values under ``order``.

    ``order`` is a list of sort expressions over the key columns.
    """
    values = materialize(df.select(*keys).distinct().orderBy(*order).withColumn("_part", F.spark_partition_id()))
    counts = values.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order)
    ranked = values.join(F.broadcast(offsets), "_part").select(
        *keys, (F.col("_offset") + F.row_number().over(inside)).cast("int").alias(rank_col)
    )
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(ranked[k]) for k in keys])
    out = df.join(ranked, cond, "left")
    for k in keys:
        out = out.drop(ranked[k])
    return out


def dense_rank_desc(df: DataFrame, column: str, rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col``: the dense rank of ``column``, highest first, nulls last."""
    return dense_rank(df, [column], [F.col(column).desc_nulls_last()], rank_col)
