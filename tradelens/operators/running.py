"""Running totals over groups of any size.

A window sorts each group in one task, so one item with a third of all orders would hold up the
job.  Here the rows are sorted across tasks by group and order, however large a group is.  Each
task runs its window over the rows it has; a group that began in an earlier task starts from what
the earlier tasks found.  Only the first group of a task can be such a one, so these starting
values are no more rows than there are tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.sources.mart import materialize


def running(
    df: DataFrame, keys: list[str], order: list[Column], sums: dict[str, Column] | None = None, latest: dict[str, Column] | None = None
) -> DataFrame:
    """``df`` with running values per ``keys`` under ``order``, each row's own value included.

    ``sums`` are added up, nulls as 0.  ``latest`` are the last non-null values so far, of structs
    whose first field rises with ``order``.  ``order`` must be unique per group for results that
    don't depend on chance.  Null keys form a group.
    """
    sums, latest = sums or {}, latest or {}
    rows = df.select("*", *(F.coalesce(c, F.lit(0)).alias(n) for n, c in sums.items()), *(c.alias(n) for n, c in latest.items()))
    rows = materialize(rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))

    whole = rows.groupBy("_part", *keys).agg(*(F.sum(n).alias(f"_carried_{n}") for n in sums), *(F.max(n).alias(f"_carried_{n}") for n in latest))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select(
        F.col("_part").alias("_at"),
        *(F.col(k).alias(f"_carried_key_{k}") for k in keys),
        F.count(F.lit(1)).over(earlier).alias("_earlier"),
        *(F.sum(f"_carried_{n}").over(earlier).alias(f"_carried_{n}") for n in sums),
        *(F.max(f"_carried_{n}").over(earlier).alias(f"_carried_{n}") for n in latest),
    ).where("_earlier > 0")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_carried_key_{k}")) for k in keys], F.col("_part") == F.col("_at"))

    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    values = {n: F.sum(n).over(inside) for n in sums} | {n: F.max(n).over(inside) for n in latest}
    rows = rows.withColumns(values).join(F.broadcast(carried), same, "left")
    total = [(F.col(n) + F.coalesce(f"_carried_{n}", F.lit(0))).alias(n) for n in sums]
    return rows.select(*df.columns, *total, *(F.coalesce(n, f"_carried_{n}").alias(n) for n in latest))
