"""Exact numbers of distinct orders, customers, items and selling days for any period and product level.

Distinct counts don't add up, but sets do.  Each month's ids become bitmaps, one bit per id, which
orders are read for once.  Longer periods and wider levels combine bitmaps of shorter and narrower
ones, so they need neither the orders nor another count.  A bitmap is one long: ids far apart take
a short row each, where longer bitmaps would be nearly empty and fill the memory of a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import month_start
from tradelens.sources.mart import materialize

MEASURES = ("orders", "customers", "items", "selling_days")
PERIODS = ("month", "quarter", "year", "all")
MEMBER = ["group_name", "item_id"]
SET = ["measure", "bucket"]


def monthly_sets(book: DataFrame, products: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Bitmaps of the ids that each item's orders have in each month: month, group_name, item_id, measure, bucket, ids.

    A bitmap holds the ids of one bucket, a range of 64 of them.
    """
    groups = products.select("item_id", "group_name")
    # Products are a fixed list.
    rows = book.join(F.broadcast(groups), "item_id", "left")
    ids = F.col("order_id"), F.col("receiver_id"), F.col("item_id"), F.unix_date("order_date").cast("long")
    named = F.array(*(F.struct(F.lit(measure).alias("measure"), c.alias("id")) for measure, c in zip(MEASURES, ids)))
    rows = rows.select(
        month_start("order_date").alias("period_start"),
        F.coalesce("group_name", F.lit(settings.default_group)).alias("group_name"),
        "item_id",
        F.inline(named),
    ).where("id is not null")
    found = rows.groupBy("period_start", *MEMBER, "measure", F.shiftright("id", 6).alias("bucket"))
    return found.agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("ids"))


def combined(sets: DataFrame, *keys) -> DataFrame:
    """Bitmaps per ``keys``, each the union of those it covers."""
    return sets.groupBy(*keys, *SET).agg(F.bit_or("ids").alias("ids"))


def counts(sets: DataFrame) -> DataFrame:
    """Numbers of distinct ids for all orders, years, quarters and months, by item, product group and in all.

    ``sets`` has what ``monthly_sets`` returns.  Level 0 is all items, 1 a product group and 2 an item.
    """
    found, shorter = [], materialize(sets)
    for period in PERIODS:
        if period == "all":
            shorter = combined(shorter.withColumn("period_start", F.lit(None).cast("date")), "period_start", *MEMBER)
        elif period != "month":
            shorter = combined(shorter.withColumn("period_start", F.trunc("period_start", period)), "period_start", *MEMBER)
        narrower = shorter
        for level in (2, 1, 0):
            if level < 2:
                narrower = combined(narrower, "period_start", *MEMBER[:level])
            found.append(narrower.select(F.lit(period).alias("period"), F.lit(level).alias("level"), "*"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    sums = [F.coalesce(F.sum(F.when(F.col("measure") == m, F.bit_count("ids"))), F.lit(0)).cast("bigint").alias(m) for m in MEASURES]
    return rows.groupBy("period", "period_start", "level", *MEMBER).agg(*sums)
