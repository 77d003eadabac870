"""Trade around holidays, which move from year to year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings

REACH = 30  # days before and after a holiday's first day


def first_days(holidays: DataFrame, year: int, day: str, name: str) -> DataFrame:
    """Each holiday's first day in a calendar year, with its name on that day."""
    days = holidays.where((F.year("holiday_date") == year) & (F.col("day_no") == 1))
    first = days.groupBy("holiday_id").agg(F.min(F.struct("holiday_date", F.trim("name").alias("name"))).alias("_first"))
    return first.select("holiday_id", F.col("_first.holiday_date").alias(day), F.col("_first.name").alias(name))


def holiday_compare(holidays: DataFrame, book: DataFrame, year: int, other: int, settings: Settings = DEFAULT) -> DataFrame:
    """Orders on each of the 30 days before and after every holiday's first day, in two years side by side.

    The other year's figures stop after the last day on which ``year`` has orders, so that a
    period under way is compared with as much of the earlier one.
    """
    days = first_days(holidays, year, "first", "name").join(first_days(holidays, other, "other_first", "other_name"), "holiday_id", "full")
    dates = holidays.groupBy("holiday_id").agg(F.collect_set("holiday_date").alias("dates"))
    offsets = F.explode(F.sequence(F.lit(-REACH), F.lit(REACH))).alias("day_offset")
    grid = days.join(dates, "holiday_id").select("*", offsets)
    grid = grid.withColumn("day", F.date_add("first", F.col("day_offset"))).withColumn("other_day", F.date_add("other_first", F.col("day_offset")))

    daily = book.where(F.col("order_date") <= F.lit(settings.as_of)).groupBy("order_date").agg(
        F.coalesce(F.sum("tons"), F.lit(0)).alias("tons"),
        F.coalesce(F.sum("value_usd"), F.lit(0)).alias("value_usd"),
        F.count_distinct("order_id").alias("orders"),
    )
    figures = ["tons", "value_usd", "orders"]
    others = daily.select(F.col("order_date").alias("other_day"), *[F.col(c).alias(f"other_{c}") for c in figures])
    rows = grid.join(daily.withColumnRenamed("order_date", "day"), "day", "left").join(others, "other_day", "left")
    last = F.max(F.when(F.col("orders") > 0, F.col("day_offset"))).over(Window.partitionBy("holiday_id"))
    rows = rows.withColumn("_last", last)

    def shown(name: str, when: Column) -> Column:
        kind = "bigint" if name.endswith("orders") else "decimal(18,4)"
        return F.when(when, F.coalesce(name, F.lit(0))).cast(kind).alias(name)

    of_holiday = F.array_contains("dates", F.coalesce("day", "other_day"))
    compared = F.col("other_day").isNotNull() & (F.col("day_offset") <= F.col("_last"))
    return rows.select(
        "holiday_id",
        "day_offset",
        F.when(F.col("first").isNotNull(), F.col("name")).otherwise(F.col("other_name")).alias("holiday_name"),
        F.when(of_holiday, "holiday").when(F.col("day_offset") < 0, "before").otherwise("after").alias("part"),
        "day",
        "other_day",
        *[shown(c, F.col("day").isNotNull()) for c in figures],
        *[shown(f"other_{c}", compared) for c in figures],
    )
