"""Sales targets spread over working days, and attainment against ordered tons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import working_weight
from tradelens.functions.numeric import ddiv


def year_days(spark, first_year: int, last_year: int) -> DataFrame:
    """One row per calendar day of the given years, with its working weight."""
    start = dt.date(first_year, 1, 1)
    end = dt.date(last_year, 12, 31)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return days.select("day", F.year("day").alias("year"), working_weight("day").alias("weight"))


def fact_targets(targets: DataFrame, days: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily targets: each active yearly target over its year's working days.

    A Friday counts half in the divisor but gets no target of its own; the daily
    potential is the yearly potential over the year's days, never zeroed.  Each target
    row expands to the days of its own year (no cross join with the calendar).
    """
    year = settings.as_of.year
    t = targets.where(F.coalesce(F.col("is_active"), F.lit(False)) & F.col("target_year").isin(year - 1, year))
    year_target = F.coalesce(F.col("target_tons"), F.col("potential_tons") * F.col("percent") / 100)
    per_year = days.groupBy("year").agg(F.sum("weight").alias("_w"), F.count(F.lit(1)).alias("_n"))
    t = t.withColumn("_yt", year_target.cast("double")).join(
        F.broadcast(per_year), F.col("target_year") == F.col("year"), "left"
    )
    t = t.withColumn(
        "day",
        F.explode(F.sequence(F.make_date(F.col("target_year").cast("int"), F.lit(1), F.lit(1)),
                             F.make_date(F.col("target_year").cast("int"), F.lit(12), F.lit(31)))),
    )
    w = working_weight("day")
    day_target = F.when(F.dayofweek("day") == 6, F.lit(0.0)).otherwise(F.col("_yt") * w / F.col("_w"))
    return t.select(
        "target_year", "customer_id", "item_id", "day",
        day_target.alias("day_target"),
        (F.col("potential_tons").cast("double") / F.col("_n")).alias("day_potential"),
    )


def working_days(days: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Weighted working days of as_of's month and year: total, passed (to as_of) and left."""
    as_of = F.lit(settings.as_of)
    month = days.where(F.trunc("day", "month") == F.trunc(as_of, "month")).select(F.lit("month").alias("period"), "day", "weight")
    year = days.where(F.col("year") == settings.as_of.year).select(F.lit("year").alias("period"), "day", "weight")
    rows = month.unionByName(year)
    return rows.groupBy("period").agg(
        F.sum("weight").alias("total_days"),
        F.sum(F.when(F.col("day") <= as_of, F.col("weight")).otherwise(F.lit(0.0))).alias("passed_days"),
        F.sum(F.when(F.col("day") > as_of, F.col("weight")).otherwise(F.lit(0.0))).alias("left_days"),
    )


def _weights(first: dt.date, last: dt.date) -> tuple[float, float]:
    """(all working weight, weight of days that carry a target) between two dates, ends included."""
    total = target = 0.0
    d = first
    while d <= last:
        w = {4: 0.5, 5: 0.0}.get(d.weekday(), 1.0)
        total += w
        if d.weekday() != 4:
            target += w
        d += dt.timedelta(days=1)
    return total, target


def target_totals(targets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Year- and month-to-date target per customer and item, equal to the daily targets summed.

    A day's target is the yearly target times its working weight over the year's total
    weight (Fridays 0), so the sum to a date is the yearly target times the weight of the
    days that carry a target up to that date, over the year's weight: calendar constants
    computed once, with no per-day rows.
    """
    a = settings.as_of
    year_w, _ = _weights(dt.date(a.year, 1, 1), dt.date(a.year, 12, 31))
    _, ytd_w = _weights(dt.date(a.year, 1, 1), a)
    _, mtd_w = _weights(a.replace(day=1), a)
    t = targets.where(F.coalesce(F.col("is_active"), F.lit(False)) & (F.col("target_year") == a.year))
    year_target = F.coalesce(F.col("target_tons"), F.col("potential_tons") * F.col("percent") / 100).cast("double")
    # A target with no yearly figure still has its zero Fridays, so its sums are 0, not null.
    return t.groupBy("customer_id", "item_id").agg(
        F.coalesce(F.sum(year_target * (ytd_w / year_w)), F.lit(0.0)).alias("ytd_target"),
        F.coalesce(F.sum(year_target * (mtd_w / year_w)), F.lit(0.0)).alias("mtd_target"),
    )


def target_attainment(targets: DataFrame, book: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Target and ordered tons to date per customer and item, for the year and the month."""
    as_of = settings.as_of
    y0 = F.make_date(F.lit(as_of.year), F.lit(1), F.lit(1))
    m0 = F.trunc(F.lit(as_of), "month")
    last_as_of = F.add_months(F.lit(as_of), -12)
    t = target_totals(targets, settings)
    od = F.col("order_date")
    a = book.groupBy(F.col("receiver_id").alias("customer_id"), "item_id").agg(
        F.sum(F.when((od >= y0) & (od <= F.lit(as_of)), F.col("tons")).otherwise(F.lit(0))).alias("ytd_actual"),
        F.sum(F.when((od >= m0) & (od <= F.lit(as_of)), F.col("tons")).otherwise(F.lit(0))).alias("mtd_actual"),
        F.sum(F.when((od >= F.add_months(y0, -12)) & (od <= last_as_of), F.col("tons")).otherwise(F.lit(0))).alias("_ly"),
    )
    out = t.join(a, ["customer_id", "item_id"], "left")
    for c in ("ytd_actual", "mtd_actual", "_ly"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,4)"))
    return out.select(
        "customer_id", "item_id", "ytd_target", "ytd_actual", "mtd_target", "mtd_actual",
        (F.col("ytd_target") - F.col("ytd_actual").cast("double")).alias("gap"),
        ddiv(F.col("ytd_actual"), F.col("ytd_target")).alias("pct"),
        (F.col("_ly").cast("double") * 0.97).alias("alt_target"),
    )


def required_pace(attainment: DataFrame, work: DataFrame) -> DataFrame:
    """Daily pace needed to meet the month and year targets."""
    m = attainment.select(
        "customer_id", "item_id", F.lit("month").alias("period"),
        F.col("mtd_actual").cast("double").alias("actual"), F.col("mtd_target").alias("target"),
    )
    y = attainment.select(
        "customer_id", "item_id", F.lit("year").alias("period"),
        F.col("ytd_actual").cast("double").alias("actual"), F.col("ytd_target").alias("target"),
    )
    rows = m.unionByName(y).join(F.broadcast(work), "period", "left")
    pace = F.try_divide(F.col("actual"), F.col("passed_days"))
    gap = F.greatest(F.col("target") - F.col("actual"), F.lit(0.0))
    required = (
        F.when(F.col("actual") >= F.col("target"), F.lit(0.0))
        .when(F.col("left_days") > 0, pace + gap / F.col("left_days"))
    )
    return rows.select("customer_id", "item_id", "period", pace.alias("pace"), required.alias("required"))


def agent_bands(attainment: DataFrame, parties: DataFrame, spark) -> DataFrame:
    """Count agents by year-to-date attainment band; empty bands show 0."""
    agent = parties.select(F.col("party_id").alias("customer_id"), "agent_id")
    per = attainment.join(agent, "customer_id", "left").where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.sum("ytd_actual").alias("_a"), F.sum("ytd_target").alias("_t")
    )
    per = per.withColumn("pct", ddiv(F.col("_a"), F.col("_t"))).where(F.col("pct").isNotNull())
    band = F.when(F.col("pct") < 0.7, "under_70").when(F.col("pct") < 1.0, "70_to_100").otherwise("on_target")
    counts = per.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("agents"))
    bands = spark.createDataFrame([("under_70",), ("70_to_100",), ("on_target",)], "band string")
    return bands.join(counts, "band", "left").select("band", F.coalesce(F.col("agents"), F.lit(0)).cast("bigint").alias("agents"))
