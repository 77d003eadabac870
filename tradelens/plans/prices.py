"""Forward price curve from trader quotes, market prices and the deal-price band check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import month_start
from tradelens.functions.numeric import ddiv, half_away

MONTHS = 12


def _long(quotes: DataFrame) -> DataFrame:
    """Quote cells as rows: (item, quote_date, n, side, price, unit); null cells dropped."""
    cells = ", ".join(
        f"{n}, 'min', min_price_{n}, {n}, 'max', max_price_{n}" for n in range(1, MONTHS + 1)
    )
    stacked = quotes.selectExpr(
        "item_id", "quote_date", "unit", f"stack({2 * MONTHS}, {cells}) as (n, side, price)"
    )
    stacked = stacked.where(F.col("price").isNotNull())
    return stacked.withColumn(
        "delivery_month", F.add_months(F.trunc("quote_date", "month"), F.col("n").cast("int") - 1)
    )


def unpivot_quotes(quotes: DataFrame) -> DataFrame:
    """One row per quote, side and delivery month; blanks dropped, zeros kept."""
    q = _long(quotes.dropDuplicates())
    return q.select(
        "item_id", "quote_date", "side", "delivery_month", F.col("price").cast("decimal(18,4)"),
        F.upper(F.trim(F.col("unit"))).alias("unit"),
    ).dropDuplicates()


def forward_months(quotes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The forward curve at month grain: one row per item, quote date and delivery month.

    Repeated (item, quote_date) rows keep the maximum per cell.  A 0 takes the last
    non-zero value of the same item, side and delivery month from an earlier quote; the
    fill window runs per (item, side, delivery month), which holds at most one row per
    quote date.  ``first_day`` and ``last_day`` bound the delivery days the month covers:
    from the quote date on, never past 12 months after as_of.
    """
    cells = [F.max(f"{s}_price_{n}").alias(f"{s}_price_{n}") for n in range(1, MONTHS + 1) for s in ("min", "max")]
    q = quotes.groupBy("item_id", "quote_date").agg(*cells, F.max("unit").alias("unit"))
    long = _long(q)
    w = Window.partitionBy("item_id", "side", "delivery_month").orderBy("quote_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last(F.when(F.col("price") != 0, F.col("price")), ignorenulls=True).over(w)
    long = long.withColumn("price", F.when(F.col("price") == 0, earlier).otherwise(F.col("price")))
    wide = long.groupBy("item_id", "quote_date", "delivery_month").agg(
        F.max(F.when(F.col("side") == "min", F.col("price"))).alias("min_price"),
        F.max(F.when(F.col("side") == "max", F.col("price"))).alias("max_price"),
    ).where(F.col("min_price").isNotNull() | F.col("max_price").isNotNull())
    horizon = F.add_months(F.lit(settings.as_of), 12)
    wide = wide.withColumn("first_day", F.greatest(F.col("quote_date"), F.col("delivery_month"))).withColumn(
        "last_day", F.least(F.last_day("delivery_month"), horizon)
    )
    return wide.where(F.col("first_day") <= F.col("last_day")).select(
        "item_id",
        "quote_date",
        "delivery_month",
        "first_day",
        "last_day",
        F.col("min_price").cast("decimal(18,4)"),
        F.col("max_price").cast("decimal(18,4)"),
        ((F.col("min_price") + F.col("max_price")) / 2).cast("decimal(18,4)").alias("market_price"),
    )


def forward_days(months: DataFrame) -> DataFrame:
    """The monthly curve spread to one row per delivery day (each row expands its own days)."""
    days = months.select(
        "item_id", "quote_date", "min_price", "max_price", "market_price",
        F.explode(F.sequence(F.col("first_day"), F.col("last_day"))).alias("delivery_date"),
    )
    return days.select("item_id", "quote_date", "delivery_date", "min_price", "max_price", "market_price")


def fact_forward_prices(quotes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each quote's twelve delivery months, zeros filled from earlier quotes, spread to days."""
    return forward_days(forward_months(quotes, settings))


def market_price(months: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Market per item and delivery month: the latest quote (min > 0, not after as_of) on the month's first day.

    Reads the monthly curve: a quote covers the month's first day when it was quoted
    on or before it.
    """
    firsts = months.where(
        (F.col("first_day") == F.col("delivery_month"))
        & (F.col("min_price") > 0)
        & (F.col("quote_date") <= F.lit(settings.as_of))
    )
    best = firsts.groupBy("item_id", "delivery_month").agg(F.max(F.struct("quote_date", "market_price")).alias("_b"))
    return best.select(
        "item_id", "delivery_month", F.col("_b.quote_date").alias("quote_date"),
        half_away(F.col("_b.market_price"), 0).cast("decimal(18,0)").alias("market"),
    )


def price_band_check(book: DataFrame, quotes: DataFrame, months: DataFrame) -> DataFrame:
    """Each day's deal price per item and supply month against that day's quoted band.

    The band is the curve on the first day of the supply month as quoted on the order
    date, read from the monthly curve.  Orders without a supply date have no month and no band.
    """
    quoted = quotes.select("item_id", F.col("quote_date").alias("order_date")).distinct()
    rows = book.join(quoted, ["item_id", "order_date"], "left_semi")
    g = rows.groupBy("item_id", "order_date", month_start("supply_date").alias("supply_month")).agg(
        ddiv(F.sum("value_usd"), F.sum("tons")).alias("price")
    )
    band = months.where(F.col("first_day") == F.col("delivery_month")).select(
        "item_id", F.col("quote_date").alias("order_date"), F.col("delivery_month").alias("supply_month"), "min_price", "max_price"
    )
    out = g.join(band, ["item_id", "order_date", "supply_month"], "left")
    pos = (
        F.when(F.col("min_price").isNull() | F.col("max_price").isNull() | F.col("price").isNull(), F.lit(None))
        .when(F.col("price") <= F.col("min_price"), F.lit(0))
        .when(F.col("price") >= F.col("max_price"), F.lit(2))
        .otherwise(F.lit(1))
    )
    return out.select("item_id", "order_date", "supply_month", "price", "min_price", "max_price", pos.cast("int").alias("band_position"))
