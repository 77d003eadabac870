"""Long/short position: monthly plan from stock and the open book, its book price, the
mark to market and group limits.

Every running balance runs per item over a dense month grid that each item generates
from its own row (``sequence`` over its months), so no table of items is crossed with
a table of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import month_start
from tradelens.functions.numeric import ddiv, half_away
from tradelens.plans.inventory import open_purchase_rows, open_sales_rows

PLAN_COLS = ("opening", "purchases", "sales", "closing")


def _book_months(latest_flat: DataFrame, purchase_flat: DataFrame, book: str, settings: Settings) -> DataFrame:
    """Open sales and purchases (tons and USD value) per item and month, overdue folded into as_of's month."""
    this_month = F.trunc(F.lit(settings.as_of), "month")
    s = open_sales_rows(latest_flat, book).where(F.col("supply_date").isNotNull()).select(
        "item_id",
        F.greatest(month_start("supply_date"), this_month).alias("month"),
        F.col("open_tons").alias("sales"),
        (F.col("value_usd") * F.try_divide(F.col("open_tons"), F.col("tons"))).alias("sales_value"),
        F.lit(0).alias("purchases"),
        F.lit(0).alias("purchase_value"),
    )
    p = open_purchase_rows(purchase_flat, book).where(F.col("supply_from").isNotNull()).select(
        "item_id",
        F.greatest(month_start("supply_from"), this_month).alias("month"),
        F.lit(0).alias("sales"),
        F.lit(0).alias("sales_value"),
        F.col("open_tons").alias("purchases"),
        # The value of an open line covers its balance, of which the book takes its part.
        (F.col("value_usd") * F.try_divide(F.col("open_tons"), F.col("balance_tons"))).alias("purchase_value"),
    )
    return s.unionByName(p).groupBy("item_id", "month").agg(
        F.sum("sales").alias("sales"),
        F.sum("sales_value").alias("sales_value"),
        F.sum("purchases").alias("purchases"),
        F.sum("purchase_value").alias("purchase_value"),
    )


def _grid(months: DataFrame, stock: DataFrame, settings: Settings) -> DataFrame:
    this_month = F.trunc(F.lit(settings.as_of), "month")
    last = months.groupBy("item_id").agg(F.max("month").alias("_last"))
    items = last.join(stock.select("item_id"), "item_id", "full")
    end = F.greatest(F.coalesce(F.col("_last"), this_month), this_month)
    return items.select("item_id", F.explode(F.sequence(this_month, end, F.expr("interval 1 month"))).alias("month"))


def _run(grid: DataFrame, months: DataFrame, stock: DataFrame) -> DataFrame:
    g = grid.join(months, ["item_id", "month"], "left").join(stock.select("item_id", F.col("tons").alias("_stock")), "item_id", "left")
    for c in ("sales", "purchases", "sales_value", "purchase_value", "_stock"):
        g = g.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    w = Window.partitionBy("item_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("closing", F.col("_stock") + F.sum("purchases").over(w) - F.sum("sales").over(w))
    g = g.withColumn("opening", F.col("closing") - F.col("purchases") + F.col("sales"))
    return g


def position_plan(stock: DataFrame, latest_flat: DataFrame, purchase_flat: DataFrame, book: str = "total",
                  settings: Settings = DEFAULT, with_values: bool = False) -> DataFrame:
    """Monthly plan per item: opening, purchases, sales and closing from as_of's month on.

    ``stock`` holds (item_id, tons) on hand; the plan runs to the item's last open month.
    """
    months = _book_months(latest_flat, purchase_flat, book, settings)
    g = _run(_grid(months, stock, settings), months, stock)
    cols = ["item_id", "month", *[F.col(c).cast("decimal(18,4)").alias(c) for c in PLAN_COLS]]
    if with_values:
        cols += ["sales_value", "purchase_value", "_stock"]
    return g.select(*cols)


def position_flat_basis(stock: DataFrame, latest_flat: DataFrame, purchase_flat: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The plan split into a basis book (opening at 0) and the flat remainder."""
    total_months = _book_months(latest_flat, purchase_flat, "total", settings)
    grid = _grid(total_months, stock, settings)
    total = _run(grid, total_months, stock)
    zero = stock.select("item_id", F.lit(0).alias("tons"))
    basis = _run(grid, _book_months(latest_flat, purchase_flat, "basis", settings), zero)
    b = basis.select("item_id", "month", *[F.col(c).alias(f"b_{c}") for c in PLAN_COLS])
    j = total.select("item_id", "month", *PLAN_COLS).join(b, ["item_id", "month"])
    net = (F.col("b_purchases") - F.col("b_sales")).cast("decimal(18,4)")
    basis_rows = j.select("item_id", "month", F.lit("basis").alias("book"),
                          *[F.col(f"b_{c}").cast("decimal(18,4)").alias(c) for c in PLAN_COLS], net.alias("net_basis"))
    flat_rows = j.select("item_id", "month", F.lit("flat").alias("book"),
                         *[(F.col(c) - F.col(f"b_{c}")).cast("decimal(18,4)").alias(c) for c in PLAN_COLS], net.alias("net_basis"))
    return flat_rows.unionByName(basis_rows)


def position_price(stock_value: DataFrame, plan_values: DataFrame) -> DataFrame:
    """Book price of each month's position.

    Long or level: (stock value + cumulative purchase cost) / (stock + cumulative purchase
    tons).  Short: the cumulative open sales price.  Opening price is last month's closing.
    """
    v = plan_values.join(stock_value.select("item_id", F.col("value_avg").alias("_stock_value")), "item_id", "left")
    w = Window.partitionBy("item_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    v = (
        v.withColumn("_cp", F.sum("purchases").over(w))
        .withColumn("_cpv", F.sum("purchase_value").over(w))
        .withColumn("_cs", F.sum("sales").over(w))
        .withColumn("_csv", F.sum("sales_value").over(w))
    )
    long_price = ddiv(F.coalesce(F.col("_stock_value"), F.lit(0)) + F.col("_cpv"), F.col("_stock") + F.col("_cp"))
    short_price = ddiv(F.col("_csv"), F.col("_cs"))
    v = v.withColumn("closing_price", F.when(F.col("closing") >= 0, long_price).otherwise(short_price))
    prev = Window.partitionBy("item_id").orderBy("month")
    v = v.withColumn("opening_price", F.lag("closing_price").over(prev))
    return v.select(
        "item_id", "month", "closing",
        F.when(F.col("closing") >= 0, F.lit("long")).otherwise(F.lit("short")).alias("side"),
        "opening_price", "closing_price",
    )


def mark_to_market(plan_values: DataFrame, market: DataFrame) -> DataFrame:
    """Closing balance per item-month at market against its book price."""
    book_price = F.when(F.col("sales") > 0, half_away(F.try_divide(F.col("sales_value"), F.col("sales")), 0).cast("double")).otherwise(
        ddiv(F.col("purchase_value"), F.col("purchases"))
    )
    m = market.select("item_id", F.col("delivery_month").alias("month"), "market")
    v = plan_values.withColumn("book_price", book_price).join(m, ["item_id", "month"], "left")
    result = F.col("closing").cast("double") * (F.col("market").cast("double") - F.col("book_price"))
    return v.select(
        "item_id", "month", F.col("closing").cast("decimal(18,4)").alias("balance"), "book_price",
        F.col("market").cast("decimal(18,0)"), result.alias("result"),
    )


def position_limits(plan: DataFrame, items: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Group closing positions per month against symmetric tonnage limits."""
    groups = items.select("item_id", "group_name")
    p = plan.join(F.broadcast(groups), "item_id", "left")
    g = p.groupBy("group_name", "month").agg(F.sum("closing").alias("closing_tons"))
    limit = F.lit(settings.default_limit)
    for name, value in reversed(settings.group_limits):
        limit = F.when(F.col("group_name") == name, F.lit(value)).otherwise(limit)
    g = g.withColumn("limit_tons", limit.cast("decimal(18,4)"))
    return g.select(
        "group_name", "month", F.col("closing_tons").cast("decimal(18,4)"), "limit_tons",
        (F.abs(F.col("closing_tons")) > F.col("limit_tons")).alias("breach"),
    )
