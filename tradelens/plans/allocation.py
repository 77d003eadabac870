"""Open sales orders matched to the stock and the purchases that will cover them, first due, first served.

Orders and lots of an item are laid end to end, each on a line of its own: an order covers the tons
from the running total before it to the one after it, and so does a lot.  Where an order and a lot
overlap, the lot covers the order.  Every overlap begins where one of the two begins, so one pass
over all beginnings, which carries the latest order and the latest lot along, finds them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.operators.running import running

STOCK, PURCHASE, NONE = "stock", "purchase", "none"
ENOUGH = 10**13  # tons; more than all orders of an item together


def open_orders(latest_orders: DataFrame) -> DataFrame:
    """order_id, item_id, supply_date and open tons of orders not yet supplied in full, one row each.

    Of tied latest versions the one with the greatest open tons, supply date and item counts.
    """
    tons = (F.col("tons") - F.col("supplied_tons")).cast("decimal(18,4)").alias("tons")
    rows = latest_orders.where(F.col("status").isin(1, 2)).groupBy("order_id").agg(F.max(F.struct(tons, "supply_date", "item_id")).alias("_v"))
    return rows.select("order_id", "_v.item_id", "_v.supply_date", "_v.tons").where("tons > 0")


def lots(inventory: DataFrame, purchase_lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """What can cover orders: stock per location on the latest snapshot date, and the balances of open purchase lines."""
    upto = inventory.where(F.col("snapshot_date") <= F.lit(settings.as_of))
    latest = upto.agg(F.max("snapshot_date")).scalar()
    none = F.lit(None).cast("bigint")
    stock = upto.where((F.col("snapshot_date") == latest) & (F.col("tons") > 0)).select(
        "item_id", F.lit(STOCK).alias("source"), "location_id", none.alias("purchase_id"), none.alias("line_id"),
        F.lit(None).cast("date").alias("due"), "tons",
    )
    coming = purchase_lines.where(F.col("status").between(10, 29) & (F.col("balance_tons") > 0)).select(
        "item_id", F.lit(PURCHASE).alias("source"), none.alias("location_id"), "purchase_id", "line_id",
        F.col("supply_from").alias("due"), F.col("balance_tons").alias("tons"),
    )
    return stock.unionByName(coming)


def laid_out(rows: DataFrame, order: list, what: str, fields: list[str]) -> DataFrame:
    """item_id, start, and a struct ``what`` with start, end and ``fields``, of rows laid end to end per item."""
    rows = running(rows, ["item_id"], order, sums={"_end": F.col("tons").cast("decimal(28,4)")})
    end = F.col("_end").cast("decimal(28,4)")
    start = (end - F.col("tons")).cast("decimal(28,4)")
    return rows.select("item_id", start.alias("start"), F.struct(start.alias("start"), end.alias("end"), *fields).alias(what))


def allocate(orders: DataFrame, supply: DataFrame) -> DataFrame:
    """One row per order and lot it is covered by; tons that no lot covers have source ``none``.

    Orders are served by supply date (null last), then order_id, from the first lots of their item
    with tons left: stock by location_id, then purchases by date, purchase_id and line_id.
    """
    # The last lot of every item stands for what is missing.
    missing = orders.select("item_id").distinct().select("item_id", F.lit(NONE).alias("source"), F.lit(ENOUGH).cast("decimal(18,4)").alias("tons"))
    supply = supply.unionByName(missing, allowMissingColumns=True)
    rank = F.when(F.col("source") == STOCK, 0).when(F.col("source") == PURCHASE, 1).otherwise(2)
    by_lot = [rank.asc(), F.col("due").asc_nulls_last(), F.col("location_id").asc(), F.col("purchase_id").asc(), F.col("line_id").asc()]
    by_due = [F.col("supply_date").asc_nulls_last(), F.col("order_id").asc()]
    lot = laid_out(supply, by_lot, "_lot", ["source", "location_id", "purchase_id", "line_id"])
    order = laid_out(orders, by_due, "_order", ["order_id"])

    begun = lot.unionByName(order, allowMissingColumns=True)
    # Of a lot and an order that begin together, the order comes last and sees both.
    place = [F.col("start").asc(), F.col("_order").isNotNull().asc()]
    seen = running(begun, ["item_id"], place, latest={"lot": F.col("_lot"), "order": F.col("_order")})
    tons = F.least("lot.end", "order.end") - F.col("start")
    found = seen.where(F.col("order").isNotNull()).withColumn("tons", tons.cast("decimal(18,4)")).where("tons > 0")
    return found.select("order.order_id", "lot.source", "lot.location_id", "lot.purchase_id", "lot.line_id", "item_id", "tons")
