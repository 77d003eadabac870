"""Following documents through their deliveries: order to cash, and the sales of chosen documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.dates import working_days_between
from tradelens.operators.links import live_lines


def order_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery and order it names: the delivery's columns and order_id."""
    return deliveries.withColumn("order_id", F.explode(F.array_distinct("order_ids")))


def order_to_cash(latest: DataFrame, deliveries: DataFrame, invoice_lines: DataFrame, settlement: DataFrame) -> DataFrame:
    """Each sales order's tons ordered, delivered and invoiced, its delivery dates and its open invoices.

    A delivery against two orders counts in full for both.  Invoiced tons are those of lines
    with the delivery's own item; an invoice belongs to an order if any line names one of its
    deliveries.  Of tied latest versions the greatest customer, date and tons are shown.
    """
    orders = latest.groupBy("order_id").agg(
        F.max("receiver_id").alias("customer_id"), F.max("order_date").alias("order_date"), F.max("tons").alias("ordered_tons")
    )
    pairs = order_deliveries(deliveries.where("status != 9").select("delivery_id", "delivery_date", "item_id", "tons", "order_ids"))
    delivered = pairs.groupBy("order_id").agg(
        F.sum("tons").alias("delivered_tons"),
        F.count("*").alias("deliveries"),
        F.min("delivery_date").alias("first_delivery"),
        F.max("delivery_date").alias("last_delivery"),
    )
    lines = live_lines(invoice_lines).select("invoice_id", "delivery_id", F.col("item_id").alias("_item"), F.col("tons").alias("_tons"))
    per_invoice = (
        lines.join(pairs.select("delivery_id", "item_id", "order_id"), "delivery_id")
        .groupBy("order_id", "invoice_id")
        .agg(F.sum(F.when(F.col("_item") == F.col("item_id"), F.col("_tons"))).alias("_tons"))
    )
    still_open = settlement.where("stage = 3").select("invoice_id", F.lit(1).alias("_open"))
    invoiced = per_invoice.join(still_open, "invoice_id", "left").groupBy("order_id").agg(
        F.sum("_tons").alias("invoiced_tons"), F.count("*").alias("invoices"), F.count("_open").alias("open_invoices")
    )
    rows = orders.join(delivered, "order_id", "left").join(invoiced, "order_id", "left")
    rows = rows.fillna(0, ["delivered_tons", "deliveries", "invoiced_tons", "invoices", "open_invoices"])
    stage = (
        F.when(F.col("deliveries") == 0, "undelivered")
        .when(F.col("invoices") == 0, "uninvoiced")
        .when(F.col("open_invoices") > 0, "unpaid")
        .otherwise("paid")
    )
    return rows.select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("ordered_tons").cast("decimal(18,4)"),
        F.col("delivered_tons").cast("decimal(18,4)"),
        "deliveries",
        "first_delivery",
        "last_delivery",
        F.col("invoiced_tons").cast("decimal(18,4)"),
        "invoices",
        "open_invoices",
        stage.alias("stage"),
    )


def sales_by_document(
    sales: DataFrame,
    latest: DataFrame,
    deliveries: DataFrame,
    invoice_lines: DataFrame,
    orders: Column | str | None = None,
    invoices: Column | str | None = None,
) -> DataFrame:
    """Rows of the sales ledger whose delivery belongs to chosen sales orders and invoices, each once.

    ``orders`` is a condition on latest order versions, ``invoices`` one on live invoice lines;
    one that is None restricts nothing.  Sales without a delivery are never chosen.
    """
    chosen = sales.where("delivery_id is not null")
    if orders is not None:
        pairs = order_deliveries(deliveries.select("delivery_id", "order_ids"))
        chosen = chosen.join(pairs.join(latest.where(orders), "order_id", "left_semi"), "delivery_id", "left_semi")
    if invoices is not None:
        chosen = chosen.join(live_lines(invoice_lines).where(invoices), "delivery_id", "left_semi")
    return chosen.select(sales.columns)


def supply_lead_times(latest_orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Working days from order to agreed supply and to the last delivery of each sales order, and the days it was late.

    Of tied latest versions the greatest customer and dates count.  Repeated deliveries don't matter.
    """
    live = latest_orders.where(~F.col("status").eqNullSafe(3)).groupBy("order_id").agg(
        F.max("receiver_id").alias("customer_id"), F.max("order_date").alias("order_date"), F.max("supply_date").alias("supply_date")
    )
    made = deliveries.where(~F.col("status").eqNullSafe(9)).select(F.explode("order_ids").alias("order_id"), "delivery_date")
    last = made.groupBy("order_id").agg(F.max("delivery_date").alias("last_delivery"))
    rows = live.join(last, "order_id", "left")
    late = F.when(F.col("last_delivery") <= F.col("supply_date"), 0.0).otherwise(
        working_days_between(F.date_add("supply_date", 1), "last_delivery")
    )
    return rows.select(
        "order_id", "customer_id", "order_date", "supply_date", "last_delivery",
        working_days_between("order_date", "supply_date").alias("planned_days"),
        working_days_between("order_date", "last_delivery").alias("actual_days"),
        late.alias("late_days"),
    )
