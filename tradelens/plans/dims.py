"""Conformed dimensions and bridges: customers, items, suppliers, warehouses, purchase
orders, the calendar, and the order-delivery and delivery-purchase bridges.

Dimensions are small next to the facts (one row per party, product or purchase order),
so their ranking windows run over the dimension itself, never over a fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import month_start, shift_months_keep_end, week_start_sunday, working_weight
from tradelens.operators.links import is_purchase_id, live_lines, norm_text
from tradelens.operators.ranking import dense_rank
from tradelens.operators.versions import top_snapshot_version


def clean_name(c: Column) -> Column:
    """Trimmed name without the leading '=' that the ERP uses to hide a record."""
    t = F.trim(c)
    return F.when(t.startswith("="), F.substring(t, 2, 1 << 20)).otherwise(t)


def dim_customers(parties: DataFrame) -> DataFrame:
    """One row per customer with its parent, buying organisation, agent, terms and credit figures.

    Hidden duplicates (a name starting with '=' that is its own parent) are left out.  The
    parent is the party's parent when that parent is itself a customer, else the party.
    """
    cust = parties.where(norm_text(F.col("kind")) == "customer")
    hidden = F.trim(F.col("name")).startswith("=") & (F.col("parent_id") == F.col("party_id"))
    cust = cust.where(~F.coalesce(hidden, F.lit(False)))
    parents = parties.where(norm_text(F.col("kind")) == "customer").select(
        F.col("party_id").alias("_p_id"), clean_name(F.col("name")).alias("_p_name")
    )
    c = cust.join(parents, (F.col("parent_id") == F.col("_p_id")) & (F.col("parent_id") != 0), "left")
    parent_id = F.when(F.col("_p_id").isNotNull(), F.col("_p_id")).otherwise(F.col("party_id"))
    parent_name = F.when(F.col("_p_id").isNotNull(), F.col("_p_name")).otherwise(clean_name(F.col("name")))
    return c.select(
        F.col("party_id").alias("customer_id"),
        clean_name(F.col("name")).alias("name"),
        parent_id.alias("parent_id"),
        parent_name.alias("parent_name"),
        "organisation",
        "agent_id",
        F.trim(F.col("agent_name")).alias("agent_name"),
        F.coalesce(F.col("terms_days"), F.lit(0)).cast("bigint").alias("terms_days"),
        F.col("credit_limit").cast("decimal(18,4)"),
        F.col("insured_amount").cast("decimal(18,4)"),
        (F.col("interest_rate").cast("double") * 12 / 100).alias("yearly_interest"),
        "currency",
        "is_active",
    )


def latest_item_stock(stock: DataFrame) -> DataFrame:
    """Per item: tons and FOT value summed over locations on the item's greatest snapshot date.

    Each (date, location) counts its highest version only.
    """
    top = top_snapshot_version(stock)
    last = top.groupBy("item_id").agg(F.max("snapshot_date").alias("_last"))
    on = top.join(last, "item_id").where(F.col("snapshot_date") == F.col("_last"))
    return on.groupBy("item_id").agg(
        F.sum("tons").alias("latest_tons"),
        F.sum(F.col("tons") * F.col("fot_price")).alias("latest_fot_value"),
    )


def dim_items(products: DataFrame, stock: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per product: master product, group and article defaults, latest stock and its FOT value."""
    latest = latest_item_stock(stock)
    ids = products.select(F.col("item_id").alias("_m_id"))
    p = products.join(F.broadcast(ids), F.col("master_id") == F.col("_m_id"), "left")
    master = F.when((F.col("master_id") != 0) & F.col("_m_id").isNotNull(), F.col("master_id")).otherwise(F.col("item_id"))
    t = F.trim(F.col("name"))
    name = F.when(t.contains("="), F.substring(t, 2, 1 << 20)).otherwise(t)
    p = p.select(
        "item_id",
        name.alias("name"),
        master.alias("master_id"),
        F.coalesce(F.col("group_name"), F.lit(settings.default_group)).alias("group_name"),
        "category",
        F.coalesce(F.col("article"), F.lit(settings.default_article)).alias("article"),
    )
    p = p.join(latest, "item_id", "left")
    w = Window.orderBy(F.col("group_name").asc(), F.col("name").asc())
    return p.select(
        "item_id",
        "name",
        "master_id",
        "group_name",
        "category",
        "article",
        F.col("latest_tons").cast("decimal(18,4)"),
        F.col("latest_fot_value").cast("decimal(18,4)"),
        F.dense_rank().over(w).cast("int").alias("sort_rank"),
    )


def dim_suppliers(parties: DataFrame) -> DataFrame:
    """Every party typed Warehouse, Supplier or Other, plus an OTHER member (id -1)."""
    kind = norm_text(F.col("kind"))
    stype = F.when(kind == "warehouse", F.lit("Warehouse")).when(kind == "supplier", F.lit("Supplier")).otherwise(F.lit("Other"))
    rows = parties.select(F.col("party_id").alias("supplier_id"), F.trim(F.col("name")).alias("name"), stype.alias("supplier_type"))
    other = parties.sparkSession.createDataFrame(
        [(-1, "OTHER", "Other")], "supplier_id bigint, name string, supplier_type string"
    )
    return rows.unionByName(other)


def dim_warehouses(parties: DataFrame) -> DataFrame:
    """Supply locations with their display order (by name, then id) and area."""
    wh = parties.where(norm_text(F.col("activity")) == "supply location")
    w = Window.orderBy(F.col("name").asc(), F.col("party_id").asc())
    return wh.select(
        F.col("party_id").alias("warehouse_id"),
        F.trim(F.col("name")).alias("name"),
        "area",
        F.row_number().over(w).cast("int").alias("display_order"),
    )


def purchase_deliveries(deliveries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(purchase_id, delivery_id, delivery_date) for each purchase id a delivery lists."""
    return deliveries.select("delivery_id", "delivery_date", F.explode("order_ids").alias("purchase_id")).where(
        is_purchase_id(F.col("purchase_id"), settings)
    )


def dim_purchase_orders(links: DataFrame, purchase_lines: DataFrame, deliveries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Purchase orders that supplied a sale: ship, first delivery date and recency rank."""
    ids = links.select("purchase_id").distinct()
    ships = purchase_lines.groupBy("purchase_id").agg(F.max("ship_name").alias("ship_name"))
    first = purchase_deliveries(deliveries, settings).groupBy("purchase_id").agg(F.min("delivery_date").alias("first_delivery_date"))
    out = ids.join(ships, "purchase_id", "left").join(first, "purchase_id", "left")
    # Ranked across partitions: purchase orders grow with the data.
    order = [F.col("first_delivery_date").desc_nulls_last(), F.col("purchase_id").asc()]
    ranked = dense_rank(out, ["first_delivery_date", "purchase_id"], order, "recency_rank")
    return ranked.select("purchase_id", "ship_name", "first_delivery_date", "recency_rank")


def bridge_delivery_purchase(links: DataFrame, expense_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """One purchase order per sale delivery (the greatest id compared as text) and its value date.

    The value date is the first goods invoice of the order, else its earliest supply date.
    """
    pick = links.groupBy("delivery_id").agg(
        F.max(F.struct(F.col("purchase_id").cast("string").alias("t"), F.col("purchase_id").alias("p"))).alias("_b")
    ).select("delivery_id", F.col("_b.p").alias("purchase_id"))
    goods = (
        expense_lines.where((F.col("service_code") == 0) & (F.col("doc_kind") == "cost") & F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(F.min("value_date").alias("_goods_date"))
    )
    supply = purchase_lines.groupBy("purchase_id").agg(F.min("supply_from").alias("_supply"))
    out = pick.join(goods, "purchase_id", "left").join(supply, "purchase_id", "left")
    return out.select("delivery_id", "purchase_id", F.coalesce(F.col("_goods_date"), F.col("_supply")).alias("value_date"))


def bridge_order_delivery(trade_orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sales order to delivery pairs; an order never delivered gets delivery id -order_id."""
    orders = trade_orders.select("order_id").distinct()
    pairs = deliveries.select("delivery_id", F.explode("order_ids").alias("order_id")).join(orders, "order_id").distinct()
    undelivered = orders.join(pairs.select("order_id"), "order_id", "left_anti").select(
        "order_id", (-F.col("order_id")).alias("delivery_id")
    )
    return pairs.select("order_id", "delivery_id").unionByName(undelivered)


def dim_calendar(spark, settings: Settings = DEFAULT, years_ahead: int = 2) -> DataFrame:
    """Daily calendar from the first business year to the end of as_of's year + ``years_ahead``.

    Weeks start on Sunday; Friday weighs half a working day and Saturday none.  The
    last-month and last-year dates keep month ends on month ends.  Relative flags are
    taken against as_of.
    """
    end = dt.date(settings.as_of.year + years_ahead, 12, 31)
    d = spark.range(1).select(F.explode(F.sequence(F.lit(settings.calendar_start), F.lit(end))).alias("day"))
    as_of = F.lit(settings.as_of)
    day = F.col("day")
    return d.select(
        "day",
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        month_start(day).alias("month_start"),
        F.dayofmonth(day).alias("day_of_month"),
        F.dayofweek(day).alias("day_of_week"),
        week_start_sunday(day).alias("week_start"),
        working_weight(day).alias("working_weight"),
        (day == F.last_day(day)).alias("is_month_end"),
        shift_months_keep_end(day, -1).alias("same_day_last_month"),
        shift_months_keep_end(day, -12).alias("same_day_last_year"),
        ((F.year(day) == F.year(as_of)) & (day <= as_of)).alias("is_ytd"),
        ((month_start(day) == month_start(as_of)) & (day <= as_of)).alias("is_mtd"),
        ((day > F.add_months(as_of, -12)) & (day <= as_of)).alias("is_last_12_months"),
        (day == as_of).alias("is_today"),
    )


def bridge_invoice_delivery(invoice_lines: DataFrame, deliveries: DataFrame, trade_orders: DataFrame) -> DataFrame:
    """Live invoice lines that trace through their delivery to a sales order, numbered per invoice."""
    orders = trade_orders.select("order_id").distinct()
    links = deliveries.select("delivery_id", F.explode("order_ids").alias("order_id")).join(orders, "order_id").distinct()
    lines = live_lines(invoice_lines).select("invoice_id", "line_id", "line_no", "delivery_id")
    traced = lines.join(links, "delivery_id")
    w = Window.partitionBy("invoice_id").orderBy("line_no", "line_id", "order_id")
    return traced.select(
        "invoice_id", "line_id", "delivery_id", "order_id", F.row_number().over(w).cast("int").alias("line_number")
    )


def dim_ships(ships: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Active ships ranked by their latest loading date, with the import purchases they carry.

    Ships never loaded rank last.  Purchase lines name their ship in any case, with outer blanks;
    a ship without purchases has 0 orders and tons.
    """
    carried = purchase_lines.groupBy(norm_text(F.col("ship_name")).alias("_ship")).agg(
        F.count_distinct("purchase_id").alias("purchase_orders"),
        F.sum("ordered_tons").alias("ordered_tons"),
        F.min("order_date").alias("first_order_date"),
        F.max("eta").alias("latest_eta"),
    )
    active = ships.where("is_active").select(
        "ship_id", F.trim(F.col("name")).alias("ship_name"), F.array_max("loading_dates").alias("latest_loading_date")
    )
    w = Window.orderBy(F.col("latest_loading_date").desc_nulls_last(), F.col("ship_name").asc(), F.col("ship_id").asc())
    return active.join(carried, norm_text(F.col("ship_name")) == F.col("_ship"), "left").select(
        "ship_id", "ship_name", "latest_loading_date",
        F.coalesce("purchase_orders", F.lit(0)).cast("bigint").alias("purchase_orders"),
        F.coalesce("ordered_tons", F.lit(0)).cast("decimal(18,4)").alias("ordered_tons"),
        "first_order_date", "latest_eta", F.row_number().over(w).cast("int").alias("recency_rank"),
    )
