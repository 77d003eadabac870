"""Import purchases: order lines, their cost documents, landed cost and swap costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import month_start
from tradelens.functions.numeric import ddiv, half_away, safe_div
from tradelens.operators.links import is_purchase_id, match_swaps
from tradelens.operators.rates import convert_values, currency_kind, with_rates


def pnl_class(service_code, pnl_code, settings: Settings = DEFAULT):
    return (
        F.when(service_code.isin(*settings.goods_services) | (pnl_code == settings.pnl_goods), F.lit("goods"))
        .when(pnl_code.isNull(), F.lit("none"))
        .when(pnl_code == settings.pnl_demurrage, F.lit("demurrage"))
        .when(pnl_code == settings.pnl_discharge, F.lit("discharge"))
        .when(pnl_code == settings.pnl_shortage, F.lit("shortage"))
        .otherwise(F.lit("other"))
    )


def import_cost_lines(
    expense_lines: DataFrame, purchase_lines: DataFrame, rates: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Cost-document lines in USD with their P&L class, tons and value date.

    Goods lines of service 0 carry the received weight of their purchase line, so that a
    purchase's goods tons are counted once; every other line carries 0 tons.  A line with
    no value date takes the latest goods value date of its purchase (an aggregate joined
    back, so unlinked lines never gather in one task), else its document date.
    """
    lines = expense_lines.where(F.col("service_code") != settings.excluded_service)
    lines = lines.withColumn("pnl_class", pnl_class(F.col("service_code"), F.col("pnl_code"), settings))
    pl = purchase_lines.select(
        F.col("purchase_id").alias("_pl_pid"),
        F.col("line_id").alias("_pl_lid"),
        F.coalesce(F.col("received_tons"), F.col("original_tons")).alias("_pl_tons"),
    )
    lines = lines.join(
        pl, (F.col("purchase_id") == F.col("_pl_pid")) & (F.col("purchase_line") == F.col("_pl_lid")), "left"
    )
    is_goods_weight = (F.col("pnl_class") == "goods") & (F.col("service_code") == 0)
    lines = lines.withColumn("tons", F.when(is_goods_weight, F.col("_pl_tons")).otherwise(F.lit(0)))

    amount = F.col("units") * F.col("price")
    lines = with_rates(lines.withColumn("amount", amount), rates, "doc_date", "_ex")
    kind = currency_kind(F.col("currency"))
    rate_ok = F.col("doc_rate") > 0
    by_doc = (
        F.when(kind == "USD", F.col("amount"))
        .when(kind == "EUR", safe_div(F.col("amount") * F.col("doc_rate"), F.col("_ex_usd")))
        .otherwise(safe_div(F.col("amount"), F.col("doc_rate")))
    )
    by_day = (
        F.when(kind == "USD", F.col("amount"))
        .when(kind == "EUR", safe_div(F.col("amount") * F.col("_ex_eur"), F.col("_ex_usd")))
        .otherwise(safe_div(F.col("amount"), F.col("_ex_usd")))
    )
    lines = lines.withColumn("amount_usd", F.when(rate_ok, by_doc).otherwise(by_day))

    goods_dates = (
        lines.where((F.col("pnl_class") == "goods") & F.col("purchase_id").isNotNull())
        .groupBy(F.col("purchase_id").alias("_g_pid"))
        .agg(F.max("value_date").alias("_g_value_date"))
    )
    lines = lines.join(goods_dates, F.col("purchase_id") == F.col("_g_pid"), "left")
    lines = lines.withColumn("value_date", F.coalesce(F.col("value_date"), F.col("_g_value_date"), F.col("doc_date")))
    return lines.select(
        "doc_id",
        "line_id",
        "doc_kind",
        "purchase_id",
        "item_id",
        "pnl_class",
        "value_date",
        F.col("tons").cast("decimal(18,4)").alias("tons"),
        F.col("amount_usd").cast("decimal(18,4)").alias("amount_usd"),
        "service_code",
        "supplier_id",
        "doc_date",
    )


def landed_cost(cost_lines: DataFrame) -> DataFrame:
    """Per purchase order: CIF per ton, per-ton demurrage, shortage and other, discharge total, FOT.

    FOT = CIF + demurrage + discharge / goods tons; shortage and other are not in FOT.
    """
    c = cost_lines.where((F.col("doc_kind") == "cost") & F.col("purchase_id").isNotNull())

    def cls(name):
        return F.coalesce(F.sum(F.when(F.col("pnl_class") == name, F.col("amount_usd"))), F.lit(0))

    g = c.groupBy("purchase_id").agg(
        F.sum(F.when(F.col("pnl_class") == "goods", F.col("tons"))).alias("goods_tons"),
        cls("goods").alias("_goods"),
        cls("demurrage").alias("_dem"),
        cls("shortage").alias("_short"),
        cls("other").alias("_other"),
        cls("discharge").alias("discharge_total"),
        F.min("value_date").alias("value_date"),
    )
    tons = F.col("goods_tons")
    g = (
        g.withColumn("cif", safe_div(F.col("_goods"), tons))
        .withColumn("demurrage", half_away(safe_div(F.col("_dem"), tons), 2))
        .withColumn("shortage", half_away(safe_div(F.col("_short"), tons), 2))
        .withColumn("other", half_away(safe_div(F.col("_other"), tons), 2))
        .withColumn("fot", F.col("cif") + F.col("demurrage") + safe_div(F.col("discharge_total"), tons))
    )
    return g.select(
        "purchase_id",
        F.col("goods_tons").cast("decimal(18,4)"),
        F.col("cif").cast("decimal(18,4)"),
        F.col("demurrage").cast("decimal(18,2)"),
        F.col("shortage").cast("decimal(18,2)"),
        F.col("other").cast("decimal(18,2)"),
        F.col("discharge_total").cast("decimal(18,4)"),
        F.col("fot").cast("decimal(18,4)"),
        "value_date",
    )


def swap_costs(deliveries: DataFrame, cost_lines: DataFrame, landed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Swapped goods priced at the all-in unit cost of the purchase they were matched to."""
    swaps = deliveries.where(
        (F.col("price") == 0)
        & F.col("action_code").isin(*settings.swap_actions)
        & ~F.col("receiver_id").isin(settings.shortage_account, settings.storage_account)
    )
    matches = match_swaps(deliveries, settings=settings)
    purchase_of = deliveries.select(
        F.col("delivery_id").alias("purchase_delivery_id"),
        F.array_max(F.filter("order_ids", lambda x: is_purchase_id(x, settings))).alias("purchase_id"),
    )
    matched = matches.join(purchase_of, "purchase_delivery_id", "left").select(
        F.col("swap_delivery_id").alias("delivery_id"), "purchase_id"
    )
    s = swaps.join(matched, "delivery_id", "left")
    groups = s.groupBy(month_start("delivery_date").alias("month"), "sender_id", "receiver_id", "item_id", "purchase_id").agg(
        F.sum("tons").alias("tons")
    )
    all_cost = (
        cost_lines.where(F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(F.sum("amount_usd").alias("_all_usd"))
        .join(landed.select("purchase_id", "goods_tons"), "purchase_id")
        .select("purchase_id", safe_div(F.col("_all_usd"), F.col("goods_tons")).alias("unit_cost"))
    )
    out = groups.join(all_cost, "purchase_id", "left")
    return out.select(
        "month",
        "sender_id",
        "receiver_id",
        "item_id",
        "purchase_id",
        F.col("tons").cast("decimal(18,4)"),
        F.col("unit_cost").cast("decimal(18,4)"),
        (F.col("tons") * F.col("unit_cost")).cast("decimal(18,4)").alias("amount_usd"),
    )


def fact_purchase_expenses(cost_lines: DataFrame, swaps: DataFrame) -> DataFrame:
    """Cost lines, recharges as negative cost, and the costs swaps inherit, in one table."""
    cols = ["doc_id", "line_id", "purchase_id", "item_id", "pnl_class", "value_date", "tons", "amount_usd"]
    cost = cost_lines.where(F.col("doc_kind") == "cost").select(F.lit("cost").alias("part"), *cols)
    recharge = cost_lines.where(F.col("doc_kind") == "recharge").select(
        F.lit("recharge").alias("part"), *cols[:-1], (-F.col("amount_usd")).alias("amount_usd")
    )
    swap = swaps.select(
        F.lit("swap").alias("part"),
        F.lit(None).cast("bigint").alias("doc_id"),
        F.lit(None).cast("bigint").alias("line_id"),
        "purchase_id",
        "item_id",
        F.lit("swap").alias("pnl_class"),
        F.col("month").alias("value_date"),
        "tons",
        "amount_usd",
    )
    out = cost.unionByName(recharge).unionByName(swap)
    return out.select(
        "part", *cols[:-2], F.col("tons").cast("decimal(18,4)"), F.col("amount_usd").cast("decimal(18,4)")
    )


def expense_lines_per_ton(expenses: DataFrame, landed: DataFrame) -> DataFrame:
    """Every cost and recharge line over its purchase's goods tons, so that they add up to its cost per ton."""
    lines = expenses.where(F.col("part").isin("cost", "recharge")).join(landed.select("purchase_id", "goods_tons"), "purchase_id", "left")
    return lines.select(
        "part", "doc_id", "line_id", "purchase_id", "pnl_class", "amount_usd", "goods_tons",
        ddiv(F.col("amount_usd"), F.col("goods_tons")).alias("usd_per_ton"),
    )


def fact_purchase_income(expense_lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Recharge lines billed onward, as positive income in NIS and USD."""
    r = expense_lines.where(F.col("doc_kind") == "recharge").withColumn("amount", F.col("units") * F.col("price"))
    r = with_rates(r, rates, "doc_date", "_in")
    kind = currency_kind(F.col("currency"))
    rate_ok = F.col("doc_rate") > 0
    nis_doc = F.when(kind == "NIS", F.col("amount")).otherwise(F.col("amount") * F.col("doc_rate"))
    usd_doc = safe_div(nis_doc, F.col("_in_usd"))
    u, e = F.col("_in_usd"), F.col("_in_eur")
    nis_day = F.when(kind == "USD", F.col("amount") * u).when(kind == "EUR", F.col("amount") * e).otherwise(F.col("amount"))
    usd_day = (
        F.when(kind == "USD", F.col("amount"))
        .when(kind == "EUR", safe_div(F.col("amount") * e, u))
        .otherwise(safe_div(F.col("amount"), u))
    )
    w = Window.partitionBy("doc_id").orderBy("line_id")
    return r.select(
        "doc_id",
        "line_id",
        F.row_number().over(w).cast("int").alias("line_no"),
        "purchase_id",
        "supplier_id",
        "doc_date",
        F.when(rate_ok, usd_doc).otherwise(usd_day).cast("decimal(18,4)").alias("amount_usd"),
        F.when(rate_ok, nis_doc).otherwise(nis_day).cast("decimal(18,4)").alias("amount_nis"),
    )


def purchase_flat_basis(purchase_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Flat and basis tons of each purchase line, basis share and priced average cost.

    Lines in status 10 or 15 with contracts carry basis: open contracts x contract size;
    flat is the closed contracts.  Every other line is flat for its balance.
    """
    size = products.select("item_id", F.col("contract_tons").alias("_size"))
    p = purchase_lines.join(F.broadcast(size), "item_id", "left")
    basis_line = (F.col("total_contracts") > 0) & F.col("status").isin(10, 15)
    p = (
        p.withColumn("basis_tons", F.when(basis_line, F.col("open_contracts") * F.col("_size")).otherwise(F.lit(0)))
        .withColumn("flat_tons", F.when(basis_line, F.col("closed_contracts") * F.col("_size")).otherwise(F.col("balance_tons")))
        .withColumn(
            "basis_share",
            F.when(
                basis_line,
                ddiv(F.col("open_contracts") + F.col("in_process_contracts"), F.col("total_contracts")),
            ).otherwise(F.lit(0.0)),
        )
        .withColumn("priced_average", F.col("futures_price") + F.col("premium"))
    )
    return p.withColumn("flat_tons", F.col("flat_tons").cast("decimal(18,4)")).withColumn(
        "basis_tons", F.col("basis_tons").cast("decimal(18,4)")
    ).withColumn("priced_average", F.col("priced_average").cast("decimal(18,4)"))


def purchase_valuation(flat_basis: DataFrame) -> DataFrame:
    """Line value in its currency: premium lines by flat and basis price, others pro rata."""
    premium = F.col("premium").isNotNull() & (F.col("premium") != 0)
    value = F.when(
        premium, F.col("flat_tons") * F.col("closed_price") + F.col("basis_tons") * F.col("provisional_price")
    ).otherwise(safe_div(F.col("total_amount") * F.col("flat_tons"), F.col("original_tons")))
    return flat_basis.withColumn("value", value.cast("decimal(18,4)"))


def fact_purchase_orders(valued: DataFrame, rates: DataFrame, settings: Settings = DEFAULT, keep_all: bool = False) -> DataFrame:
    """Import lines with effective tons, open, future and late flags, flat/basis split and values.

    Lines with no original tons are dropped unless ``keep_all`` (the open book counts
    their balance).
    """
    as_of = F.lit(settings.as_of)
    p = valued if keep_all else valued.where(F.col("original_tons") != 0)
    tons = F.coalesce(
        F.when(F.col("received_tons") > 0, F.col("received_tons")),
        F.when(F.col("original_tons").isNotNull() & (F.col("original_tons") != 0), F.col("original_tons")),
        F.col("ordered_tons"),
    )
    is_open = F.col("status").between(10, 29)
    p = (
        p.withColumn("tons", tons.cast("decimal(18,4)"))
        .withColumn("is_open", is_open)
        .withColumn("is_future", F.col("supply_from") > as_of)
        .withColumn("is_late", F.when(F.col("supply_until").isNotNull(), is_open & (F.col("supply_until") < as_of)))
    )
    p = convert_values(p, rates, "order_date", F.col("value"), usd_col="value_usd", nis_col="_value_nis")
    p = with_rates(p, rates, "order_date", "_po")
    p = p.withColumn("value_nis", F.when(F.col("_po_usd") > 0, F.col("value_usd") * F.col("_po_usd")))
    return p.select(
        "purchase_id",
        "line_id",
        "supplier_id",
        "item_id",
        "order_date",
        "status",
        "tons",
        "balance_tons",
        "is_open",
        "is_future",
        "is_late",
        "flat_tons",
        "basis_tons",
        F.col("value_usd").cast("decimal(18,4)"),
        F.col("value_nis").cast("decimal(18,4)"),
        "ship_name",
        "eta",
        "supply_from",
        "supply_until",
        "warehouse_id",
    )


def purchase_kpis(purchase_orders: DataFrame) -> DataFrame:
    """Purchase KPIs per supplier and order month."""
    lead = F.greatest(F.coalesce(F.datediff("supply_from", "order_date"), F.lit(0)), F.lit(0))
    g = purchase_orders.groupBy("supplier_id", month_start("order_date").alias("month")).agg(
        F.sum("tons").alias("tons"),
        F.sum("balance_tons").alias("balance_tons"),
        F.sum("value_usd").alias("value_usd"),
        F.count_distinct("purchase_id").alias("orders"),
        F.avg(lead.cast("double")).alias("lead_days"),
    )
    return g.select(
        "supplier_id",
        "month",
        F.col("tons").cast("decimal(18,4)"),
        F.col("balance_tons").cast("decimal(18,4)"),
        F.col("value_usd").cast("decimal(18,4)"),
        ddiv(F.col("value_usd"), F.col("tons")).alias("mean_cost"),
        F.col("orders").cast("bigint"),
        "lead_days",
    )


def expense_breakdown(expenses: DataFrame, landed: DataFrame) -> DataFrame:
    """Cost and cost per goods ton by purchase order and P&L class, and cost net of recharges."""
    e = expenses.where(F.col("part").isin("cost", "recharge"))
    g = e.groupBy("purchase_id", "pnl_class").agg(
        F.sum("amount_usd").alias("amount_usd"),
        F.sum(F.when(F.col("part") == "cost", F.col("amount_usd")).otherwise(F.lit(0))).alias("_cost"),
        F.sum(F.when(F.col("part") == "recharge", -F.col("amount_usd")).otherwise(F.lit(0))).alias("_recharge"),
    )
    g = g.join(landed.select("purchase_id", "goods_tons"), "purchase_id", "left")
    return g.select(
        "purchase_id",
        "pnl_class",
        F.col("amount_usd").cast("decimal(18,4)"),
        ddiv(F.col("amount_usd"), F.col("goods_tons")).alias("per_ton"),
        (F.col("_cost") - F.col("_recharge")).cast("decimal(18,4)").alias("net_of_recharge"),
    )



def purchase_doc_types(expenses: DataFrame) -> DataFrame:
    """One document type per purchase order: Import with any cost of its own, else Swap with inherited costs, else Invoice."""
    part = lambda name: F.bool_or(F.col("part") == name)
    kind = F.when(part("cost"), "Import").when(part("swap"), "Swap").otherwise("Invoice")
    return expenses.where("purchase_id is not null").groupBy("purchase_id").agg(kind.alias("doc_type"))
