"""Gain per sold ton: direct sales costed against their import, warehouse sales against stock.

The direct branch joins sales rows to the purchase orders they were taken from and to
those orders' landed cost.  The warehouse branch prices each warehouse delivery against
handling plus the month's stock price of the item (or of its master product).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import month_start
from tradelens.functions.numeric import ddiv, half_away, safe_div

FACT_GAIN_COLUMNS = (
    "branch string, delivery_id bigint, purchase_id bigint, customer_id bigint, item_id bigint, "
    "delivery_date date, tons decimal(18,4), revenue_usd decimal(18,4), cost_per_ton decimal(18,4), "
    "gain_per_ton decimal(18,4), gain_total decimal(18,2)"
)


def gain_sales(ledger: DataFrame, settings: Settings = DEFAULT, exclude_self: bool = True, from_date: bool = True) -> DataFrame:
    """Ledger rows costed by the gain jobs: from the gain start date, self-transfers left out.

    The published gain table leaves out self-transfers (sender equals receiver); the
    branch reports can keep them.
    """
    rows = ledger
    if from_date:
        rows = rows.where(F.col("delivery_date") >= F.lit(settings.gain_from))
    if exclude_self:
        rows = rows.where(~F.coalesce(F.col("sender_id") == F.col("receiver_id"), F.lit(False)))
    return rows


def direct_gain(sales: DataFrame, links: DataFrame, landed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Gain of each sales row against the landed cost of each purchase it was taken from.

    CIF sales are costed at CIF, FOT sales at FOT; other rows gain 0.  The order-level cost
    shows on the first row of each purchase (by delivery date, then delivery id).
    """
    rows = sales.join(links, "delivery_id").join(landed, "purchase_id")
    item = F.col("line_kind") == "Item"
    unit = safe_div(F.col("amount_usd"), F.col("tons"))
    cif_sale = F.col("action_code").isin(*settings.cif_actions)
    fot_sale = F.col("action_code").isin(*settings.fot_actions)
    gain = F.when(item & cif_sale, unit - F.col("cif")).when(item & fot_sale, unit - F.col("fot")).otherwise(F.lit(0))
    cost = F.when(cif_sale, F.col("cif")).otherwise(F.col("fot"))
    # The first row of each purchase is found by an aggregate joined back (not a window),
    # so a purchase that supplied a large share of all sales never sorts in one task.
    order_key = F.struct(
        F.coalesce(F.col("delivery_date"), F.lit("9999-12-31").cast("date")).alias("d"),
        F.col("delivery_id").alias("i"),
        F.coalesce(F.col("line_id"), F.lit(-1)).alias("l"),
    )
    rows = rows.withColumn("_key", order_key)
    firsts = rows.groupBy(F.col("purchase_id").alias("_fp")).agg(F.min("_key").alias("_first"))
    rows = rows.join(firsts, F.col("purchase_id") == F.col("_fp"))
    rows = rows.withColumn("_gain", gain).withColumn("_rn", F.when(F.col("_key") == F.col("_first"), 1).otherwise(2))
    return rows.select(
        F.lit("direct").alias("branch"),
        "delivery_id",
        "purchase_id",
        "customer_id",
        "item_id",
        "delivery_date",
        F.col("tons").cast("decimal(18,4)"),
        F.col("amount_usd").cast("decimal(18,4)").alias("revenue_usd"),
        F.when(F.col("_rn") == 1, cost).cast("decimal(18,4)").alias("cost_per_ton"),
        F.col("_gain").cast("decimal(18,4)").alias("gain_per_ton"),
        half_away(F.col("_gain") * F.col("tons"), 2).cast("decimal(18,2)").alias("gain_total"),
        "action_code",
        "line_kind",
    )


def warehouse_month_price(stock: DataFrame) -> DataFrame:
    """Stock cost per item and month from the month's last snapshot of the item.

    The last date, its highest version and the smallest location are picked by one
    ``max`` over a struct per (item, month), an aggregate Spark combines map-side, so an
    item with a very large share of the snapshots never sorts in one task.
    """
    we = F.col("weighted_expenses")
    price = F.when(we.isNotNull() & (we != 0), we).otherwise(F.col("fot_price"))
    pick = F.struct(F.col("snapshot_date"), F.col("version"), (-F.col("location_id")).alias("neg_location"), price.alias("price"))
    top = stock.groupBy("item_id", month_start("snapshot_date").alias("month")).agg(F.max(pick).alias("_top"))
    return top.select("item_id", "month", F.col("_top.price").cast("decimal(18,4)").alias("price"))


def warehouse_gain(wh_sales: DataFrame, month_prices: DataFrame, items: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Gain of warehouse deliveries: total price per ton minus handling and the month's price."""
    rows = wh_sales.where(F.col("delivery_date") >= F.lit(settings.gain_from))
    master = items.select("item_id", F.col("master_id").alias("_master"))
    rows = rows.join(F.broadcast(master), "item_id", "left")
    rows = rows.withColumn(
        "_price_item", F.when(F.col("_master").isNotNull() & (F.col("_master") != 0), F.col("_master")).otherwise(F.col("item_id"))
    ).withColumn("month", month_start("delivery_date"))
    mp = month_prices.select(F.col("item_id").alias("_price_item"), "month", F.col("price").alias("month_price"))
    rows = rows.join(mp, ["_price_item", "month"], "left")
    raw_gain = half_away(F.col("total_price") - (F.lit(Decimal(str(settings.handling_per_ton))) + F.col("month_price")), 2)
    gain = F.when(F.col("is_adjustment"), F.lit(0)).when(F.col("month_price").isNotNull(), raw_gain)
    rows = rows.withColumn("gain_per_ton", gain.cast("decimal(18,2)"))
    rows = rows.withColumn(
        "gain_total",
        F.when(F.col("is_adjustment"), F.lit(0)).otherwise(F.col("gain_per_ton") * F.col("item_tons")).cast("decimal(18,4)"),
    )
    return rows.select(
        "delivery_id",
        "item_id",
        "delivery_date",
        F.col("item_tons").alias("tons"),
        "month_price",
        "gain_per_ton",
        "gain_total",
        "customer_id",
        "revenue_usd",
        "action_code",
    )


def fact_gain(direct: DataFrame, warehouse: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Both gain branches in one table; a warehouse delivery with a purchase link is in both."""
    d = direct.select(
        "branch", "delivery_id", "purchase_id", "customer_id", "item_id", "delivery_date", "tons",
        "revenue_usd", "cost_per_ton", "gain_per_ton", "gain_total", "action_code",
    )
    w = warehouse.select(
        F.lit("warehouse").alias("branch"),
        "delivery_id",
        F.lit(None).cast("bigint").alias("purchase_id"),
        "customer_id",
        "item_id",
        "delivery_date",
        "tons",
        "revenue_usd",
        (F.lit(Decimal(str(settings.handling_per_ton))) + F.col("month_price")).cast("decimal(18,4)").alias("cost_per_ton"),
        F.col("gain_per_ton").cast("decimal(18,4)"),
        F.col("gain_total").cast("decimal(18,2)"),
        "action_code",
    )
    return d.unionByName(w)


def gain_summary(gain: DataFrame, landed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Gain per purchase order with tons by price term and landed cost parts counted once."""
    d = gain.where(F.col("branch") == "direct")
    g = d.groupBy("purchase_id").agg(
        F.sum("gain_total").alias("gain"),
        F.sum("tons").alias("tons"),
        F.sum(F.when(F.col("action_code").isin(*settings.cif_actions), F.col("tons")).otherwise(F.lit(0))).alias("cif_tons"),
        F.sum(F.when(F.col("action_code").isin(*settings.fot_actions), F.col("tons")).otherwise(F.lit(0))).alias("fot_tons"),
    )
    g = g.join(landed.select("purchase_id", "cif", "fot", "demurrage"), "purchase_id", "left")
    return g.select(
        "purchase_id",
        F.col("gain").cast("decimal(18,2)"),
        F.col("tons").cast("decimal(18,4)"),
        ddiv(F.col("gain"), F.col("tons")).alias("gain_per_ton"),
        F.col("cif_tons").cast("decimal(18,4)"),
        F.col("fot_tons").cast("decimal(18,4)"),
        "cif",
        "fot",
        F.col("demurrage").cast("decimal(18,2)"),
    )


def customer_price_gap(gain: DataFrame) -> DataFrame:
    """A customer's weighted sale price per item minus all customers' weighted price."""
    per = gain.groupBy("customer_id", "item_id").agg(F.sum("revenue_usd").alias("_r"), F.sum("tons").alias("_t"))
    overall = gain.groupBy("item_id").agg(ddiv(F.sum("revenue_usd"), F.sum("tons")).alias("overall"))
    out = per.join(overall, "item_id", "left").withColumn("price", ddiv(F.col("_r"), F.col("_t")))
    return out.select("customer_id", "item_id", "price", "overall", (F.col("price") - F.col("overall")).alias("gap"))


def margin_by_term(sales: DataFrame, bridge: DataFrame, expenses: DataFrame, landed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """A second gain method, from averages per purchase order and price term.

    CIF sales against the goods-only CIF; FOT sales against all cost without recharges;
    FOT premium sales against all cost including recharges; each per goods ton, times the
    term's tons.  Not additive across orders, and not equal to the row-level gain.
    """
    items = sales.where(F.col("line_kind") == "Item").join(bridge.select("delivery_id", "purchase_id"), "delivery_id")
    term = (
        F.when(F.col("action_code").isin(*settings.cif_actions), F.lit("CIF"))
        .when(F.col("action_code") == 12, F.lit("Premium"))
        .when(F.col("action_code") == 1, F.lit("FOT"))
    )
    items = items.withColumn("term", term).where(F.col("term").isNotNull())
    s = items.groupBy("purchase_id", "term").agg(F.sum("tons").alias("tons"), F.sum("amount_usd").alias("_usd"))
    e = expenses.where(F.col("purchase_id").isNotNull()).groupBy("purchase_id").agg(
        F.sum(F.when(F.col("part") == "cost", F.col("amount_usd")).otherwise(F.lit(0))).alias("_cost"),
        F.sum(F.when(F.col("part").isin("cost", "recharge"), F.col("amount_usd")).otherwise(F.lit(0))).alias("_all"),
    )
    costs = landed.select("purchase_id", "goods_tons", "cif").join(e, "purchase_id", "left")
    out = s.join(costs, "purchase_id", "left")
    avg_cost = (
        F.when(F.col("term") == "CIF", F.col("cif").cast("double"))
        .when(F.col("term") == "FOT", ddiv(F.col("_cost"), F.col("goods_tons")))
        .otherwise(ddiv(F.col("_all"), F.col("goods_tons")))
    )
    out = out.withColumn("avg_price", ddiv(F.col("_usd"), F.col("tons"))).withColumn("avg_cost", avg_cost)
    return out.select(
        "purchase_id",
        "term",
        F.col("tons").cast("decimal(18,4)"),
        "avg_price",
        "avg_cost",
        ((F.col("avg_price") - F.col("avg_cost")) * F.col("tons").cast("double")).alias("margin_usd"),
    )


def shortage_analysis(classified: DataFrame, landed: DataFrame, purchase_lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Shortage, storage and swap tons per item and year against purchased tons and mean CIF."""
    d = classified.withColumn("year", F.year("delivery_date"))
    purchase = F.col("action_code").isin(*settings.purchase_actions)

    def tons_of(cond):
        return F.sum(F.when(cond, F.col("tons")).otherwise(F.lit(0)))

    g = (
        d.where(F.col("kind").isin("Shortage", "Storage", "Swap") | purchase)
        .groupBy("item_id", "year")
        .agg(
            tons_of(F.col("kind") == "Shortage").alias("shortage_tons"),
            tons_of(F.col("kind") == "Storage").alias("storage_tons"),
            tons_of(F.col("kind") == "Swap").alias("swap_tons"),
            tons_of(purchase).alias("purchased_tons"),
        )
    )
    item_of = purchase_lines.select("purchase_id", "item_id").distinct()
    cif = (
        landed.join(item_of, "purchase_id")
        .groupBy("item_id", F.year("value_date").alias("year"))
        .agg(F.avg(F.col("cif").cast("double")).alias("_mean_cif"))
    )
    g = g.join(cif, ["item_id", "year"], "left")
    return g.select(
        "item_id",
        F.col("year").cast("int"),
        F.col("shortage_tons").cast("decimal(18,4)"),
        F.col("storage_tons").cast("decimal(18,4)"),
        F.col("swap_tons").cast("decimal(18,4)"),
        F.col("purchased_tons").cast("decimal(18,4)"),
        ddiv(F.col("shortage_tons"), F.col("purchased_tons")).alias("share"),
        (F.col("shortage_tons").cast("double") * F.col("_mean_cif")).alias("value_usd"),
    )


def gross_profit(sales: DataFrame, gain: DataFrame, rates: DataFrame) -> DataFrame:
    """Costed sales minus their cost per customer and year, in NIS, with margin and change.

    Revenue is that of the sales ledger, each line once.  A delivery has one gain: that
    against its purchases, the mean of several, else that against stock, shared among its sales by
    revenue where they differ in customer or date.  Sales without a known cost stand apart in uncosted_nis.  USD amounts convert at the filled rate of the
    delivery date.  margin = profit / |sales|; change is the profit against the year before.
    """
    from tradelens.operators.rates import with_rates

    by_purchase = gain.groupBy("delivery_id", "branch", "purchase_id").agg(F.sum("gain_total").alias("_gain"))
    gains = by_purchase.groupBy("delivery_id").agg(
        F.coalesce(
            F.avg(F.when(F.col("branch") == "direct", F.col("_gain"))), F.avg(F.when(F.col("branch") != "direct", F.col("_gain")))
        ).alias("_gain")
    )
    g = sales.groupBy("customer_id", "delivery_id", "delivery_date").agg(F.sum("amount_usd").alias("revenue_usd"))
    # Charges without a delivery have no gain to share, and don't meet in one task.
    whole = g.where("delivery_id is not null").groupBy("delivery_id").agg(F.sum("revenue_usd").alias("_all"), F.count(F.lit(1)).alias("_parts"))
    gains = gains.join(whole, "delivery_id")
    share = F.coalesce(F.try_divide("revenue_usd", "_all"), 1 / F.col("_parts"))
    g = g.join(gains, "delivery_id", "left").withColumn("_gain", F.col("_gain") * share)
    g = with_rates(g, rates, "delivery_date", "_gp")
    revenue, costed = F.col("revenue_usd") * F.col("_gp_usd"), F.col("_gain").isNotNull()
    g = g.withColumn("_sales", F.when(costed, revenue)).withColumn("_uncosted", F.when(~costed, revenue))
    g = g.withColumn("_cost", (F.col("revenue_usd") - F.col("_gain")) * F.col("_gp_usd"))
    y = g.groupBy("customer_id", F.year("delivery_date").alias("year")).agg(
        F.sum("_sales").alias("sales_nis"), F.sum("_cost").alias("cost_nis"), F.sum("_uncosted").alias("uncosted_nis")
    )
    y = y.withColumn("profit_nis", F.col("sales_nis") - F.col("cost_nis"))
    prev = y.select("customer_id", (F.col("year") + 1).alias("year"), F.col("profit_nis").alias("_prior"))
    y = y.join(prev, ["customer_id", "year"], "left")
    return y.select(
        "customer_id",
        F.col("year").cast("int"),
        F.col("sales_nis").cast("decimal(18,4)"),
        F.col("cost_nis").cast("decimal(18,4)"),
        F.col("profit_nis").cast("decimal(18,4)"),
        F.col("uncosted_nis").cast("decimal(18,4)"),
        ddiv(F.col("profit_nis"), F.abs(F.col("sales_nis"))).alias("margin"),
        (F.col("profit_nis") - F.col("_prior")).cast("decimal(18,4)").alias("change_nis"),
    )
