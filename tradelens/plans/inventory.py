"""Stock: daily snapshots, movements, cover and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import month_start
from tradelens.functions.numeric import ddiv, half_away
from tradelens.operators.links import norm_text
from tradelens.operators.rates import convert_values
from tradelens.operators.versions import top_snapshot_version


def fact_inventory(stock: DataFrame) -> DataFrame:
    """Top-version stock per day, location and item, valued at whole-unit prices.

    Prices round to whole units before they multiply the tons (the ERP stores them so).
    """
    top = top_snapshot_version(stock)

    def value(p):
        return (F.col("tons") * half_away(F.col(p), 0)).cast("decimal(18,4)")

    return top.select(
        "snapshot_date",
        "location_id",
        "item_id",
        "version",
        "tons",
        value("avg_price").alias("value_avg"),
        value("fot_price").alias("value_fot"),
        value("cf_price").alias("value_cf"),
    )


def closing_balance(inventory: DataFrame) -> DataFrame:
    """Semi-additive stock: tons on the last snapshot date of each month, per item and location.

    One ``max`` over (date, tons) per group: an aggregate combined map-side.
    """
    g = inventory.groupBy("item_id", "location_id", month_start("snapshot_date").alias("month")).agg(
        F.max(F.struct("snapshot_date", "tons")).alias("_last")
    )
    return g.select("item_id", "location_id", "month", F.col("_last.snapshot_date").alias("snapshot_date"), F.col("_last.tons").alias("tons"))


def latest_stock_date(inventory: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row: the greatest snapshot date not after as_of, over all items."""
    return inventory.where(F.col("snapshot_date") <= F.lit(settings.as_of)).agg(F.max("snapshot_date").alias("latest"))


def stock_on_hand(inventory: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Stock per item on the globally latest snapshot date, with value, mean price and month-end tons."""
    latest = latest_stock_date(inventory, settings)
    on = inventory.join(F.broadcast(latest), F.col("snapshot_date") == F.col("latest"))
    g = on.groupBy("item_id").agg(
        F.first("snapshot_date").alias("snapshot_date"), F.sum("tons").alias("tons"), F.sum("value_avg").alias("value_avg")
    )
    prev_start = F.add_months(F.trunc(F.lit(settings.as_of), "month"), -1)
    prev_end = F.last_day(prev_start)
    prev = inventory.where((F.col("snapshot_date") >= prev_start) & (F.col("snapshot_date") <= prev_end))
    prev_last = prev.agg(F.max("snapshot_date").alias("_pl"))
    me = prev.join(F.broadcast(prev_last), F.col("snapshot_date") == F.col("_pl")).groupBy("item_id").agg(
        F.sum("tons").alias("month_end_tons")
    )
    out = g.join(me, "item_id", "left")
    return out.select(
        "item_id",
        "snapshot_date",
        F.col("tons").cast("decimal(18,4)"),
        F.col("value_avg").cast("decimal(18,4)"),
        ddiv(F.col("value_avg"), F.col("tons")).alias("mean_price"),
        F.col("month_end_tons").cast("decimal(18,4)"),
    )


def fold_small_locations(inventory: DataFrame, parties: DataFrame, threshold: float = 350.0, settings: Settings = DEFAULT) -> DataFrame:
    """Stock on the latest date by location, locations under the threshold merged into OTHER."""
    latest = latest_stock_date(inventory, settings)
    on = inventory.join(F.broadcast(latest), F.col("snapshot_date") == F.col("latest"))
    per_loc = on.groupBy("location_id").agg(F.sum("tons").alias("_loc_tons"))
    names = parties.select(F.col("party_id").alias("location_id"), F.trim(F.col("name")).alias("_name"))
    label = F.when(F.col("_loc_tons") < threshold, F.lit("OTHER")).otherwise(
        F.coalesce(F.col("_name"), F.col("location_id").cast("string"))
    )
    rows = on.join(per_loc, "location_id").join(names, "location_id", "left").withColumn("location", label)
    g = rows.groupBy("location", "item_id").agg(F.sum("tons").alias("tons"))
    return g.select("location", "item_id", F.col("tons").cast("decimal(18,4)"))


def fact_inventory_activity(deliveries: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Movement legs of deliveries from one scan: purchases in, sales out, both legs of swaps."""
    a = F.col("action_code")

    def leg(t, loc):
        return F.struct(F.lit(t).alias("movement_type"), F.col(loc).alias("location_id"))

    legs = (
        F.when(a.isin(2), F.array(leg(1, "receiver_id")))
        .when(a.isin(1, 11, 12), F.array(leg(2, "sender_id")))
        .when(a.isin(*settings.swap_actions), F.array(leg(3, "receiver_id"), leg(4, "sender_id")))
    )
    d = deliveries.where(F.col("status") != 9)
    d = convert_values(d, rates, "delivery_date", F.col("tons") * F.col("price"))
    d = d.select("delivery_id", "item_id", "delivery_date", "tons", "value_usd", F.explode(legs).alias("leg"))
    return d.select(
        "delivery_id",
        F.col("leg.movement_type").cast("int").alias("movement_type"),
        F.col("leg.location_id").alias("location_id"),
        "item_id",
        "delivery_date",
        F.col("tons").cast("decimal(18,4)"),
        F.col("value_usd").cast("decimal(18,4)"),
    )


def stock_flow(activity: DataFrame) -> DataFrame:
    t = F.col("movement_type")
    g = activity.groupBy("location_id", "item_id", month_start("delivery_date").alias("month")).agg(
        F.sum(F.when(t.isin(1, 3), F.col("tons")).otherwise(F.lit(0))).alias("tons_in"),
        F.sum(F.when(t.isin(2, 4), F.col("tons")).otherwise(F.lit(0))).alias("tons_out"),
        F.sum("value_usd").alias("value_usd"),
    )
    return g.select(
        "location_id", "item_id", "month",
        F.col("tons_in").cast("decimal(18,4)"), F.col("tons_out").cast("decimal(18,4)"), F.col("value_usd").cast("decimal(18,4)"),
    )


def demand_rate(latest_orders: DataFrame, window: int = 3, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly and daily demand per item over the full months before as_of's month."""
    this_month = F.trunc(F.lit(settings.as_of), "month")
    rows = latest_orders.where(
        (F.col("status") != 3)
        & (F.col("supply_date") >= F.add_months(this_month, -window))
        & (F.col("supply_date") < this_month)
    )
    g = rows.groupBy("item_id").agg(F.sum("tons").alias("_t"))
    monthly = F.col("_t").cast("double") / window
    return g.select("item_id", monthly.alias("monthly"), (monthly / 30.0).alias("daily"))


def open_sales_rows(latest_orders: DataFrame, book: str = "total") -> DataFrame:
    """Open sales tons per current order version: all of status 1, the remainder of status 2."""
    st = F.col("status")
    if book == "basis":
        tons = F.when(st == 1, F.col("basis_tons"))
    else:
        tons = F.when(st == 1, F.col("tons")).when(st == 2, F.greatest(F.col("tons") - F.col("supplied_tons"), F.lit(0)))
    return latest_orders.withColumn("open_tons", tons).where(F.col("open_tons").isNotNull())


def open_purchase_rows(purchase_flat: DataFrame, book: str = "total") -> DataFrame:
    st = F.col("status")
    if book == "basis":
        tons = F.when(st.isin(10, 15), F.col("basis_tons"))
    else:
        tons = F.when(st.between(10, 29), F.col("balance_tons"))
    return purchase_flat.withColumn("open_tons", tons).where(F.col("open_tons").isNotNull())


def open_book(latest_flat: DataFrame, purchase_flat: DataFrame, book: str = "total") -> DataFrame:
    """Open sales and open purchases per item and supply month, with running totals.

    The running window is per item over its months (a few hundred rows at most).
    """
    s = open_sales_rows(latest_flat, book).where(F.col("supply_date").isNotNull()).groupBy(
        "item_id", month_start("supply_date").alias("month")
    ).agg(F.sum("open_tons").alias("open_sales"))
    p = open_purchase_rows(purchase_flat, book).where(F.col("supply_from").isNotNull()).groupBy(
        "item_id", month_start("supply_from").alias("month")
    ).agg(F.sum("open_tons").alias("open_purchases"))
    b = s.join(p, ["item_id", "month"], "full")
    b = b.withColumn("open_sales", F.coalesce(F.col("open_sales"), F.lit(0))).withColumn(
        "open_purchases", F.coalesce(F.col("open_purchases"), F.lit(0))
    )
    w = Window.partitionBy("item_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("cum_sales", F.sum("open_sales").over(w)).withColumn("cum_purchases", F.sum("open_purchases").over(w))
    return b.select(
        "item_id", "month",
        *[F.col(c).cast("decimal(18,4)") for c in ("open_sales", "open_purchases", "cum_sales", "cum_purchases")],
    )


def stock_cover(on_hand: DataFrame, demand: DataFrame, book: DataFrame) -> DataFrame:
    """Months and days of cover per item, with and without the open book."""
    totals = book.groupBy("item_id").agg(F.sum("open_sales").alias("_os"), F.sum("open_purchases").alias("_op"))
    c = on_hand.select("item_id", "tons").join(demand, "item_id", "full").join(totals, "item_id", "left")
    tons = F.coalesce(F.col("tons"), F.lit(0))
    net = tons - F.coalesce(F.col("_os"), F.lit(0)) + F.coalesce(F.col("_op"), F.lit(0))
    c = c.withColumn("tons", tons.cast("decimal(18,4)")).withColumn("net", net.cast("double"))
    months = F.try_divide(F.col("tons").cast("double"), F.col("monthly"))
    return c.select(
        "item_id",
        "tons",
        months.alias("months"),
        F.try_divide(F.col("tons").cast("double"), F.col("daily")).alias("days"),
        F.try_divide(F.col("net"), F.col("monthly")).alias("months_net"),
        (months > 3).alias("over_3"),
        "monthly",
        "net",
    )


def purchase_recommendation(cover: DataFrame, months: int = 6) -> DataFrame:
    """Tons to buy per item to cover ``months`` of demand beyond the net position, plus a total row."""
    per = cover.select(
        "item_id",
        F.greatest(F.lit(0.0), F.coalesce(F.col("monthly"), F.lit(0.0)) * months - F.coalesce(F.col("net"), F.lit(0.0))).alias("recommend"),
    )
    total = per.agg(F.sum("recommend").alias("recommend")).select(F.lit(None).cast("bigint").alias("item_id"), "recommend")
    return per.unionByName(total)


def projected_stock(on_hand: DataFrame, latest_orders: DataFrame, purchase_flat: DataFrame, demand: DataFrame,
                    horizon: int = 90, settings: Settings = DEFAULT) -> DataFrame:
    """Projected daily stock per item over the horizon after as_of.

    Open sales and purchases dated before the first day enter as an opening delta; each
    item's day grid is generated from its own row (no cross join), and a running sum
    over at most ``horizon`` days per item gives the projection.
    """
    first = F.date_add(F.lit(settings.as_of), 1)
    last = F.date_add(F.lit(settings.as_of), horizon)
    sales = open_sales_rows(latest_orders).where(F.col("supply_date").isNotNull()).select(
        "item_id", F.greatest(F.col("supply_date"), first).alias("day"), (-F.col("open_tons")).alias("delta")
    )
    buys = open_purchase_rows(purchase_flat).where(F.col("supply_from").isNotNull()).select(
        "item_id", F.greatest(F.col("supply_from"), first).alias("day"), F.col("open_tons").alias("delta")
    )
    stock = on_hand.select("item_id", first.alias("day"), F.col("tons").alias("delta"))
    moves = sales.unionByName(buys).unionByName(stock).where(F.col("day") <= last)
    daily = moves.groupBy("item_id", "day").agg(F.sum("delta").alias("delta"))
    items = daily.select("item_id").unionByName(demand.select("item_id")).distinct()
    grid = items.select("item_id", F.explode(F.sequence(first, last)).alias("day"))
    g = grid.join(daily, ["item_id", "day"], "left").join(demand.select("item_id", "daily"), "item_id", "left")
    w = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("_cum", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w))
    ahead = F.datediff(F.col("day"), F.lit(settings.as_of))
    projected = F.col("_cum").cast("double") - F.coalesce(F.col("daily"), F.lit(0.0)) * ahead
    return g.select("item_id", "day", projected.alias("projected"))


def fact_allocations(messages: DataFrame, latest_orders: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Commitments against stock: trucks weighed but not yet booked, and what open sales orders still lack.

    An order with tied latest versions counts once, with its greatest balance.
    """
    pending = messages.where((F.col("status") == 0) & (F.col("message_date") <= F.lit(settings.as_of))).select(
        F.lit("pending_message").alias("kind"),
        F.col("message_id").alias("doc_id"),
        "item_id",
        "location_id",
        F.col("message_date").alias("doc_date"),
        (F.coalesce("truck_tons", F.lit(0)) + F.coalesce("trailer_tons", F.lit(0))).cast("decimal(18,4)").alias("tons"),
    )
    left = F.greatest(F.col("tons") - F.col("supplied_tons"), F.lit(0)).cast("decimal(18,4)")
    version = F.struct(left.alias("tons"), "item_id", F.col("sender_id").alias("location_id"), F.col("order_date").alias("doc_date"))
    orders = latest_orders.where(F.col("status").isin(1, 2)).groupBy("order_id").agg(F.max(version).alias("_v"))
    orders = orders.select(
        F.lit("open_order").alias("kind"), F.col("order_id").alias("doc_id"), "_v.item_id", "_v.location_id", "_v.doc_date", "_v.tons"
    )
    return pending.unionByName(orders)


def free_stock(inventory: DataFrame, allocations: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Stock per location and item on the latest snapshot date, less its commitments; it may be negative."""
    latest = latest_stock_date(inventory, settings).scalar()
    stock = inventory.where(F.col("snapshot_date") == latest).select(F.lit("stock").alias("kind"), "location_id", "item_id", "tons")
    rows = stock.unionByName(allocations.select("kind", "location_id", "item_id", "tons"))

    def part(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("tons"))), F.lit(0)).cast("decimal(18,4)")

    sums = rows.groupBy("location_id", "item_id").agg(
        part("stock").alias("stock_tons"), part("pending_message").alias("message_tons"), part("open_order").alias("order_tons")
    )
    free = F.col("stock_tons") - F.col("message_tons") - F.col("order_tons")
    return sums.withColumn("free_tons", free.cast("decimal(18,4)"))


def seasonal_purchase_plan(book: DataFrame, on_hand: DataFrame, open_months: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Tons to buy per item to cover the coming quarter, if it sells as the same quarter did a year ago."""
    as_of = F.lit(settings.as_of)
    quarter = F.col("order_date").between(F.add_months(as_of, -12), F.add_months(as_of, -9))
    names = ["quarter_tons", "stock_tons", "open_sales", "open_purchases"]
    parts = [
        book.where(quarter).select("item_id", F.col("tons").alias("quarter_tons")),
        on_hand.select("item_id", F.col("tons").alias("stock_tons")),
        open_months.select("item_id", "open_sales", "open_purchases"),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    sums = rows.groupBy("item_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,4)").alias(c) for c in names])
    net = F.col("stock_tons") - F.col("open_sales") + F.col("open_purchases")
    sums = sums.withColumn("net_tons", net.cast("decimal(18,4)"))
    return sums.withColumn("buy_tons", F.greatest(F.col("quarter_tons") - F.col("net_tons"), F.lit(0)).cast("decimal(18,4)"))


def inventory_days(inventory: DataFrame, activity: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Stock ton-days over tons out in the 90 days to as_of, per item and location and per item.

    Per location, swap legs out count as outflow; over all locations they are left out
    (a swap only moves goods between the desk's own books).  Null when nothing went out.
    """
    as_of = F.lit(settings.as_of)
    start = F.date_sub(as_of, 90)
    inv = inventory.where((F.col("snapshot_date") >= start) & (F.col("snapshot_date") <= as_of))
    out = activity.where((F.col("delivery_date") >= start) & (F.col("delivery_date") <= as_of) & F.col("movement_type").isin(2, 4))
    loc_inv = inv.groupBy("item_id", "location_id").agg(F.sum("tons").alias("ton_days"))
    loc_out = out.groupBy("item_id", "location_id").agg(F.sum("tons").alias("tons_out"))
    per_loc = loc_inv.join(loc_out, ["item_id", "location_id"], "full")
    all_inv = inv.groupBy("item_id").agg(F.sum("tons").alias("ton_days"))
    all_out = out.where(F.col("movement_type") == 2).groupBy("item_id").agg(F.sum("tons").alias("tons_out"))
    per_item = all_inv.join(all_out, "item_id", "full").withColumn("location_id", F.lit(None).cast("bigint"))
    rows = per_loc.unionByName(per_item)
    return rows.select(
        "item_id", "location_id", F.col("ton_days").cast("decimal(18,4)"), F.col("tons_out").cast("decimal(18,4)"),
        ddiv(F.col("ton_days"), F.col("tons_out")).alias("days"),
    )


def net_movements(activity: DataFrame, parties: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily net movement per item at third-party supply locations (terminals the desk does not own).

    Their stock is not in the snapshots, so it is followed by its movements: tons in (purchase
    and swap legs in) minus tons out (sales and swap legs out) per location, item and day.
    The own company and the own warehouses are left out.
    """
    third = parties.where(
        (norm_text(F.col("activity")) == "supply location")
        & ~F.col("party_id").isin(*settings.own_warehouses, settings.own_company)
    ).select(F.col("party_id").alias("location_id"))
    legs = activity.join(third, "location_id", "left_semi")
    t = F.col("movement_type")
    g = legs.groupBy("location_id", "item_id", F.col("delivery_date").alias("day")).agg(
        F.sum(F.when(t.isin(1, 3), F.col("tons")).otherwise(F.lit(0))).alias("tons_in"),
        F.sum(F.when(t.isin(2, 4), F.col("tons")).otherwise(F.lit(0))).alias("tons_out"),
    )
    return g.select(
        "location_id", "item_id", "day", F.col("tons_in").cast("decimal(18,4)"), F.col("tons_out").cast("decimal(18,4)"),
        (F.col("tons_in") - F.col("tons_out")).cast("decimal(18,4)").alias("net_tons"),
    )
