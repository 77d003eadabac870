"""Sales orders: current price version, flat/basis split, valuation and order analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import month_start
from tradelens.functions.numeric import ddiv, half_away, safe_div
from tradelens.operators.ranking import dense_rank_desc
from tradelens.operators.running import running
from tradelens.operators.rates import currency_kind, to_usd, with_rates
from tradelens.sources.raw import shape

FACT_ORDERS_COLUMNS = (
    "order_id bigint, version_date date, day_version bigint, receiver_id bigint, item_id bigint, "
    "order_date date, supply_date date, status bigint, action_code bigint, tons decimal(18,4), "
    "supplied_tons decimal(18,4), remaining_tons decimal(18,4), flat_tons decimal(18,4), "
    "basis_tons decimal(18,4), price_usd decimal(18,4), value_usd decimal(18,4), is_spot int, is_old boolean"
)

THRESHOLDS = (500, 1000, 2000, 5000, 10000)


def remaining(tons="tons", supplied="supplied_tons"):
    return F.greatest(F.col(tons) - F.col(supplied), F.lit(0))


def order_flat_basis(latest: DataFrame) -> DataFrame:
    """Split each current order version into flat (priced) and basis (futures leg open) tons.

    Premium deals (type 2) still open: n = round(tons / contract size) contracts, basis is
    the unclosed share of the tons; with n = 0 the whole remaining tonnage is basis.
    Closed orders (status 4, 5) are flat for what remains; other deals are flat.
    """
    n = half_away(safe_div(F.col("tons"), F.col("contract_tons")), 0)
    open_premium = (F.col("deal_type_id") == 2) & (F.col("contract_tons") > 0) & F.col("status").isin(1, 2)
    closed = F.col("status").isin(4, 5)
    closed_n = F.col("closed_contracts")
    basis = (
        F.when(open_premium & (n > 0), safe_div((n - closed_n) * F.col("tons"), n))
        .when(open_premium, remaining())
        .otherwise(F.lit(0))
    )
    flat = (
        F.when(open_premium & (n > 0), safe_div(closed_n * F.col("tons"), n))
        .when(open_premium, F.lit(0))
        .when(closed, remaining())
        .otherwise(F.col("tons"))
    )
    return latest.withColumn("flat_tons", flat.cast("decimal(18,4)")).withColumn("basis_tons", basis.cast("decimal(18,4)"))


def valuation(price: str = "deal"):
    """Order value in its currency under a price kind (deal, cf or fot)."""
    premium = (F.col("deal_type_id") == 2) & (F.col("premium") > 0)
    unit = {"deal": F.col("price"), "cf": F.col("cf_price"), "fot": F.col("fot_price")}[price]
    return F.when(
        premium, F.col("flat_tons") * F.col("closed_price") + F.col("basis_tons") * F.col("provisional_price")
    ).otherwise(unit * F.col("tons"))


def order_valuation(flat_basis: DataFrame, price: str = "deal") -> DataFrame:
    return flat_basis.withColumn("value", valuation(price).cast("decimal(18,4)"))


def orders_book(latest: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Current versions of live orders (status 3 dropped) with tons split, values and flags."""
    as_of = F.lit(settings.as_of)
    o = order_flat_basis(latest.where(F.col("status") != 3))
    o = o.withColumn("remaining_tons", remaining().cast("decimal(18,4)"))
    o = o.withColumn("value", valuation("deal"))
    o = o.withColumn("value_cf", valuation("cf")).withColumn("value_fot", valuation("fot"))
    o = with_rates(o, rates, "order_date", "_or")
    kind = currency_kind(F.col("currency"))
    u, e = F.col("_or_usd"), F.col("_or_eur")
    for src, dst in (("price", "price_usd"), ("value", "value_usd"), ("value_cf", "value_cf_usd"), ("value_fot", "value_fot_usd")):
        o = o.withColumn(dst, to_usd(F.col(src), kind, u, e).cast("decimal(18,4)"))
    lag = F.datediff("supply_date", "order_date")
    o = o.withColumn("is_spot", F.when(F.col("supply_date").isNotNull(), F.when(lag > 60, 1).otherwise(2)))
    o = o.withColumn(
        "is_old",
        F.when(F.col("supply_date").isNotNull(), F.col("status").isin(1, 2) & (F.datediff(as_of, F.col("supply_date")) > 80)),
    )
    return o.drop("_or_usd", "_or_eur")


def fact_orders(book: DataFrame) -> DataFrame:
    return shape(book, FACT_ORDERS_COLUMNS)


def order_kpis(book: DataFrame) -> DataFrame:
    """Order KPIs per customer and order month."""
    g = book.groupBy(F.col("receiver_id").alias("customer_id"), month_start("order_date").alias("month")).agg(
        F.sum("tons").alias("tons"),
        F.sum("value_usd").alias("value_usd"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("order_date").alias("selling_days"),
    )
    return g.select(
        "customer_id",
        "month",
        F.col("tons").cast("decimal(18,4)"),
        F.col("value_usd").cast("decimal(18,4)"),
        F.col("orders").cast("bigint"),
        F.col("selling_days").cast("bigint"),
        ddiv(F.col("value_usd"), F.col("orders")).alias("value_per_order"),
        ddiv(F.col("value_usd"), F.col("selling_days")).alias("value_per_day"),
    )


def weighted_price(book: DataFrame, price: str = "deal", book_kind: str = "total", open_only: bool = False) -> DataFrame:
    """Value over tons per item and supply month under a price kind and book (USD)."""
    rows = book.where(F.col("status").isin(1, 2)) if open_only else book
    tons = {"total": F.col("tons"), "flat": F.col("flat_tons"), "basis": F.col("basis_tons")}[book_kind]
    value = {"deal": F.col("value_usd"), "cf": F.col("value_cf_usd"), "fot": F.col("value_fot_usd")}[price]
    share = F.lit(1) if book_kind == "total" else safe_div(tons, F.col("tons"))
    rows = rows.withColumn("_t", tons).withColumn("_v", value * share)
    g = rows.groupBy("item_id", month_start("supply_date").alias("month")).agg(
        F.sum("_t").alias("tons"), F.sum("_v").alias("_value")
    )
    return g.select(
        "item_id", "month", F.col("tons").cast("decimal(18,4)"), ddiv(F.col("_value"), F.col("tons")).alias("weighted_price")
    )


def price_ladder(book: DataFrame, since: dt.date, item_id: int | None = None) -> DataFrame:
    """Newest-first running average price per item since a date, by tonnage threshold.

    The first row at each threshold is found by an aggregate joined back.
    """
    rows = book.where(F.col("order_date") >= F.lit(since))
    if item_id is not None:
        rows = rows.where(F.col("item_id") == item_id)
    rows = rows.select("item_id", "order_id", "order_date", "tons", "value_usd")
    newest = [F.col(c).desc() for c in ("order_date", "order_id", "tons", "value_usd")]
    values = {"_tons": F.col("tons"), "_value": F.col("value_usd"), "_valued": F.col("value_usd").isNotNull().cast("long")}
    r = running(rows, ["item_id"], newest, sums=values)
    r = r.withColumn("running_tons", F.col("_tons").cast("decimal(18,4)"))
    # Sums skip missing values; the running value is null only while every value so far is.
    r = r.withColumn("_rv", F.when(F.col("_valued") > 0, F.col("_value")))
    thr = F.lit(None).cast("int")
    for t in THRESHOLDS:
        thr = F.when(F.col("running_tons") >= t, F.lit(t)).otherwise(thr)
    r = r.withColumn("threshold", thr)
    # Rows run newest first by (date, order, tons, value), all descending, so a threshold's
    # first row is the greatest of that key among the rows carrying the threshold.
    key = F.struct("order_date", "order_id", "tons", "value_usd")
    firsts = r.where(F.col("threshold").isNotNull()).groupBy("item_id", "threshold").agg(F.max(key).alias("_first"))
    r = r.join(firsts, ["item_id", "threshold"], "left")
    is_first = F.coalesce(F.col("_first").eqNullSafe(key) & F.col("threshold").isNotNull(), F.lit(False))
    return r.select(
        "item_id",
        "order_id",
        "order_date",
        "running_tons",
        ddiv(F.col("_rv"), F.col("running_tons")).alias("running_price"),
        "threshold",
        is_first.alias("is_first"),
    )


def hierarchy_totals(book: DataFrame, customers: DataFrame, parties: DataFrame, items: DataFrame) -> DataFrame:
    """Ordered tons, value and price at every level of organisation > parent > article."""
    org = parties.select(F.col("party_id").alias("receiver_id"), "organisation")
    par = customers.select(F.col("customer_id").alias("receiver_id"), "parent_id")
    art = items.select("item_id", "article")
    rows = book.join(org, "receiver_id", "left").join(par, "receiver_id", "left").join(F.broadcast(art), "item_id", "left")
    rows = rows.withColumn("article", F.coalesce(F.col("article"), F.lit("Other")))
    g = rows.rollup("organisation", "parent_id", "article").agg(
        F.sum("tons").alias("tons"), F.sum("value_usd").alias("value_usd"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return g.select(
        level.cast("int").alias("level"),
        "organisation",
        "parent_id",
        "article",
        F.col("tons").cast("decimal(18,4)"),
        F.col("value_usd").cast("decimal(18,4)"),
        ddiv(F.col("value_usd"), F.col("tons")).alias("price"),
    )


def trailing_12_months(col: str, as_of: dt.date):
    return (F.col(col) > F.add_months(F.lit(as_of), -12)) & (F.col(col) <= F.lit(as_of))


def top_customers(book: DataFrame, customers: DataFrame, items: DataFrame, n: int = 10, settings: Settings = DEFAULT) -> DataFrame:
    """Best n customers per item group by ordered tons over the 12 months to as_of.

    Spark applies the ``row_number() <= n`` filter as a group limit before the window's
    shuffle, so each group keeps only its top rows however large it is.
    """
    grp = items.select("item_id", F.coalesce(F.col("group_name"), F.lit(settings.default_group)).alias("group_name"))
    rows = book.where(trailing_12_months("order_date", settings.as_of)).join(F.broadcast(grp), "item_id", "left")
    rows = rows.withColumn("group_name", F.coalesce(F.col("group_name"), F.lit(settings.default_group)))
    g = rows.groupBy("group_name", F.col("receiver_id").alias("customer_id")).agg(F.sum("tons").alias("tons"))
    g = g.join(customers.select("customer_id", "name"), "customer_id", "left")
    w = Window.partitionBy("group_name").orderBy(
        F.col("tons").desc(), F.col("name").asc_nulls_last(), F.col("customer_id").asc()
    )
    r = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return r.select("group_name", "customer_id", F.col("tons").cast("decimal(18,4)"), F.col("rank").cast("int"))


def rank_customers(book: DataFrame, customers: DataFrame, criterion: str = "open", settings: Settings = DEFAULT) -> DataFrame:
    """Dense rank of parent customers by open tons, 12-month size or last order date.

    The rank is computed across partitions (``operators.ranking``), not in one window.
    """
    par = customers.select(F.col("customer_id").alias("receiver_id"), "parent_id")
    rows = book.join(par, "receiver_id", "left").withColumn(
        "parent_id", F.coalesce(F.col("parent_id"), F.col("receiver_id"))
    )
    if criterion == "open":
        metric = F.sum(F.when(F.col("status").isin(1, 2), F.col("remaining_tons")).otherwise(F.lit(0)))
    elif criterion == "size":
        metric = F.sum(F.when(trailing_12_months("order_date", settings.as_of), F.col("tons")).otherwise(F.lit(0)))
    elif criterion == "last":
        metric = F.max(F.unix_date(F.col("order_date")))
    else:
        raise ValueError(f"unknown criterion {criterion!r}")
    g = rows.groupBy("parent_id").agg(metric.cast("double").alias("metric"))
    return dense_rank_desc(g, "metric").select("parent_id", "metric", "rank")

