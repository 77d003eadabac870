"""Delivery links and labels: classification, uninvoiced deliveries, sale-to-purchase links,
swap matching and charge tagging.

All of them are equi-joins or per-row expressions.  The swap matcher is a bounded as-of
join written without pairing rows inside a key: purchases are first reduced to their
latest row per (item, receiver, month), and each swap probes its four candidate months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import month_index
from tradelens.operators.lookup import broadcast_if_short, join_spread


def norm_text(c: Column) -> Column:
    """Trimmed, lower-case text for comparing labels typed by hand."""
    return F.lower(F.trim(c))


def live_lines(invoice_lines: DataFrame) -> DataFrame:
    """Lines of invoices that are no drafts."""
    return invoice_lines.where(~F.coalesce(F.col("is_draft"), F.lit(False)))


def is_purchase_id(c: Column, settings: Settings = DEFAULT) -> Column:
    return c.cast("string").startswith(settings.purchase_id_prefix)


def classify_deliveries(deliveries: DataFrame, parties: DataFrame) -> DataFrame:
    """Label each delivery Sales, Shortage, Storage or Swap, with its transaction type.

    Priced deliveries are sales.  A price of 0 (or none) is an adjustment labelled by the
    receiver's activity; a null activity or an unknown receiver gives no label.  The
    transaction type is the sender's activity when the sender is a warehouse, else Swap.
    """
    price = F.col("price")
    unpriced = price.isNull() | (price == 0)
    recv = parties.select(F.col("party_id").alias("_r_id"), norm_text(F.col("activity")).alias("_r_act"))
    warehouses = parties.where(norm_text(F.col("kind")) == "warehouse")
    send = broadcast_if_short(warehouses.select(F.col("party_id").alias("_s_id"), F.col("activity").alias("_s_act")))
    d = deliveries.join(send, F.col("sender_id") == F.col("_s_id"), "left")
    # Most deliveries have a price and need no receiver.
    d = join_spread(d, recv, F.when(unpriced, F.col("receiver_id")), "_r_id", spread="delivery_id")
    act = F.col("_r_act")
    adjustment = (
        F.when(act.isNull(), F.lit(None).cast("string"))
        .when(act == "shortage", F.lit("Shortage"))
        .when(act == "storage", F.lit("Storage"))
        .otherwise(F.lit("Swap"))
    )
    kind = F.when(price > 0, F.lit("Sales")).when(unpriced, adjustment)
    ttype = F.when(F.col("_s_id").isNotNull(), F.col("_s_act")).otherwise(F.lit("Swap"))
    return d.select(*deliveries.columns, kind.alias("kind"), ttype.alias("transaction_type"))


def uninvoiced_deliveries(deliveries: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Deliveries with status 0 or 1 and purchase type 0 that no invoice line names."""
    named = invoice_lines.where(F.col("delivery_id").isNotNull()).select("delivery_id")
    cand = deliveries.where(F.col("status").isin(0, 1) & (F.col("purchase_type_code") == 0))
    return cand.join(named, "delivery_id", "left_anti")


def link_sales_to_purchases(deliveries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (sale delivery, purchase order) pairs.

    A sale lists the purchase deliveries it was taken from; each of those lists the
    purchase order(s) it was delivered against.  Both lists are exploded (bounded by the
    list lengths) and joined on the purchase delivery id.
    """
    sales = deliveries.where(F.col("action_code").isin(*settings.sales_actions)).select(
        "delivery_id", F.explode("source_delivery_ids").alias("source_id")
    )
    sources = (
        deliveries.select(F.col("delivery_id").alias("source_id"), F.explode("order_ids").alias("purchase_id"))
        .where(is_purchase_id(F.col("purchase_id"), settings))
    )
    return sales.join(sources, "source_id").select("delivery_id", "purchase_id").distinct()


def match_swaps(deliveries: DataFrame, months: int = 3, settings: Settings = DEFAULT, lender: str = "sender_id") -> DataFrame:
    """Match each swap to the latest purchase of its item delivered to the lender 0..months earlier.

    A swap is a price-0 delivery with a swap action.  The lender is the party the swapped
    goods leave from (the swap's sender): the warehouse that received the purchase and
    lends part of it out.  ``lender="receiver_id"`` matches on the swap's receiver instead.  Purchases
    are reduced to their latest (delivery_date, delivery_id) per item, receiver and month;
    each swap is expanded to its ``months + 1`` candidate months and joined on
    (item, receiver, month), so the join emits at most ``months + 1`` rows per swap.
    """
    swaps = deliveries.where((F.col("price") == 0) & F.col("action_code").isin(*settings.swap_actions)).select(
        F.col("delivery_id").alias("swap_delivery_id"),
        "item_id",
        F.col(lender).alias("lender_id"),
        month_index("delivery_date").alias("swap_month"),
    )
    purchases = (
        deliveries.where(F.col("action_code").isin(*settings.purchase_actions) & F.col("delivery_date").isNotNull())
        .groupBy("item_id", F.col("receiver_id").alias("lender_id"), month_index("delivery_date").alias("p_month"))
        .agg(F.max(F.struct("delivery_date", "delivery_id")).alias("best"))
    )
    probes = swaps.withColumn("months_back", F.explode(F.sequence(F.lit(0), F.lit(months)))).withColumn(
        "p_month", F.col("swap_month") - F.col("months_back")
    )
    joined = probes.join(purchases, ["item_id", "lender_id", "p_month"])
    best = joined.groupBy("swap_delivery_id", "item_id").agg(
        F.max(F.struct(F.col("best.delivery_date").alias("d"), F.col("best.delivery_id").alias("i"), F.col("months_back").alias("m"))).alias("pick")
    )
    return best.select(
        "swap_delivery_id",
        "item_id",
        F.col("pick.i").alias("purchase_delivery_id"),
        F.col("pick.m").cast("int").alias("months_back"),
    )


# Charge keywords in invoice-line text and the charge code each one gives.
CHARGE_KEYWORDS: tuple[tuple[str, int], ...] = (
    ("interest", 9990),
    ("freight", 9991),
    ("fx difference", 9992),
    ("exchange rate difference", 9992),
)


def tag_charges(invoice_lines: DataFrame, keywords: tuple[tuple[str, int], ...] = CHARGE_KEYWORDS) -> DataFrame:
    """One row per (charge line, code) for each keyword the line's text contains.

    The text is lower-cased and runs of white space read as one blank; accents are kept.
    """
    text = F.regexp_replace(F.lower(F.col("text")), r"\s+", " ")
    hits = F.array_distinct(
        F.filter(F.array(*[F.when(text.contains(k), F.lit(code)) for k, code in keywords]), lambda x: x.isNotNull())
    )
    return (
        invoice_lines.where(F.col("item_id") == 0)
        .select("line_id", "invoice_id", F.explode(hits).alias("charge_code"))
        .select("line_id", "invoice_id", F.col("charge_code").cast("int"))
    )
