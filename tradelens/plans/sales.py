"""The sales ledger and the analyses read straight off it.

The ledger stacks two kinds of rows in one schema: every live invoice line, and every
sales delivery still waiting for its invoice.  Invoice lines are valued at the
invoice's own FX rate (the delivery-day rate when it has none); uninvoiced deliveries
at the rate of their order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.dates import month_start, parse_packed_date
from tradelens.functions.numeric import ddiv, safe_div
from tradelens.operators.links import classify_deliveries, live_lines, norm_text, uninvoiced_deliveries
from tradelens.operators.lookup import broadcast_if_short, join_spread
from tradelens.operators.rates import convert_values, with_rates
from tradelens.sources.raw import shape

FACT_SALES_COLUMNS = (
    "source string, line_id bigint, invoice_id bigint, delivery_id bigint, customer_id bigint, "
    "item_id bigint, doc_date date, delivery_date date, line_kind string, tons decimal(18,4), "
    "amount_nis decimal(18,4), amount_usd decimal(18,4), is_warehouse boolean, is_adjustment boolean"
)


def normalize_dates(invoice_lines: DataFrame) -> DataFrame:
    """Resolve each invoice line's packed delivery date.

    Rules, first match wins: year 0000 -> the invoice date (``year0``); a valid
    ``yyyyMMdd`` -> that date (``parsed``); otherwise the earliest valid date among the
    invoice's lines (``invoice_first``); otherwise the invoice date (``issue``).  The
    invoice's first date is an aggregate joined back, so one very large invoice is split
    by the join's skew handling instead of sorting in one task.
    """
    text = F.trim(F.col("delivery_date"))
    year0 = F.coalesce(F.substring(text, 1, 4) == "0000", F.lit(False))
    lines = invoice_lines.withColumn("_parsed", parse_packed_date(F.col("delivery_date"))).withColumn("_year0", year0)
    firsts = lines.where(~F.col("_year0")).groupBy("invoice_id").agg(F.min("_parsed").alias("_first"))
    lines = lines.join(firsts, "invoice_id", "left")
    source = (
        F.when(F.col("_year0"), F.lit("year0"))
        .when(F.col("_parsed").isNotNull(), F.lit("parsed"))
        .when(F.col("_first").isNotNull(), F.lit("invoice_first"))
        .otherwise(F.lit("issue"))
    )
    resolved = (
        F.when(F.col("_year0"), F.col("issue_date"))
        .otherwise(F.coalesce(F.col("_parsed"), F.col("_first"), F.col("issue_date")))
    )
    return (
        lines.withColumn("date_source", source)
        .withColumn("delivery_date", resolved)
        .withColumn("month", month_start("delivery_date"))
        .drop("_parsed", "_year0", "_first")
    )


def warehouse_ids(parties: DataFrame) -> DataFrame:
    return parties.where(norm_text(F.col("kind")) == "warehouse").select(F.col("party_id").alias("_wh_id")).distinct()


def _with_warehouse_flag(df: DataFrame, parties: DataFrame, sender_col: str) -> DataFrame:
    wh = broadcast_if_short(warehouse_ids(parties))
    out = df.join(wh, F.col(sender_col) == F.col("_wh_id"), "left")
    return out.withColumn("is_warehouse", F.col("_wh_id").isNotNull()).drop("_wh_id")


def sales_ledger(
    invoice_lines: DataFrame,
    deliveries: DataFrame,
    trade_orders: DataFrame,
    parties: DataFrame,
    rates: DataFrame,
    settings: Settings = DEFAULT,
    waiting: DataFrame | None = None,
) -> DataFrame:
    """The sales ledger with the working columns later jobs need (units, sender, action, price).

    ``waiting`` may pass the uninvoiced deliveries already computed.
    """
    dcols = deliveries.select(
        F.col("delivery_id").alias("d_delivery_id"),
        F.col("item_id").alias("d_item_id"),
        F.col("sender_id").alias("sender_id"),
        F.col("receiver_id").alias("receiver_id"),
        F.col("action_code").alias("action_code"),
        F.col("price").alias("d_price"),
        F.col("delivery_date").alias("d_date"),
    )
    # Charges name no delivery.
    lines = join_spread(normalize_dates(live_lines(invoice_lines)), dcols, F.col("delivery_id"), "d_delivery_id", spread="line_id")
    kind = (
        F.when(F.col("item_id") == 0, F.lit("Charge"))
        .when(F.col("item_id") == F.col("d_item_id"), F.lit("Item"))
        .otherwise(F.lit("Additional Expense"))
    )
    lines = lines.withColumn("line_kind", kind)
    amount = (
        F.when(F.col("line_kind") == "Charge", F.col("price_nis"))
        .when(F.col("line_kind") == "Item", F.col("price_nis") * F.col("tons"))
        .otherwise(F.col("price_nis") * (F.col("tons") + F.col("units")))
    )
    lines = with_rates(lines.withColumn("amount_nis", amount), rates, "delivery_date", "_dr")
    has_doc_rate = F.col("doc_rate").isNotNull() & (F.col("doc_rate") != 0)
    lines = lines.withColumn(
        "amount_usd",
        F.when(has_doc_rate, safe_div(F.col("amount_nis"), F.col("doc_rate"))).otherwise(
            safe_div(F.col("amount_nis"), F.col("_dr_usd"))
        ),
    )
    invoice_part = lines.select(
        F.lit("invoice").alias("source"),
        "line_id",
        "invoice_id",
        "delivery_id",
        "customer_id",
        "item_id",
        F.col("issue_date").alias("doc_date"),
        "delivery_date",
        "line_kind",
        "tons",
        "units",
        "amount_nis",
        "amount_usd",
        F.coalesce(F.col("price_nis") == 0, F.lit(False)).alias("is_adjustment"),
        "sender_id",
        "receiver_id",
        "action_code",
        "d_price",
        "d_item_id",
        "vat_amount",
        F.col("due_date").alias("invoice_due_date"),
    )

    order_dates = trade_orders.groupBy("order_id").agg(F.min("order_date").alias("_o_date"))
    if waiting is None:
        waiting = uninvoiced_deliveries(deliveries, invoice_lines)
    waiting = waiting.where(F.col("action_code").isin(*settings.sales_actions))
    waiting = classify_deliveries(waiting, parties)
    waiting = waiting.withColumn("_first_order", F.array_min("order_ids")).join(
        order_dates, F.col("_first_order") == F.col("order_id"), "left"
    )
    waiting = waiting.withColumn("_value_date", F.coalesce(F.col("_o_date"), F.col("delivery_date")))
    waiting = convert_values(
        waiting, rates, "_value_date", F.col("price") * F.col("tons"), usd_col="amount_usd", nis_col="amount_nis"
    )
    delivery_part = waiting.select(
        F.lit("delivery").alias("source"),
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("bigint").alias("invoice_id"),
        "delivery_id",
        F.col("receiver_id").alias("customer_id"),
        "item_id",
        F.col("delivery_date").alias("doc_date"),
        "delivery_date",
        F.col("kind").alias("line_kind"),
        "tons",
        F.lit(None).cast("decimal(18,4)").alias("units"),
        "amount_nis",
        "amount_usd",
        F.coalesce(F.col("price") == 0, F.lit(False)).alias("is_adjustment"),
        "sender_id",
        "receiver_id",
        "action_code",
        F.col("price").alias("d_price"),
        F.col("item_id").alias("d_item_id"),
        F.lit(None).cast("decimal(18,4)").alias("vat_amount"),
        F.lit(None).cast("date").alias("invoice_due_date"),
    )
    ledger = invoice_part.unionByName(delivery_part)
    ledger = _with_warehouse_flag(ledger, parties, "sender_id")
    return ledger.withColumn("tons", F.col("tons").cast("decimal(18,4)")).withColumn(
        "amount_nis", F.col("amount_nis").cast("decimal(18,4)")
    ).withColumn("amount_usd", F.col("amount_usd").cast("decimal(18,4)"))


def fact_sales(ledger: DataFrame) -> DataFrame:
    return shape(ledger, FACT_SALES_COLUMNS)


def warehouse_sales(ledger: DataFrame) -> DataFrame:
    """Warehouse deliveries collapsed to one row with item, storage and total price per ton."""
    wh = ledger.where(F.col("is_warehouse") & F.col("delivery_id").isNotNull())
    is_item = F.col("line_kind") == "Item"
    g = wh.groupBy("delivery_id").agg(
        F.first("d_item_id", ignorenulls=True).alias("item_id"),
        F.max("delivery_date").alias("delivery_date"),
        F.sum(F.when(is_item, F.col("tons"))).alias("item_tons"),
        F.sum("amount_usd").alias("revenue_usd"),
        F.sum(F.when(~is_item | F.col("line_kind").isNull(), F.col("amount_usd"))).alias("extras"),
        F.sum(F.when(~is_item | F.col("line_kind").isNull(), F.col("units"))).alias("extra_units"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.coalesce(F.col("d_price") == 0, F.lit(False))).alias("_adjust"),
        F.first("action_code", ignorenulls=True).alias("action_code"),
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
    )
    item_price = safe_div(F.col("revenue_usd") - F.coalesce(F.col("extras"), F.lit(0)), F.col("item_tons"))
    storage_price = safe_div(F.col("extras"), F.col("extra_units"))
    g = g.withColumn("item_price", item_price).withColumn("storage_price", storage_price)
    total = F.when(
        F.col("item_price").isNotNull() & F.col("storage_price").isNotNull(),
        F.col("item_price") + F.col("storage_price"),
    ).otherwise(F.coalesce(F.col("item_price"), F.col("storage_price")))
    g = g.withColumn("total_price", F.when(~F.col("_adjust"), total))
    return g.select(
        "delivery_id",
        "item_id",
        "delivery_date",
        F.col("item_tons").cast("decimal(18,4)").alias("item_tons"),
        F.col("revenue_usd").cast("decimal(18,4)").alias("revenue_usd"),
        (F.col("_rows") > 1).alias("is_multi_line"),
        F.col("item_price").cast("decimal(18,4)").alias("item_price"),
        F.col("storage_price").cast("decimal(18,4)").alias("storage_price"),
        F.col("total_price").cast("decimal(18,4)").alias("total_price"),
        F.col("_adjust").alias("is_adjustment"),
        "action_code",
        "customer_id",
    )


def sales_kpis(ledger: DataFrame) -> DataFrame:
    """Executed sales per customer and month, adjustments left out."""
    rows = ledger.where(~F.col("is_adjustment")).withColumn("month", month_start("delivery_date"))
    is_item = F.col("line_kind") == "Item"
    g = rows.groupBy("customer_id", "month").agg(
        F.sum(F.when(is_item, F.col("tons"))).alias("tons"),
        F.sum("amount_usd").alias("value_usd"),
        F.sum(F.when(is_item, F.col("amount_usd"))).alias("_item_usd"),
        (
            F.count_distinct("invoice_id")
            + F.count_distinct(F.when(F.col("source") == "delivery", F.col("delivery_id")))
        ).alias("documents"),
    )
    return g.select(
        "customer_id",
        "month",
        F.col("tons").cast("decimal(18,4)").alias("tons"),
        F.col("value_usd").cast("decimal(18,4)").alias("value_usd"),
        ddiv(F.col("value_usd"), F.col("tons")).alias("price"),
        ddiv(F.col("_item_usd"), F.col("tons")).alias("item_price"),
        F.col("documents").cast("bigint"),
    )


def warehouse_fees(ledger: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Storage-fee revenue and units per customer and year against tons withdrawn from warehouses."""
    fee = F.col("item_id") == settings.storage_fee_item
    withdrawn = F.col("is_warehouse") & (F.col("line_kind") == "Item")
    g = ledger.groupBy("customer_id", F.year("delivery_date").alias("year")).agg(
        F.sum(F.when(fee, F.col("amount_nis")).otherwise(F.lit(0))).alias("fee_nis"),
        F.sum(F.when(fee, F.col("units")).otherwise(F.lit(0))).alias("fee_units"),
        F.sum(F.when(withdrawn, F.col("tons")).otherwise(F.lit(0))).alias("withdrawn_tons"),
    )
    return g.select(
        "customer_id",
        F.col("year").cast("int"),
        F.col("fee_nis").cast("decimal(18,4)"),
        F.col("fee_units").cast("decimal(18,4)"),
        F.col("withdrawn_tons").cast("decimal(18,4)"),
        ddiv(F.col("fee_units"), F.col("withdrawn_tons")).alias("charged_share"),
    )


def restrict_to_agent(ledger: DataFrame, parties: DataFrame, email: str, settings: Settings = DEFAULT) -> DataFrame:
    """The ledger rows of one agent's customers (matched by e-mail); the manager sees all.

    This is a row filter for reports, not a security boundary.
    """
    cols = ["source", "line_id", "delivery_id", "customer_id", "amount_nis"]
    wanted = email.strip().lower()
    if wanted == settings.manager_email.lower():
        return ledger.select(*cols)
    mine = parties.where(norm_text(F.col("agent_email")) == wanted).select(F.col("party_id").alias("customer_id"))
    return ledger.join(mine.distinct(), "customer_id", "left_semi").select(*cols)
