"""Receivables: credit exposure before invoicing, invoice settlement and debt analyses.

Five stages of a customer's debt: 1 allocated open orders, 2 priced deliveries not yet
invoiced, 3 open invoices, 4 settled instalments, 5 post-dated cheques not yet due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.functions.numeric import half_away
from tradelens.operators.groups import tied_groups
from tradelens.operators.links import norm_text
from tradelens.operators.rates import currency_kind, to_nis
from tradelens.operators.running import running

RECEIVABLE_COLUMNS = (
    "stage int, doc_id bigint, line_no bigint, customer_id bigint, doc_date date, due_date date, "
    "amount_nis decimal(18,4), paid_nis decimal(18,4), open_amount decimal(18,4), delay_days int, "
    "is_late boolean, bucket string"
)


def as_of_rates(rates: DataFrame, settings: Settings = DEFAULT):
    """The filled USD and EUR rates on as_of (the latest rate date not after it), as scalar subqueries."""
    upto = rates.where(F.col("rate_date") <= F.lit(settings.as_of))
    usd = upto.agg(F.max_by("usd_rate", "rate_date")).scalar()
    eur = upto.agg(F.max_by("eur_rate", "rate_date")).scalar()
    return usd, eur


def credit_commitments(latest_orders: DataFrame, waiting: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Stage 1 open orders and stage 2 priced uninvoiced deliveries, in NIS at the as-of rate."""
    usd, eur = as_of_rates(rates, settings)
    s1 = latest_orders.where(F.col("status").isin(1, 2)).select(
        F.lit(1).alias("stage"),
        F.col("order_id").alias("doc_id"),
        F.col("receiver_id").alias("customer_id"),
        F.col("order_date").alias("doc_date"),
        (F.greatest(F.col("tons") - F.col("supplied_tons"), F.lit(0)) * F.col("price")).alias("value"),
        "currency",
    )
    s2 = waiting.where((F.col("price") > 0) & ~F.col("action_code").isin(*settings.no_exposure_actions)).select(
        F.lit(2).alias("stage"),
        F.col("delivery_id").alias("doc_id"),
        F.col("receiver_id").alias("customer_id"),
        F.col("delivery_date").alias("doc_date"),
        (F.col("tons") * F.col("price")).alias("value"),
        "currency",
    )
    # The as-of rate is one value, planned as a scalar subquery (no join).
    rows = s1.unionByName(s2)
    exposure = to_nis(F.col("value"), currency_kind(F.col("currency")), usd, eur)
    return rows.select(
        F.col("stage").cast("int"),
        "doc_id",
        "customer_id",
        "doc_date",
        exposure.cast("decimal(18,4)").alias("exposure_nis"),
        (exposure * F.lit(settings.vat_factor)).cast("decimal(18,4)").alias("debt_nis"),
    )


def apply_receipts(payments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Amount of each receipt instalment applied to its invoice, as of a date.

    applied = min(matched, instalment) for instalments due before as_of; it is 0 when it
    equals both the matched amount and the previous instalment's figure (the match is
    then already used up).
    """
    p = payments.where(F.col("invoice_id").isNotNull())
    m = F.when(F.col("due_date") < F.lit(settings.as_of), F.least(F.col("matched_amount"), F.col("amount"))).otherwise(F.lit(0))
    w = Window.partitionBy("invoice_id", "receipt_id").orderBy("instalment_no")
    p = p.withColumn("_m", m).withColumn("_prev", F.lag("_m").over(w))
    used = (F.col("matched_amount") == F.col("_m")) & (F.col("_m") == F.col("_prev"))
    applied = F.when(F.coalesce(used, F.lit(False)), F.lit(0)).otherwise(F.col("_m"))
    return p.select(
        "invoice_id",
        "receipt_id",
        "instalment_no",
        "due_date",
        applied.cast("decimal(18,4)").alias("applied"),
        "customer_id",
        "issue_date",
        "method",
        "amount",
    )


def invoice_totals(ledger: DataFrame) -> DataFrame:
    """Per live invoice: customer, dates and amount (net NIS plus VAT), from the ledger's invoice rows.

    The ledger carries each line's VAT and the invoice's due date, so the totals need no
    second pass over the invoice lines.
    """
    lines = ledger.where(F.col("source") == "invoice")
    return lines.groupBy("invoice_id").agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.min("doc_date").alias("issue_date"),
        F.min("invoice_due_date").alias("due_date"),
        (F.coalesce(F.sum("amount_nis"), F.lit(0)) + F.coalesce(F.sum("vat_amount"), F.lit(0))).alias("amount"),
    )


def invoice_settlement(invoices: DataFrame, applied: DataFrame, payments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Stage 3 open invoices, stage 4 applied instalments, stage 5 cheques due from as_of.

    Working columns ``invoice_id`` and ``pay_date`` ride along for the debt analyses.
    """
    paid = applied.groupBy("invoice_id").agg(F.sum("applied").alias("paid"))
    inv = invoices.join(paid, "invoice_id", "left").withColumn("paid", F.coalesce(F.col("paid"), F.lit(0)))
    s3 = inv.where(half_away(F.col("amount") - F.col("paid"), 0) != 0).select(
        F.lit(3).alias("stage"),
        F.col("invoice_id").alias("doc_id"),
        F.lit(0).cast("bigint").alias("line_no"),
        "customer_id",
        F.col("issue_date").alias("doc_date"),
        "due_date",
        F.col("amount").alias("amount_nis"),
        F.col("paid").alias("paid_nis"),
        "invoice_id",
        F.lit(None).cast("date").alias("pay_date"),
    )
    inv_dates = invoices.select("invoice_id", F.col("issue_date").alias("_inv_issue"), F.col("due_date").alias("_inv_due"),
                                F.col("customer_id").alias("_inv_cust"))
    s4 = applied.where(F.col("applied") > 0).join(inv_dates, "invoice_id").select(
        F.lit(4).alias("stage"),
        F.col("receipt_id").alias("doc_id"),
        F.col("instalment_no").alias("line_no"),
        F.coalesce(F.col("_inv_cust"), F.col("customer_id")).alias("customer_id"),
        F.col("_inv_issue").alias("doc_date"),
        F.col("_inv_due").alias("due_date"),
        F.col("applied").alias("amount_nis"),
        F.col("applied").alias("paid_nis"),
        "invoice_id",
        F.col("due_date").alias("pay_date"),
    )
    cheque = norm_text(F.col("method")) == "cheque"
    s5 = payments.where(cheque & (F.col("due_date") >= F.lit(settings.as_of))).select(
        F.lit(5).alias("stage"),
        F.col("receipt_id").alias("doc_id"),
        F.col("instalment_no").alias("line_no"),
        "customer_id",
        F.col("issue_date").alias("doc_date"),
        "due_date",
        F.col("amount").alias("amount_nis"),
        F.lit(0).alias("paid_nis"),
        "invoice_id",
        F.lit(None).cast("date").alias("pay_date"),
    )
    out = s3.unionByName(s4).unionByName(s5)
    return out.select(
        F.col("stage").cast("int"),
        "doc_id",
        "line_no",
        "customer_id",
        "doc_date",
        "due_date",
        F.col("amount_nis").cast("decimal(18,4)"),
        F.col("paid_nis").cast("decimal(18,4)"),
        "invoice_id",
        "pay_date",
    )


def ageing_bucket(delay):
    return (
        F.when(delay <= 0, F.lit("current"))
        .when(delay <= 7, F.lit("1-7"))
        .when(delay <= 30, F.lit("8-30"))
        .when(delay <= 60, F.lit("31-60"))
        .when(delay <= 120, F.lit("61-120"))
        .when(delay > 120, F.lit("over"))
    )


def fact_receivables(commitments: DataFrame, settlement: DataFrame, parties: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """All five stages with due date, delay, late flag and ageing bucket."""
    terms = parties.select(F.col("party_id").alias("customer_id"), F.coalesce(F.col("terms_days"), F.lit(0)).alias("_terms"))
    w = Window.partitionBy("stage", "doc_id").orderBy(F.col("exposure_nis").desc_nulls_last(), "doc_date")
    c = commitments.join(terms, "customer_id", "left").select(
        "stage",
        "doc_id",
        (F.row_number().over(w) - 1).cast("bigint").alias("line_no"),
        "customer_id",
        "doc_date",
        F.date_add(F.last_day("doc_date"), F.coalesce(F.col("_terms"), F.lit(0)).cast("int")).alias("due_date"),
        F.col("debt_nis").alias("amount_nis"),
        F.lit(0).cast("decimal(18,4)").alias("paid_nis"),
        F.lit(None).cast("date").alias("pay_date"),
    )
    s = settlement.select("stage", "doc_id", "line_no", "customer_id", "doc_date", "due_date", "amount_nis", "paid_nis", "pay_date")
    rows = c.unionByName(s)
    as_of = F.lit(settings.as_of)
    delay = F.when(F.col("stage") == 4, F.datediff("pay_date", "due_date")).otherwise(F.datediff(as_of, F.col("due_date")))
    open_amount = F.when(F.col("paid_nis") == F.col("amount_nis"), F.col("amount_nis")).otherwise(F.col("amount_nis") - F.col("paid_nis"))
    rows = rows.withColumn("delay_days", delay.cast("int")).withColumn("open_amount", open_amount.cast("decimal(18,4)"))
    return rows.select(
        "stage", "doc_id", "line_no", "customer_id", "doc_date", "due_date", "amount_nis", "paid_nis", "open_amount",
        "delay_days", (F.col("delay_days") > 0).alias("is_late"), ageing_bucket(F.col("delay_days")).alias("bucket"),
    )


def debt_aging(receivables: DataFrame) -> DataFrame:
    g = receivables.groupBy("customer_id", "stage", "bucket").agg(
        F.sum("open_amount").alias("debt"),
        F.sum(F.when(F.col("is_late"), F.col("open_amount")).otherwise(F.lit(0))).alias("late_debt"),
    )
    return g.select("customer_id", "stage", "bucket", F.col("debt").cast("decimal(18,4)"), F.col("late_debt").cast("decimal(18,4)"))


def credit_headroom(receivables: DataFrame, customers: DataFrame) -> DataFrame:
    debt = receivables.groupBy("customer_id").agg(F.sum("open_amount").alias("_debt"))
    c = customers.join(debt, "customer_id", "left").withColumn("debt", F.coalesce(F.col("_debt"), F.lit(0)))
    return c.select(
        "customer_id",
        F.col("credit_limit").cast("decimal(18,4)"),
        F.col("debt").cast("decimal(18,4)"),
        (F.col("credit_limit") - F.col("debt")).cast("decimal(18,4)").alias("headroom"),
        "yearly_interest",
    )


def debt_history(invoices: DataFrame, applied: DataFrame, payments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Debt outstanding at each month end per customer, never below 0 per invoice.

    Built from events, so its size follows invoices and payments, not invoices times the
    months they stay open.  Per invoice, the balance (amount minus receipts due so far,
    floored at 0) is taken at its issue month and at each month with a receipt; its
    change at each such month is summed per customer and month; a running sum over each
    customer's month grid (at most the calendar's months) gives the debt.  Grouping by
    customer and month before the running sum bounds every window, however many invoices
    one customer holds.  Post-dated cheques that name no invoice count in full from their issue.
    """
    first_end = F.last_day(F.lit(settings.calendar_start))
    last_end = F.last_day(F.lit(settings.as_of))
    inv = invoices.where(F.col("issue_date") <= F.lit(settings.as_of)).select(
        "invoice_id", "customer_id", "amount", F.greatest(F.last_day("issue_date"), first_end).alias("_issue_end")
    )
    issue = inv.select("invoice_id", F.col("_issue_end").alias("month_end"), F.lit(0).cast("decimal(18,4)").alias("delta"))
    pays = (
        applied.where(F.col("applied") > 0)
        .join(inv.select("invoice_id", "_issue_end"), "invoice_id")
        .select(
            "invoice_id",
            F.greatest(F.last_day("due_date"), F.col("_issue_end")).alias("month_end"),
            (-F.col("applied")).cast("decimal(18,4)").alias("delta"),
        )
        .where(F.col("month_end") <= last_end)
    )
    events = issue.unionByName(pays).groupBy("invoice_id", "month_end").agg(F.sum("delta").alias("delta"))
    events = events.join(inv.select("invoice_id", "customer_id", "amount"), "invoice_id")
    w = Window.partitionBy("invoice_id").orderBy("month_end")
    bal = F.greatest(F.col("amount") + F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    events = events.withColumn("_bal", bal)
    events = events.withColumn("_change", F.col("_bal") - F.coalesce(F.lag("_bal").over(w), F.lit(0)))
    changes = events.groupBy("customer_id", "month_end").agg(F.sum("_change").alias("_change"))
    cheques = payments.where(
        F.col("invoice_id").isNull()
        & (norm_text(F.col("method")) == "cheque")
        & (F.col("due_date") >= F.lit(settings.as_of))
        & (F.col("issue_date") <= F.lit(settings.as_of))
    ).select("customer_id", F.greatest(F.last_day("issue_date"), first_end).alias("month_end"), F.col("amount").alias("_change"))
    changes = changes.unionByName(cheques).groupBy("customer_id", "month_end").agg(F.sum("_change").alias("_change"))
    firsts = changes.groupBy("customer_id").agg(F.min("month_end").alias("_first"))
    months = F.sequence(F.trunc("_first", "month"), F.trunc(last_end, "month"), F.expr("interval 1 month"))
    grid = firsts.select("customer_id", F.explode(months).alias("_m")).select(
        "customer_id", F.last_day("_m").alias("month_end")
    )
    g = grid.join(changes, ["customer_id", "month_end"], "left")
    run = Window.partitionBy("customer_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("debt", F.sum(F.coalesce(F.col("_change"), F.lit(0))).over(run))
    return g.where(F.col("debt") != 0).select("month_end", "customer_id", F.col("debt").cast("decimal(18,4)"))


def customer_day_parts(invoices: DataFrame, applied: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(customer_id, w, days): each paid and open part of the invoices of the 180 days to as_of.

    A paid part weighs its days from issue to its due date (capped at as_of); the open part
    weighs as_of - issue date.
    """
    as_of = F.lit(settings.as_of)
    recent = invoices.where((F.col("issue_date") > F.date_sub(as_of, 180)) & (F.col("issue_date") <= as_of))
    paid = applied.where(F.col("applied") > 0).select("invoice_id", "applied", "due_date").join(
        recent.select("invoice_id", "issue_date", "customer_id"), "invoice_id"
    )
    paid_parts = paid.select(
        F.col("customer_id"),
        F.col("applied").cast("double").alias("w"),
        F.datediff(F.least(F.col("due_date"), as_of), F.col("issue_date")).cast("double").alias("days"),
    )
    tot = applied.groupBy("invoice_id").agg(F.sum("applied").alias("_paid"))
    open_parts = recent.join(tot, "invoice_id", "left").select(
        "customer_id",
        (F.col("amount") - F.coalesce(F.col("_paid"), F.lit(0))).cast("double").alias("w"),
        F.datediff(as_of, F.col("issue_date")).cast("double").alias("days"),
    ).where(F.col("w") > 0)
    return paid_parts.unionByName(open_parts)


def customer_days(invoices: DataFrame, applied: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Amount-weighted days from invoice to payment over invoices of the last 180 days."""
    parts = customer_day_parts(invoices, applied, settings)
    g = parts.groupBy("customer_id").agg(F.sum(F.col("w") * F.col("days")).alias("_wd"), F.sum("w").alias("_w"))
    return g.select("customer_id", F.try_divide(F.col("_wd"), F.col("_w")).alias("days"))


def customer_payments(
    invoices: DataFrame,
    applied: DataFrame,
    receivables: DataFrame,
    ledger: DataFrame,
    days: DataFrame,
    days_last_year: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Each invoiced customer's amounts invoiced, paid and open, payment dates, debt over sales and payment days.

    ``days`` and ``days_last_year`` are the payment days at as_of and a year before.
    """
    as_of = F.lit(settings.as_of)
    paid = applied.groupBy("invoice_id").agg(
        F.sum("applied").alias("_paid"), F.max(F.when(F.col("due_date") < as_of, F.col("due_date"))).alias("_last")
    )
    rest = F.col("amount") - F.coalesce("_paid", F.lit(0))
    totals = invoices.join(paid, "invoice_id", "left").groupBy("customer_id").agg(
        F.sum("amount").alias("invoiced"),
        F.sum("_paid").alias("paid"),
        F.sum(F.when(half_away(rest, 0) != 0, rest)).alias("debt"),
        F.max("_last").alias("last_payment"),
    )
    due = receivables.where(F.col("stage").isin(1, 2, 3, 5) & (F.col("due_date") > as_of))
    due = due.groupBy("customer_id").agg(F.min("due_date").alias("next_payment"))
    sales = ledger.groupBy("customer_id").agg(F.sum("amount_nis").alias("_sales"))
    rows = totals.join(due, "customer_id", "left").join(sales, "customer_id", "left").join(days, "customer_id", "left")
    rows = rows.join(days_last_year.withColumnRenamed("days", "days_last_year"), "customer_id", "left")
    rows = rows.fillna(0, ["invoiced", "paid", "debt"])
    return rows.select(
        "customer_id",
        *[F.col(c).cast("decimal(18,4)") for c in ("invoiced", "paid", "debt")],
        "last_payment",
        "next_payment",
        F.try_divide(F.col("debt").cast("double"), F.col("_sales").cast("double")).alias("debt_share"),
        "days",
        "days_last_year",
        (F.try_divide("days", "days_last_year") - 1).alias("days_change"),
    )


def debt_by_days_margin(invoices: DataFrame, applied: DataFrame, receivables: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Open invoice debt by each customer's payment-days distance from all customers' days.

    The distance is rounded to whole days and clamped to -30..30; customers without
    positive days are left out.  The all-customer days are one scalar subquery.
    """
    parts = customer_day_parts(invoices, applied, settings)
    per = parts.groupBy("customer_id").agg(F.try_divide(F.sum(F.col("w") * F.col("days")), F.sum("w")).alias("days"))
    overall = parts.agg(F.try_divide(F.sum(F.col("w") * F.col("days")), F.sum("w"))).scalar()
    debt = receivables.where(F.col("stage") == 3).groupBy("customer_id").agg(F.sum("open_amount").alias("debt"))
    margin = F.greatest(F.least(F.round(F.col("days") - overall, 0), F.lit(30.0)), F.lit(-30.0)).cast("int")
    rows = per.where(F.col("days") > 0).join(debt, "customer_id", "left").withColumn("margin_days", margin)
    g = rows.groupBy("margin_days").agg(F.count(F.lit(1)).alias("customers"), F.sum("debt").alias("debt"))
    return g.select("margin_days", F.col("customers").cast("bigint"), F.coalesce(F.col("debt"), F.lit(0)).cast("decimal(18,4)").alias("debt"))


def terms_breach(days: DataFrame, parties: DataFrame) -> DataFrame:
    t = parties.select(F.col("party_id").alias("customer_id"), F.coalesce(F.col("terms_days"), F.lit(0)).alias("terms_days"))
    r = days.join(t, "customer_id")
    terms = F.col("terms_days").cast("double")
    allowed = F.when(terms < 10, terms + 10).when(terms < 20, terms + 5).otherwise(terms * 1.25)
    r = r.withColumn("allowed_days", allowed)
    return r.select("customer_id", "days", F.col("terms_days").cast("bigint"), "allowed_days", (F.col("days") > F.col("allowed_days")).alias("is_late"))


def expected_cash_flow(receivables: DataFrame, spark_days: DataFrame) -> DataFrame:
    """Unsettled debt due each day of a fixed window, zero-filled."""
    due = receivables.where(F.col("stage").isin(1, 2, 3, 5)).groupBy(F.col("due_date").alias("day")).agg(
        F.sum("open_amount").alias("_a")
    )
    out = spark_days.join(due, "day", "left")
    return out.select("day", F.coalesce(F.col("_a"), F.lit(0)).cast("decimal(18,4)").alias("amount"))


def cash_flow_days(spark, settings: Settings = DEFAULT) -> DataFrame:
    first = F.add_months(F.trunc(F.lit(settings.as_of), "month"), -6)
    last = F.add_months(F.trunc(F.lit(settings.as_of), "month"), 7)
    return spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))



def account_statement(invoices: DataFrame, payments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each customer's invoices and receipts in date order, numbered, with the running balance.

    Receipts count with their whole amount on their due date, matched to an invoice or not.
    """
    as_of = F.lit(settings.as_of)
    issued = invoices.where(F.col("issue_date") <= as_of).select(
        "customer_id", F.col("issue_date").alias("entry_date"), F.lit("invoice").alias("kind"), F.col("invoice_id").alias("doc_id"),
        F.lit(0).cast("bigint").alias("line_no"), F.col("amount").cast("decimal(18,4)").alias("amount"),
    )
    received = payments.where(F.col("due_date") < as_of).select(
        "customer_id", F.col("due_date").alias("entry_date"), F.lit("receipt").alias("kind"), F.col("receipt_id").alias("doc_id"),
        F.col("instalment_no").alias("line_no"), (-F.col("amount")).cast("decimal(18,4)").alias("amount"),
    )
    # Invoices come before receipts of the same day, as their names do.
    order = [F.col(c).asc() for c in ("entry_date", "kind", "doc_id", "line_no")]
    rows = running(issued.unionByName(received), ["customer_id"], order, sums={"entry_no": F.lit(1).cast("long"), "balance": F.col("amount")})
    return rows.select(
        "customer_id", "entry_no", "entry_date", "kind", "doc_id", "line_no", "amount", F.col("balance").cast("decimal(18,4)").alias("balance")
    )


def group_exposure(parties: DataFrame, receivables: DataFrame) -> DataFrame:
    """Debt, credit limit and insurance per group of customers tied by parent links, up or down.

    A parent that is 0, the customer itself or no customer ties nobody.
    """
    members = parties.where(norm_text(F.col("kind")) == "customer")
    ids = members.select(F.col("party_id").alias("_parent"))
    links = members.join(ids, F.col("parent_id") == F.col("_parent"), "left")
    groups = tied_groups(links.select(F.col("party_id").alias("id"), F.coalesce("_parent", "party_id").alias("parent_id")))
    debt = receivables.groupBy("customer_id").agg(F.sum("open_amount").alias("debt"))
    rows = members.join(groups, F.col("party_id") == F.col("id")).join(debt, F.col("party_id") == F.col("customer_id"), "left")
    amounts = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,4)").alias(c) for c in ("debt", "credit_limit", "insured_amount")]
    sums = rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("customers"), *amounts)
    return sums.withColumn("headroom", (F.col("credit_limit") - F.col("debt")).cast("decimal(18,4)"))
