"""The chance that an open invoice sees a payment in the coming 90 days, learned from the past.

The book of open invoices is taken again as it stood on earlier days, with nothing known then that
came later, and each invoice is followed for 90 days.  Invoices in the same state, by how late
they were, whether part was paid and whether a cheque was waiting, show how often money came.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.plans.receivables import apply_receipts
from tradelens.sources.mart import materialize

HORIZON = 90  # days
LOOKS_BACK = (90, 150, 210, 270, 330, 390)  # days before as_of on which the book is taken again
STEP, EARLIEST, LATEST = 15, -6, 24  # days of a lateness class, and the first and last class
PRIOR = 10  # invoices of the wider state that each state takes in
STATE = ["cheque", "part_paid", "lateness"]


def due_within(day: dt.date) -> Column:
    return F.col("due_date").between(day, day + dt.timedelta(HORIZON - 1))


def open_invoices(invoices: DataFrame, payments: DataFrame, day: dt.date, settings: Settings = DEFAULT) -> DataFrame:
    """Invoices open on ``day`` with their open amount and state, as far as known then."""
    known = payments.where(F.col("issue_date") <= F.lit(day))
    paid = apply_receipts(known, replace(settings, as_of=day)).groupBy("invoice_id").agg(
        F.sum("applied").alias("paid"), F.bool_or(due_within(day)).alias("cheque")
    )
    rows = invoices.where(F.col("issue_date") <= F.lit(day)).join(paid, "invoice_id", "left")
    rows = rows.withColumn("open_amount", (F.col("amount") - F.coalesce("paid", F.lit(0))).cast("decimal(18,4)")).where("open_amount >= 0.5")
    late = F.floor(F.datediff(F.lit(day), F.coalesce("due_date", "issue_date")) / STEP)
    return rows.select(
        "invoice_id", "customer_id", "open_amount",
        F.coalesce("cheque", F.lit(False)).alias("cheque"),
        F.coalesce(F.col("paid") > 0, F.lit(False)).alias("part_paid"),
        F.greatest(F.least(late, F.lit(LATEST)), F.lit(EARLIEST)).alias("lateness"),
    )


def past_outcomes(invoices: DataFrame, payments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Numbers of invoices by state on earlier days, and of those that saw a payment fall due in the 90 days from then."""
    parts = []
    for back in LOOKS_BACK:
        day = settings.as_of - dt.timedelta(back)
        came = payments.where(due_within(day) & (F.col("issue_date") <= F.lit(settings.as_of))).select("invoice_id").distinct()
        came = came.withColumn("came", F.lit(1))
        states = open_invoices(invoices, payments, day, settings).join(came, "invoice_id", "left")
        parts.append(states.groupBy(*STATE).agg(F.count(F.lit(1)).alias("n"), F.count("came").alias("came")))
    return reduce(DataFrame.unionByName, parts).groupBy(*STATE).agg(F.sum("n").alias("n"), F.sum("came").alias("came"))


def collection_chances(invoices: DataFrame, payments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Open invoices on as_of with the chance of a payment within 90 days and the amount to expect.

    A state seldom seen before leans on all invoices with the same cheque state, and those on all.
    """
    # A few hundred states at most, whatever the number of invoices.
    past = materialize(past_outcomes(invoices, payments, settings))
    total = past.agg(F.coalesce(F.sum("came") / F.sum("n"), F.lit(0.0)).alias("share"))
    share = total.scalar()
    wide = past.groupBy("cheque").agg(((F.sum("came") + PRIOR * share) / (F.sum("n") + PRIOR)).alias("wide"))
    rates = past.join(F.broadcast(wide), "cheque").select(*STATE, ((F.col("came") + PRIOR * F.col("wide")) / (F.col("n") + PRIOR)).alias("rate"))
    rows = open_invoices(invoices, payments, settings.as_of, settings)
    rows = rows.join(F.broadcast(rates), STATE, "left").join(F.broadcast(wide), "cheque", "left")
    rows = rows.withColumn("pay_chance", F.coalesce("rate", "wide", share).cast("double"))
    return rows.select(
        "invoice_id", "customer_id", "open_amount", "pay_chance", (F.col("pay_chance") * F.col("open_amount").cast("double")).alias("expected_amount")
    )
