"""Running totals over groups that span tasks, and what is built on them."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.tables import D, day, table
from tradelens.config import Settings
from tradelens.operators.running import running
from tradelens.plans import allocation as AL
from tradelens.plans import receivables as RC


def test_a_hot_group_is_spread_and_adds_up(spark, many_tasks):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 2, 7, 7, 7, 7, 7]), i, rng.choice([None, 1, 5, -3])) for i in range(4000)]
    df = spark.createDataFrame(rows, "item int, place int, tons int").repartition(5)
    seen = F.when(F.col("tons").isNotNull(), F.struct("place", "tons"))
    got = running(df, ["item"], [F.col("place").asc()], sums={"total": F.col("tons"), "n": F.lit(1)}, latest={"last": seen})
    parts = df.repartitionByRange("item", "place").where("item = 7").select(F.spark_partition_id()).distinct().count()
    assert parts > 3  # the hot item's rows are dealt to several tasks
    totals, counts, last, want = {}, {}, {}, {}
    for item, place, tons in rows:
        totals[item] = totals.get(item, 0) + (tons or 0)
        counts[item] = counts.get(item, 0) + 1
        last[item] = last.get(item) if tons is None else (place, tons)
        want[place] = (item, tons, totals[item], counts[item], last[item])
    assert {r.place: (r.item, r.tons, r.total, r.n, r.last and tuple(r.last)) for r in got.collect()} == want


def test_running_values_of_no_rows(spark):
    df = spark.createDataFrame([], "item int, tons int")
    assert running(df, ["item"], [F.col("tons").asc()], sums={"total": F.col("tons")}).collect() == []


def covered(spark, orders, supply):
    """Rows (order_id, source, location_id, purchase_id, tons) for made-up orders (id, item, due, tons) and lots."""
    orders = spark.createDataFrame([(o, i, d and day(d), D(t)) for o, i, d, t in orders], "order_id long, item_id long, supply_date date, tons decimal(18,4)")
    lots = [(i, "purchase" if p else "stock", loc, p, p and 1, d and day(d), D(t)) for i, loc, p, d, t in supply]
    lots = spark.createDataFrame(lots, "item_id long, source string, location_id long, purchase_id long, line_id long, due date, tons decimal(18,4)")
    return {(r.order_id, r.source, r.location_id, r.purchase_id, float(r.tons)) for r in AL.allocate(orders, lots).collect()}


def test_orders_take_stock_first_then_purchases(spark):
    orders = [(1, 5, "2026-01-01", 60), (2, 5, "2026-01-02", 50), (3, 6, None, 7), (4, 8, "2026-01-01", 5), (5, 8, None, 5)]
    supply = [(5, 943, None, None, 80), (5, None, 77, "2025-01-01", 20), (7, 943, None, None, 9), (8, 943, None, None, 5), (8, 944, None, None, 5)]
    assert covered(spark, orders, supply) == {
        (1, "stock", 943, None, 60.0), (2, "stock", 943, None, 20.0), (2, "purchase", None, 77, 20.0), (2, "none", None, None, 10.0),
        (3, "none", None, None, 7.0), (4, "stock", 943, None, 5.0), (5, "stock", 944, None, 5.0),
    }


def test_no_lot_is_used_twice_and_orders_add_up(spark, many_tasks):
    rng = random.Random(8)
    orders = [(i, rng.choice([1, 1, 1, 2]), f"2026-01-{rng.randrange(1, 29):02}", rng.randrange(1, 90)) for i in range(900)]
    supply = [(rng.choice([1, 1, 2]), i, None, None, rng.randrange(1, 200)) for i in range(200)]
    got = covered(spark, orders, supply)
    for order, _, _, tons in orders:
        assert sum(r[4] for r in got if r[0] == order) == tons
    for _, location, _, _, tons in supply:
        assert sum(r[4] for r in got if r[2] == location) <= tons
    assert any(r[1] == "none" for r in got) or sum(s[4] for s in supply) >= sum(o[3] for o in orders)


def test_account_statement(spark):
    invoices = spark.createDataFrame(
        [(1, 9, day("2026-01-05"), Decimal(300)), (2, 9, day("2027-01-01"), Decimal(1))], "invoice_id long, customer_id long, issue_date date, amount decimal(18,4)"
    )
    # An advance without an invoice counts; a cheque due on as_of doesn't yet.
    payments = table(spark, "payments", [
        {"receipt_id": 5, "instalment_no": 1, "customer_id": 9, "invoice_id": 1, "due_date": day("2026-01-05"), "amount": 100},
        {"receipt_id": 6, "instalment_no": 1, "customer_id": 9, "due_date": day("2026-02-01"), "amount": 250},
        {"receipt_id": 6, "instalment_no": 2, "customer_id": 9, "due_date": day("2026-12-31"), "amount": 999},
    ])
    got = RC.account_statement(invoices, payments, Settings()).orderBy("entry_no").collect()
    assert [(r.entry_no, r.kind, r.doc_id, float(r.balance)) for r in got] == [(1, "invoice", 1, 300), (2, "receipt", 5, 200), (3, "receipt", 6, -50)]
