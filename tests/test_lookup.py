"""Left joins with hot or missing keys, and the queries built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.tables import  table
from tradelens.operators.links import classify_deliveries
from tradelens.operators.lookup import broadcast_if_short, join_spread


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_without_a_key_are_spread(spark, many_tasks):
    left = spark.range(4000).select("id", F.when(F.col("id") % 10 == 0, F.col("id") % 70).alias("k"))
    right = spark.range(0, 4000).select(F.col("id").alias("r"), (F.col("id") * 2).alias("twice")).where("r != 20")
    got = join_spread(left, right.hint("merge"), F.col("k"), "r", spread="id")
    want = {(i, None if i % 10 or i % 70 == 20 else i % 70 * 2) for i in range(4000)}
    assert {(r.id, r.twice) for r in got.collect()} == want
    sizes = [r["count"] for r in got.where("k is null").groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 4 and max(sizes) < 1000


def test_only_short_tables_are_broadcast(spark):
    assert "ResolvedHint" in (hinted := broadcast_if_short(spark.range(10), rows=10)._jdf.queryExecution().analyzed().toString()), hinted
    assert "ResolvedHint" not in broadcast_if_short(spark.range(11), rows=10)._jdf.queryExecution().analyzed().toString()


def test_classification_needs_no_receiver_of_priced_deliveries(spark):
    parties = table(spark, "parties", [
        {"party_id": 1, "kind": " Warehouse", "activity": "Port"},
        {"party_id": 2, "kind": "Customer", "activity": "Storage "},
        {"party_id": 3, "kind": "Warehouse", "activity": None},
    ])
    # Delivery 2 has the number of a party, which must not count as its receiver.
    deliveries = table(spark, "deliveries", [
        {"delivery_id": 1, "sender_id": 1, "receiver_id": 2, "price": 5},
        {"delivery_id": 2, "sender_id": 2, "receiver_id": None, "price": 0},
        {"delivery_id": 3, "sender_id": 3, "receiver_id": 2, "price": None},
        {"delivery_id": 4, "sender_id": None, "receiver_id": 9, "price": 0},
    ])
    got = {tuple(r) for r in classify_deliveries(deliveries, parties).select("delivery_id", "kind", "transaction_type").collect()}
    assert got == {(1, "Sales", "Port"), (2, None, "Swap"), (3, "Storage", None), (4, None, "Swap")}
