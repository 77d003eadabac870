"""Groups of customers, and the chances of being paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.tables import day, table
from tradelens import jobs
from tradelens.config import Settings
from tradelens.operators.groups import tied_groups
from tradelens.plans import receivables as RC


def test_groups_follow_long_chains_and_loops(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)] + [(1300, 1300)]
    loop = [(50, 51), (51, 52), (52, 50), (40, 51), (90, 40)]
    star = [(7, 7), (8, 7), (5, 7), (6, 5)]
    got = {r.id: r.group_id for r in tied_groups(spark.createDataFrame(chain + loop + star + [(1, 1)], "id long, parent_id long")).collect()}
    assert got == {i: 1000 for i in range(1000, 1301)} | {i: 40 for i in (50, 51, 52, 40, 90)} | {i: 5 for i in (7, 8, 5, 6)} | {1: 1}
    assert tied_groups(spark.createDataFrame([], "id long, parent_id long")).collect() == []


def test_group_exposure(spark):
    parties = table(spark, "parties", [
        {"party_id": 5, "kind": "customer", "parent_id": 9, "credit_limit": 100, "insured_amount": 1},
        {"party_id": 9, "kind": "Customer ", "parent_id": 7, "credit_limit": None},
        {"party_id": 7, "kind": "customer", "parent_id": 0, "credit_limit": 50, "insured_amount": 2},
        {"party_id": 8, "kind": "customer", "parent_id": 7},
        {"party_id": 20, "kind": "customer", "parent_id": 30, "credit_limit": 10},
        {"party_id": 30, "kind": "supplier", "parent_id": 0, "credit_limit": 999},
    ])
    debts = spark.createDataFrame([(5, 30.0), (5, 15.0), (8, 200.0), (30, 7.0)], "customer_id long, open_amount double")
    got = {r.group_id: tuple(map(float, r[1:])) for r in RC.group_exposure(parties, debts).collect()}
    assert got == {5: (4, 245, 150, 3, -95), 20: (1, 0, 10, 0, 10)}


def test_chances_beat_the_overall_share(spark, data_dir):
    for as_of in (dt.date(2026, 6, 30), dt.date(2026, 9, 30)):
        got = jobs.collection_chances(spark, f"{data_dir}/sf0.01", Settings(as_of=as_of))
        came = spark.read.parquet(f"{data_dir}/sf0.01/payments.parquet")
        came = came.where(F.col("due_date").between(as_of, as_of + dt.timedelta(89))).select("invoice_id").distinct().withColumn("came", F.lit(1.0))
        rows = got.join(came, "invoice_id", "left").select("pay_chance", F.coalesce("came", F.lit(0.0)).alias("came")).collect()
        assert len(rows) > 1000 and all(0 <= r.pay_chance <= 1 for r in rows)
        share = sum(r.came for r in rows) / len(rows)
        error = sum((r.pay_chance - r.came) ** 2 for r in rows)
        assert error <= 0.6 * sum((share - r.came) ** 2 for r in rows)
