"""Loading and handing over: cells that don't fit, ordered files, names that switch in one step, late arrivals."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.tables import day, table, write_extract
from tradelens import jobs
from tradelens.sources import mart
from tradelens.sources.extracts import read_ordered, write_ordered
from tradelens.streaming import billing


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_load_report_counts_and_keeps_misfits(spark):
    base, out = folder(), folder()
    lines = [{"line_id": i, "delivery_date": t} for i, t in enumerate([" 20230228 ", "20230230", "00000617", "00000000", " ", None, "2023"])]
    loads = [{"message_id": i, "load_date": t} for i, t in enumerate(["02282023", "00000617", "06170000", "0"])]
    write_extract(spark, base, {"invoice_lines": lines, "weighbridge_messages": loads})
    got = {(r.table_name, r.column_name): tuple(r[2:]) for r in jobs.load_report(spark, base, out=out).collect()}
    assert got["invoice_lines", "delivery_date"] == (7, 3, 3)
    assert got["weighbridge_messages", "load_date"] == (4, 1, 2)
    assert got["invoice_lines", "line_id"] == (7, 0, 0) and got["targets", "percent"] == (0, 0, 0)
    kept = mart.read_published(spark, out, "rejected_cells").collect()
    assert {(r.table_name, r.column_name, r.first_column, r.raw) for r in kept} == {
        ("invoice_lines", "delivery_date", "1", '{"cell":"20230230"}'), ("invoice_lines", "delivery_date", "2", '{"cell":"00000617"}'),
        ("invoice_lines", "delivery_date", "6", '{"cell":"2023"}'), ("weighbridge_messages", "load_date", "1", '{"cell":"00000617"}'),
        ("weighbridge_messages", "load_date", "2", '{"cell":"06170000"}'),
    }


def test_cells_that_lose_their_type(spark):
    from tradelens.sources.loading import table_counts

    # Made-up rows whose ids and lists came as text.
    rows = spark.createDataFrame([("12", ["1", "x"]), ("twelve", ["2"]), (None, [])], "delivery_id string, order_ids array<string>")
    counts, lost = table_counts(rows, "deliveries")
    assert rows.agg(*counts).first().asDict() == {
        "cells": 3, "delivery_id:empty": 1, "delivery_id:rejected": 1, "order_ids:empty": 0, "order_ids:rejected": 1
    }
    assert [[x.column_name for x in r[0]] for r in rows.select(lost).collect()] == [["order_ids"], ["delivery_id"], []]


def test_ordered_files_can_be_skipped(spark, many_tasks):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000 % 50).alias("a"), (F.col("id") * 7919 % 5000).alias("b"))
    path = write_ordered(rows, ["a", "b"], folder(), "made_up")
    got = read_ordered(spark, path).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 5001))
    assert [(r.a, r.b) for r in got] == sorted((i % 50, i) for i in range(5000))
    ranges = spark.read.parquet(f"{path}/ranges").orderBy("number").collect()
    assert len(ranges) > 3 and sum(r.row_count for r in ranges) == 5000
    assert all(x.last_key < y.first_key for x, y in zip(ranges, ranges[1:]))
    part = read_ordered(spark, path, first=(10,), last=(11,))
    assert len(part.inputFiles()) < len(ranges)
    assert sorted(part.collect()) == [r for r in got if r.a in (10, 11)]
    assert read_ordered(spark, path, first=(99,)).collect() == []


def test_a_name_reads_one_complete_version(spark):
    out = folder()
    for n in (10, 20):
        mart.publish(spark.range(n), out, "numbers")
        mart.point_to_latest(spark, out, ["numbers"], "made_up_mart")
        assert spark.table("made_up_mart.numbers").count() == n
    with pytest.raises(Exception):
        # A refresh that stops while it writes.
        mart.publish(spark.range(30).select(F.raise_error(F.lit("stopped")).alias("id")), out, "numbers")
    assert spark.table("made_up_mart.numbers").count() == mart.read_published(spark, out, "numbers").count() == 20


def test_billing_goes_on_after_a_stop_whatever_comes_first(spark):
    source, sink = folder(), folder()
    sale = {"action_code": 1, "status": 2, "receiver_id": 5, "item_id": 7, "tons": 10}

    def arrive(table_name, rows, part):
        table(spark, table_name, rows).write.parquet(f"{source}/{table_name}/{part}")
        files = (f"{source}/{t}/*" for t in ("deliveries", "invoice_lines"))
        query = billing.start_billing_lag(spark, *files, f"{sink}/changes", f"{sink}/checkpoint", available_now=True)
        query.awaitTermination()
        return {r.delivery_id: r.days for r in billing.billing_lag(spark.read.parquet(f"{sink}/changes")).collect()}

    table(spark, "deliveries", [sale | {"delivery_id": 1, "delivery_date": day("2026-05-03")}] * 2).write.parquet(f"{source}/deliveries/0")
    late = {"delivery_id": 1, "is_draft": False, "issue_date": day("2026-06-01")}
    assert arrive("invoice_lines", [late, late | {"is_draft": True, "issue_date": day("2026-05-01")}], 1) == {1: 29}
    # An earlier invoice arrives later, and one for a delivery not seen yet.
    assert arrive("invoice_lines", [late | {"issue_date": day("2026-05-10")}, late | {"delivery_id": 2}], 2) == {1: 7}
    more = [sale | {"delivery_id": 2, "delivery_date": day("2019-06-02")}, sale | {"delivery_id": 3, "delivery_date": day("2026-06-02"), "status": 9}]
    assert arrive("deliveries", [*more, sale | {"delivery_id": 4, "delivery_date": day("2026-06-02")}], 3) == {1: 7, 2: 2556, 4: None}
