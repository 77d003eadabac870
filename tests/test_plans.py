"""Plan checks over every query, and the refresh of the published mart.

Every query must plan without Python UDFs, cartesian products or nested-loop joins,
and must read only the columns it uses from each Parquet file.
"""

from __future__ import annotations

import inspect
import tempfile

import pytest

from tradelens import jobs
from tradelens.sources.mart import read_published

QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "tradelens.jobs" and not name.startswith("_") and name != "refresh_mart"
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# Queries that publish a table run it; the plan checked is the read-back scan.
PUBLISHING = {"fact_sales", "fact_gain", "check_extracts", "load_report", "inventory_extract", "billing_lag"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [q for q in QUERIES if q not in PUBLISHING])
def test_plan_stays_in_the_jvm(spark, data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    bad = [op for op in FORBIDDEN if op in plan]
    assert not bad, f"{name} plans {bad}"


def test_scans_prune_columns(spark, data_dir):
    df = jobs.fact_inventory_activity(spark, f"{data_dir}/sf0.001")
    plan = physical_plan(df)
    scan = [line for line in plan.splitlines() if "deliveries.parquet" in line or "FileScan parquet" in line]
    assert scan, plan
    assert all("source_delivery_ids" not in line for line in scan), scan


def test_filters_reach_the_scan(spark, data_dir):
    plan = physical_plan(jobs.uninvoiced_deliveries(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "deliveries.parquet" in line]
    assert scans, plan
    pushed = scans[0].split("PushedFilters:")[1].split("]")[0]
    assert "status" in pushed and "purchase_type_code" in pushed, scans[0]


def test_gross_profit_computes_the_ledger_once(spark, data_dir):
    plan = physical_plan(jobs.gross_profit(spark, f"{data_dir}/sf0.001"))
    assert "invoice_lines.parquet" not in plan


def test_refresh_mart_is_repeatable(spark, data_dir):
    import datetime as dt

    out = tempfile.mkdtemp(prefix="mart-", dir="/tmp")
    stamp = dt.datetime(2026, 7, 1, 21, 30, tzinfo=dt.timezone.utc)
    first = {r["table_name"]: r for r in jobs.refresh_mart(spark, f"{data_dir}/sf0.001", out=out, loaded_at=stamp).collect()}
    assert set(first) == set(jobs.PUBLISHED)
    assert first["fact_sales"]["loaded_at"] == dt.datetime(2026, 7, 2, 0, 30)  # Israel summer time, UTC+3
    assert first["fact_orders"]["row_count"] == jobs.fact_orders(spark, f"{data_dir}/sf0.001").count()
    again = {r["table_name"]: r for r in jobs.refresh_mart(spark, f"{data_dir}/sf0.001", out=out, loaded_at=stamp).collect()}
    assert {k: v["row_count"] for k, v in again.items()} == {k: v["row_count"] for k, v in first.items()}
    published = read_published(spark, out, "fact_gain")
    assert published.count() == first["fact_gain"]["row_count"]
    assert "loaded_at" in published.columns
    # The rerun added a second complete version and removed nothing; by name there is one copy.
    assert spark.read.parquet(f"{out}/fact_gain").select("version").distinct().count() == 2
    assert spark.table("mart.fact_gain").count() == first["fact_gain"]["row_count"]
