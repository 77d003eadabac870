"""Each query with an SQL statement of its result matches DuckDB over the same raw files.

The extracts are the smallest scale and the odd copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

import tempfile

from tests.compare import assert_same_large, assert_same_rows, duckdb_rows
from tradelens import jobs
from tradelens.plans.oracle import oracle_queries

# Columns identifying a row of each result, used to line up the two sides.
KEYS = {
    "fill_fx_rates": ["rate_date"],
    "convert_currency": ["delivery_id"],
    "classify_deliveries": ["delivery_id"],
    "uninvoiced_deliveries": ["delivery_id"],
    "link_sales_to_purchases": ["delivery_id", "purchase_id"],
    "match_swaps": ["swap_delivery_id"],
    "tag_charges": ["line_id", "charge_code"],
    "latest_order_versions": ["order_id", "version_date", "day_version"],
    "normalize_dates": ["line_id"],
    "import_cost_lines": ["doc_id", "line_id"],
    "landed_cost": ["purchase_id"],
    "warehouse_month_price": ["item_id", "month"],
    "order_flat_basis": ["order_id", "version_date", "day_version"],
    "order_valuation": ["order_id", "version_date", "day_version"],
    "purchase_flat_basis": ["purchase_id", "line_id"],
    "purchase_valuation": ["purchase_id", "line_id"],
    "fact_inventory": ["snapshot_date", "location_id", "item_id"],
    "closing_balance": ["item_id", "location_id", "month"],
    "unpivot_quotes": ["item_id", "quote_date", "side", "delivery_month"],
    "dim_customers": ["customer_id"],
    "dim_suppliers": ["supplier_id"],
    "dim_warehouses": ["warehouse_id"],
    "bridge_order_delivery": ["order_id", "delivery_id"],
    "fact_inventory_activity": ["delivery_id", "movement_type"],
    "stock_flow": ["location_id", "item_id", "month"],
    "apply_receipts": ["invoice_id", "receipt_id", "instalment_no"],
    "customer_recency": ["customer_id"],
    "product_variety": ["customer_id"],
    "fact_orders": ["order_id", "version_date", "day_version"],
    "order_kpis": ["customer_id", "month"],
    "period_to_date": ["customer_id"],
    "month_strip": ["customer_id"],
    "price_contribution": ["customer_id"],
    "fact_sales": ["source", "line_id", "delivery_id"],
    "sales_kpis": ["customer_id", "month"],
    "warehouse_fees": ["customer_id", "year"],
    "warehouse_sales": ["delivery_id"],
    "direct_gain": ["delivery_id", "purchase_id", "revenue_usd"],
    "warehouse_gain": ["delivery_id"],
    "gain_summary": ["purchase_id"],
    "debt_history": ["month_end", "customer_id"],
    "credit_commitments": ["stage", "doc_id", "exposure_nis"],
    "invoice_settlement": ["stage", "doc_id", "line_no"],
    "fact_receivables": ["stage", "doc_id", "line_no"],
    "debt_aging": ["customer_id", "stage", "bucket"],
    "expected_cash_flow": ["day"],
    "fact_purchase_orders": ["purchase_id", "line_id"],
    "purchase_kpis": ["supplier_id", "month"],
    "fact_purchase_income": ["doc_id", "line_id"],
    "dim_items": ["item_id"],
    "dim_purchase_orders": ["purchase_id"],
    "bridge_delivery_purchase": ["delivery_id"],
    "fact_forward_prices": ["item_id", "quote_date", "delivery_date"],
    "market_price": ["item_id", "delivery_month"],
    "fact_targets": ["target_year", "customer_id", "item_id", "day"],
    "demand_rate": ["item_id"],
    "open_book": ["item_id", "month"],
    "stock_on_hand": ["item_id"],
    "customer_favourites": ["customer_id"],
    "top_customers": ["group_name", "rank"],
    "new_customers": ["customer_id"],
    "prior_period_change": ["customer_id"],
    "multi_year_compare": ["customer_id"],
    "trailing_baselines": ["day"],
    "target_attainment": ["customer_id", "item_id"],
    "rank_customers": ["parent_id"],
    "hierarchy_totals": ["level", "organisation", "parent_id", "article"],
    "swap_costs": ["month", "sender_id", "receiver_id", "item_id", "purchase_id"],
    "fact_purchase_expenses": ["part", "doc_id", "line_id", "purchase_id", "item_id", "value_date"],
    "expense_breakdown": ["purchase_id", "pnl_class"],
    "fact_gain": ["branch", "delivery_id", "purchase_id", "revenue_usd"],
    "customer_price_gap": ["customer_id", "item_id"],
    "credit_headroom": ["customer_id"],
    "customer_days": ["customer_id"],
    "terms_breach": ["customer_id"],
    "agent_bands": ["band"],
    "weighted_price": ["item_id", "month"],
    "price_volume_trend": ["item_id", "period_start"],
    "volume_by_basis": ["customer_id", "basis"],
    "reorder_candidates": ["customer_id"],
    "booking_gap": ["customer_id"],
    "demand_forecast": ["customer_id", "item_id", "offset"],
    "dormant_customers": ["customer_id"],
    "churn_score": ["customer_id"],
    "run_rate": ["customer_id"],
    "required_pace": ["customer_id", "item_id", "period"],
    "price_ladder": ["order_id", "running_tons"],
    "position_plan": ["item_id", "month"],
    "position_flat_basis": ["item_id", "month", "book"],
    "position_limits": ["group_name", "month"],
    "stock_cover": ["item_id"],
    "purchase_recommendation": ["item_id"],
    "fold_small_locations": ["location", "item_id"],
    "cross_sell_gaps": ["customer_id", "item_id"],
    "price_band_check": ["item_id", "order_date", "supply_month"],
    "restrict_to_agent": ["source", "line_id", "delivery_id"],
    "shortage_analysis": ["item_id", "year"],
    "mark_to_market": ["item_id", "month"],
    "projected_stock": ["item_id", "day"],
    "trend_indicator": ["customer_id"],
    "sales_share": ["customer_id"],
    "retained_customers": ["customer_id"],
    "inventory_days": ["item_id", "location_id"],
    "debt_by_days_margin": ["margin_days"],
    "custom_period_compare": ["customer_id"],
    "bridge_invoice_delivery": ["invoice_id", "line_id", "order_id"],
    "dim_ships": ["ship_id"],
    "customer_month_overview": ["customer_id", "month"],
    "net_movements": ["location_id", "item_id", "day"],
    "free_stock": ["location_id", "item_id"],
    "basis_at_futures": ["side", "doc_id", "line_id", "contract_month", "basis_tons", "premium"],
    "fading_customers": ["customer_id"],
    "seasonal_purchase_plan": ["item_id"],
    "holiday_compare": ["holiday_id", "day_offset"],
    "order_to_cash": ["order_id"],
    "check_extracts": ["table_name", "column_name"],
    "account_statement": ["customer_id", "entry_no"],
    "billing_lag": ["delivery_id"],
    "group_exposure": ["group_id"],
    "inventory_extract": ["position"],
    "purchase_doc_types": ["purchase_id"],
    "allocate_open_orders": ["order_id", "source", "location_id", "purchase_id", "line_id"],
    "compare_periods": ["period", "item_id"],
    "distinct_counts": ["period", "period_start", "level", "group_name", "item_id"],
    "rfm_scores": ["customer_id"],
    "supply_lead_times": ["order_id"],
}

EXTRACTS = ["sf0.001", "odd"]

# Results too large to compare row by row in Python; compared inside DuckDB instead.
LARGE = {"fact_forward_prices", "unpivot_quotes", "fact_targets"}


@pytest.mark.parametrize("extract", EXTRACTS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_duckdb(spark, data_dir, extract, name):
    folder = f"{data_dir}/{extract}"
    result = getattr(jobs, name)(spark, folder)
    if name in LARGE:
        assert_same_large(result, folder, oracle_queries()[name], tempfile.mkdtemp(prefix="cmp-", dir="/tmp"))
        return
    columns, expected = duckdb_rows(folder, oracle_queries()[name])
    assert set(result.columns) >= set(columns), f"missing columns {set(columns) - set(result.columns)}"
    assert_same_rows(result, columns, expected, tol=1e-4, key=KEYS.get(name))
