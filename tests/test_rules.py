"""Hand-built cases for the business rules, including the odd rows real extracts carry."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.tables import D, day, table
from tradelens.config import DEFAULT, Settings
from tradelens.functions import working_days_between
from tradelens.operators import links as L
from tradelens.operators import rates as R
from tradelens.operators import versions as V
from tradelens.plans import dims as DM
from tradelens.plans import distinct as DC
from tradelens.plans import documents as DO
from tradelens.plans import gain as G
from tradelens.plans import inventory as INV
from tradelens.plans import orders as O
from tradelens.plans import position as PO
from tradelens.plans import prices as PR
from tradelens.plans import purchases as PU
from tradelens.plans import receivables as RC
from tradelens.plans import sales as S
from tradelens.plans import targets as T
from tradelens.sources.raw import drop_repeated_rows


def rows(df, *cols, order=None):
    out = df.select(*cols)
    if order:
        out = out.orderBy(*order)
    return [tuple(r) for r in out.collect()]


def approx(a, b, tol=1e-6):
    return a is not None and abs(float(a) - float(b)) <= tol


def test_fill_fx_rates_carries_last_positive_rate(spark):
    rates = table(spark, "fx_rates", [
        {"rate_date": day("2024-01-01"), "usd_rate": 0, "eur_rate": None},
        {"rate_date": day("2024-01-02"), "usd_rate": 3.5, "eur_rate": 4.0},
        {"rate_date": day("2024-01-03"), "usd_rate": 0, "eur_rate": 0},
        {"rate_date": day("2024-01-04"), "usd_rate": None, "eur_rate": 4.1},
        {"rate_date": day("2024-01-06"), "usd_rate": 3.6, "eur_rate": None},
    ])
    got = rows(R.fill_fx_rates(rates), "rate_date", "usd_rate", "eur_rate", order=["rate_date"])
    assert [float(r[1]) for r in got] == [0.0, 3.5, 3.5, 3.5, 3.6]
    assert [float(r[2]) for r in got] == [0.0, 4.0, 4.0, 4.1, 4.1]
    assert day("2024-01-05") not in [r[0] for r in got]


def test_convert_currency_eur_example(spark):
    rates = table(spark, "fx_rates", [{"rate_date": day("2024-02-01"), "usd_rate": 3.2, "eur_rate": 4.0}])
    deliveries = table(spark, "deliveries", [
        {"delivery_id": 1, "delivery_date": day("2024-02-01"), "price": 10, "tons": 10, "currency": "Eur"},
        {"delivery_id": 2, "delivery_date": day("2024-02-01"), "price": 10, "tons": 10, "currency": None},
        {"delivery_id": 3, "delivery_date": day("2024-02-02"), "price": 10, "tons": 10, "currency": "$"},
    ])
    got = {r[0]: r[1:] for r in rows(R.convert_currency(deliveries, R.fill_fx_rates(rates)), "delivery_id", "value_usd", "value_nis")}
    assert float(got[1][0]) == 125.0 and float(got[1][1]) == 400.0
    assert float(got[2][0]) == 31.25 and float(got[2][1]) == 100.0
    assert got[3][0] is not None and got[3][1] is None  # USD stays USD; NIS needs the missing rate


def test_classify_deliveries_by_receiver_activity(spark):
    parties = table(spark, "parties", [
        {"party_id": 950, "name": "Shortage", "kind": "account", "activity": " Shortage "},
        {"party_id": 951, "name": "Storage", "kind": "account", "activity": "STORAGE"},
        {"party_id": 10, "name": "Mill", "kind": "customer", "activity": "feed mill"},
        {"party_id": 11, "name": "Nobody", "kind": "customer", "activity": None},
        {"party_id": 1144, "name": "WH", "kind": "warehouse", "activity": "supply location"},
    ])
    deliveries = table(spark, "deliveries", [
        {"delivery_id": 1, "sender_id": 1144, "receiver_id": 10, "price": 200},
        {"delivery_id": 2, "sender_id": 1144, "receiver_id": 950, "price": 0},
        {"delivery_id": 3, "sender_id": 1144, "receiver_id": 951, "price": None},
        {"delivery_id": 4, "sender_id": 77, "receiver_id": 10, "price": 0},
        {"delivery_id": 5, "sender_id": 77, "receiver_id": 11, "price": 0},
        {"delivery_id": 6, "sender_id": 77, "receiver_id": 999, "price": 0},
    ])
    got = dict((r[0], (r[1], r[2])) for r in rows(L.classify_deliveries(deliveries, parties), "delivery_id", "kind", "transaction_type"))
    assert got[1] == ("Sales", "supply location")
    assert got[2] == ("Shortage", "supply location")
    assert got[3][0] == "Storage"
    assert got[4] == ("Swap", "Swap")
    assert got[5][0] is None and got[6][0] is None


def test_tag_charges_keywords_case_and_spacing(spark):
    # Invoice texts made up for the test.
    lines = table(spark, "invoice_lines", [
        {"line_id": 1, "invoice_id": 9, "item_id": 0, "text": "Interest and FREIGHT"},
        {"line_id": 2, "invoice_id": 9, "item_id": 0, "text": "fx\t  Difference"},
        {"line_id": 3, "invoice_id": 9, "item_id": 0, "text": "fréight"},
        {"line_id": 4, "invoice_id": 9, "item_id": 1100, "text": "interest"},
        {"line_id": 5, "invoice_id": 9, "item_id": 0, "text": "Exchange rate   difference and fx difference"},
    ])
    got = sorted(rows(L.tag_charges(lines), "line_id", "charge_code"))
    assert got == [(1, 9990), (1, 9991), (2, 9992), (5, 9992)]


def test_match_swaps_counts_calendar_months_across_years(spark):
    deliveries = table(spark, "deliveries", [
        {"delivery_id": 100, "delivery_date": day("2025-01-10"), "sender_id": 1144, "receiver_id": 150000,
         "item_id": 1100, "price": 0, "action_code": 6},
        {"delivery_id": 1, "delivery_date": day("2024-12-31"), "receiver_id": 1144, "item_id": 1100, "action_code": 2},
        {"delivery_id": 2, "delivery_date": day("2024-12-31"), "receiver_id": 1144, "item_id": 1100, "action_code": 10},
        {"delivery_id": 3, "delivery_date": day("2024-09-30"), "receiver_id": 1144, "item_id": 1100, "action_code": 2},
        {"delivery_id": 4, "delivery_date": day("2025-02-01"), "receiver_id": 1144, "item_id": 1100, "action_code": 2},
        {"delivery_id": 5, "delivery_date": day("2025-01-05"), "receiver_id": 1144, "item_id": 1200, "action_code": 2},
    ])
    got = rows(L.match_swaps(deliveries), "swap_delivery_id", "purchase_delivery_id", "months_back")
    assert got == [(100, 2, 1)]


def test_match_swaps_window_edge_is_three_months(spark):
    deliveries = table(spark, "deliveries", [
        {"delivery_id": 100, "delivery_date": day("2025-01-01"), "sender_id": 1144, "item_id": 1, "price": 0, "action_code": 7},
        {"delivery_id": 1, "delivery_date": day("2024-10-01"), "receiver_id": 1144, "item_id": 1, "action_code": 2},
    ])
    assert rows(L.match_swaps(deliveries), "purchase_delivery_id", "months_back") == [(1, 3)]


def test_latest_order_versions_keeps_ties_and_drops_repeats(spark):
    orders = table(spark, "trade_orders", [
        {"order_id": 1, "version_date": day("2024-01-01"), "day_version": 1, "price": 100},
        {"order_id": 1, "version_date": day("2024-01-02"), "day_version": 1, "price": 110},
        {"order_id": 1, "version_date": day("2024-01-02"), "day_version": 1, "price": 111},
        {"order_id": 1, "version_date": day("2024-01-02"), "day_version": 1, "price": 111},
        {"order_id": 2, "version_date": day("2024-01-02"), "day_version": 3, "price": 5},
        {"order_id": 2, "version_date": day("2024-01-02"), "day_version": 2, "price": 6},
    ])
    got = sorted(rows(V.latest_order_versions(orders), "order_id", "price"))
    assert got == [(1, D("110.0000")), (1, D("111.0000")), (2, D("5.0000"))]


def test_normalize_dates_fallbacks(spark):
    lines = table(spark, "invoice_lines", [
        {"line_id": 1, "invoice_id": 1, "issue_date": day("2024-05-20"), "delivery_date": " 20240503 "},
        {"line_id": 2, "invoice_id": 1, "issue_date": day("2024-05-20"), "delivery_date": "20240501"},
        {"line_id": 3, "invoice_id": 1, "issue_date": day("2024-05-20"), "delivery_date": "00000000"},
        {"line_id": 4, "invoice_id": 1, "issue_date": day("2024-05-20"), "delivery_date": ""},
        {"line_id": 5, "invoice_id": 1, "issue_date": day("2024-05-20"), "delivery_date": "20240231"},
        {"line_id": 6, "invoice_id": 2, "issue_date": day("2024-06-01"), "delivery_date": None},
        {"line_id": 7, "invoice_id": 2, "issue_date": day("2024-06-01"), "delivery_date": "00001231"},
    ])
    got = {r[0]: (r[1], r[2], r[3]) for r in rows(S.normalize_dates(lines), "line_id", "delivery_date", "month", "date_source")}
    assert got[1] == (day("2024-05-03"), day("2024-05-01"), "parsed")
    assert got[3] == (day("2024-05-20"), day("2024-05-01"), "year0")
    assert got[4][0] == day("2024-05-01") and got[4][2] == "invoice_first"
    assert got[5][2] == "invoice_first"
    assert got[6] == (day("2024-06-01"), day("2024-06-01"), "issue")
    assert got[7][2] == "year0"


def test_landed_cost_example(spark):
    rates = R.fill_fx_rates(table(spark, "fx_rates", [{"rate_date": day("2024-03-01"), "usd_rate": 3.5, "eur_rate": 4.0}]))
    purchases = table(spark, "purchase_lines", [
        {"purchase_id": 2000001, "line_id": 1, "received_tons": 1000, "original_tons": 1200, "item_id": 1100},
    ])
    common = {"doc_kind": "cost", "purchase_id": 2000001, "doc_date": day("2024-03-01"), "currency": "$", "units": 1}
    expenses = table(spark, "expense_lines", [
        {**common, "doc_id": 1, "line_id": 1, "purchase_line": 1, "service_code": 0, "pnl_code": 1010, "units": 1000, "price": 200,
         "value_date": day("2024-03-05")},
        {**common, "doc_id": 2, "line_id": 1, "service_code": 4, "pnl_code": 3000, "price": 10000},
        {**common, "doc_id": 3, "line_id": 1, "service_code": 7, "pnl_code": 1201, "price": 2000},
        {**common, "doc_id": 4, "line_id": 1, "service_code": 8, "pnl_code": 2270, "price": 8000},
        {**common, "doc_id": 5, "line_id": 1, "service_code": 9, "pnl_code": 1111, "price": 500},
        {**common, "doc_id": 6, "line_id": 1, "service_code": 14, "pnl_code": 1201, "price": 99999},
    ])
    cost_lines = PU.import_cost_lines(expenses, purchases, rates)
    got = PU.landed_cost(cost_lines).collect()[0].asDict()
    assert float(got["goods_tons"]) == 1000
    assert float(got["cif"]) == 210 and float(got["fot"]) == 220
    assert float(got["shortage"]) == 0.5 and float(got["demurrage"]) == 2.0
    assert float(got["discharge_total"]) == 8000
    assert got["value_date"] == day("2024-03-05")
    classes = dict(rows(cost_lines, "doc_id", "pnl_class"))
    assert classes == {1: "goods", 2: "goods", 3: "demurrage", 4: "discharge", 5: "shortage"}


def test_import_cost_lines_rates_and_value_dates(spark):
    rates = R.fill_fx_rates(table(spark, "fx_rates", [{"rate_date": day("2024-03-01"), "usd_rate": 4.0, "eur_rate": 5.0}]))
    purchases = table(spark, "purchase_lines", [{"purchase_id": 2000001, "line_id": 1, "received_tons": None, "original_tons": 50}])
    base = {"doc_kind": "cost", "doc_date": day("2024-03-01"), "units": 2, "price": 100}
    expenses = table(spark, "expense_lines", [
        {**base, "doc_id": 1, "line_id": 1, "purchase_id": 2000001, "purchase_line": 1, "service_code": 0, "pnl_code": 1010,
         "currency": "NIS", "doc_rate": 3.2, "value_date": day("2024-04-01")},
        {**base, "doc_id": 2, "line_id": 1, "purchase_id": 2000001, "service_code": 5, "pnl_code": None, "currency": "Eur",
         "doc_rate": 4.8},
        {**base, "doc_id": 3, "line_id": 1, "purchase_id": None, "service_code": 3, "pnl_code": None, "currency": "Eur",
         "doc_rate": None},
        {**base, "doc_id": 3, "line_id": 1, "purchase_id": None, "service_code": 3, "pnl_code": None, "currency": "Eur",
         "doc_rate": None},
    ])
    got = {r[0]: r[1:] for r in rows(
        PU.import_cost_lines(expenses.dropDuplicates(["doc_id", "line_id"]), purchases, rates),
        "doc_id", "pnl_class", "tons", "amount_usd", "value_date")}
    assert got[1][0] == "goods" and float(got[1][1]) == 50 and float(got[1][2]) == 62.5
    assert got[2][0] == "goods" and float(got[2][1]) == 0 and float(got[2][2]) == 240.0
    assert got[2][3] == day("2024-04-01")
    assert got[3][0] == "none" and float(got[3][2]) == 250.0 and got[3][3] == day("2024-03-01")


def _orders(spark, rows_):
    base = {"version_date": day("2024-01-01"), "day_version": 1, "order_date": day("2024-01-01"), "receiver_id": 10,
            "sender_id": 1144, "item_id": 1100, "supplied_tons": 0, "currency": "$", "action_code": 1, "deal_type_id": 1,
            "closed_contracts": 0, "cf_price": 0, "fot_price": 0}
    return table(spark, "trade_orders", [{**base, **r} for r in rows_])


def test_order_flat_basis_and_valuation_examples(spark):
    orders = _orders(spark, [
        {"order_id": 1, "tons": 1000, "contract_tons": 125, "closed_contracts": 2, "deal_type_id": 2, "status": 1,
         "premium": 5, "closed_price": 210, "provisional_price": 200, "price": 999},
        {"order_id": 2, "tons": 60, "contract_tons": 125, "closed_contracts": 0, "deal_type_id": 2, "status": 2,
         "supplied_tons": 20, "premium": 0, "price": 100},
        {"order_id": 3, "tons": 100, "supplied_tons": 130, "status": 4, "price": 100},
        {"order_id": 4, "tons": 100, "supplied_tons": 30, "status": 5, "price": 100},
        {"order_id": 5, "tons": 100, "status": 1, "price": None},
    ])
    fb = O.order_flat_basis(orders)
    got = {r[0]: (float(r[1]), float(r[2])) for r in rows(fb, "order_id", "flat_tons", "basis_tons")}
    assert got[1] == (250.0, 750.0)
    assert got[2] == (0.0, 40.0)
    assert got[3] == (0.0, 0.0)
    assert got[4] == (70.0, 0.0)
    assert got[5] == (100.0, 0.0)
    values = dict(rows(O.order_valuation(fb), "order_id", "value"))
    assert float(values[1]) == 202500.0
    assert float(values[2]) == 6000.0
    assert values[5] is None


def test_purchase_flat_basis_and_valuation(spark):
    products = table(spark, "products", [{"item_id": 1100, "name": "Corn", "master_id": 0, "category": "Grain",
                                          "service_code": 0, "is_active": True, "contract_tons": 127}])
    lines = table(spark, "purchase_lines", [
        {"purchase_id": 1, "line_id": 1, "item_id": 1100, "status": 10, "total_contracts": 10, "open_contracts": 6,
         "in_process_contracts": 1, "closed_contracts": 3, "balance_tons": 999, "premium": 20, "closed_price": 200,
         "provisional_price": 190, "futures_price": 180, "original_tons": 1270, "total_amount": 1},
        {"purchase_id": 1, "line_id": 2, "item_id": 1100, "status": 40, "total_contracts": 10, "open_contracts": 6,
         "in_process_contracts": 1, "closed_contracts": 3, "balance_tons": 500, "premium": None, "total_amount": 100000,
         "original_tons": 1000},
        {"purchase_id": 1, "line_id": 3, "item_id": 1100, "status": 15, "total_contracts": 0, "balance_tons": 10,
         "premium": 0, "total_amount": 5, "original_tons": 0},
    ])
    fb = PU.purchase_flat_basis(lines, products)
    got = {r[0]: r[1:] for r in rows(fb, "line_id", "flat_tons", "basis_tons", "basis_share", "priced_average")}
    assert float(got[1][0]) == 381 and float(got[1][1]) == 762 and got[1][2] == pytest.approx(0.7) and float(got[1][3]) == 200
    assert float(got[2][0]) == 500 and float(got[2][1]) == 0 and got[2][2] == 0.0
    values = dict(rows(PU.purchase_valuation(fb), "line_id", "value"))
    assert float(values[1]) == 381 * 200 + 762 * 190
    assert float(values[2]) == 50000.0
    assert values[3] is None


def _ledger_inputs(spark):
    rates = R.fill_fx_rates(table(spark, "fx_rates", [
        {"rate_date": day("2025-03-01"), "usd_rate": 4.0, "eur_rate": 4.4},
        {"rate_date": day("2025-03-02"), "usd_rate": 5.0, "eur_rate": 5.5},
    ]))
    parties = table(spark, "parties", [
        {"party_id": 1144, "name": "WH", "kind": "warehouse", "activity": "supply location"},
        {"party_id": 10, "name": "Mill", "kind": "customer", "activity": "feed mill"},
    ])
    deliveries = table(spark, "deliveries", [
        {"delivery_id": 1, "delivery_date": day("2025-03-02"), "sender_id": 1144, "receiver_id": 10, "item_id": 1100,
         "tons": 20, "price": 250, "currency": "$", "status": 2, "action_code": 1, "purchase_type_code": 0,
         "order_ids": [5], "source_delivery_ids": []},
        {"delivery_id": 2, "delivery_date": day("2025-03-02"), "sender_id": 1144, "receiver_id": 10, "item_id": 1100,
         "tons": 10, "price": 200, "currency": "$", "status": 1, "action_code": 11, "purchase_type_code": 0,
         "order_ids": [6, 5], "source_delivery_ids": []},
        {"delivery_id": 2, "delivery_date": day("2025-03-02"), "sender_id": 1144, "receiver_id": 10, "item_id": 1100,
         "tons": 10, "price": 200, "currency": "$", "status": 1, "action_code": 11, "purchase_type_code": 0,
         "order_ids": [6, 5], "source_delivery_ids": []},
        {"delivery_id": 3, "delivery_date": day("2025-03-02"), "sender_id": 1144, "receiver_id": 10, "item_id": 1100,
         "tons": 5, "price": 0, "currency": None, "status": 0, "action_code": 1, "purchase_type_code": 0,
         "order_ids": [], "source_delivery_ids": []},
    ]).dropDuplicates(["delivery_id"])
    orders = _orders(spark, [{"order_id": 5, "order_date": day("2025-03-01"), "tons": 1, "status": 1, "price": 1}])
    lines = table(spark, "invoice_lines", [
        {"line_id": 1, "invoice_id": 7, "line_no": 1, "customer_id": 10, "issue_date": day("2025-03-05"),
         "is_draft": False, "delivery_id": 1, "delivery_date": "20250302", "item_id": 1100, "tons": 20, "units": 0,
         "price_nis": 1000, "doc_rate": 4.0, "vat_amount": 0, "text": ""},
        {"line_id": 2, "invoice_id": 7, "line_no": 2, "customer_id": 10, "issue_date": day("2025-03-05"),
         "is_draft": False, "delivery_id": 1, "delivery_date": "20250302", "item_id": 1005, "tons": 0, "units": 20,
         "price_nis": 12, "doc_rate": 4.0, "vat_amount": 0, "text": "storage"},
        {"line_id": 3, "invoice_id": 8, "line_no": 1, "customer_id": 10, "issue_date": day("2025-03-05"),
         "is_draft": True, "delivery_id": 9, "delivery_date": "20250302", "item_id": 1100, "tons": 1, "units": 0,
         "price_nis": 1, "doc_rate": None, "vat_amount": 0, "text": ""},
        {"line_id": 4, "invoice_id": 9, "line_no": 1, "customer_id": 10, "issue_date": day("2025-03-05"),
         "is_draft": False, "delivery_id": None, "delivery_date": "", "item_id": 0, "tons": 0, "units": 0,
         "price_nis": 50, "doc_rate": 0, "vat_amount": 0, "text": "interest"},
    ])
    return lines, deliveries, orders, parties, rates


def test_sales_ledger_rows_and_values(spark):
    lines, deliveries, orders, parties, rates = _ledger_inputs(spark)
    ledger = S.sales_ledger(lines, deliveries, orders, parties, rates)
    got = {(r[0], r[1], r[2]): r[3:] for r in rows(
        ledger, "source", "line_id", "delivery_id", "line_kind", "amount_nis", "amount_usd", "is_warehouse", "is_adjustment")}
    assert got[("invoice", 1, 1)][:3] == ("Item", D("20000.0000"), D("5000.0000"))
    assert got[("invoice", 2, 1)][:3] == ("Additional Expense", D("240.0000"), D("60.0000"))
    assert got[("invoice", 4, None)][0] == "Charge"
    # No invoice rate and no rate row on the fallback date (the issue date): the amount is unknown.
    assert got[("invoice", 4, None)][2] is None
    # the delivery waiting for its invoice is valued at the order date of its smallest order (rate 4.0)
    assert got[("delivery", None, 2)][:3] == ("Sales", D("8000.0000"), D("2000.0000"))
    assert got[("delivery", None, 3)][3] is True
    assert all(v[3] for v in got.values() if v[0] != "Charge")
    assert ("invoice", 3, 9) not in got


def test_warehouse_sales_and_gain_examples(spark):
    lines, deliveries, orders, parties, rates = _ledger_inputs(spark)
    ledger = S.sales_ledger(lines, deliveries, orders, parties, rates)
    ws = S.warehouse_sales(ledger)
    got = ws.where("delivery_id = 1").collect()[0].asDict()
    assert float(got["item_price"]) == 250 and float(got["storage_price"]) == 3 and float(got["total_price"]) == 253
    assert got["is_multi_line"] is True
    adj = ws.where("delivery_id = 3").collect()[0].asDict()
    assert adj["total_price"] is None
    products = table(spark, "products", [{"item_id": 1100, "name": "Corn", "master_id": 1099, "category": "Grain",
                                          "service_code": 0, "is_active": True}])
    stock = table(spark, "stock_snapshots", [
        {"snapshot_date": day("2025-03-31"), "location_id": 1144, "item_id": 1099, "version": 1, "tons": 1,
         "avg_price": 1, "cf_price": 1, "weighted_expenses": 0, "fot_price": 225},
        {"snapshot_date": day("2025-03-30"), "location_id": 1144, "item_id": 1099, "version": 2, "tons": 1,
         "avg_price": 1, "cf_price": 1, "weighted_expenses": 500, "fot_price": 1},
    ])
    wg = G.warehouse_gain(ws, G.warehouse_month_price(stock), products)
    g = {r[0]: r[1:] for r in rows(wg, "delivery_id", "gain_per_ton", "gain_total")}
    assert float(g[1][0]) == 12.0 and float(g[1][1]) == 240.0
    assert float(g[3][0]) == 0 and float(g[3][1]) == 0


def test_direct_gain_example_and_first_row_cost(spark):
    sales = spark.createDataFrame(
        [(1, None, 10, 1100, dt.date(2025, 2, 1), "Item", 100.0, 23000.0, 1, 1144, 10),
         (2, None, 10, 1100, dt.date(2025, 3, 1), "Item", 10.0, 2000.0, 11, 1144, 10),
         (3, 5, 10, 0, dt.date(2025, 1, 1), "Charge", 0.0, 50.0, 1, 1144, 10)],
        "delivery_id bigint, line_id bigint, customer_id bigint, item_id bigint, delivery_date date, line_kind string, "
        "tons double, amount_usd double, action_code bigint, sender_id bigint, receiver_id bigint",
    ).select("*", F.col("tons").cast("decimal(18,4)").alias("t"), F.col("amount_usd").cast("decimal(18,4)").alias("a"))
    sales = sales.drop("tons", "amount_usd").withColumnRenamed("t", "tons").withColumnRenamed("a", "amount_usd")
    links = spark.createDataFrame([(1, 2000001), (2, 2000001), (3, 2000001)], "delivery_id bigint, purchase_id bigint")
    landed = spark.createDataFrame([(2000001, 210.0, 220.0)], "purchase_id bigint, cif double, fot double").select(
        "purchase_id", F.col("cif").cast("decimal(18,4)").alias("cif"), F.col("fot").cast("decimal(18,4)").alias("fot"))
    got = {r[0]: r[1:] for r in rows(G.direct_gain(sales, links, landed), "delivery_id", "gain_per_ton", "gain_total", "cost_per_ton")}
    assert float(got[1][0]) == 10 and float(got[1][1]) == 1000.0 and got[1][2] is None
    assert float(got[2][0]) == -10 and float(got[2][1]) == -100.0
    assert float(got[3][0]) == 0 and float(got[3][2]) == 220.0


def test_apply_receipts_example(spark):
    payments = table(spark, "payments", [
        {"receipt_id": 1, "instalment_no": 1, "invoice_id": 5, "customer_id": 10, "due_date": day("2026-01-10"),
         "amount": 150, "matched_amount": 100, "method": "cheque", "issue_date": day("2026-01-01")},
        {"receipt_id": 1, "instalment_no": 2, "invoice_id": 5, "customer_id": 10, "due_date": day("2026-02-10"),
         "amount": 150, "matched_amount": 100, "method": "cheque", "issue_date": day("2026-01-01")},
        {"receipt_id": 1, "instalment_no": 3, "invoice_id": 5, "customer_id": 10, "due_date": day("2027-02-10"),
         "amount": 150, "matched_amount": 100, "method": "cheque", "issue_date": day("2026-01-01")},
        {"receipt_id": 2, "instalment_no": 1, "invoice_id": None, "customer_id": 10, "due_date": day("2026-02-10"),
         "amount": 10, "matched_amount": 0, "method": " CASH", "issue_date": day("2026-01-01")},
    ])
    got = rows(RC.apply_receipts(payments), "instalment_no", "applied", order=["instalment_no"])
    assert [(n, float(a)) for n, a in got] == [(1, 100.0), (2, 0.0), (3, 0.0)]


def test_credit_commitments_example(spark):
    rates = R.fill_fx_rates(table(spark, "fx_rates", [{"rate_date": day("2026-12-30"), "usd_rate": 3.5, "eur_rate": 4}]))
    orders = _orders(spark, [{"order_id": 1, "tons": 12, "supplied_tons": 2, "price": 200, "status": 2}])
    waiting = table(spark, "deliveries", [
        {"delivery_id": 5, "delivery_date": day("2026-12-01"), "receiver_id": 10, "tons": 1, "price": 100, "currency": None,
         "action_code": 1},
        {"delivery_id": 6, "delivery_date": day("2026-12-01"), "receiver_id": 10, "tons": 1, "price": 100, "currency": None,
         "action_code": 6},
    ])
    got = {r[0]: r[1:] for r in rows(RC.credit_commitments(orders, waiting, rates), "stage", "exposure_nis", "debt_nis")}
    assert float(got[1][0]) == 7000.0 and float(got[1][1]) == 8260.0
    assert float(got[2][0]) == 100.0
    assert len(got) == 2


def test_receivable_buckets(spark):
    df = spark.createDataFrame([(d,) for d in (-3, 0, 1, 7, 8, 30, 31, 60, 61, 120, 121)], "d int")
    got = [r[0] for r in df.select(RC.ageing_bucket(F.col("d"))).collect()]
    assert got == ["current", "current", "1-7", "1-7", "8-30", "8-30", "31-60", "31-60", "61-120", "61-120", "over"]


def test_customer_days_example(spark):
    s = Settings(as_of=dt.date(2026, 12, 31))
    invoices = spark.createDataFrame([(1, 10, dt.date(2026, 12, 1), 400.0)], "invoice_id bigint, customer_id bigint, issue_date date, amount double")
    applied = spark.createDataFrame([(1, dt.date(2026, 12, 11), 100.0)], "invoice_id bigint, due_date date, applied double")
    got = RC.customer_days(invoices, applied, s).collect()[0]
    assert got["days"] == pytest.approx(25.0)


def test_position_plan_example(spark):
    s = Settings(as_of=dt.date(2026, 1, 15))
    stock = spark.createDataFrame([(1, 100.0)], "item_id bigint, tons double")
    sales = spark.createDataFrame(
        [(1, 1, 30.0, 30.0, 0.0, dt.date(2025, 12, 20), 3000.0, None),
         (1, 1, 40.0, 40.0, 0.0, dt.date(2026, 1, 20), 4000.0, None),
         (1, 1, 120.0, 120.0, 0.0, dt.date(2026, 2, 5), 12000.0, None)],
        "item_id bigint, status bigint, tons double, supplied_tons_x double, supplied_tons double, supply_date date, "
        "value_usd double, basis_tons double")
    buys = spark.createDataFrame([(1, 20, 50.0, dt.date(2026, 1, 2), 9000.0, 50.0, None)],
                                 "item_id bigint, status bigint, balance_tons double, supply_from date, value_usd double, tons double, basis_tons double")
    plan = PO.position_plan(stock, sales, buys, "total", s)
    got = [(r[0], float(r[1]), float(r[2]), float(r[3]), float(r[4])) for r in
           plan.select("month", "opening", "purchases", "sales", "closing").orderBy("month").collect()]
    assert got == [(dt.date(2026, 1, 1), 100.0, 50.0, 70.0, 80.0), (dt.date(2026, 2, 1), 80.0, 0.0, 120.0, -40.0)]


def test_mark_to_market_example(spark):
    plan = spark.createDataFrame([(1, dt.date(2026, 2, 1), -40.0, 120.0, 25200.0, 0.0, 0.0)],
                                 "item_id bigint, month date, closing double, sales double, sales_value double, purchases double, purchase_value double")
    market = spark.createDataFrame([(1, dt.date(2026, 2, 1), 220)], "item_id bigint, delivery_month date, market int")
    got = PO.mark_to_market(plan, market).collect()[0]
    assert got["book_price"] == 210.0 and got["result"] == -400.0


def test_fact_targets_spread_over_working_days(spark):
    s = Settings(as_of=dt.date(2026, 12, 31))
    targets = table(spark, "targets", [
        {"target_year": 2026, "customer_id": 1, "item_id": 1, "potential_tons": 3650, "percent": 10, "target_tons": None, "is_active": True},
        {"target_year": 2026, "customer_id": 2, "item_id": 1, "potential_tons": 100, "percent": 10, "target_tons": 500, "is_active": True},
        {"target_year": 2026, "customer_id": 3, "item_id": 1, "potential_tons": 100, "percent": 10, "target_tons": 500, "is_active": False},
        {"target_year": 2024, "customer_id": 4, "item_id": 1, "potential_tons": 100, "percent": 10, "target_tons": 500, "is_active": True},
    ])
    daily = T.fact_targets(targets, T.year_days(spark, 2025, 2026), s)
    per = {r[0]: (r[1], r[2], r[3]) for r in daily.groupBy("customer_id").agg(
        F.count("*"), F.sum("day_target"), F.sum("day_potential")).collect()}
    assert set(per) == {1, 2}
    assert per[1][0] == 365 and per[1][2] == pytest.approx(3650.0)
    fri = daily.where((F.col("customer_id") == 1) & (F.dayofweek("day") == 6)).agg(F.max("day_target")).collect()[0][0]
    sat = daily.where((F.col("customer_id") == 1) & (F.dayofweek("day") == 7)).agg(F.max("day_target")).collect()[0][0]
    assert fri == 0.0 and sat == 0.0
    # A half day counts in the divisor but gets no target, so the year sums to less than the target.
    assert per[1][1] < 365.0 and per[2][1] < 500.0


def test_bridge_order_delivery_placeholder(spark):
    orders = _orders(spark, [{"order_id": 1, "tons": 1, "status": 1}, {"order_id": 2, "tons": 1, "status": 1}])
    deliveries = table(spark, "deliveries", [
        {"delivery_id": 10, "order_ids": [1, 1, 99]}, {"delivery_id": 11, "order_ids": []}, {"delivery_id": 12, "order_ids": [1]},
    ])
    assert sorted(rows(DM.bridge_order_delivery(orders, deliveries), "order_id", "delivery_id")) == [(1, 10), (1, 12), (2, -2)]


def test_dim_customers_parents_and_hidden_rows(spark):
    parties = table(spark, "parties", [
        {"party_id": 1, "name": " Parent Co ", "kind": "customer", "parent_id": 0, "terms_days": None, "interest_rate": 1.5},
        {"party_id": 2, "name": "=Child", "kind": "customer", "parent_id": 1, "interest_rate": 1},
        {"party_id": 3, "name": "=Hidden", "kind": "customer", "parent_id": 3, "interest_rate": 1},
        {"party_id": 4, "name": "Orphan", "kind": "customer", "parent_id": 950, "interest_rate": 1},
        {"party_id": 950, "name": "Shortage", "kind": "account", "parent_id": 0, "interest_rate": 0},
    ])
    got = {r[0]: r[1:] for r in rows(DM.dim_customers(parties), "customer_id", "name", "parent_id", "parent_name", "terms_days", "yearly_interest")}
    assert set(got) == {1, 2, 4}
    assert got[1] == ("Parent Co", 1, "Parent Co", 0, pytest.approx(0.18))
    assert got[2][:3] == ("Child", 1, "Parent Co")
    assert got[4][1] == 4


def test_price_ladder_thresholds(spark):
    book = spark.createDataFrame(
        [(1, i, dt.date(2026, 1, i), 300.0, 300.0 * (100 + i)) for i in range(1, 8)],
        "item_id bigint, order_id bigint, order_date date, tons double, value_usd double")
    out = O.price_ladder(book, dt.date(2026, 1, 1)).orderBy(F.col("order_date").desc()).collect()
    assert [float(r["running_tons"]) for r in out] == [300.0 * k for k in range(1, 8)]
    assert [r["threshold"] for r in out] == [None, 500, 500, 1000, 1000, 1000, 2000]
    assert [r["is_first"] for r in out] == [False, True, False, True, False, False, True]


def test_stock_on_hand_uses_global_latest_date(spark):
    stock = table(spark, "stock_snapshots", [
        {"snapshot_date": day("2026-11-30"), "location_id": 1, "item_id": 1, "version": 1, "tons": 10, "avg_price": 1.5,
         "cf_price": 1, "weighted_expenses": 0},
        {"snapshot_date": day("2026-12-20"), "location_id": 1, "item_id": 2, "version": 1, "tons": 5, "avg_price": 2.4,
         "cf_price": 1, "weighted_expenses": 0},
        {"snapshot_date": day("2026-12-20"), "location_id": 1, "item_id": 2, "version": 2, "tons": 7, "avg_price": 2.6,
         "cf_price": 1, "weighted_expenses": 0},
    ])
    got = [r.asDict() for r in INV.stock_on_hand(INV.fact_inventory(stock), DEFAULT).collect()]
    assert len(got) == 1 and got[0]["item_id"] == 2
    assert float(got[0]["tons"]) == 7 and float(got[0]["value_avg"]) == 21.0
    assert got[0]["month_end_tons"] is None


def test_dim_calendar_weights_weeks_and_month_ends(spark):
    cal = {r["day"]: r for r in DM.dim_calendar(spark, Settings(as_of=dt.date(2026, 12, 31))).collect()}
    assert min(cal) == dt.date(2018, 1, 1) and max(cal) == dt.date(2028, 12, 31)
    fri, sat, sun = cal[dt.date(2026, 1, 2)], cal[dt.date(2026, 1, 3)], cal[dt.date(2026, 1, 4)]
    assert (fri["working_weight"], sat["working_weight"], sun["working_weight"]) == (0.5, 0.0, 1.0)
    assert sat["week_start"] == dt.date(2025, 12, 28) and sun["week_start"] == dt.date(2026, 1, 4)
    assert cal[dt.date(2025, 3, 31)]["same_day_last_month"] == dt.date(2025, 2, 28)
    assert cal[dt.date(2025, 4, 30)]["same_day_last_month"] == dt.date(2025, 3, 31)
    assert cal[dt.date(2024, 2, 29)]["same_day_last_year"] == dt.date(2023, 2, 28)
    assert cal[dt.date(2026, 12, 31)]["is_today"] and cal[dt.date(2026, 12, 1)]["is_mtd"]
    assert not cal[dt.date(2025, 12, 31)]["is_last_12_months"] and cal[dt.date(2026, 1, 1)]["is_last_12_months"]


def test_position_price_long_and_short(spark):
    plan = spark.createDataFrame(
        [(1, dt.date(2026, 12, 1), 100.0, 0.0, 0.0, 50.0, 11000.0, 150.0, 100.0),
         (1, dt.date(2027, 1, 1), 100.0, 250.0, 50000.0, 0.0, 0.0, -100.0, 100.0)],
        "item_id bigint, month date, closing_x double, sales double, sales_value double, purchases double, "
        "purchase_value double, closing double, _stock double")
    stock_value = spark.createDataFrame([(1, 20000.0)], "item_id bigint, value_avg double")
    got = [r.asDict() for r in PO.position_price(stock_value, plan).orderBy("month").collect()]
    assert got[0]["side"] == "long" and got[0]["closing_price"] == pytest.approx((20000 + 11000) / 150)
    assert got[0]["opening_price"] is None
    assert got[1]["side"] == "short" and got[1]["closing_price"] == pytest.approx(200.0)
    assert got[1]["opening_price"] == pytest.approx((20000 + 11000) / 150)


def test_gross_profit_by_customer_and_year(spark):
    rates = R.fill_fx_rates(table(spark, "fx_rates", [
        {"rate_date": day("2025-06-01"), "usd_rate": 3.5, "eur_rate": 4},
        {"rate_date": day("2026-06-01"), "usd_rate": 4.0, "eur_rate": 4},
    ]))
    sales = spark.createDataFrame(
        [(10, 1, dt.date(2025, 6, 1), 1000.0), (10, 2, dt.date(2026, 6, 1), 2000.0), (10, 3, dt.date(2026, 6, 1), -500.0)],
        "customer_id bigint, delivery_id bigint, delivery_date date, amount_usd double")
    # Delivery 2 was taken from two purchases and also left a warehouse; its revenue counts once.
    gain = spark.createDataFrame(
        [(1, "direct", 7, 100.0), (2, "direct", 7, 200.0), (2, "direct", 8, 400.0), (2, "warehouse", None, 999.0)],
        "delivery_id bigint, branch string, purchase_id bigint, gain_total double")
    got = {r["year"]: r.asDict() for r in G.gross_profit(sales, gain, rates).collect()}
    assert float(got[2025]["profit_nis"]) == 350.0 and got[2025]["change_nis"] is None
    assert float(got[2026]["sales_nis"]) == 8000.0 and float(got[2026]["profit_nis"]) == 1200.0
    assert float(got[2026]["uncosted_nis"]) == -2000.0
    assert got[2026]["margin"] == pytest.approx(0.15)
    assert float(got[2026]["change_nis"]) == 850.0


def test_gain_of_a_delivery_sold_on_two_days_counts_once(spark):
    days = ("2025-06-01", "2025-06-02", "2025-06-03")
    rates = R.fill_fx_rates(table(spark, "fx_rates", [{"rate_date": day(d), "usd_rate": 1, "eur_rate": 1} for d in days]))
    sales = spark.createDataFrame(
        [(10, 1, day(days[0]), 300.0), (10, 1, day(days[1]), 50.0), (20, 1, day(days[1]), 50.0), (30, 2, day(days[2]), 5.0), (30, 2, day(days[1]), -5.0)],
        "customer_id bigint, delivery_id bigint, delivery_date date, amount_usd double")
    gain = spark.createDataFrame([(1, "direct", 7, 80.0), (2, "direct", 7, 6.0)], "delivery_id bigint, branch string, purchase_id bigint, gain_total double")
    got = {r.customer_id: float(r.profit_nis) for r in G.gross_profit(sales, gain, rates).collect()}
    assert got == {10: 70.0, 20: 10.0, 30: 6.0}


def test_distinct_counts_hold_ids_far_apart_in_short_rows(spark):
    ids = [-(1 << 62), -65, -64, -1, 0, 63, 64, 127, 1 << 40, (1 << 63) - 1]
    book = [(i, n % 3, 1 + n % 2, day("2026-01-05" if n < 6 else "2026-02-05")) for n, i in enumerate(ids * 2)]
    book = spark.createDataFrame(book, "order_id bigint, receiver_id bigint, item_id bigint, order_date date")
    products = spark.createDataFrame([(1, "A"), (2, "B")], "item_id bigint, group_name string")
    sets = DC.monthly_sets(book, products)
    assert sets.schema["ids"].dataType.simpleString() == "bigint"
    counted = DC.counts(sets)
    assert "SortAggregate" not in counted._jdf.queryExecution().executedPlan().toString()
    assert rows(counted.where("period = 'all' and level = 0"), *DC.MEASURES) == [(10, 3, 2, 2)]
    assert rows(counted.where("period = 'month' and level = 0"), "orders", order=["period_start"]) == [(6,), (10,)]


def test_price_band_keeps_orders_without_supply_date(spark):
    book = spark.createDataFrame(
        [(5, day("2026-03-02"), day("2026-04-09"), 1000.0, 10.0), (5, day("2026-03-02"), None, 600.0, 2.0), (5, day("2026-03-03"), None, 1.0, 1.0)],
        "item_id bigint, order_date date, supply_date date, value_usd double, tons double")
    quotes = table(spark, "price_quotes", [{"item_id": 5, "quote_date": day("2026-03-02"), "min_price_2": 90, "max_price_2": 110}])
    got = rows(PR.price_band_check(book, quotes, PR.forward_months(quotes)), "supply_month", "price", "band_position")
    assert sorted(got, key=str) == sorted([(day("2026-04-01"), 100.0, 1), (None, 300.0, None)], key=str)


def test_working_days_between(spark):
    # 2026-12-24 is a Thursday.
    spans = [("2026-12-24", "2026-12-27", 2.5), ("2026-12-24", "2026-12-28", 3.5), ("2026-12-26", "2026-12-26", 0.0), ("2026-12-25", "2026-12-24", None),
             ("2026-12-25", None, None), ("2020-01-05", "2021-01-02", 52 * 5.5)]
    df = spark.createDataFrame([(day(a), b and day(b), w) for a, b, w in spans], "a date, b date, w double")
    assert all(r.w == r.got for r in df.select("w", working_days_between("a", "b").alias("got")).collect())


def test_rows_that_differ_only_in_which_column_is_null_are_no_repeats(spark):
    rows = spark.createDataFrame([(1, None, 50), (1, 50, None), (1, 50, None)], "a int, b int, c int")
    assert sorted(map(str, drop_repeated_rows(rows).collect())) == ["Row(a=1, b=50, c=None)", "Row(a=1, b=None, c=50)"]


def test_half_received_purchase_keeps_its_price_per_ton(spark):
    orders = spark.createDataFrame([], "item_id long, supply_date date, open_tons double, tons double, value_usd double, status int, "
                                       "remaining_tons double, basis_tons double, flat_tons double, supplied_tons double")
    line = [(1100, day("2027-01-05"), 10, 1000.0, 400.0, 100.0, 80000.0)]
    lines = spark.createDataFrame(line, "item_id long, supply_from date, status int, tons double, balance_tons double, basis_tons double, value_usd double")
    for book, tons in (("total", 400.0), ("basis", 100.0)):
        row = PO._book_months(orders, lines, book, DEFAULT).first()
        assert row["purchases"] == tons and row["purchase_value"] / tons == pytest.approx(200.0)


def test_warehouse_gain_rounds_decimals_half_up(spark):
    sale = [(1, 1100, day("2026-03-01"), D("429.4050"), D("10"), D("1"), 5, 11, False)]
    sales = spark.createDataFrame(sale, "delivery_id long, item_id long, delivery_date date, total_price decimal(18,4), "
                                        "item_tons decimal(18,4), revenue_usd decimal(18,4), customer_id long, action_code int, is_adjustment boolean")
    prices = spark.createDataFrame([(1100, day("2026-03-01"), D("378.8500"))], "item_id long, month date, price decimal(18,4)")
    items = spark.createDataFrame([(1100, 0)], "item_id long, master_id long")
    assert G.warehouse_gain(sales, prices, items).first()["gain_per_ton"] == D("34.56")


def test_fact_allocations_pending_and_open(spark):
    messages = table(spark, "weighbridge_messages", [
        {"message_id": 1, "message_date": day("2026-12-01"), "truck_tons": 20, "trailer_tons": 5, "status": 0},
        {"message_id": 2, "message_date": day("2026-12-01"), "truck_tons": 9, "status": 1},
    ])
    orders = _orders(spark, [
        {"order_id": 5, "tons": 100, "supplied_tons": 30, "status": 2},
        {"order_id": 6, "tons": 40, "status": 1},
        {"order_id": 7, "tons": 40, "status": 4},
    ])
    got = sorted((r["kind"], r["doc_id"], float(r["tons"])) for r in INV.fact_allocations(messages, orders).collect())
    assert got == [("open_order", 5, 70.0), ("open_order", 6, 40.0), ("pending_message", 1, 25.0)]


def test_margin_by_term_averages(spark):
    sales = spark.createDataFrame(
        [(1, "Item", 11, 100.0, 25000.0), (2, "Item", 1, 50.0, 14000.0), (3, "Item", 12, 10.0, 3000.0), (4, "Charge", 1, 0.0, 10.0)],
        "delivery_id bigint, line_kind string, action_code bigint, tons double, amount_usd double")
    bridge = spark.createDataFrame([(d, 7) for d in (1, 2, 3, 4)], "delivery_id bigint, purchase_id bigint")
    expenses = spark.createDataFrame(
        [("cost", 7, 200000.0), ("cost", 7, 20000.0), ("recharge", 7, -10000.0)],
        "part string, purchase_id bigint, amount_usd double")
    landed = spark.createDataFrame([(7, 1000.0, 200.0)], "purchase_id bigint, goods_tons double, cif double")
    got = {r["term"]: r.asDict() for r in G.margin_by_term(sales, bridge, expenses, landed).collect()}
    assert got["CIF"]["margin_usd"] == pytest.approx((250 - 200) * 100)
    assert got["FOT"]["margin_usd"] == pytest.approx((280 - 220) * 50)
    assert got["Premium"]["margin_usd"] == pytest.approx((300 - 210) * 10)


def test_distributed_dense_rank_matches_a_window(spark):
    from pyspark.sql import Window

    from tradelens.operators.ranking import dense_rank_desc

    # Many distinct values, ties and nulls, spread over several range partitions.
    df = spark.range(0, 3000).select(
        F.col("id").alias("key"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise((F.col("id") * 7919 % 1201).cast("double")).alias("metric"),
    )
    # Keep the small range partitions apart so the per-partition offsets are exercised.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        ranked = dense_rank_desc(df, "metric")
        got = {r["key"]: r["rank"] for r in ranked.collect()}
        parts = df.select("metric").distinct().orderBy(F.col("metric").desc_nulls_last()).rdd.getNumPartitions()
    finally:
        spark.conf.set(key, before)
    want = {r["key"]: r["rank"] for r in df.withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.col("metric").desc_nulls_last()))).collect()}
    assert parts > 1
    assert len(got) == 3000 and got == want


def test_distributed_dense_rank_on_two_columns(spark):
    from pyspark.sql import Window

    from tradelens.operators.ranking import dense_rank

    df = spark.range(0, 2000).select(
        F.col("id").alias("key"),
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.date_add(F.lit(dt.date(2026, 1, 1)), (F.col("id") % 300).cast("int"))).alias("d"),
        (F.col("id") % 7).alias("k"),
    )
    order = [F.col("d").desc_nulls_last(), F.col("k").asc()]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = {r["key"]: r["rank"] for r in dense_rank(df, ["d", "k"], order).collect()}
    finally:
        spark.conf.set(key, before)
    want = {r["key"]: r["rank"] for r in df.withColumn("rank", F.dense_rank().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_order_to_cash_counts_shared_deliveries_in_full(spark):
    orders = _orders(spark, [{"order_id": n, "tons": 100} for n in (1, 2, 3, 4)])
    deliveries = table(spark, "deliveries", [
        {"delivery_id": 10, "item_id": 7, "tons": 60, "status": 1, "order_ids": [1, 2, 1], "delivery_date": day("2026-03-01")},
        {"delivery_id": 11, "item_id": 7, "tons": 40, "status": 1, "order_ids": [3], "delivery_date": day("2026-03-02")},
        {"delivery_id": 12, "item_id": 7, "tons": 40, "status": 9, "order_ids": [4], "delivery_date": day("2026-03-02")},
    ])
    lines = table(spark, "invoice_lines", [
        {"line_id": 1, "invoice_id": 5, "delivery_id": 10, "item_id": 7, "tons": 60, "is_draft": False},
        {"line_id": 2, "invoice_id": 5, "delivery_id": 10, "item_id": 1005, "tons": 60, "is_draft": False},
        {"line_id": 3, "invoice_id": 6, "delivery_id": 11, "item_id": 7, "tons": 40, "is_draft": True},
    ])
    settlement = spark.createDataFrame([(3, 5), (4, 5)], "stage int, invoice_id long")
    rows = DO.order_to_cash(orders, deliveries, lines, settlement).collect()
    got = {r["order_id"]: (r["delivered_tons"], r["invoiced_tons"], r["invoices"], r["open_invoices"], r["stage"]) for r in rows}
    assert got == {
        1: (D(60), D(60), 1, 1, "unpaid"),
        2: (D(60), D(60), 1, 1, "unpaid"),
        3: (D(40), D(0), 0, 0, "uninvoiced"),
        4: (D(0), D(0), 0, 0, "undelivered"),
    }


def test_sales_by_document_shows_a_sale_of_two_chosen_orders_once(spark):
    sales = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "line_id long, delivery_id long")
    orders = _orders(spark, [{"order_id": 1, "deal_type_id": 2}, {"order_id": 2, "deal_type_id": 2}, {"order_id": 3, "deal_type_id": 1}])
    deliveries = table(spark, "deliveries", [{"delivery_id": 10, "order_ids": [1, 2]}, {"delivery_id": 11, "order_ids": [3]}])
    lines = table(spark, "invoice_lines", [{"line_id": 1, "invoice_id": 5, "delivery_id": 10}, {"line_id": 2, "invoice_id": 6, "delivery_id": 11}])
    chosen = lambda **by: [r["line_id"] for r in DO.sales_by_document(sales, orders, deliveries, lines, **by).collect()]
    assert chosen(orders="deal_type_id = 2") == [1]
    assert chosen(invoices="invoice_id = 6") == [2]
    assert chosen(orders="deal_type_id = 2", invoices="invoice_id = 6") == []


def test_expense_lines_add_up_to_the_cost_per_ton(spark):
    expenses = spark.createDataFrame(
        [("cost", 1, 1, 7, "goods", D(200000)), ("cost", 2, 1, 7, "other", D(10000)), ("recharge", 3, 1, 7, "other", D(-2000)),
         ("cost", 4, 1, None, "other", D(5)), ("swap", None, None, 7, "swap", D(9))],
        "part string, doc_id long, line_id long, purchase_id long, pnl_class string, amount_usd decimal(18,4)")
    landed = spark.createDataFrame([(7, D(1000))], "purchase_id long, goods_tons decimal(18,4)")
    got = {r["doc_id"]: r["usd_per_ton"] for r in PU.expense_lines_per_ton(expenses, landed).collect()}
    assert got == {1: 200.0, 2: 10.0, 3: -2.0, 4: None}


def test_customer_payments_of_one_customer(spark):
    as_of = day("2026-12-31")
    invoices = spark.createDataFrame(
        [(1, 5, day("2026-12-01"), day("2027-01-10"), D(300)), (2, 5, day("2026-11-01"), day("2026-12-10"), D(100)),
         (3, 6, day("2026-11-01"), day("2026-12-10"), D(50))],
        "invoice_id long, customer_id long, issue_date date, due_date date, amount decimal(18,4)")
    payments = table(spark, "payments", [
        {"receipt_id": 1, "instalment_no": 1, "customer_id": 5, "invoice_id": 2, "due_date": day("2026-12-05"), "amount": 100, "matched_amount": 100},
        {"receipt_id": 2, "instalment_no": 1, "customer_id": 5, "invoice_id": 1, "due_date": day("2027-02-05"), "amount": 100, "matched_amount": 100},
    ])
    applied = RC.apply_receipts(payments)
    receivables = spark.createDataFrame([(3, 5, day("2027-01-10")), (4, 5, day("2027-01-01"))], "stage int, customer_id long, due_date date")
    ledger = spark.createDataFrame([(5, D(600))], "customer_id long, amount_nis decimal(18,4)")
    days = spark.createDataFrame([(5, 30.0)], "customer_id long, days double")
    before = spark.createDataFrame([(5, 20.0)], "customer_id long, days double")
    rows = {r["customer_id"]: r for r in RC.customer_payments(invoices, applied, receivables, ledger, days, before).collect()}
    r = rows[5]
    assert (r["invoiced"], r["paid"], r["debt"]) == (D(400), D(100), D(300))
    assert (r["last_payment"], r["next_payment"]) == (day("2026-12-05"), day("2027-01-10"))
    assert (r["debt_share"], r["days_change"]) == (0.5, 0.5)
    assert rows[6]["debt"] == D(50) and rows[6]["last_payment"] is None and rows[6]["debt_share"] is None


def test_dim_ships_ranks_active_ships_by_loading(spark):
    ships = table(spark, "ships", [
        {"ship_id": 1, "name": "MV ONE ", "is_active": True, "loading_dates": [day("2026-03-01"), day("2025-01-01")]},
        {"ship_id": 2, "name": "MV Two", "is_active": True, "loading_dates": [day("2025-01-01"), day("2026-05-01")]},
        {"ship_id": 3, "name": "MV Three", "is_active": True, "loading_dates": []},
        {"ship_id": 4, "name": "MV Four", "is_active": False, "loading_dates": [day("2026-06-01")]},
    ])
    lines = table(spark, "purchase_lines", [
        {"purchase_id": 7, "line_id": 1, "ship_name": "MV One", "ordered_tons": 10, "eta": day("2026-12-01")},
        {"purchase_id": 7, "line_id": 2, "ship_name": " mv one", "ordered_tons": 5, "eta": day("2026-11-01")},
        {"purchase_id": 8, "line_id": 1, "ship_name": None, "ordered_tons": 9},
    ])
    got = rows(DM.dim_ships(ships, lines), "ship_name", "purchase_orders", "ordered_tons", "recency_rank", order=["recency_rank"])
    assert got == [("MV Two", 0, D(0), 1), ("MV ONE", 1, D(15), 2), ("MV Three", 0, D(0), 3)]
