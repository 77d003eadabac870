"""Entry points: one function per published query, each taking ``(spark, base)``.

``base`` is the folder holding the raw extract (one Parquet file per table).  A
:class:`Mart` reads each raw table once under its declared schema and builds the shared
intermediate frames (filled rates, current order versions, the sales ledger, import
costs, ...) when first asked for, so one query only plans the stages it needs and Catalyst
prunes the rest.  Frames that several branches read are written to the shared folder first, so
some jobs start work before their result is read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.config import DEFAULT, Settings
from tradelens.operators import links as L
from tradelens.operators import rates as R
from tradelens.operators import versions as V
from tradelens.plans import allocation as AL
from tradelens.plans import collection as CO
from tradelens.plans import customers as CU
from tradelens.plans import dims as D
from tradelens.plans import distinct as DC
from tradelens.plans import documents as DO
from tradelens.plans import futures as FU
from tradelens.plans import gain as G
from tradelens.plans import holidays as H
from tradelens.plans import inventory as INV
from tradelens.plans import orders as O
from tradelens.plans import periods as PE
from tradelens.plans import position as PO
from tradelens.plans import prices as PR
from tradelens.plans import purchases as PU
from tradelens.plans import receivables as RC
from tradelens.plans import sales as S
from tradelens.plans import targets as T
from tradelens.sources.checks import check_extracts as checked_links
from tradelens.sources.extracts import read_ordered, write_ordered
from tradelens.sources.loading import load_report as loaded_cells
from tradelens.sources.mart import mart_folder, materialize, new_version, point_to_latest, publish, query_folder, stamp_column
from tradelens.sources.raw import RawTables, read_raw, shape
from tradelens.streaming import billing as B


class Mart:
    """Raw tables of one extract and the intermediate frames the queries share."""

    def __init__(self, spark: SparkSession, base: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.base = base
        self.settings = settings
        self.raw = RawTables(spark, base)

    # Master data and orders ----------------------------------------------------------
    @cached_property
    def rates(self) -> DataFrame:
        # One row per calendar day, read by most queries several times: computed once.
        return materialize(R.fill_fx_rates(self.raw.fx_rates))

    @cached_property
    def latest(self) -> DataFrame:
        return V.latest_order_versions(read_raw(self.raw.spark, self.raw.base, "trade_orders", dedup=False))

    @cached_property
    def latest_flat(self) -> DataFrame:
        return O.order_flat_basis(self.latest)

    @cached_property
    def book(self) -> DataFrame:
        return O.orders_book(self.latest, self.rates, self.settings)

    @cached_property
    def customers(self) -> DataFrame:
        return D.dim_customers(self.raw.parties)

    # Sales --------------------------------------------------------------------------
    @cached_property
    def ledger(self) -> DataFrame:
        r = self.raw
        return S.sales_ledger(
            r.invoice_lines, r.deliveries, r.trade_orders, r.parties, self.rates, self.settings, waiting=self.waiting
        )

    @cached_property
    def shared_ledger(self) -> DataFrame:
        """The ledger computed once, for queries whose branches each read it."""
        return materialize(self.ledger)

    @cached_property
    def waiting(self) -> DataFrame:
        candidates = self.raw.filtered("deliveries", F.col("status").isin(0, 1) & (F.col("purchase_type_code") == 0))
        return L.uninvoiced_deliveries(candidates, self.raw.invoice_lines)

    @cached_property
    def swap_deliveries(self) -> DataFrame:
        """Swap and purchase deliveries: all the swap matcher and swap costing read."""
        s = self.settings
        return self.raw.filtered("deliveries", F.col("action_code").isin(*s.swap_actions, *s.purchase_actions))

    @cached_property
    def links(self) -> DataFrame:
        # The pairs are distinct anyway, so repeated deliveries needn't be removed first.
        return L.link_sales_to_purchases(read_raw(self.spark, self.base, "deliveries", dedup=False), self.settings)

    # Purchases ----------------------------------------------------------------------
    @cached_property
    def cost_lines(self) -> DataFrame:
        return PU.import_cost_lines(self.raw.expense_lines, self.raw.purchase_lines, self.rates, self.settings)

    @cached_property
    def landed(self) -> DataFrame:
        return PU.landed_cost(self.cost_lines)

    @cached_property
    def purchase_flat(self) -> DataFrame:
        return PU.purchase_valuation(PU.purchase_flat_basis(self.raw.purchase_lines, self.raw.products))

    @cached_property
    def purchase_book(self) -> DataFrame:
        return PU.fact_purchase_orders(self.purchase_flat, self.rates, self.settings)

    @cached_property
    def purchase_book_all(self) -> DataFrame:
        return PU.fact_purchase_orders(self.purchase_flat, self.rates, self.settings, keep_all=True)

    @cached_property
    def swaps(self) -> DataFrame:
        return PU.swap_costs(self.swap_deliveries, self.cost_lines, self.landed, self.settings)

    @cached_property
    def expenses(self) -> DataFrame:
        return PU.fact_purchase_expenses(self.cost_lines, self.swaps)

    # Gain ---------------------------------------------------------------------------
    @cached_property
    def month_prices(self) -> DataFrame:
        return G.warehouse_month_price(self.raw.stock_snapshots)

    def direct(self, exclude_self: bool, ledger: DataFrame | None = None) -> DataFrame:
        sales = G.gain_sales(self.ledger if ledger is None else ledger, self.settings, exclude_self=exclude_self)
        return G.direct_gain(sales, self.links, self.landed, self.settings)

    def warehouse(self, exclude_self: bool, ledger: DataFrame | None = None) -> DataFrame:
        rows = G.gain_sales(self.ledger if ledger is None else ledger, self.settings, exclude_self=exclude_self, from_date=False)
        return G.warehouse_gain(S.warehouse_sales(rows), self.month_prices, self.raw.products, self.settings)

    @cached_property
    def gain(self) -> DataFrame:
        ledger = self.shared_ledger
        return G.fact_gain(self.direct(True, ledger), self.warehouse(True, ledger), self.settings)

    # Stock and position -------------------------------------------------------------
    @cached_property
    def inventory(self) -> DataFrame:
        return INV.fact_inventory(self.raw.stock_snapshots)

    @cached_property
    def allocations(self) -> DataFrame:
        return INV.fact_allocations(self.raw.weighbridge_messages, self.latest, self.settings)

    @cached_property
    def on_hand(self) -> DataFrame:
        return INV.stock_on_hand(self.inventory, self.settings)

    def open_book(self, book: str = "total") -> DataFrame:
        return INV.open_book(self.latest_flat, self.purchase_flat, book)

    @cached_property
    def plan_values(self) -> DataFrame:
        return PO.position_plan(self.on_hand, self.book, self.purchase_book_all, "total", self.settings, with_values=True)

    @cached_property
    def curve_months(self) -> DataFrame:
        return PR.forward_months(self.raw.price_quotes, self.settings)

    @cached_property
    def curve(self) -> DataFrame:
        return PR.forward_days(self.curve_months)

    # Receivables --------------------------------------------------------------------
    @cached_property
    def applied(self) -> DataFrame:
        return RC.apply_receipts(self.raw.payments, self.settings)

    @cached_property
    def invoices(self) -> DataFrame:
        # One row per invoice, which settlements and debts read several times.
        return materialize(RC.invoice_totals(self.__dict__.get("shared_ledger", self.ledger)))

    @cached_property
    def settlement(self) -> DataFrame:
        return RC.invoice_settlement(self.invoices, self.applied, self.raw.payments, self.settings)

    @cached_property
    def commitments(self) -> DataFrame:
        return RC.credit_commitments(self.latest, self.waiting, self.rates, self.settings)

    @cached_property
    def receivables(self) -> DataFrame:
        return RC.fact_receivables(self.commitments, self.settlement, self.raw.parties, self.settings)

    # Targets ------------------------------------------------------------------------
    @cached_property
    def days(self) -> DataFrame:
        y = self.settings.as_of.year
        return T.year_days(self.spark, y - 1, y)

    @cached_property
    def daily_targets(self) -> DataFrame:
        return T.fact_targets(self.raw.targets, self.days, self.settings)

    @cached_property
    def attainment(self) -> DataFrame:
        return T.target_attainment(self.raw.targets, self.book, self.settings)

    @cached_property
    def work(self) -> DataFrame:
        return T.working_days(self.days, self.settings)


# Marts shared by the jobs of one refresh, so every table reuses one set of intermediate frames.
_SHARED: dict[tuple, Mart] = {}


def _mart(spark: SparkSession, base: str, settings: Settings | None) -> Mart:
    s = settings or DEFAULT
    shared = _SHARED.get((id(spark), base, s))
    return shared if shared is not None else Mart(spark, base, s)


def _settings(settings: Settings | None, as_of: dt.date | None = None) -> Settings:
    s = settings or DEFAULT
    if as_of is not None:
        s = replace(s, as_of=as_of)
    return s


# ---------------------------------------------------------------------------------
# Table operations
# ---------------------------------------------------------------------------------


def check_extracts(spark: SparkSession, base: str, settings: Settings | None = None, out: str | None = None) -> DataFrame:
    """Links between the raw tables that lead nowhere, counted; the rows at fault go to a quarantine table."""
    return checked_links(_mart(spark, base, settings).raw, query_folder(spark, base, out))


def load_report(spark: SparkSession, base: str, settings: Settings | None = None, out: str | None = None) -> DataFrame:
    """Cells per raw column that are empty or don't fit their type; the misfits go to a table of their own."""
    return loaded_cells(spark, base, query_folder(spark, base, out))


def fill_fx_rates(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Daily USD and EUR rates with every 0 or null rate replaced by the last usable one."""
    return _mart(spark, base, settings).rates


def convert_currency(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Delivery values in USD and NIS at the filled rates of the delivery date."""
    m = _mart(spark, base, settings)
    return R.convert_currency(m.raw.deliveries, m.rates)


def classify_deliveries(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Each delivery labelled Sales, Shortage, Storage or Swap, with its transaction type."""
    m = _mart(spark, base, settings)
    return L.classify_deliveries(m.raw.deliveries, m.raw.parties).select("delivery_id", "kind", "transaction_type")


def uninvoiced_deliveries(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Deliveries awaiting an invoice."""
    m = _mart(spark, base, settings)
    return m.waiting.select("delivery_id", "delivery_date", "receiver_id", "item_id", "tons", "price", "currency", "status")


def link_sales_to_purchases(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Distinct (sale delivery, import purchase order) pairs."""
    return _mart(spark, base, settings).links


def match_swaps(spark: SparkSession, base: str, settings: Settings | None = None, months: int = 3) -> DataFrame:
    """Each swap matched to the latest purchase of its item delivered to the lender."""
    m = _mart(spark, base, settings)
    return L.match_swaps(m.swap_deliveries, months, m.settings)


def tag_charges(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Invoice charge lines tagged interest (9990), freight (9991) or FX difference (9992)."""
    return L.tag_charges(_mart(spark, base, settings).raw.invoice_lines)


def latest_order_versions(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Current price version(s) of each sales order."""
    return _mart(spark, base, settings).latest.select(
        "order_id", "version_date", "day_version", "price", "premium", "closed_price", "provisional_price", "cf_price", "fot_price"
    )


def normalize_dates(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Invoice-line delivery dates parsed from packed text, with their fallbacks."""
    lines = S.normalize_dates(_mart(spark, base, settings).raw.invoice_lines)
    return lines.select("line_id", "delivery_date", "month", F.col("date_source").alias("source"))


# ---------------------------------------------------------------------------------
# Purchases, costs and gain
# ---------------------------------------------------------------------------------


def import_cost_lines(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Import cost lines in USD with their P&L class, tons and value date."""
    return _mart(spark, base, settings).cost_lines.select(
        "doc_id", "line_id", "doc_kind", "purchase_id", "item_id", "pnl_class", "value_date", "tons", "amount_usd"
    )


def landed_cost(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Landed cost per import purchase order."""
    return _mart(spark, base, settings).landed


def swap_costs(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Cost of swapped goods at the all-in unit cost of the matched purchase."""
    return _mart(spark, base, settings).swaps


def warehouse_month_price(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Stock cost per item and month from the month's last snapshot."""
    return _mart(spark, base, settings).month_prices


def warehouse_sales(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Warehouse deliveries collapsed to one row with item, storage and total price per ton."""
    return S.warehouse_sales(_mart(spark, base, settings).ledger).select(
        "delivery_id", "item_id", "delivery_date", "item_tons", "revenue_usd", "is_multi_line", "item_price",
        "storage_price", "total_price",
    )


def direct_gain(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Gain of sales taken from an import against the purchase's CIF or FOT landed cost."""
    return _mart(spark, base, settings).direct(True).select(
        "delivery_id", "purchase_id", "customer_id", "item_id", "delivery_date", "tons", "revenue_usd",
        "cost_per_ton", "gain_per_ton", "gain_total",
    )


def warehouse_gain(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Gain of warehouse sales against handling plus the month's stock price."""
    return _mart(spark, base, settings).warehouse(False).select(
        "delivery_id", "item_id", "delivery_date", "tons", "month_price", "gain_per_ton", "gain_total"
    )


def order_flat_basis(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Flat and basis tons of each current sales order version."""
    return _mart(spark, base, settings).latest_flat.select("order_id", "version_date", "day_version", "flat_tons", "basis_tons")


def order_valuation(spark: SparkSession, base: str, settings: Settings | None = None, price: str = "deal") -> DataFrame:
    """Value of each current sales order version under a price kind, in its currency."""
    return O.order_valuation(_mart(spark, base, settings).latest_flat, price).select(
        "order_id", "version_date", "day_version", "value"
    )


def purchase_flat_basis(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Flat and basis tons, basis share and priced average cost of each purchase line."""
    return _mart(spark, base, settings).purchase_flat.select(
        "purchase_id", "line_id", "flat_tons", "basis_tons", "basis_share", "priced_average"
    )


def purchase_valuation(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Value of each purchase line in its currency."""
    return _mart(spark, base, settings).purchase_flat.select("purchase_id", "line_id", "value")


# ---------------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------------


def fact_sales(spark: SparkSession, base: str, settings: Settings | None = None, out: str | None = None) -> DataFrame:
    """The sales ledger, published beside the mart and read back."""
    m = _mart(spark, base, settings)
    return publish(S.fact_sales(m.ledger), query_folder(spark, base, out), "fact_sales")


def fact_orders(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Sales order fact: current versions with tons split, values and flags."""
    return O.fact_orders(_mart(spark, base, settings).book)


def fact_purchase_orders(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Purchase order fact: import lines with tons, flags, flat/basis split and values."""
    return _mart(spark, base, settings).purchase_book.select(
        "purchase_id", "line_id", "supplier_id", "item_id", "order_date", "status", "tons", "balance_tons", "is_open",
        "is_future", "is_late", "flat_tons", "basis_tons", "value_usd", "value_nis", "ship_name", "eta",
    )


def fact_purchase_expenses(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Purchase expense fact: cost lines, negative recharges and inherited swap costs."""
    return _mart(spark, base, settings).expenses


def fact_purchase_income(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Recharge lines billed onward, as positive income in NIS and USD."""
    m = _mart(spark, base, settings)
    return PU.fact_purchase_income(m.raw.expense_lines, m.rates)


def fact_gain(spark: SparkSession, base: str, settings: Settings | None = None, out: str | None = None) -> DataFrame:
    """Gain per sold ton (direct and warehouse branches), published beside the mart."""
    m = _mart(spark, base, settings)
    return publish(shape(m.gain, G.FACT_GAIN_COLUMNS), query_folder(spark, base, out), "fact_gain")


def fact_receivables(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Receivables in five stages with due date, delay, late flag and ageing bucket."""
    return _mart(spark, base, settings).receivables


def fact_inventory(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Daily top-version stock per item and location, valued at whole-unit prices."""
    return _mart(spark, base, settings).inventory


def fact_inventory_activity(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Stock movement legs of deliveries."""
    m = _mart(spark, base, settings)
    return INV.fact_inventory_activity(m.raw.filtered("deliveries", F.col("status") != 9), m.rates, m.settings)


def fact_forward_prices(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Forward price curve, one row per item, quote date and delivery day."""
    return _mart(spark, base, settings).curve


def fact_targets(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Daily sales targets over working days."""
    return _mart(spark, base, settings).daily_targets


def fact_allocations(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Commitments against stock: pending weighbridge messages and open order balances."""
    return _mart(spark, base, settings).allocations


def position_limits(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Group closing positions per month against symmetric tonnage limits."""
    m = _mart(spark, base, settings)
    plan = PO.position_plan(m.on_hand, m.book, m.purchase_book_all, "total", m.settings)
    return PO.position_limits(plan, m.raw.products, m.settings)


# ---------------------------------------------------------------------------------
# Dimensions and bridges
# ---------------------------------------------------------------------------------


def dim_customers(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Customer dimension."""
    return _mart(spark, base, settings).customers


def dim_items(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Item dimension with latest stock."""
    m = _mart(spark, base, settings)
    return D.dim_items(m.raw.products, m.raw.stock_snapshots, m.settings)


def dim_suppliers(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Supplier dimension with an OTHER member."""
    return D.dim_suppliers(_mart(spark, base, settings).raw.parties)


def dim_warehouses(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Supply locations with display order and area."""
    return D.dim_warehouses(_mart(spark, base, settings).raw.parties)


def dim_purchase_orders(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Purchase orders that supplied a sale."""
    m = _mart(spark, base, settings)
    return D.dim_purchase_orders(m.links, m.raw.purchase_lines, m.raw.deliveries, m.settings)


def dim_ships(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Active ships ranked by latest loading date, with their import purchases."""
    raw = _mart(spark, base, settings).raw
    return D.dim_ships(raw.ships, raw.purchase_lines)


def dim_calendar(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Daily calendar with working weights and relative flags."""
    return D.dim_calendar(spark, _mart(spark, base, settings).settings)


def bridge_delivery_purchase(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """One purchase order per sale delivery, with its value date."""
    m = _mart(spark, base, settings)
    return D.bridge_delivery_purchase(m.links, m.raw.expense_lines, m.raw.purchase_lines)


def bridge_invoice_delivery(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Live invoice lines that trace to a sales order, numbered per invoice."""
    m = _mart(spark, base, settings)
    return D.bridge_invoice_delivery(m.raw.invoice_lines, m.raw.deliveries, m.raw.trade_orders)


def bridge_order_delivery(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Sales order to delivery pairs, with placeholders for undelivered orders."""
    m = _mart(spark, base, settings)
    return D.bridge_order_delivery(m.raw.trade_orders, m.raw.deliveries)


# Tables published by a full refresh, with the job that builds each.
PUBLISHED = (
    "fact_sales", "fact_orders", "fact_purchase_orders", "fact_purchase_expenses", "fact_purchase_income",
    "fact_gain", "fact_receivables", "fact_inventory", "fact_inventory_activity", "fact_forward_prices",
    "fact_targets", "dim_customers", "dim_items", "dim_suppliers", "dim_warehouses", "dim_calendar",
    "dim_purchase_orders", "bridge_delivery_purchase",
)


def refresh_mart(
    spark: SparkSession,
    base: str,
    settings: Settings | None = None,
    out: str | None = None,
    loaded_at: dt.datetime | None = None,
    database: str = "mart",
) -> DataFrame:
    """Full refresh: build every fact and dimension and publish each in full under its name.

    When all are written, ``database.<table>`` is switched to the new tables; a refresh that stops
    before leaves the names as they were.

    Each table carries a ``loaded_at`` column, the refresh instant as Israel local wall
    time.  Returns one row per published table with the rows written.  Every table gets a
    complete new version in the mart folder (``sources.mart.publish``); nothing is deleted.
    """
    s = settings or DEFAULT
    folder = mart_folder(spark, base, out)
    if loaded_at is None:
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    stamp = stamp_column(loaded_at)
    builders = {
        "fact_sales": lambda m: S.fact_sales(m.shared_ledger),
        "fact_gain": lambda m: shape(m.gain, G.FACT_GAIN_COLUMNS),
    }
    mart = Mart(spark, base, s)
    counts = []
    _SHARED[(id(spark), base, s)] = mart
    try:
        for name in PUBLISHED:
            build = builders.get(name)
            df = build(mart) if build else globals()[name](spark, base, s)
            written = publish(df.withColumn("loaded_at", stamp), folder, name)
            counts.append((name, written.count()))
        point_to_latest(spark, folder, PUBLISHED, database)
    finally:
        _SHARED.pop((id(spark), base, s), None)
    rows = spark.createDataFrame(counts, "table_name string, row_count bigint")
    return rows.select("table_name", "row_count", stamp.alias("loaded_at"))


# ---------------------------------------------------------------------------------
# Customer analytics
# ---------------------------------------------------------------------------------


def customer_favourites(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Top category over 3 and 12 months, its share and last sale, and the favourite weekday."""
    m = _mart(spark, base, settings)
    return CU.customer_favourites(m.raw.trade_orders, m.raw.products, m.settings, distinct=False)


def cross_sell_gaps(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Items an active customer does not buy that its peers in the same activity buy."""
    m = _mart(spark, base, settings)
    return CU.cross_sell_gaps(m.book, m.raw.parties, m.raw.products, m.settings)


def dormant_customers(
    spark: SparkSession, base: str, settings: Settings | None = None, x: int = 3, y: int = 6, basis: str = "supply"
) -> DataFrame:
    """Regular customers (x of the last y months) silent for 60 days."""
    m = _mart(spark, base, settings)
    rows = CU.activity_rows(m.book, m.ledger if basis == "executed" else None, basis)
    return CU.dormant_customers(rows, x, y, m.settings)


def churn_score(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Count of five 30% volume drops per customer, with a traffic-light level."""
    m = _mart(spark, base, settings)
    return CU.churn_score(m.book, m.ledger, m.settings)


def reorder_candidates(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Regular customers whose open tons are absent or small."""
    m = _mart(spark, base, settings)
    return CU.reorder_candidates(m.book, m.settings)


def demand_forecast(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Actual and forecast supply tons per customer and item around as_of's month."""
    m = _mart(spark, base, settings)
    return CU.demand_forecast(m.book, m.settings)


def booking_gap(
    spark: SparkSession, base: str, settings: Settings | None = None, n: int = 3, since: dt.date | None = None
) -> DataFrame:
    """Normal monthly volume against next month's bookings."""
    m = _mart(spark, base, settings)
    return CU.booking_gap(m.book, n, since, m.settings)


def fading_customers(
    spark: SparkSession, base: str, settings: Settings | None = None, months: int = 3, percent: int = 20
) -> DataFrame:
    """Customers lost since last year, or well below last year's tons to date."""
    m = _mart(spark, base, settings)
    return CU.fading_customers(m.book, months, percent, m.settings)


def holiday_compare(
    spark: SparkSession, base: str, settings: Settings | None = None, year: int | None = None, other: int | None = None
) -> DataFrame:
    """Orders around each holiday, this year (as_of's) against another (the one before)."""
    m = _mart(spark, base, settings)
    year = year or m.settings.as_of.year
    return H.holiday_compare(m.raw.holidays, m.book, year, other or year - 1, m.settings)


def rfm_scores(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Customers scored 1 to 5 on recency, frequency and value of their orders."""
    m = _mart(spark, base, settings)
    return CU.rfm_scores(m.book, m.settings)


def rank_customers(spark: SparkSession, base: str, settings: Settings | None = None, criterion: str = "open") -> DataFrame:
    """Dense rank of parent customers by open tons, size or last order."""
    m = _mart(spark, base, settings)
    return O.rank_customers(m.book, m.customers, criterion, m.settings)


def top_customers(spark: SparkSession, base: str, settings: Settings | None = None, n: int = 10) -> DataFrame:
    """Best n customers per item group over the last 12 months."""
    m = _mart(spark, base, settings)
    return O.top_customers(m.book, m.customers, m.raw.products, n, m.settings)


def hierarchy_totals(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Ordered tons and price at every level of organisation > parent > article."""
    m = _mart(spark, base, settings)
    return O.hierarchy_totals(m.book, m.customers, m.raw.parties, m.raw.products)


def new_customers(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Customers by the month of their first positive order."""
    return CU.new_customers(_mart(spark, base, settings).book)


def trend_indicator(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Trend flag per customer: this year's ordered tons to date against last year's to the same day."""
    m = _mart(spark, base, settings)
    return CU.trend_indicator(PE.multi_year_compare(m.book, None, "order", "to_date", m.settings))


def sales_share(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Each customer's share of this year's ordered tons and growth against all customers'."""
    m = _mart(spark, base, settings)
    return CU.sales_share(m.book, m.settings)


def retained_customers(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Customers who ordered both last year and this year to date."""
    m = _mart(spark, base, settings)
    return CU.retained_customers(m.book, m.settings)


def customer_recency(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Last order date and days since per customer."""
    m = _mart(spark, base, settings)
    return CU.customer_recency(m.raw.trade_orders, m.settings)


def product_variety(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Distinct items bought per customer this year and last."""
    m = _mart(spark, base, settings)
    return CU.product_variety(m.raw.trade_orders, m.settings)


# ---------------------------------------------------------------------------------
# Stock
# ---------------------------------------------------------------------------------


def stock_on_hand(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Stock per item on the latest snapshot date."""
    return _mart(spark, base, settings).on_hand


def closing_balance(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Tons on the last snapshot date of each month per item and location."""
    return INV.closing_balance(_mart(spark, base, settings).inventory)


def inventory_extract(spark: SparkSession, base: str, settings: Settings | None = None, out: str | None = None) -> DataFrame:
    """The whole inventory fact as ordered files, each row with its position by location, item and date."""
    rows = _mart(spark, base, settings).inventory.drop("version")
    path = write_ordered(rows, ["location_id", "item_id", "snapshot_date"], query_folder(spark, base, out), "inventory_extract")
    rows = read_ordered(spark, path)
    return rows.select("position", "location_id", "item_id", "snapshot_date", "tons", "value_avg", "value_fot", "value_cf")


def fold_small_locations(spark: SparkSession, base: str, settings: Settings | None = None, threshold: float = 350.0) -> DataFrame:
    """Latest stock by location with small locations merged into OTHER."""
    m = _mart(spark, base, settings)
    return INV.fold_small_locations(m.inventory, m.raw.parties, threshold, m.settings)


def demand_rate(spark: SparkSession, base: str, settings: Settings | None = None, window: int = 3) -> DataFrame:
    """Monthly and daily demand per item over a trailing window."""
    m = _mart(spark, base, settings)
    return INV.demand_rate(m.latest, window, m.settings)


def stock_cover(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Months and days of stock cover per item."""
    m = _mart(spark, base, settings)
    cover = INV.stock_cover(m.on_hand, INV.demand_rate(m.latest, 3, m.settings), m.open_book())
    return cover.select("item_id", "tons", "months", "days", "months_net", "over_3")


def purchase_recommendation(spark: SparkSession, base: str, settings: Settings | None = None, months: int = 6) -> DataFrame:
    """Tons to buy per item, plus a total row."""
    m = _mart(spark, base, settings)
    cover = INV.stock_cover(m.on_hand, INV.demand_rate(m.latest, 3, m.settings), m.open_book())
    return INV.purchase_recommendation(cover, months)


def seasonal_purchase_plan(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Tons to buy per item to cover the coming quarter, with last year's same quarter as demand."""
    m = _mart(spark, base, settings)
    return INV.seasonal_purchase_plan(m.book, m.on_hand, m.open_book(), m.settings)


def free_stock(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Stock per location and item net of pending weighbridge messages and open sales orders."""
    m = _mart(spark, base, settings)
    return INV.free_stock(m.inventory, m.allocations, m.settings)


def allocate_open_orders(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Which stock and which purchases cover each open sales order, and what stays uncovered."""
    m = _mart(spark, base, settings)
    return AL.allocate(AL.open_orders(m.latest), AL.lots(m.inventory, m.raw.purchase_lines, m.settings))


def projected_stock(spark: SparkSession, base: str, settings: Settings | None = None, horizon: int = 90) -> DataFrame:
    """Projected daily stock per item over the horizon."""
    m = _mart(spark, base, settings)
    demand = INV.demand_rate(m.latest, 3, m.settings)
    return INV.projected_stock(m.on_hand, m.latest, m.purchase_flat, demand, horizon, m.settings)


def inventory_days(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Stock ton-days over tons out in the 90 days to as_of, per item and location and per item."""
    m = _mart(spark, base, settings)
    return INV.inventory_days(m.inventory, fact_inventory_activity(spark, base, settings), m.settings)


def net_movements(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Daily net movement per item at third-party supply locations."""
    m = _mart(spark, base, settings)
    return INV.net_movements(fact_inventory_activity(spark, base, settings), m.raw.parties, m.settings)


def stock_flow(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Tons in, tons out and movement value per location, item and month."""
    return INV.stock_flow(fact_inventory_activity(spark, base, settings))


# ---------------------------------------------------------------------------------
# Position and risk
# ---------------------------------------------------------------------------------


def open_book(spark: SparkSession, base: str, settings: Settings | None = None, book: str = "total") -> DataFrame:
    """Open sales and purchases per item and supply month, with running totals."""
    return _mart(spark, base, settings).open_book(book)


def position_plan(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Monthly long/short plan per item."""
    m = _mart(spark, base, settings)
    return PO.position_plan(m.on_hand, m.book, m.purchase_book_all, "total", m.settings)


def position_flat_basis(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """The position plan split into basis and flat books."""
    m = _mart(spark, base, settings)
    return PO.position_flat_basis(m.on_hand, m.book, m.purchase_book_all, m.settings)


def position_price(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Book price of each month's position: average cost when long, open sales price when short."""
    m = _mart(spark, base, settings)
    return PO.position_price(m.on_hand, m.plan_values)


def basis_at_futures(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Open basis tons of sales and purchases at the latest futures quote of their contract month."""
    m = _mart(spark, base, settings)
    return FU.basis_at_futures(m.latest_flat, m.purchase_flat, m.raw.futures_quotes, m.settings)


def market_price(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Current market price per item and delivery month."""
    m = _mart(spark, base, settings)
    return PR.market_price(m.curve_months, m.settings)


def mark_to_market(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Each item-month balance marked at market against its book price."""
    m = _mart(spark, base, settings)
    return PO.mark_to_market(m.plan_values, PR.market_price(m.curve_months, m.settings))


def unpivot_quotes(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Quote rows turned long."""
    return PR.unpivot_quotes(_mart(spark, base, settings).raw.price_quotes)


def price_band_check(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Each day's deal price per item and supply month against the quoted band."""
    m = _mart(spark, base, settings)
    return PR.price_band_check(m.book, m.raw.price_quotes, m.curve_months)


# ---------------------------------------------------------------------------------
# Purchasing and margin
# ---------------------------------------------------------------------------------


def purchase_kpis(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Purchase KPIs per supplier and month."""
    return PU.purchase_kpis(_mart(spark, base, settings).purchase_book)


def purchase_doc_types(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """One document type per purchase order: Import, Swap or Invoice."""
    return PU.purchase_doc_types(_mart(spark, base, settings).expenses)


def expense_breakdown(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Import cost and cost per ton by purchase order and P&L class."""
    m = _mart(spark, base, settings)
    return PU.expense_breakdown(m.expenses, m.landed)


def expense_lines_per_ton(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Every import cost line spread over its purchase's goods tons."""
    m = _mart(spark, base, settings)
    return PU.expense_lines_per_ton(m.expenses, m.landed)


def shortage_analysis(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Shortage, storage and swap tons per item and year, with share and value."""
    m = _mart(spark, base, settings)
    classified = L.classify_deliveries(m.raw.deliveries, m.raw.parties)
    return G.shortage_analysis(classified, m.landed, m.raw.purchase_lines, m.settings)


def margin_by_term(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Second gain method from average prices and costs per purchase order and term."""
    m = _mart(spark, base, settings)
    bridge = D.bridge_delivery_purchase(m.links, m.raw.expense_lines, m.raw.purchase_lines)
    return G.margin_by_term(m.ledger, bridge, m.expenses, m.landed, m.settings)


def gain_summary(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Gain per purchase order with tons by term and landed cost parts."""
    m = _mart(spark, base, settings)
    return G.gain_summary(m.gain, m.landed, m.settings)


def customer_price_gap(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """A customer's weighted sale price per item minus all customers'."""
    return G.customer_price_gap(_mart(spark, base, settings).gain)


def gross_profit(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Sales minus cost per customer and year in NIS, margin and change on last year."""
    m = _mart(spark, base, settings)
    return G.gross_profit(m.shared_ledger, m.gain, m.rates)


# ---------------------------------------------------------------------------------
# Receivables and targets
# ---------------------------------------------------------------------------------


def credit_commitments(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Credit exposure of open orders and uninvoiced deliveries."""
    return _mart(spark, base, settings).commitments


def apply_receipts(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Amount of each receipt instalment applied to its invoice."""
    return _mart(spark, base, settings).applied.select("invoice_id", "receipt_id", "instalment_no", "due_date", "applied")


def invoice_settlement(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Open invoices, settled instalments and cheques not yet due."""
    return _mart(spark, base, settings).settlement.select(
        "stage", "doc_id", "line_no", "customer_id", "doc_date", "due_date", "amount_nis", "paid_nis"
    )


def debt_aging(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Customer debt by stage and ageing bucket."""
    return RC.debt_aging(_mart(spark, base, settings).receivables)


def credit_headroom(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Credit limit minus debt of all stages per customer."""
    m = _mart(spark, base, settings)
    return RC.credit_headroom(m.receivables, m.customers)


def debt_history(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Debt outstanding on each month end per customer."""
    m = _mart(spark, base, settings)
    return RC.debt_history(m.invoices, m.applied, m.raw.payments, m.settings)


def group_exposure(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Debt against credit limit and insurance per group of customers tied by parent links."""
    m = _mart(spark, base, settings)
    return RC.group_exposure(m.raw.parties, m.receivables)


def collection_chances(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Open invoices with the chance of a payment within 90 days and the amount to expect."""
    m = _mart(spark, base, settings)
    return CO.collection_chances(m.invoices, m.raw.payments, m.settings)


def billing_lag(spark: SparkSession, base: str, settings: Settings | None = None, out: str | None = None) -> DataFrame:
    """Days from each sale delivery to its first invoice, from both tables read as streams."""
    folder = f"{query_folder(spark, base, out)}/billing_lag/{new_version()}"
    # A pattern, because a stream can't read a single file by its plain name.
    sources = (f"{base.rstrip('/')}/{table}.parquet*" for table in ("deliveries", "invoice_lines"))
    B.start_billing_lag(spark, *sources, f"{folder}/changes", f"{folder}/checkpoint", settings or DEFAULT, available_now=True).awaitTermination()
    return B.billing_lag(spark.read.parquet(f"{folder}/changes"))


def customer_days(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Amount-weighted days from invoice to payment per customer."""
    m = _mart(spark, base, settings)
    return RC.customer_days(m.invoices, m.applied, m.settings)


def customer_payments(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Each customer's payment record, with payment days against last year's."""
    m = _mart(spark, base, settings)
    ledger = m.shared_ledger
    day = m.settings.as_of
    before = replace(m.settings, as_of=PE.months_earlier(day, 12))
    days = RC.customer_days(m.invoices, m.applied, m.settings)
    days_last_year = RC.customer_days(m.invoices, RC.apply_receipts(m.raw.payments, before), before)
    return RC.customer_payments(m.invoices, m.applied, m.receivables, ledger, days, days_last_year, m.settings)


def account_statement(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Every customer's invoices and receipts in date order with the running balance."""
    m = _mart(spark, base, settings)
    return RC.account_statement(m.invoices, m.raw.payments, m.settings)


def debt_by_days_margin(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Open invoice debt by the customers' payment-days distance from all customers' days."""
    m = _mart(spark, base, settings)
    return RC.debt_by_days_margin(m.invoices, m.applied, m.receivables, m.settings)


def terms_breach(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Customers whose payment days breach their terms."""
    m = _mart(spark, base, settings)
    return RC.terms_breach(RC.customer_days(m.invoices, m.applied, m.settings), m.raw.parties)


def expected_cash_flow(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Unsettled debt by due date, zero-filled."""
    m = _mart(spark, base, settings)
    return RC.expected_cash_flow(m.receivables, RC.cash_flow_days(spark, m.settings))


def target_attainment(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Target and ordered tons to date per customer and item."""
    return _mart(spark, base, settings).attainment


def required_pace(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Daily pace needed to meet the month and year targets."""
    m = _mart(spark, base, settings)
    return T.required_pace(m.attainment, m.work)


def agent_bands(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Agents counted by year-to-date attainment band."""
    m = _mart(spark, base, settings)
    return T.agent_bands(m.attainment, m.raw.parties, spark)


# ---------------------------------------------------------------------------------
# Sales analytics and time comparisons
# ---------------------------------------------------------------------------------


def restrict_to_agent(spark: SparkSession, base: str, settings: Settings | None = None, email: str | None = None) -> DataFrame:
    """Sales ledger rows of one agent's customers; the manager's e-mail sees all."""
    m = _mart(spark, base, settings)
    return S.restrict_to_agent(m.ledger, m.raw.parties, email or m.settings.manager_email, m.settings)


def sales_by_document(
    spark: SparkSession,
    base: str,
    settings: Settings | None = None,
    orders: Column | str | None = "deal_type_id = 2",
    invoices: Column | str | None = None,
) -> DataFrame:
    """Sales ledger rows of chosen sales orders (premium deals) and invoices (any), each row once."""
    m = _mart(spark, base, settings)
    return DO.sales_by_document(S.fact_sales(m.ledger), m.latest, m.raw.deliveries, m.raw.invoice_lines, orders, invoices)


def order_to_cash(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Every sales order followed through its deliveries and invoices to payment."""
    m = _mart(spark, base, settings)
    return DO.order_to_cash(m.latest, m.raw.deliveries, m.raw.invoice_lines, m.settlement)


def supply_lead_times(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Working days from order to supply and delivery for every sales order, and how late it was."""
    m = _mart(spark, base, settings)
    # The last delivery is the same with repeated rows.
    return DO.supply_lead_times(m.latest, read_raw(spark, base, "deliveries", dedup=False))


def order_kpis(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Sales order KPIs per customer and month."""
    return O.order_kpis(_mart(spark, base, settings).book)


def sales_kpis(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Executed sales KPIs per customer and month."""
    return S.sales_kpis(_mart(spark, base, settings).ledger)


def weighted_price(
    spark: SparkSession, base: str, settings: Settings | None = None, price: str = "deal", book: str = "total",
    open_only: bool = False,
) -> DataFrame:
    """Weighted price per item and supply month."""
    return O.weighted_price(_mart(spark, base, settings).book, price, book, open_only)


def price_volume_trend(
    spark: SparkSession, base: str, settings: Settings | None = None, grain: str = "month", months: int | None = None
) -> DataFrame:
    """Zero-filled ordered tons and weighted price per item and period."""
    m = _mart(spark, base, settings)
    return PE.price_volume_trend(m.book, grain, months, m.settings)


def price_contribution(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Each customer's price effect on this year's all-customer price."""
    m = _mart(spark, base, settings)
    return PE.price_contribution(m.book, m.settings)


def warehouse_fees(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Storage-fee revenue per customer and year against withdrawn tons."""
    m = _mart(spark, base, settings)
    return S.warehouse_fees(m.ledger, m.settings)


def volume_by_basis(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """This year's volume per customer as ordered, due for supply and executed."""
    m = _mart(spark, base, settings)
    return PE.volume_by_basis(m.book, m.ledger, settings=m.settings)


def price_ladder(
    spark: SparkSession, base: str, settings: Settings | None = None, item_id: int | None = None, since: dt.date | None = None
) -> DataFrame:
    """Newest-first running average price per item since a date (a year before as_of by default)."""
    m = _mart(spark, base, settings)
    since = since or PE.months_earlier(m.settings.as_of, 12)
    return O.price_ladder(m.book, since, item_id)


def period_to_date(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Month- and year-to-date ordered tons and value per customer."""
    m = _mart(spark, base, settings)
    return PE.period_to_date(m.book, m.settings)


def prior_period_change(
    spark: SparkSession, base: str, settings: Settings | None = None, shift: str = "year", full: bool = False
) -> DataFrame:
    """Tons this period against the same period a year or month earlier."""
    m = _mart(spark, base, settings)
    return PE.prior_period_change(m.book, shift, full, m.settings)


def compare_periods(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Orders per item today, yesterday and this and last week, month and year, each beside the period before."""
    m = _mart(spark, base, settings)
    return PE.compare_periods(m.book, m.settings)


def distinct_counts(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Distinct orders, customers, items and selling days per period and product level."""
    m = _mart(spark, base, settings)
    live = m.latest.where(~F.col("status").eqNullSafe(3))
    return DC.counts(DC.monthly_sets(live, m.raw.products, m.settings))


def multi_year_compare(
    spark: SparkSession, base: str, settings: Settings | None = None, basis: str = "order", mode: str = "full"
) -> DataFrame:
    """This year's tons per customer against one to three years back."""
    m = _mart(spark, base, settings)
    return PE.multi_year_compare(m.book, m.ledger if basis == "executed" else None, basis, mode, m.settings)


def trailing_baselines(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Daily ordered tons against trailing baselines."""
    m = _mart(spark, base, settings)
    return PE.trailing_baselines(PE.daily_series(m.book, spark, m.settings))


def run_rate(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Monthly run rate and month forecast per customer."""
    m = _mart(spark, base, settings)
    return PE.run_rate(PE.period_to_date(m.book, m.settings), m.work, m.settings)


def custom_period_compare(
    spark: SparkSession, base: str, settings: Settings | None = None, a: tuple | None = None, b: tuple | None = None
) -> DataFrame:
    """Ordered tons and value per customer over two date ranges; by default the 90 days to
    as_of against the same days a year earlier."""
    m = _mart(spark, base, settings)
    as_of = m.settings.as_of
    a = a or (as_of - dt.timedelta(days=89), as_of)
    b = b or (PE.months_earlier(a[0], 12), PE.months_earlier(a[1], 12))
    return PE.custom_period_compare(m.book, a[0], a[1], b[0], b[1])


def customer_month_overview(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Ordered, executed, invoiced and received amounts per customer and month, side by side."""
    m = _mart(spark, base, settings)
    return PE.customer_month_overview(m.book, m.ledger, m.applied)


def month_strip(spark: SparkSession, base: str, settings: Settings | None = None) -> DataFrame:
    """Supply tons per customer for months -2..+3 around as_of."""
    m = _mart(spark, base, settings)
    return PE.month_strip(m.book, m.settings)
