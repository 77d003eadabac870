"""Raw ERP tables: declared schemas, reading and de-duplication.

Every raw table is read under its declared schema: each declared column is selected and
``try_cast`` to its type, so a cell that does not fit becomes null instead of failing the
load, and a column missing from a file reads as null.  Projections and filters written
later by the plans still reach the Parquet scan, because the casts are plain
expressions over the scan's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

MONEY = "decimal(18,4)"

SCHEMAS: dict[str, str] = {
    "fx_rates": f"rate_date date, usd_rate {MONEY}, eur_rate {MONEY}",
    "products": (
        f"item_id bigint, name string, master_id bigint, group_name string, category string, "
        f"article string, contract_tons {MONEY}, service_code bigint, is_active boolean"
    ),
    "parties": (
        "party_id bigint, name string, kind string, activity string, parent_id bigint, "
        "organisation string, agent_id bigint, agent_name string, agent_email string, "
        f"terms_days bigint, credit_limit {MONEY}, insured_amount {MONEY}, interest_rate {MONEY}, "
        "currency string, area string, is_active boolean"
    ),
    "trade_orders": (
        "order_id bigint, version_date date, day_version bigint, receiver_id bigint, sender_id bigint, "
        "agent_id bigint, item_id bigint, order_date date, supply_date date, "
        f"tons {MONEY}, supplied_tons {MONEY}, price {MONEY}, currency string, status bigint, "
        f"action_code bigint, deal_type_id bigint, contract_tons {MONEY}, closed_contracts bigint, "
        f"premium {MONEY}, closed_price {MONEY}, provisional_price {MONEY}, cf_price {MONEY}, "
        f"fot_price {MONEY}"
    ),
    "deliveries": (
        "delivery_id bigint, delivery_date date, sender_id bigint, receiver_id bigint, agent_id bigint, "
        f"item_id bigint, tons {MONEY}, price {MONEY}, currency string, status bigint, "
        "action_code bigint, purchase_type_code bigint, order_ids array<bigint>, "
        "source_delivery_ids array<bigint>"
    ),
    "invoice_lines": (
        "line_id bigint, invoice_id bigint, line_no bigint, customer_id bigint, issue_date date, "
        "due_date date, is_draft boolean, delivery_id bigint, delivery_date string, item_id bigint, "
        f"text string, tons {MONEY}, units {MONEY}, price_nis {MONEY}, doc_rate {MONEY}, "
        f"vat_amount {MONEY}"
    ),
    "payments": (
        "receipt_id bigint, instalment_no bigint, customer_id bigint, invoice_id bigint, "
        f"issue_date date, due_date date, method string, amount {MONEY}, matched_amount {MONEY}"
    ),
    "purchase_lines": (
        "purchase_id bigint, line_id bigint, supplier_id bigint, item_id bigint, warehouse_id bigint, "
        "order_date date, supply_from date, supply_until date, status bigint, action_code bigint, "
        f"currency string, ordered_tons {MONEY}, original_tons {MONEY}, received_tons {MONEY}, "
        f"balance_tons {MONEY}, final_price {MONEY}, premium {MONEY}, futures_price {MONEY}, "
        f"closed_price {MONEY}, provisional_price {MONEY}, total_amount {MONEY}, "
        "open_contracts bigint, in_process_contracts bigint, closed_contracts bigint, "
        "total_contracts bigint, futures_month date, ship_name string, port string, origin string, "
        "eta date"
    ),
    "expense_lines": (
        "doc_id bigint, line_id bigint, doc_kind string, purchase_id bigint, purchase_line bigint, "
        f"supplier_id bigint, doc_date date, value_date date, doc_rate {MONEY}, item_id bigint, "
        f"service_code bigint, pnl_code bigint, units {MONEY}, price {MONEY}, currency string"
    ),
    "stock_snapshots": (
        f"snapshot_date date, location_id bigint, item_id bigint, version bigint, tons {MONEY}, "
        f"avg_price {MONEY}, fot_price {MONEY}, cf_price {MONEY}, weighted_expenses {MONEY}"
    ),
    "price_quotes": (
        "item_id bigint, quote_date date, "
        + ", ".join(f"min_price_{n} {MONEY}, max_price_{n} {MONEY}" for n in range(1, 13))
        + ", unit string"
    ),
    "targets": (
        f"target_year bigint, customer_id bigint, item_id bigint, potential_tons {MONEY}, "
        f"percent {MONEY}, target_tons {MONEY}, is_active boolean"
    ),
    "holidays": "holiday_id bigint, holiday_date date, name string, day_no bigint",
    "futures_quotes": f"item_id bigint, contract_month date, quote_date date, price {MONEY}",
    "ships": "ship_id bigint, name string, is_active boolean, loading_dates array<date>",
    "weighbridge_messages": (
        "message_id bigint, message_date date, load_date string, location_id bigint, item_id bigint, "
        f"truck_tons {MONEY}, trailer_tons {MONEY}, status bigint"
    ),
}

# How each table is de-duplicated on read.  A list names the columns on which equal rows
# are copies of one another (cheaper to shuffle than the whole row); "row" drops exact
# repeat rows; None keeps the table as it is.
DEDUP: dict[str, list[str] | str | None] = {
    "fx_rates": None,
    "products": None,
    "parties": None,
    "trade_orders": "row",
    "deliveries": ["delivery_id"],
    "invoice_lines": None,
    "payments": ["receipt_id", "instalment_no"],
    "purchase_lines": None,
    "expense_lines": ["doc_id", "line_id"],
    "stock_snapshots": None,
    "price_quotes": "row",
    "targets": "row",
    "holidays": "row",
    "futures_quotes": None,
    "ships": None,
    "weighbridge_messages": ["message_id"],
}


def schema_of(name: str):
    return _parse_datatype_string(SCHEMAS[name])


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of a DDL schema, casting each; a cell that does not fit is null.

    Columns already of the declared type pass through untouched.
    """
    schema = _parse_datatype_string(ddl)
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def shape(df: DataFrame, ddl: str) -> DataFrame:
    """Project a result to its published columns and types (strict casts)."""
    schema = _parse_datatype_string(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of exactly equal rows; nulls equal nulls in the same column only."""
    return df.dropDuplicates()


def read_raw(spark: SparkSession, base: str, name: str, dedup: bool = True, where: Column | None = None) -> DataFrame:
    """Read one raw table from ``base/name.parquet`` under its declared schema.

    ``where`` filters rows before repeated rows are removed.  Repeats are exact copies, so
    filtering first keeps the same rows, and it lets the predicate reach the Parquet scan
    (a filter on a non-key column cannot move below a keyed de-duplication).
    """
    df = conform(spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet"), SCHEMAS[name])
    if where is not None:
        df = df.where(where)
    if not dedup:
        return df
    rule = DEDUP.get(name)
    if rule == "row":
        return drop_repeated_rows(df)
    if isinstance(rule, list):
        return df.dropDuplicates(rule)
    return df


class RawTables:
    """Lazily read raw tables of one extract folder, each read once per instance."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.base, name)
        return self._cache[name]

    def filtered(self, name: str, where: Column) -> DataFrame:
        """The table's rows matching ``where`` (applied before repeats are removed)."""
        return read_raw(self.spark, self.base, name, where=where)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
