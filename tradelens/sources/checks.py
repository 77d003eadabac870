"""Checks of a raw extract before it is published: links between tables that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.sources.mart import publish
from tradelens.sources.raw import RawTables

# Table, linking column and the tables that may hold the id, each with its id column.
PARTY, ITEM, DELIVERY = (("parties", "party_id"),), (("products", "item_id"),), (("deliveries", "delivery_id"),)
PURCHASE = ("purchase_lines", "purchase_id")
LINKS = (
    ("trade_orders", "receiver_id", PARTY),
    ("trade_orders", "sender_id", PARTY),
    ("trade_orders", "item_id", ITEM),
    ("deliveries", "receiver_id", PARTY),
    ("deliveries", "sender_id", PARTY),
    ("deliveries", "item_id", ITEM),
    ("deliveries", "source_delivery_ids", DELIVERY),
    ("deliveries", "order_ids", (("trade_orders", "order_id"), PURCHASE)),
    ("invoice_lines", "customer_id", PARTY),
    ("invoice_lines", "item_id", ITEM),
    ("invoice_lines", "delivery_id", DELIVERY),
    ("payments", "customer_id", PARTY),
    ("payments", "invoice_id", (("invoice_lines", "invoice_id"),)),
    ("purchase_lines", "supplier_id", PARTY),
    ("purchase_lines", "warehouse_id", PARTY),
    ("purchase_lines", "item_id", ITEM),
    ("expense_lines", "item_id", ITEM),
    ("expense_lines", "purchase_id", (PURCHASE,)),
    ("stock_snapshots", "location_id", PARTY),
    ("stock_snapshots", "item_id", ITEM),
)
LISTS = {"source_delivery_ids", "order_ids"}  # of deliveries


def is_linked(column: str) -> Column:
    """Whether a row has the link: an id, where item 0 stands for none, or a list that isn't empty."""
    if column in LISTS:
        return F.coalesce(F.size(column) > 0, F.lit(False))
    return F.col(column).isNotNull() & (F.col(column) != 0 if column == "item_id" else F.lit(True))


def orphans(raw: RawTables, table: str, column: str, targets: tuple) -> DataFrame:
    """Rows of ``table`` whose link, or any id of it, is in none of the targets: the link's names and the row as JSON."""
    ids = reduce(DataFrame.unionByName, [raw[t].select(F.col(c).alias("_id")) for t, c in targets]).distinct()
    rows = raw[table].where(is_linked(column))
    if column in LISTS:
        lost = rows.select("delivery_id", F.explode(column).alias("_id")).join(ids, "_id", "left_anti")
        rows = rows.join(lost, "delivery_id", "left_semi")
    else:
        rows = rows.join(ids, F.col(column) == F.col("_id"), "left_anti")
    return rows.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.to_json(F.struct(*raw[table].columns)).alias("row")
    )


def check_extracts(raw: RawTables, folder: str) -> DataFrame:
    """How many rows have each link, and for how many it leads nowhere.

    The rows that fail are written to the table ``quarantine`` in ``folder``, once for each link
    they fail.
    """
    failed = reduce(DataFrame.unionByName, [orphans(raw, *link) for link in LINKS])
    counts = publish(failed, folder, "quarantine").groupBy("table_name", "column_name").agg(F.count("*").alias("orphans"))
    checked = []
    for table in dict.fromkeys(t for t, _, _ in LINKS):
        columns = [c for t, c, _ in LINKS if t == table]
        sums = raw[table].agg(*[F.count_if(is_linked(c)).alias(c) for c in columns])
        checked.append(sums.unpivot([], columns, "column_name", "checked").select(F.lit(table).alias("table_name"), "column_name", "checked"))
    rows = reduce(DataFrame.unionByName, checked).join(counts, ["table_name", "column_name"], "left")
    return rows.select("table_name", "column_name", "checked", F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"))
