"""tradelens: a Spark-native analytics mart for a physical commodity trading desk.

The package turns raw ERP extracts (orders, deliveries, invoices, receipts, purchases,
cost documents, stock snapshots, price quotes and targets) into facts and dimensions,
and answers the desk's questions on top of them: landed cost and gain, positions,
receivables, stock cover, targets, period comparisons and customer signals.

Layout:

* ``sources``   - declared raw schemas, reading, and publishing the mart.
* ``functions`` - column expressions shared by every job (rounding, dates, money).
* ``operators`` - reusable table operations (rate filling, versions, as-of matching).
* ``plans``     - the facts, dimensions and analyses, as DataFrame -> DataFrame functions.
* ``jobs``      - one entry point per published query, taking ``(spark, base_path)``.
"""

from tradelens.config import Settings

__all__ = ["Settings"]
