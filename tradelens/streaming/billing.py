"""How long each sale waits for its first invoice, kept current as deliveries and invoices arrive.

Both tables are read as streams and meet by delivery.  The state is one small row per delivery,
with the earliest invoice so far, so neither order nor lateness of arrival matters and repeated rows
change nothing.  Each batch appends the deliveries that changed; a row can only gain an earlier
invoice, so reading keeps the least, and a batch that runs again after a stop adds nothing new.

The state grows with the deliveries; on large streams keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.config import DEFAULT, Settings
from tradelens.sources.raw import SCHEMAS, conform

INFO = ("customer_id", "item_id", "delivery_date", "tons")


def arriving(spark: SparkSession, table: str, source: str) -> DataFrame:
    """New rows of a raw table, from the Parquet files that ``source`` matches."""
    schema = spark.read.parquet(source).schema
    return conform(spark.readStream.schema(schema).parquet(source), SCHEMAS[table])


def first_invoices(deliveries: DataFrame, invoice_lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each sale delivery with its earliest invoice, if any; for streams and for whole tables."""
    sold = deliveries.where(F.col("action_code").isin(*settings.sales_actions) & ~F.col("status").eqNullSafe(9)).select(
        "delivery_id", F.col("receiver_id").alias("customer_id"), *INFO[1:], F.lit(None).cast("date").alias("issue_date")
    )
    billed = invoice_lines.where(~F.coalesce("is_draft", F.lit(False)) & F.col("delivery_id").isNotNull())
    rows = sold.unionByName(billed.select("delivery_id", "issue_date"), allowMissingColumns=True)
    # Copies of a delivery are alike, so any of them will do.
    found = rows.groupBy("delivery_id").agg(*(F.max(c).alias(c) for c in INFO), F.min("issue_date").alias("first_invoice"))
    return found.where("delivery_date is not null")


def start_billing_lag(
    spark: SparkSession,
    deliveries: str,
    invoice_lines: str,
    sink: str,
    checkpoint: str,
    settings: Settings = DEFAULT,
    available_now: bool = False,
) -> StreamingQuery:
    """Start following the files that ``deliveries`` and ``invoice_lines`` match, into the folder ``sink``.

    Start it again with the same ``checkpoint`` to go on after a stop.  With ``available_now`` it
    handles the files present and stops.
    """
    changed = first_invoices(arriving(spark, "deliveries", deliveries), arriving(spark, "invoice_lines", invoice_lines), settings)
    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _: batch.write.mode("append").parquet(sink))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def billing_lag(changes: DataFrame) -> DataFrame:
    """One row per sale delivery of ``changes``, what the stream has written, with the days to its first invoice."""
    rows = changes.groupBy("delivery_id").agg(*(F.max(c).alias(c) for c in INFO), F.min("first_invoice").alias("first_invoice"))
    return rows.select("delivery_id", *INFO, "first_invoice", F.datediff("first_invoice", "delivery_date").alias("days"))
