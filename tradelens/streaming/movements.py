"""Stock flow kept current from a stream of delivery files.

Deliveries arrive roughly in date order, with late arrivals and repeated rows.  This job
reads new delivery files as they land (Structured Streaming file source under the
declared schema), drops repeated deliveries, splits each delivery
into its movement legs, prices them at the filled FX rates (a stream-static join to the
rate table) and keeps tons in, tons out and value per location, item and month.

The aggregate state is one row per (location, item, month).  Telling repeated deliveries takes
the id of every delivery seen, as no delivery is too late to count; on large streams keep the
state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).  Each
micro-batch publishes the whole (small) table as a new version, so a restart from the
checkpoint leaves the same current table as an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.config import DEFAULT, Settings
from tradelens.operators.rates import fill_fx_rates
from tradelens.plans.inventory import fact_inventory_activity, stock_flow
from tradelens.sources.mart import new_version, publish
from tradelens.sources.raw import SCHEMAS, conform, read_raw, schema_of


def delivery_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """New delivery rows under the declared schema, each delivery once however late it or its copies arrive."""
    reader = spark.readStream.schema(schema_of("deliveries"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = conform(reader.parquet(source_dir), SCHEMAS["deliveries"])
    return raw.dropDuplicates(["delivery_id"])


def stock_flow_stream(deliveries: DataFrame, filled_rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Streaming stock flow: the batch definitions applied to a delivery stream."""
    legs = fact_inventory_activity(deliveries.where(F.col("status") != 9), filled_rates, settings)
    return stock_flow(legs)


def start_stock_flow(
    spark: SparkSession,
    source_dir: str,
    rates_base: str,
    sink_dir: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the stream: delivery files in ``source_dir``, FX rates from ``rates_base``.

    Each micro-batch publishes a new complete version of the table at ``sink_dir``
    (``sources.mart.read_published`` reads the current one).  With ``available_now`` the
    query processes the files present and stops.
    """
    rates = fill_fx_rates(read_raw(spark, rates_base, "fx_rates"))
    flow = stock_flow_stream(delivery_stream(spark, source_dir), rates, settings)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch holds the whole table (complete mode) and becomes its next version; one that
        # is run again after a stop adds a version of the same batch.
        publish(batch, folder, table, version=f"batch-{batch_id:012d}-{new_version()}")

    folder, table = sink_dir.rstrip("/").rsplit("/", 1)
    writer = flow.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
