"""The streaming stock flow equals the batch stock flow over the same delivery rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tradelens import jobs
from tradelens.sources.mart import read_published
from tradelens.streaming.movements import start_stock_flow


def test_stream_matches_batch(spark, data_dir):
    base = f"{data_dir}/odd"
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    deliveries = spark.read.parquet(f"{base}/deliveries.parquet")
    # The newest deliveries arrive first, the oldest years later after two stops, with copies of some.
    year = F.year("delivery_date")
    for i, cond in enumerate([(year > 2023) | F.col("delivery_date").isNull(), (year > 2020) & (year <= 2023), (year <= 2020) | (year == 2024)]):
        deliveries.where(cond).write.parquet(f"{scratch}/source/part{i}")
        query = start_stock_flow(spark, f"{scratch}/source/*", base, f"{scratch}/sink", f"{scratch}/checkpoint", available_now=True)
        query.awaitTermination(600)
        assert query.exception() is None
    streamed = read_published(spark, scratch, "sink")
    batch = jobs.stock_flow(spark, base)
    columns = ["location_id", "item_id", "month", "tons_in", "tons_out", "value_usd"]
    expected = [tuple(r) for r in batch.select(*columns).collect()]
    assert expected
    assert_same_rows(streamed, columns, expected, tol=1e-6, key=["location_id", "item_id", "month"])
