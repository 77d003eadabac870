"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
import sys
import uuid
from contextlib import contextmanager
from threading import Timer
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from tradelens.sources.mart import shared_folder

IDLE = 4  # seconds


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder not used before, under the shared folder that every executor reaches."""
    return f"{shared_folder(spark)}/llm/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Its plan is computed once however many branches read it, and a lost executor costs no
    more than the tasks it ran.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def per_process(key, make):
    """The object ``make()`` returns, kept for the next tasks of the same worker process.

    Such objects hold large caches.  Workers outlive the stage that filled them, so a cache that no
    task has used for IDLE seconds is dropped, and stages that come later have the memory.
    """
    # Functions that travel by value have no lasting globals, so it is kept beside the modules.
    kept = vars(sys.modules.setdefault("_tradelens_worker_objects", SimpleNamespace()))
    found, waiting = kept.pop(key, (None, None))
    if waiting:
        waiting.cancel()
    # The caches have no cycles, and the collector would search them again and again.
    gc.disable()
    try:
        found = found or make()
        yield found
    finally:
        gc.enable()
        waiting = Timer(IDLE, kept.pop, (key, None))
        waiting.daemon = True
        kept[key] = found, waiting
        waiting.start()
