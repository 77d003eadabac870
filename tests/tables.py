"""Building small raw tables in tests: rows given as dicts, missing columns null."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tradelens.sources.raw import SCHEMAS, schema_of


def D(x) -> Decimal | None:
    """A decimal(18,4) cell."""
    return None if x is None else Decimal(str(x))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A raw table under its declared schema; cells not given are null."""
    schema = schema_of(name)
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, f"unknown columns for {name}: {unknown}"
    data = []
    for r in rows:
        values = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal" and not isinstance(v, Decimal):
                v = D(v)
            values.append(v)
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)


def write_extract(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write an extract folder with every raw table (empty unless given)."""
    for name in SCHEMAS:
        table(spark, name, tables.get(name, [])).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
