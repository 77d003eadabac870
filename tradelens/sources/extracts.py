"""Large tables handed over as ordered files that a reader can skip by their key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.sources.mart import new_version


def write_ordered(df: DataFrame, keys: list[str], folder: str, name: str) -> str:
    """Write ``df`` as files in order of ``keys`` and return their new folder.

    Rows are in order within each file, and no two files overlap.  ``files`` below the folder holds
    them; ``ranges`` lists each file's number in order, name, first and last key, rows, and the rows
    of all files before it.
    """
    path = f"{folder}/{name}/version={new_version()}"
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(f"{path}/files")
    key = F.struct(*keys)
    files = df.sparkSession.read.schema(df.schema).parquet(f"{path}/files").groupBy(F.col("_metadata.file_name").alias("file"))
    ranges = files.agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"), F.count(F.lit(1)).alias("row_count"))
    # One row per file.
    order = Window.orderBy("first_key")
    before = F.coalesce(F.sum("row_count").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges.select(F.row_number().over(order).alias("number"), "*", before.alias("rows_before")).write.parquet(f"{path}/ranges")
    return path


def read_ordered(spark: SparkSession, path: str, first: tuple | None = None, last: tuple | None = None) -> DataFrame:
    """The rows below ``path``, each with its position in the whole, counted from 1.

    With ``first`` or ``last``, values of the leading keys, only files that may hold rows from the
    one to the other are read; rows outside are left out.
    """
    ranges = spark.read.parquet(f"{path}/ranges")
    keys = ranges.schema["first_key"].dataType.names

    def leading(of: str, values: tuple):
        return F.struct(*(F.col(f"{of}{k}") for k in keys[: len(values)]))

    given = lambda values: F.struct(*(F.lit(v).alias(k) for k, v in zip(keys, values)))
    if first is not None:
        ranges = ranges.where(leading("last_key.", first) >= given(first))
    if last is not None:
        ranges = ranges.where(leading("first_key.", last) <= given(last))
    names = [r.file for r in ranges.select("file").collect()] if first is not None or last is not None else None
    whole = spark.read.parquet(f"{path}/files")
    rows = whole if names is None else spark.read.schema(whole.schema).parquet(*(f"{path}/files/{n}" for n in names)) if names else whole.limit(0)
    rows = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    if first is not None:
        rows = rows.where(leading("", first) >= given(first))
    if last is not None:
        rows = rows.where(leading("", last) <= given(last))
    starts = ranges.select(F.col("file").alias("_file"), "rows_before")
    rows = rows.join(F.broadcast(starts), "_file")
    return rows.select((F.col("rows_before") + F.col("_index") + 1).alias("position"), *whole.columns)
