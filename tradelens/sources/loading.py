"""What a raw extract loses on loading: cells that don't fit the type declared for their column.

A misfit becomes null, which later can't be told from an empty cell.  So each table is counted as it
is read, and its misfits are written aside in the same pass.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tradelens.sources.mart import publish
from tradelens.sources.raw import SCHEMAS, schema_of

#: Text columns that hold a date, with its form.
PACKED_DATES = {("invoice_lines", "delivery_date"): "yyyyMMdd", ("weighbridge_messages", "load_date"): "MMddyyyy"}


def verdicts(table: str, column: str, given: DataType, wanted: DataType) -> tuple[Column, Column | None]:
    """Whether a cell is empty, and whether it is lost on loading; None where every cell fits."""
    cell = F.col(column)
    if (table, column) in PACKED_DATES:
        text = F.btrim(cell.cast("string"))
        day = F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, PACKED_DATES[table, column]))
        empty = cell.isNull() | text.rlike("^0*$")
        return empty, ~empty & F.coalesce(F.year(day) < 1, F.lit(True))
    if given == wanted:
        return cell.isNull(), None
    loaded = cell.try_cast(wanted)
    lost = loaded.isNull()
    if isinstance(wanted, ArrayType):
        # A list also loses single values.
        nulls = lambda values: F.size(F.filter(values, lambda x: x.isNull()))
        lost = lost | (nulls(loaded) > nulls(cell))
    return cell.isNull(), cell.isNotNull() & lost


def table_counts(rows: DataFrame, table: str) -> tuple[list[Column], Column | None]:
    """Counts of cells, empty and lost ones per column, and the lost cells of a row, if any can be lost."""
    counts, lost = [F.count(F.lit(1)).alias("cells")], []
    given = {f.name: f.dataType for f in rows.schema.fields}
    for field in schema_of(table).fields:
        if field.name not in given:
            continue
        empty, misfit = verdicts(table, field.name, given[field.name], field.dataType)
        counts.append(F.count_if(empty).alias(f"{field.name}:empty"))
        if misfit is not None:
            counts.append(F.count_if(misfit).alias(f"{field.name}:rejected"))
            cell = F.struct(F.lit(field.name).alias("column_name"), F.to_json(F.struct(F.col(field.name).alias("cell"))).alias("raw"))
            lost.append(F.when(misfit, cell))
    return counts, F.array_compact(F.array(*lost)) if lost else None


def load_report(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Cells, empty cells and cells lost on loading, for each column of every raw table at ``base``.

    Repeated rows count each time.  The lost cells go to the table ``rejected_cells`` in ``folder``,
    with their table and column, the value of the row's first column and the raw text as JSON.
    """
    counted, watched, misfits = [], {}, []
    for table in SCHEMAS:
        rows = spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")
        counts, lost = table_counts(rows, table)
        if lost is None:
            counted.append(rows.agg(*counts).select(F.lit(table), F.to_json(F.struct("*"))))
            continue
        watched[table] = Observation(f"load {table}")
        first = F.col(rows.columns[0]).cast("string").alias("first_column")
        misfits.append(rows.observe(watched[table], *counts).select(F.lit(table).alias("table_name"), first, F.inline(lost)))
    if misfits:
        publish(reduce(DataFrame.unionByName, misfits), folder, "rejected_cells")
    found = {table: json.loads(seen) for table, seen in reduce(DataFrame.union, counted).collect()} if counted else {}
    found |= {table: seen.get for table, seen in watched.items()}
    report = [
        (table, key.removesuffix(":empty"), seen["cells"], n, seen.get(key.replace(":empty", ":rejected"), 0))
        for table, seen in found.items()
        for key, n in seen.items()
        if key.endswith(":empty")
    ]
    return spark.createDataFrame(report, "table_name string, column_name string, cells bigint, empty bigint, rejected bigint")
