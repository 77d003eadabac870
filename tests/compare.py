"""Comparing a Spark result with DuckDB rows as multisets, with a numeric tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tradelens.sources.raw import SCHEMAS


def connect(folder: str):
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = connect(folder).sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_large(spark_df, folder: str, sql: str, scratch: str, digits: int = 2):
    """Large results: Spark's rows written to Parquet and compared in DuckDB, both ways.

    Numbers are compared rounded to ``digits`` places, every other value exactly.
    """
    con = connect(folder)
    expected = con.sql(sql)
    columns = expected.columns
    types = dict(zip(columns, [str(t) for t in expected.types]))
    spark_df.select(*columns).write.mode("overwrite").parquet(f"{scratch}/spark_result")
    con.execute(f"CREATE VIEW expected AS {sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{scratch}/spark_result/*.parquet')")

    def cols():
        out = []
        for c in columns:
            t = types[c].upper()
            numeric = t.startswith(("DECIMAL", "DOUBLE", "FLOAT", "REAL"))
            out.append(f"round({c}::DOUBLE, {digits})" if numeric else c)
        return ", ".join(out)

    n_exp = con.sql("SELECT count(*) FROM expected").fetchall()[0][0]
    n_got = con.sql("SELECT count(*) FROM got").fetchall()[0][0]
    assert n_got == n_exp, f"row count {n_got} != expected {n_exp}"
    missing = con.sql(f"SELECT count(*) FROM (SELECT {cols()} FROM expected EXCEPT ALL SELECT {cols()} FROM got)").fetchall()[0][0]
    extra = con.sql(f"SELECT count(*) FROM (SELECT {cols()} FROM got EXCEPT ALL SELECT {cols()} FROM expected)").fetchall()[0][0]
    assert missing == 0 and extra == 0, f"{missing} expected rows missing, {extra} unexpected rows"


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 1)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, columns: list[str], expected: list[tuple], tol: float = 1e-6, key: list[str] | None = None):
    """Spark rows equal the expected rows as a multiset (columns by name, numbers within tol)."""
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected]
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    idx = [columns.index(k) for k in key] if key else []

    def sort(r):
        return _key([r[i] for i in idx]) + _key(r)

    got.sort(key=sort)
    exp.sort(key=sort)
    for g, e in zip(got, exp):
        ok = all(_close(a, b, tol) for a, b in zip(g, e))
        assert ok, f"row differs:\n  spark  {g}\n  duckdb {e}"
