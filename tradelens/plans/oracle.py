"""DuckDB SQL that states what some queries return, used by the tests as an oracle.

Each ``sql/<query>.sql`` file beside this module is plain SQL over the raw tables,
registered as views under their table names.  The SQL reads the same raw Parquet files
the Spark jobs read, and de-duplicates them the same way.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every SQL file that exists."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
