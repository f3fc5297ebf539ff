"""Reference SQL of the jobs whose result a plain SQL query can state.

Each file under ``sql/`` is named after the job it restates and reads the
tables as views under their own names (``conn_records``, ``flow_messages``,
``landing_lines``, ``alert_docs``, ``attack_types``).  The SQL is written for
DuckDB and serves as an independent check of the Spark jobs.
"""
from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
