"""DuckDB SQL stating independently what several queries return.

Each ``<name>.sql`` file beside the operators is one SELECT over the source tables,
registered as views under their table names.  Tests run it next to the Spark job and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
