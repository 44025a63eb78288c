"""Reference SQL of the queries, for DuckDB over the raw tables.

Each query with an exact answer has a ``.sql`` file in ``sql/`` named after
the query. A file is either a bare SELECT or starts with WITH; the common
chain CTEs of ``sql/chain_base.sql`` are put in front of it. The raw tables
are expected as views under their own names.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f != "chain_base.sql")


def compose(name: str) -> str:
    """Full statement for one query: chain CTEs followed by the query's own SQL."""
    base = _read("chain_base")
    body = _read(name)
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {base},\n{body[14:].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {base},\n{body[4:].lstrip()}"
    return f"WITH {base}\n{body}"


def all_sql() -> dict[str, str]:
    return {name: compose(name) for name in available()}
