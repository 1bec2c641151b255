"""DuckDB reference SQL for the deterministic queries, used to test them.

Each ``<query>.sql`` file states what that query returns over the raw tables
(registered as views named after them).  Most build on ``fact_table.sql``,
the merge written as plain SQL, which is spliced in as a common table
expression wherever a file says ``{fact_table}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, with the fact-table CTEs filled in."""
    prelude = _text("fact_table").strip()
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.stem == "fact_table":
            continue
        out[path.stem] = path.read_text().replace("{fact_table}", prelude)
    return out
