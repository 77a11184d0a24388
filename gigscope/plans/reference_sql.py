"""Reference SQL (DuckDB dialect) for the queries whose results SQL can state exactly.

Each ``*.sql`` file beside this module is named for the query it checks and
runs over the input tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> dict[str, str]:
    """Query name -> SQL.  Files starting with ``_`` hold shared CTEs, spliced in by name."""
    parts = {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}
    out = {}
    for p in sorted(SQL_DIR.glob("[!_]*.sql")):
        text = p.read_text()
        for name, body in parts.items():
            text = text.replace("{" + name + "}", body)
        out[p.stem] = text
    return out
