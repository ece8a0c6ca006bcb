"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_query(name: str) -> str:
    """Return the SQL for a query. It expects each corpus table as a view of the same name."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
