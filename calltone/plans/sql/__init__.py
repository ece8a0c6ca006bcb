"""Reference DuckDB SQL for validating named query results independently.

Statements read archive tables through views of the same name. A ``{{name}}`` placeholder
expands to the contents of ``name.sql`` in this directory or in ``shared``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a query's SQL with all placeholders expanded."""
    path = _SQL_DIR / f"{name}.sql"
    if not path.exists():
        path = _SQL_DIR / "shared" / path.name
    return expand_template(path.read_text(encoding="utf-8"))


def expand_template(sql: str) -> str:
    """Recursively expand each ``{{name}}`` placeholder."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), sql)
