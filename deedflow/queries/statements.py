"""Loader for the DuckDB statements in ``sql/``, the reference implementations of the queries.

A statement can include another as a subquery with a ``${statement_name}`` placeholder.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def statement(name: str) -> str:
    """Load a statement and expand its references so it depends only on the input tables."""
    return expand_sql_references((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Recursively inline the referenced statements as subqueries."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])})", sql)
