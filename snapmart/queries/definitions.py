"""Reference SQL definitions, in DuckDB's dialect, used to test the query results."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def definition(name: str) -> str:
    """Build a query's SQL statement, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _read_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _SQL_FOLDER.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_statements()[name])
    dependencies = [
        dep
        for table in tables
        if table in _read_statements()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))
