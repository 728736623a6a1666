"""DuckDB SQL reference implementations, used to validate query results against a second engine."""

import re
from importlib.resources import files

_SQL_DIR = files("appvitals.queries") / "sql"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def sql_definition(name: str) -> str:
    """Load the SQL for a query. It expects each table to be registered as a view of the same name."""
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def sql_part(name: str) -> str:
    """Load a shared SQL fragment or the exact counterpart of an approximate query."""
    return expand_includes(
        (_SQL_DIR / "parts" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the query or fragment of that name."""
    query_names = list_sql_queries()
    return _INCLUDE_PATTERN.sub(
        lambda match: (sql_definition if match[1] in query_names else sql_part)(
            match[1]
        ),
        sql,
    )
