"""Reference SQL that defines each query's expected result under the default settings.

Each statement is in the `sql` directory next to the query's module, in a file named after the
query. Statements are written for DuckDB over views named after the input tables, and favour
readability over performance. The tests compare each query with its reference SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def build_statement(query: Callable) -> str | None:
    """Return self-contained reference SQL for the query, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the common table expressions in `shared.sql` to a SELECT statement."""
    shared_ctes = (files("hourbook") / "shared.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{select_sql}\n)"
