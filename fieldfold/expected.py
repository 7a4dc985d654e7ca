"""Reference DuckDB queries for expected job output, run against views named after the stored tables.

The queries favor readability over scalability. They document exactly what each job returns, and the tests
compare each job with its query. ``$name`` is a placeholder for the subquery ``plans/sql/shared/name``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def get_expected_sql(job: Callable[..., object]) -> str | None:
    """Return the reference query for a job with default arguments, or ``None`` if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        expand_subqueries(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with the shared subquery of that name."""
    shared_dir = files("fieldfold.plans") / "sql" / "shared"

    def load_subquery(match: re.Match[str]) -> str:
        return (
            "(\n"
            + expand_subqueries(
                (shared_dir / f"{match[1]}.sql").read_text(encoding="utf-8")
            )
            + ")"
        )

    return re.sub(r"\$([a-z_]+)", load_subquery, sql)
