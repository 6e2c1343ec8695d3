"""DuckDB SQL reference implementations of the predefined queries, run on the landing tables.

These statements are written for clarity rather than scale, and serve as an independent check on
the Spark jobs. A ``{{name}}`` placeholder expands to the contents of ``name.sql`` as a subquery.
The connection's time zone must be UTC.
"""

from __future__ import annotations

import re
from importlib import resources


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements in this package."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def render_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders into subqueries."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
