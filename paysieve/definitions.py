"""Reference SQL implementations of the jobs, in DuckDB's dialect.

They favor clarity over scalability, and the tests validate the jobs against them. Each is a file
in the ``sql`` directory next to the jobs and can include another as a subquery with ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIRS = ("plans/sql", "plans/sql/shared", "streaming/sql")


def load_sql_definition(name: str) -> str:
    """Load a reference query, recursively expanding ``{{name}}`` placeholders into subqueries."""
    for sql_dir in _SQL_DIRS:
        file = resources.files("paysieve").joinpath(f"{sql_dir}/{name}.sql")
        if file.is_file():
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_sql_definition(match[1])})",
                file.read_text(),
            )
    raise LookupError(f"there is no SQL definition named {name}")
