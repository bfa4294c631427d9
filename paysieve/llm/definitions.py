"""Reference queries, in DuckDB SQL, for the exactly specified parts of the text jobs' results.

They are written for clarity rather than scale, and the tests validate the jobs against them.
"""

from __future__ import annotations

from importlib import resources


def definition(name: str) -> str:
    """Load the named reference query, a self-contained SQL statement over the text tables."""
    return resources.files(__package__).joinpath(f"sql/{name}.sql").read_text()
