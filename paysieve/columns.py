"""Raw payment column names and schema helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

PCA_COLUMNS = tuple(f"v{i}" for i in range(1, 29))
RAW_INPUT_COLUMNS = ("time_s", *PCA_COLUMNS, "amount")


def double_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in names)


def missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names missing from ``df``, ignoring column case. ``names`` must be lowercase."""
    existing_columns = {column.lower() for column in df.columns}
    return [name for name in names if name not in existing_columns]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    if missing := missing_columns(df, names):
        raise ValueError(f"the input has no column {', '.join(missing)}")
