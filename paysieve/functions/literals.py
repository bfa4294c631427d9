"""Convert Python values to Spark SQL literals, and SQL expressions to named columns.

Expressions are built as strings because parsing a string takes a single JVM call, whereas
building the same expression from ``Column`` operators takes several calls per operator.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

Scalar = str | int | float | None

_PLAIN_TEXT = re.compile(r"[\w .,:+-]*", re.ASCII)


def double(value: float) -> str:
    """Build a double literal without losing precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Build a string literal, hex-encoded if it has special characters so parser settings cannot alter it."""
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def literal(value: Scalar) -> str:
    """Convert a Python scalar to a SQL literal of the corresponding type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return text(value)
    return double(value) if isinstance(value, float) else f"({value})"


def array(items: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(items)})"


def double_array(values: Iterable[float]) -> str:
    """Build a constant array of doubles whose values are parsed as a single token, regardless of length."""
    joined = ",".join(repr(float(value)) for value in values)
    items = f"split('{joined}', ',')" if joined else "array()"
    return f"CAST({items} AS array<double>)"


def case_when(
    column: str | None, branches: Mapping[Scalar, str], default: str = "NULL"
) -> str:
    """Build a null-safe CASE on ``column``. If ``column`` is ``None``, return the ``None`` branch or ``default``."""
    if column is None or not branches:
        return branches.get(None, default)
    when_clauses = " ".join(
        f"WHEN {column} <=> {literal(key)} THEN {sql}" for key, sql in branches.items()
    )
    return f"CASE {when_clauses} ELSE {default} END"


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` pairs to aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns in ``df`` from ``name="SQL"`` pairs."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def create_literal_df(spark: SparkSession, **columns: Iterable[Scalar]) -> DataFrame:
    """Create a DataFrame from equal-length lists, for report rows that must exist even when the input is empty."""
    rows = ", ".join(
        f"({', '.join(map(literal, row))})" for row in zip(*columns.values())
    )
    return spark.sql(
        f"SELECT * FROM VALUES {rows} AS listing({', '.join(columns)})"
    ).coalesce(1)
