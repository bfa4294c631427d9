"""Helpers for building input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.definitions import load_sql_definition
from paysieve.sources.tables import SCHEMAS


def _to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    return SparkSession.active().createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables) -> str:
    """Write every input table to a directory as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as plain dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame | list[dict], key: str) -> dict:
    """Collect the rows into a dict indexed by the key column, which must be unique."""
    rows = records(df) if isinstance(df, DataFrame) else df
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run a SQL definition in DuckDB against a data directory and return the rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(load_sql_definition(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            [*left.values()], [*right.values()], tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right and type(left) is type(right)


def _sort_key(row: dict) -> tuple[str, str]:
    exact_values = [
        value for value in row.values() if not isinstance(value, (float, list, dict))
    ]
    return repr(exact_values), repr(
        [f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)]
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-11
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\nfound  {actual_row}\nwanted {expected_row}"


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked fraud/legitimate pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def average_precision(labels, scores) -> float:
    """Compute average precision, using the score of each fraud case as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def make_labelled_points(spark, n_rows, row_id="id"):
    """Generate training rows with five features: the first three predict fraud and the last has low cardinality."""
    random_exprs = [f"pmod(xxhash64(id, {i}), 100000) / 1e5 AS x{i}" for i in range(5)]
    return (
        spark.range(0, n_rows, 1, 3)
        .selectExpr("id", *random_exprs)
        .selectExpr(
            f"{row_id} AS row_id",
            "array(x0, x1 - 0.5, x2, x3, double(id % 3)) AS features",
            "int(x0 + x1 * x2 + x4 > 1.8) AS is_fraud",
        )
    )
