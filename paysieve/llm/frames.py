"""Spark utilities shared by the text operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from paysieve.llm.arrays import slice_by_text_bytes, to_batches, to_rows
from paysieve.operators.keyed import MAX_BROADCAST_ROWS
from paysieve.runtime import materialize, repartition_if_small
from paysieve.sources.tables import table_path

T = TypeVar("T")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows are expensive to process. Repartition it if it is small and has fewer files than cores."""
    df = read_text_table(spark, data_dir, name)
    return (
        repartition_if_small(df)
        if len(df.inputFiles()) < spark.sparkContext.defaultParallelism
        else df
    )


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files so they do not accumulate on disk during a job."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast or merge join hint based on the row count. Expects materialized rows of a small, fixed width."""
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any input column with the same name."""
    name = unique_column_name(df, "record")
    struct_df = df.withColumn(name, struct_col)
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def make_text_udf(
    function: Callable[..., Iterable], result_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function of Arrow arrays whose first argument is the text column.

    The function receives a few megabytes of text at a time and returns one value per row. The UDF is marked
    nondeterministic so Spark does not re-evaluate it when a filter and a projection both use its result.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            function(*(column[rows] for column in columns))
            for rows in slice_by_text_bytes(columns[0])
        )
        return pa.concat_arrays([pa.array(chunk, arrow_type) for chunk in chunks])

    return arrow_udf(apply, spark_type).asNondeterministic()


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: to_batches(function(to_rows(batches)), arrow_schema), schema
    )


def fit_in_one_task(
    sample: DataFrame, sort_col: str, fit: Callable[[list[pa.RecordBatch]], T]
) -> T:
    """Fit a model to a bounded sample on an executor, so only the model is collected to the driver, as plain data."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"model": [pickle.dumps(fit(list(batches)))]})

    model_rows = (
        sample.repartition(1)
        .sortWithinPartitions(sort_col)
        .mapInArrow(fit_partition, "model binary")
        .collect()
    )
    return pickle.loads(model_rows[0].model) if model_rows else fit([])
