"""Deduplication and join operators that tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from paysieve.functions.draws import random_index
from paysieve.functions.literals import with_sql_columns, to_named_columns
from paysieve.runtime import get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``; nulls sort first.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = ", ".join(name for name in df.columns if name not in key)
    latest_expr = f"max_by(struct({value_cols}), struct({', '.join(order)}))"
    grouped = df.groupBy(*key).agg(*to_named_columns(_winner=latest_expr))
    return grouped.selectExpr(
        *(name if name in key else f"_winner.{name}" for name in df.columns)
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per integer key within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication and would send all of a key's rows to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one join to ``lookup``, salting the join key by ``spread_by``.

    A lookup row is replicated only for the salts that occur with its key, so rare keys need just one copy.
    """
    salted = with_sql_columns(
        df,
        _salt=random_index(spread_by, get_shuffle_partitions(df.sparkSession), "salt"),
    )
    salted_lookup = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted.join(salted_lookup, [*key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a narrow lookup table, falling back to a salted join above ``MAX_BROADCAST_ROWS``.

    ``lookup`` is read twice and should be materialized.
    """
    # The limit caps the rows counted, so a single task is enough.
    if lookup.coalesce(1).limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(key), how)
    return salted_join(df, lookup, key, spread_by, how)
