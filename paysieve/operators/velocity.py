"""Velocity features: per-account payment counts over trailing time windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from paysieve.functions.draws import random_index
from paysieve.functions.literals import (
    with_sql_columns,
    double,
    double_array,
    to_named_columns,
)
from paysieve.functions.numeric import is_finite
from paysieve.operators.keyed import MAX_BROADCAST_ROWS
from paysieve.operators.running import running_totals
from paysieve.runtime import materialize, get_shuffle_partitions

WINDOW_HOURS = (1, 6, 24)
MAX_ROWS_PER_WINDOW = 50_000


def _windowed_trailing_counts(
    payments_df: DataFrame, window_seconds: Mapping[str, float]
) -> DataFrame:
    """Count with one window per account. Two expanding frames take linear time; a sliding one is quadratic."""

    def count_since(seconds: float) -> str:
        return f"""count(*) OVER (PARTITION BY account_id ORDER BY time_s DESC
            RANGE BETWEEN UNBOUNDED PRECEDING AND {double(seconds)} FOLLOWING)"""

    count_exprs = {
        name: f"{count_since(seconds)} - {count_since(0)}"
        for name, seconds in window_seconds.items()
    }
    return payments_df.select("row_id", "account_id", *to_named_columns(**count_exprs))


def _distributed_trailing_counts(
    payments_df: DataFrame, window_seconds: Mapping[str, float]
) -> DataFrame:
    """Compute trailing counts for accounts of any size, as differences of a distributed running count.

    The running count is evaluated at each timestamp and at the start of each of its windows. Salting
    avoids join skew when many payments share a timestamp and would otherwise land in one task.
    """
    join_keys = ["account_id", "time_s", "salt"]
    salted_df = with_sql_columns(
        payments_df,
        salt=random_index(
            "row_id", get_shuffle_partitions(payments_df.sparkSession), "salt"
        ),
    )
    timestamp_counts_df = materialize(
        salted_df.groupBy(*join_keys).agg(*to_named_columns(payments="count(*)"))
    )
    probes_df = with_sql_columns(
        timestamp_counts_df.selectExpr(
            "*", f"explode({double_array([0, *window_seconds.values()])}) AS span"
        ),
        instant="time_s - span",
        payments="IF(span = 0D, payments, 0L)",
    )
    running_counts_df = running_totals(
        probes_df, "instant", {"payments": ["account_id"]}, descending=True
    )

    def count_since(seconds: float) -> str:
        return f"max(IF(span = {double(seconds)}, payments_so_far, NULL))"

    count_exprs = {
        name: f"{count_since(seconds)} - {count_since(0)}"
        for name, seconds in window_seconds.items()
    }
    trailing_counts_df = running_counts_df.groupBy(*join_keys).agg(
        *to_named_columns(**count_exprs)
    )
    return salted_df.join(trailing_counts_df, join_keys).select(
        "row_id", "account_id", *window_seconds
    )


def trailing_counts(
    payments_df: DataFrame,
    hours: Sequence[int] = WINDOW_HOURS,
    max_rows: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Compute ``n_<h>h`` for every row: its account's payment count in the h hours strictly before it.

    Hot accounts, those with more than ``max_rows`` rows, are spread over many tasks; the long tail
    takes a single shuffle. Rows without an account or a finite time get null counts.
    """
    window_seconds = {f"n_{h}h": h * 3600.0 for h in hours}
    is_valid = f"account_id IS NOT NULL AND {is_finite('time_s')}"
    valid_df = payments_df.filter(is_valid).select("row_id", "account_id", "time_s")
    invalid_df = payments_df.filter(f"({is_valid}) IS NOT TRUE").select(
        "row_id", "account_id"
    )

    hot_accounts_df = materialize(
        valid_df.groupBy("account_id")
        .count()
        .filter(f"count > {max_rows}")
        .drop("count")
    )
    n_hot_accounts = hot_accounts_df.count()
    if n_hot_accounts == 0:
        counts_df = _windowed_trailing_counts(valid_df, window_seconds)
    elif n_hot_accounts > MAX_BROADCAST_ROWS:
        counts_df = _distributed_trailing_counts(valid_df, window_seconds)
    else:
        tail_counts_df = _windowed_trailing_counts(
            valid_df.join(broadcast(hot_accounts_df), "account_id", "left_anti"),
            window_seconds,
        )
        hot_counts_df = _distributed_trailing_counts(
            valid_df.join(broadcast(hot_accounts_df), "account_id", "left_semi"),
            window_seconds,
        )
        counts_df = tail_counts_df.unionByName(hot_counts_df)
    return counts_df.unionByName(invalid_df, allowMissingColumns=True)
