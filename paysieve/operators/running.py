"""Exact running totals over windows that are too large for a single task.

Rows are bucketed by the sort column into ranges of about equal size. Each range is summed in its own
window, starting from an offset row that holds the total of the preceding ranges. Boundaries come from
approximate quantiles, but they only affect partitioning: the totals are exact for any boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from paysieve.functions.literals import with_sql_columns, to_named_columns
from paysieve.functions.numeric import count_at_most
from paysieve.runtime import repartition_by_index, materialize, get_shuffle_partitions

_RANGES_PER_TASK = 4
_MAX_RANGES = 1 << 15


def _with_range_buckets(df: DataFrame, order_col: str) -> DataFrame:
    n_ranges = min(
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_RANGES
    )
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = sorted(
        set(df.approxQuantile(order_col, probabilities, 0.25 / n_ranges))
    )
    return with_sql_columns(
        df, _range=count_at_most(boundaries, f"double({order_col})")
    )


def _compute_range_offsets(
    bucketed: DataFrame, by: Sequence[str], measures: Sequence[str], direction: str
) -> DataFrame:
    """Compute the sum of the preceding ranges and the group total for each group and range."""
    range_sums = bucketed.groupBy(*by, "_range").agg(
        *to_named_columns(**{name: f"sum({name})" for name in measures})
    )
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    window_prefix = f"{partition_clause} ORDER BY _range {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    columns = {}
    for name in measures:
        columns[name] = f"sum({name}) OVER ({window_prefix} 1 PRECEDING)"
        columns[f"{name}_total"] = (
            f"sum({name}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
        )
    return range_sums.select(*by, "_range", *to_named_columns(**columns))


def running_totals(
    df: DataFrame,
    order_col: str,
    measures: Mapping[str, Sequence[str]],
    descending: bool = False,
    ties: bool = False,
) -> DataFrame:
    """Add a running total ``<measure>_so_far`` and a group total ``<measure>_total`` for each measure.

    ``measures`` maps each column to its grouping columns; list coarser groupings first so that finer
    ones reuse their shuffle. ``order_col`` must be numeric, without nulls or NaN. The running total
    includes the current row and all rows tied with it; ``ties`` adds ``<measure>_before``, which
    excludes them. Tied rows go to the same task, so pre-aggregate repeated values. ``df`` is read
    several times and should be materialized.
    """
    direction = "DESC" if descending else "ASC"
    groupings = defaultdict(list)
    for name, by in measures.items():
        groupings[tuple(by)].append(name)

    bucketed = _with_range_buckets(df, order_col)
    result = bucketed
    for by, names in groupings.items():
        offsets = _compute_range_offsets(bucketed, by, names, direction)
        result = result.unionByName(offsets, allowMissingColumns=True)
    # Assign ranges to partitions round-robin, which balances them better than hash partitioning.
    start_partition = f"hash({', '.join([*next(iter(groupings)), '0'])})"
    result = repartition_by_index(result, f"bigint({start_partition}) + _range")
    for by, names in groupings.items():
        window = f"PARTITION BY {', '.join(['_task', *by, '_range'])} ORDER BY {order_col} {direction} NULLS FIRST"
        columns = {}
        for name in names:
            columns[f"{name}_so_far"] = f"sum({name}) OVER ({window})"
            columns[f"{name}_total"] = f"max({name}_total) OVER ({window})"
            if ties:
                tied_sum = f"sum({name}) OVER ({window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
                columns[f"{name}_before"] = f"sum({name}) OVER ({window}) - {tied_sum}"
        result = with_sql_columns(result, **columns)
    return result.filter(f"{order_col} IS NOT NULL").drop("_task", "_range")


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_col: str,
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_col``, which must be unique within the group."""
    numbered = running_totals(
        with_sql_columns(materialize(df), _one="1L"),
        order_col,
        {"_one": by},
        descending,
    )
    return numbered.withColumnRenamed("_one_so_far", output_col).drop(
        "_one", "_one_total"
    )
