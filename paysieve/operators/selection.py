"""Exact order statistics without sorting or shuffling the rows.

Spark's exact ``percentile`` gathers all values of a group in one task, and a global ``row_number``
does the same with all rows. Here each pass builds a histogram with a bounded number of buckets,
keeps only the buckets that contain a requested rank and subdivides them until each holds a single
key. A pass narrows the search by a factor of about 2,000, so a trillion rows need four passes over
the key columns.

Histograms are collected to the driver, so ``by`` must have low cardinality, such as classes or
feature names. The input is scanned once per pass; materialize its key columns first if they are
expensive to compute.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from paysieve.functions.literals import (
    Scalar,
    array,
    literal,
    to_named_columns,
    case_when,
)
from paysieve.functions.numeric import is_finite, log_scale_bin

SortKey = tuple[int | float, ...]
PositionSelector = Callable[[Mapping[Scalar, int]], Mapping[Scalar, Iterable[int]]]

CELLS_PER_PASS = 2048


class _Bucket(NamedTuple):
    """The rows of a group whose keys lie within the bounds, starting at position ``start``."""

    group: Scalar
    magnitude: int
    start: int
    size: int
    lows: SortKey
    highs: SortKey


class GroupOrderStats(NamedTuple):
    """A group's row count and the sort keys at the requested positions."""

    size: int
    keys: dict[int, SortKey]


Histogram = list[tuple[SortKey, SortKey, int, int]]


def _compute_histograms(
    df: DataFrame, keys: Sequence[str], place: str | None
) -> dict[Scalar, Histogram]:
    """Collect the key bounds, size and magnitude of each bucket per ``_parent``, in key order.

    ``place`` is the bucketing expression. If it is None, every row is collected as its own bucket,
    which is only safe for parents known to be small.
    """
    if place is None:
        buckets_df = df.selectExpr("_parent", "_magnitude", "0", "1", *keys, *keys)
    else:
        bound_aggs = {
            f"{agg}{key}": f"{agg}({key})" for agg in ("min", "max") for key in keys
        }
        buckets_df = df.groupBy(
            "_parent", "_magnitude", *to_named_columns(place=place)
        ).agg(*to_named_columns(size="count(*)", **bound_aggs))
    histograms = defaultdict(list)
    for parent, magnitude, _, size, *bounds in buckets_df.collect():
        histograms[parent].append(
            (tuple(bounds[: len(keys)]), tuple(bounds[len(keys) :]), size, magnitude)
        )
    return {parent: sorted(histogram) for parent, histogram in histograms.items()}


def _to_buckets(histogram: Histogram, group: Scalar, start: int) -> list[_Bucket]:
    buckets = []
    for lows, highs, size, magnitude in histogram:
        buckets.append(_Bucket(group, magnitude, start, size, lows, highs))
        start += size
    return buckets


def _find_bucket(buckets: list[_Bucket], position: int) -> _Bucket:
    return buckets[bisect_right(buckets, position, key=lambda bucket: bucket.start) - 1]


def _sub_bucket_expr(keys: Sequence[str], sample_key: SortKey) -> str:
    """Return SQL for equal-width bucketing on the first key that varies within a row's ``_cell``."""
    branches = []
    for key, value in zip(keys, sample_key):
        low, high = f"_cell.low{key}", f"_cell.high{key}"
        if isinstance(value, int):
            bucket_expr = f"{key} DIV greatest({high} DIV {CELLS_PER_PASS} - {low} DIV {CELLS_PER_PASS}, 1)"
        else:
            bucket_expr = (
                f"floor(({key} - {low}) / ({high} - {low}) * {CELLS_PER_PASS})"
            )
        branches.append(f"WHEN {low} < {high} THEN {bucket_expr}")
    return f"CASE {' '.join(branches)} END"


def _split_buckets(
    keyed_df: DataFrame, keys: Sequence[str], parents: list[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    """Split all parent buckets in one pass: into sub-buckets, or into single rows once all are small."""

    def to_struct_expr(index: int, bucket: _Bucket) -> str:
        bounds = (
            f"{literal(low)} AS low{key}, {literal(high)} AS high{key}"
            for key, low, high in zip(keys, bucket.lows, bucket.highs)
        )
        return f"struct({index} AS number, {literal(bucket.group)} AS owner, {', '.join(bounds)})"

    contains_row = " AND ".join(
        [*(f"{k} >= c.low{k} AND {k} <= c.high{k}" for k in keys), "_group <=> c.owner"]
    )
    magnitudes = ", ".join(sorted({str(bucket.magnitude) for bucket in parents}))
    matching_buckets = f"filter({array(to_struct_expr(*indexed_bucket) for indexed_bucket in enumerate(parents))}, c -> {contains_row})"
    matched_df = keyed_df.filter(f"_magnitude IN ({magnitudes})").selectExpr(
        "*", f"explode({matching_buckets}) AS _cell"
    )
    all_small = all(bucket.size <= CELLS_PER_PASS for bucket in parents)
    bucket_expr = None if all_small else _sub_bucket_expr(keys, parents[0].lows)
    histograms = _compute_histograms(
        matched_df.selectExpr("*", "_cell.number AS _parent"), keys, bucket_expr
    )
    return {
        bucket: _to_buckets(histograms[i], bucket.group, bucket.start)
        for i, bucket in enumerate(parents)
    }


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    positions: PositionSelector,
    by: str | None = None,
) -> dict[Scalar, GroupOrderStats]:
    """Return the keys at the given zero-based positions of each group sorted by ``keys``.

    ``keys`` are non-null integer or finite double expressions. ``positions`` receives the size of
    every group and returns the positions to look up in each; those past the end are ignored.
    Without ``by``, there is a single group with the key ``None``. An empty input has no groups.
    """
    key_columns = [f"_k{i}" for i in range(len(keys))]
    keyed_df = df.selectExpr(
        f"{by or 'int(NULL)'} AS _group",
        *(f"{key} AS {name}" for key, name in zip(keys, key_columns)),
        f"{log_scale_bin(keys[0], 128)} AS _magnitude",
    )
    initial_histograms = _compute_histograms(
        keyed_df.withColumnRenamed("_group", "_parent"), key_columns, "_magnitude"
    )
    buckets = {
        group: _to_buckets(histogram, group, 0)
        for group, histogram in initial_histograms.items()
    }
    sizes = {
        group: group_buckets[-1].start + group_buckets[-1].size
        for group, group_buckets in buckets.items()
    }
    target_buckets = {
        (group, position): _find_bucket(buckets[group], position)
        for group, group_positions in positions(sizes).items()
        for position in group_positions
        if position < sizes.get(group, 0)
    }
    while unresolved := [
        bucket
        for bucket in dict.fromkeys(target_buckets.values())
        if bucket.lows != bucket.highs
    ]:
        sub_buckets = _split_buckets(keyed_df, key_columns, unresolved)
        for (group, position), bucket in target_buckets.items():
            if bucket in sub_buckets:
                target_buckets[group, position] = _find_bucket(
                    sub_buckets[bucket], position
                )
    stats_by_group = {group: GroupOrderStats(size, {}) for group, size in sizes.items()}
    for (group, position), bucket in target_buckets.items():
        stats_by_group[group].keys[position] = bucket.lows
    return stats_by_group


def exact_quantiles(
    df: DataFrame, value: str, quantiles: Sequence[float], by: str | None = None
) -> dict[Scalar, list[float]]:
    """Compute quantiles of each group's finite values, interpolated linearly at position (n - 1) * q."""

    def get_bracketing_positions(size: int) -> list[int]:
        return [
            round_fn((size - 1) * q)
            for q in quantiles
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate_quantile(stats: GroupOrderStats, q: float) -> float:
        position = (stats.size - 1) * q
        (lower,), (upper,) = (
            stats.keys[math.floor(position)],
            stats.keys[math.ceil(position)],
        )
        return lower + (upper - lower) * (position - math.floor(position))

    stats_by_group = order_statistics(
        df.filter(is_finite(value)),
        [f"double({value})"],
        lambda sizes: {
            group: get_bracketing_positions(size) for group, size in sizes.items()
        },
        by,
    )
    return {
        group: [interpolate_quantile(stats, q) for q in quantiles]
        for group, stats in stats_by_group.items()
    }


def _at_or_after_expr(keys: Sequence[str], boundary: SortKey) -> str:
    first_key, value = keys[0], literal(boundary[0])
    if len(keys) == 1:
        return f"{first_key} >= {value}"
    return f"({first_key} > {value} OR {first_key} = {value} AND {_at_or_after_expr(keys[1:], boundary[1:])})"


def build_segment_expr(
    df: DataFrame, keys: Sequence[str], starts: PositionSelector, by: str | None = None
) -> str:
    """Return SQL for a row's segment index within its group, sorted by unique ``keys``.

    Segments are contiguous; ``starts`` gives the positions at which segment 1, segment 2 and so on
    begin. The expression compares a row with a few literals, so applying it needs no shuffle.
    """
    starts_by_group: dict[Scalar, list[int]] = {}

    def record_starts(sizes: Mapping[Scalar, int]) -> Mapping[Scalar, list[int]]:
        starts_by_group.update(
            {group: list(positions) for group, positions in starts(sizes).items()}
        )
        return starts_by_group

    segment_exprs = {}
    for group, stats in order_statistics(df, keys, record_starts, by).items():
        boundaries = [
            stats.keys[start]
            for start in starts_by_group.get(group, ())
            if start < stats.size
        ]
        segment_exprs[group] = (
            " + ".join(
                f"int({_at_or_after_expr(keys, boundary)})" for boundary in boundaries
            )
            or "0"
        )
    return f"({case_when(by, segment_exprs, '0')})"
