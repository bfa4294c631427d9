"""Nearest neighbours within one table of feature arrays, without comparing all pairs.

A k-d tree partitions the feature space into leaves with roughly equal row counts. Each row first
searches its own leaf, which bounds the distance to its k-th neighbour, and then searches only the
other leaves within that bound. Splits are estimated from samples, but they only distribute the
work: the result is exact wherever they fall. The top levels of the tree are shared by all tasks.
If the leaves are still too large, tasks split each leaf further, repeating as needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from paysieve.functions.arrow import to_arrays, to_matrix
from paysieve.functions.draws import random_uniform, random_index
from paysieve.functions.literals import with_sql_columns, double, to_named_columns
from paysieve.operators.keyed import lookup_join
from paysieve.runtime import repartition_by_index, materialize, ship_module_to_executors

ship_module_to_executors(__name__)

ROWS_PER_BLOCK = 1024
LEVELS_PER_STEP = 13

_SAMPLE_ROWS_PER_BOX = 16
_QUERIES_PER_BATCH = 512
_MAX_COORDINATE = 1e150
_SEARCH_RESULT_SCHEMA = """row_id bigint, features array<double>, block bigint,
    nearest array<struct<distance: double, neighbour_row_id: bigint>>"""


def _to_clipped_matrix(features: pa.Array) -> np.ndarray:
    """Convert features to a matrix, clipped so squares cannot overflow. Clipping never increases distances."""
    return _clip_coordinates(to_matrix(features))


def _clip_coordinates(coordinates: np.ndarray) -> np.ndarray:
    return np.clip(np.nan_to_num(coordinates), -_MAX_COORDINATE, _MAX_COORDINATE)


def _paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances, even if squares overflow. Undefined distances become infinity."""
    with np.errstate(over="ignore", invalid="ignore"):
        diffs = left - right
        distances = np.sqrt(np.square(diffs).sum(axis=1))
        non_finite = ~np.isfinite(distances)
        distances[non_finite] = np.fmin(
            np.hypot.reduce(np.abs(diffs[non_finite]), axis=1), np.inf
        )
    return distances


@dataclass(frozen=True)
class _KDTree:
    """A complete k-d tree, stored as split axes and thresholds in heap order."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, depth: int) -> _KDTree:
        """Build a tree by repeated median splits along the axis with the largest interquartile range."""
        axes, thresholds, subsets = [], [], [sample]
        for node in range(2**depth - 1):
            subset, axis, threshold = subsets[node], 0, np.inf
            if len(subset):
                q1, median, q3 = np.quantile(subset, (0.25, 0.5, 0.75), axis=0)
                axis = int(np.argmax(q3 - q1))
                threshold = min(median[axis], np.nextafter(q3[axis], -np.inf))
                subsets += [
                    subset[subset[:, axis] <= threshold],
                    subset[subset[:, axis] > threshold],
                ]
            else:
                subsets += [subset, subset]
            axes.append(axis)
            thresholds.append(threshold)
        return cls(np.array(axes, dtype=int), np.array(thresholds))

    def within(
        self, points: np.ndarray, radii: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) indices, sorted by point: its own leaf, plus any within its radius if given."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        used_axes, axis_idx = np.unique(self.axes, return_inverse=True)
        axis_offsets = np.zeros((len(points), len(used_axes)))
        for _ in range(len(self.cuts).bit_length()):
            offset = points[point_idx, self.axes[node]] - self.cuts[node]
            near = 2 * node + 1 + (offset > 0)
            far = 2 * node + 2 - (offset > 0)
            if radii is None:
                node = near
                continue
            far_offsets = axis_offsets.copy()
            far_offsets[np.arange(len(point_idx)), axis_idx[node]] = offset
            in_radius = np.linalg.norm(far_offsets, axis=1) <= radii[point_idx] * (
                1 + 1e-9
            )
            point_idx = np.concatenate([point_idx, point_idx[in_radius]])
            node = np.concatenate([near, far[in_radius]])
            axis_offsets = np.concatenate([axis_offsets, far_offsets[in_radius]])
        order = np.argsort(point_idx, kind="stable")
        return point_idx[order], node[order] - len(self.cuts)


def _find_k_nearest(
    visitors: pa.RecordBatch, ids: np.ndarray, points: np.ndarray, k: int
) -> pa.Array:
    """Return the k nearest other points for each query row in ``visitors``, as arrays of (distance, id).

    Candidates are selected with one matrix product, allowing for its rounding error. Their distances
    are then computed directly, so that equal distances come out exactly equal.
    """
    queries = to_matrix(visitors["features"])
    query_ids = visitors["row_id"].to_numpy()
    left = _clip_coordinates(queries)
    right = _clip_coordinates(points)
    is_unclipped = (left == queries).all(axis=1)[:, None] & (right == points).all(
        axis=1
    )
    left = left - right[len(right) // 2]
    right = right - right[len(right) // 2]
    sq_norm_sums = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    sq_distances = sq_norm_sums - 2 * left @ right.T
    tolerance = sq_norm_sums * 1e-13
    is_other = query_ids[:, None] != ids
    kth = min(k, len(ids)) - 1
    bound = np.partition(
        np.where(is_other & is_unclipped, sq_distances + tolerance, np.inf), kth, axis=1
    )[:, [kth]]
    rows, columns = np.nonzero(is_other & (sq_distances - tolerance <= bound))

    distances = _paired_distances(queries[rows], points[columns])
    ranked = np.lexsort((ids[columns], distances, rows))
    top_k = ranked[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    neighbours = pa.StructArray.from_arrays(
        [distances[top_k], ids[columns[top_k]]], ["distance", "neighbour_row_id"]
    )
    return to_arrays(neighbours, np.bincount(rows[top_k], minlength=len(queries)))


def _search_partition(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search one block at a time, buffering its reference rows and streaming its query rows in batches."""
    block, reference_batches = None, []
    for batch in batches:
        group_keys = 2 * batch["block"].to_numpy() + batch["is_visitor"].to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(group_keys)) + 1)]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            if group_keys[start] // 2 != block:
                block = group_keys[start] // 2
                reference_batches = []
            if group_keys[start] % 2 == 0:
                reference_batches.append(batch[start:end])
            elif reference_batches:
                reference_table = pa.Table.from_batches(reference_batches)
                ids = reference_table["row_id"].to_numpy()
                points = to_matrix(reference_table["features"])
                for offset in range(start, end, _QUERIES_PER_BATCH):
                    queries = batch[offset : min(offset + _QUERIES_PER_BATCH, end)]
                    nearest = _find_k_nearest(queries, ids, points, k)
                    yield queries.drop_columns("is_visitor").append_column(
                        "nearest", nearest
                    )


def _search(residents: DataFrame, visitors: DataFrame, k: int) -> DataFrame:
    """For each query row (``visitors``), find the k nearest reference rows (``residents``) in the same block."""
    columns = ("row_id", "features", "block")
    combined_df = residents.selectExpr(*columns, "0 AS is_visitor").union(
        visitors.selectExpr(*columns, "1")
    )
    sorted_df = (
        repartition_by_index(combined_df, "block")
        .sortWithinPartitions("block", "is_visitor")
        .drop("_task")
    )
    return sorted_df.mapInArrow(partial(_search_partition, k=k), _SEARCH_RESULT_SCHEMA)


def _route_to_leaves(rows: pa.RecordBatch, tree: _KDTree) -> Iterator[pa.RecordBatch]:
    """Emit each row once per leaf of its ``box`` within its ``radius``, or only for its own leaf if that is null."""
    for offset in range(0, len(rows), _QUERIES_PER_BATCH):
        chunk = rows[offset : offset + _QUERIES_PER_BATCH]
        radii = None if chunk["radius"].null_count else chunk["radius"].to_numpy()
        row_idx, leaf_idx = tree.within(_to_clipped_matrix(chunk["features"]), radii)
        routed = chunk.take(row_idx)
        leaf_ids = routed["box"].to_numpy() * (len(tree.cuts) + 1) + leaf_idx
        yield routed.set_column(
            routed.schema.get_field_index("box"), "box", pa.array(leaf_ids)
        )


def _route_partition(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Route each ``box`` group through the subtree stored in its first row. Groups without one are not split."""
    box, tree = None, None
    for batch in batches:
        starts = [0, *(np.flatnonzero(np.diff(batch["box"].to_numpy())) + 1)]
        for rows in (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        ):
            if rows["cuts"][0].is_valid:
                box = rows["box"][0]
                tree = _KDTree(
                    *(rows[name][0].values.to_numpy() for name in ("axes", "cuts"))
                )
                rows = rows[1:]
            elif rows["box"][0] != box:
                box = rows["box"][0]
                tree = _KDTree.from_sample(np.zeros((0, 1)), depth)
            yield from _route_to_leaves(rows.drop_columns(["axes", "cuts"]), tree)


def _build_leaf_router(
    df: DataFrame, rate: float, depth: int, is_root: bool
) -> Callable[[DataFrame], DataFrame]:
    """Split each leaf ``depth`` more levels using a sample, and return a function routing rows to the new leaves."""
    sample = df.filter(f"{random_uniform('row_id', 'boxes')} < {double(rate)}").select(
        "box", "features"
    )
    if is_root:
        tree = _KDTree.from_sample(
            _to_clipped_matrix(sample.toArrow()["features"]), depth
        )

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                routed for batch in batches for routed in _route_to_leaves(batch, tree)
            )

        return lambda rows: rows.mapInArrow(route_batches, rows.schema)

    def fit_subtree(rows: pa.Table) -> pa.Table:
        subtree = _KDTree.from_sample(_to_clipped_matrix(rows["features"]), depth)
        return pa.table(
            {"box": rows["box"][:1], "axes": [subtree.axes], "cuts": [subtree.cuts]}
        )

    splits = materialize(
        sample.groupBy("box").applyInArrow(
            fit_subtree, "box bigint, axes array<bigint>, cuts array<double>"
        )
    )

    def route_by_subtree(rows: DataFrame) -> DataFrame:
        partitioned_df = repartition_by_index(
            rows.unionByName(splits, allowMissingColumns=True), "box"
        ).drop("_task")
        partitioned_df = partitioned_df.sortWithinPartitions("box", isnull("cuts"))
        return partitioned_df.mapInArrow(
            partial(_route_partition, depth=depth), rows.schema
        )

    return route_by_subtree


def _search_leaves(
    points: DataFrame, size: int, k: int, reach: float, block_rows: int
) -> DataFrame:
    """Run the two-pass search. If ties make a leaf too large for a task, shard each leaf into several blocks."""
    depth = (math.ceil(size / block_rows) - 1).bit_length()
    routed_df = with_sql_columns(points, box="0L", radius="double(NULL)")
    routers = []
    for level in range(0, depth, LEVELS_PER_STEP):
        step = min(LEVELS_PER_STEP, depth - level)
        routers.append(
            _build_leaf_router(
                routed_df,
                _SAMPLE_ROWS_PER_BOX * 2 ** (level + step) / size,
                step,
                not level,
            )
        )
        routed_df = materialize(routers[-1](routed_df))
    max_leaf_size = (
        routed_df.groupBy("box").count().agg(F.max("count")).first()[0]
        if size > 4 * block_rows
        else size
    )
    n_shards = math.ceil(max_leaf_size / (4 * block_rows))

    sharded_df = with_sql_columns(
        routed_df,
        block=f"box * {n_shards} + {random_index('row_id', n_shards, 'shard')}",
    )
    first_pass_df = materialize(_search(sharded_df, sharded_df, k))
    radius = (
        f"coalesce(get(nearest, {k - 1}).distance * {double(reach)}, double('inf'))"
    )
    query_df = first_pass_df.select(
        "row_id", "features", *to_named_columns(home="block", box="0L", radius=radius)
    )
    for route in routers:
        query_df = route(query_df)
    blocks = f"sequence(box * {n_shards}, box * {n_shards} + {n_shards - 1})"
    query_df = query_df.selectExpr("*", f"explode({blocks}) AS block").filter(
        "block != home"
    )
    candidates_df = first_pass_df.unionByName(
        _search(sharded_df, query_df, k)
    ).selectExpr("row_id", "inline(nearest)")
    rank = "row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_row_id)"
    return with_sql_columns(candidates_df, neighbour_no=rank).filter(
        f"neighbour_no <= {k}"
    )


def _neighbours_of_duplicates(
    points: DataFrame, capped_df: DataFrame, k: int
) -> DataFrame:
    """For duplicates beyond the first k + 1 in a group, return the group's first k rows at distance 0."""
    groups = capped_df.groupBy("features").agg(
        *to_named_columns(ids="sort_array(collect_list(row_id))")
    )
    duplicates_df = lookup_join(
        points,
        materialize(groups.filter(f"size(ids) > {k}")),
        ["features"],
        spread_by="row_id",
    )
    pairs_df = duplicates_df.filter(f"row_id > ids[{k}]").selectExpr(
        "row_id", f"posexplode(slice(ids, 1, {k}))"
    )
    return pairs_df.select(
        "row_id",
        *to_named_columns(
            neighbour_no="pos + 1", neighbour_row_id="col", distance="0D"
        ),
    )


def nearest_neighbours(
    points: DataFrame, k: int = 5, reach: float = 1.0, block_rows: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return each row's k nearest other rows by Euclidean distance, breaking ties by lowest ``row_id``.

    With fewer than k other rows, all of them are returned. A ``reach`` below 1 makes the search
    approximate and cheaper: a row searches only leaves within that fraction of its distance bound,
    so no returned distance exceeds the true one by more than a factor of 1 / reach.
    ``points`` is read several times and should be materialized.
    """
    points = points.select("row_id", "features")
    columns = ("row_id", "neighbour_no", "neighbour_row_id", "distance")
    n_rows = points.count()
    k = min(k, n_rows - 1)
    if k < 1:
        return points.limit(0).selectExpr("row_id", "0", "row_id", "0D").toDF(*columns)

    # The tree cannot split duplicate feature vectors, but only the first k + 1 can be selected as neighbours.
    # Spark applies this limit in every task before the shuffle, so large groups do not cause skew.
    row_number = "row_number() OVER (PARTITION BY features ORDER BY row_id)"
    capped_df = materialize(
        with_sql_columns(points, copy_no=row_number)
        .filter(f"copy_no <= {k + 1}")
        .drop("copy_no")
    )
    n_capped_rows = capped_df.count()
    neighbours_df = _search_leaves(capped_df, n_capped_rows, k, reach, block_rows)
    if n_capped_rows < n_rows:
        neighbours_df = neighbours_df.unionByName(
            _neighbours_of_duplicates(points, capped_df, k)
        )
    return neighbours_df.select(*columns)
