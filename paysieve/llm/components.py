"""Connected components of a graph too large for a single task.

Each iteration first contracts bounded batches of edges locally, then applies the large-star and
small-star steps of Kiveris et al. (2014), which shorten every path that crosses batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from paysieve.llm.frames import checkpoint_and_clean_shuffle
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

EDGES_PER_TASK = 1_000_000


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node of its component within these batches."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(
        checkpoint_and_clean_shuffle(grandparents), "parent", "left"
    ).selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    min_parents = checkpoint_and_clean_shuffle(_get_min_parents(edges))
    other_parents = (
        edges.join(min_parents, "node")
        .filter("parent != lowest")
        .select("parent", "lowest")
    )
    return min_parents.union(other_parents).toDF("node", "parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), count("*").alias("edges")
    )
    return degrees.filter("parents > 0 AND edges > 1").count() == 0


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Nodes that map to themselves are omitted.

    ``edges`` has two bigint columns. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    directed_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    parent_edges = checkpoint_and_clean_shuffle(directed_edges)
    while True:
        num_tasks = max(1, math.ceil(parent_edges.count() / edges_per_task))
        parent_edges = checkpoint_and_clean_shuffle(
            parent_edges.coalesce(num_tasks).mapInArrow(
                partial(_contract_edges, limit=edges_per_task), parent_edges.schema
            )
        )
        if num_tasks == 1 or _is_star_forest(parent_edges):
            return parent_edges.toDF("node", "component")
        parent_edges = checkpoint_and_clean_shuffle(
            _small_star(checkpoint_and_clean_shuffle(_large_star(parent_edges)))
        )
