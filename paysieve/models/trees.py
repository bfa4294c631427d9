"""Array-backed decision trees, evaluated on Arrow batches of feature rows.

A hundred trees written as CASE expressions would exceed the JVM's code size limits, so tree
traversal is the only scoring step that runs in Python, vectorized over each batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from paysieve.functions.arrow import from_matrix, to_matrix
from paysieve.functions.numeric import EPSILON
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

LEAF = -1


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree as per-node arrays, rooted at node 0. A row goes left if its feature is <= ``split_at``."""

    split_feature: np.ndarray
    split_at: np.ndarray
    left_node: np.ndarray
    right_node: np.ndarray
    leaf_value: np.ndarray
    node_rows: np.ndarray

    @classmethod
    def from_record(cls, record: Mapping[str, Sequence[float]]) -> Tree:
        """Build a tree from a table row or JSON object with one list per field."""
        return cls(*(np.asarray(record[field.name]) for field in fields(cls)))

    def to_record(self) -> dict[str, list[float]]:
        """Serialize the tree to the format read by ``from_record``."""
        return {
            field.name: getattr(self, field.name).tolist() for field in fields(self)
        }

    @property
    def mean_output(self) -> float:
        """The mean output over the tree's training rows."""
        is_leaf = self.split_feature == LEAF
        return float(
            self.leaf_value[is_leaf] @ self.node_rows[is_leaf] / self.node_rows[0]
        )

    def output(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row, given one array per feature.

        Evaluating every split on all rows reads memory sequentially, which is faster than
        traversing the tree row by row.
        """
        features = self.split_feature.tolist()
        thresholds = self.split_at.tolist()
        left_children = self.left_node.tolist()
        right_children = self.right_node.tolist()
        node_ids = np.arange(len(features), dtype=np.min_scalar_type(len(features)))[
            :, None
        ]

        def find_leaf_ids(node: int) -> np.ndarray:
            if features[node] == LEAF:
                return node_ids[node]
            left = find_leaf_ids(left_children[node])
            right = find_leaf_ids(right_children[node])
            goes_left = (columns[features[node]] <= thresholds[node]).view(np.uint8)
            return right ^ ((left ^ right) * goes_left)

        return self.leaf_value.take(find_leaf_ids(0))

    def _paths(self, columns: np.ndarray) -> Iterator[tuple[float, dict]]:
        """Yield each leaf's value and path, as ``{feature: (training row fraction, mask of matching rows)}``."""
        stack = [(0, {})]
        while stack:
            node, path = stack.pop()
            feature = int(self.split_feature[node])
            if feature == LEAF:
                yield self.leaf_value[node], path
                continue
            fraction, path_mask = path.get(feature, (1.0, True))
            goes_left = columns[feature] <= self.split_at[node]
            for child, branch_mask in (
                (self.left_node[node], goes_left),
                (self.right_node[node], ~goes_left),
            ):
                path_entry = (
                    fraction * self.node_rows[child] / self.node_rows[node],
                    path_mask & branch_mask,
                )
                stack.append((child, {**path, feature: path_entry}))

    def add_shapley_values(
        self, columns: np.ndarray, contributions: np.ndarray
    ) -> None:
        """Add the tree's exact path-dependent Shapley values to ``contributions`` (features x rows) in place.

        A leaf's contribution depends only on which of the path's per-feature conditions a row
        satisfies, so it is computed once per bitmask and looked up for all rows.
        """
        for value, path in self._paths(columns):
            if not path:
                continue
            bitmask = np.zeros(
                columns.shape[1], dtype=np.min_scalar_type(2 ** len(path))
            )
            for _, path_mask in reversed(path.values()):
                bitmask += bitmask
                bitmask += path_mask.view(np.uint8)
            bitmask = bitmask.astype(np.intp)
            lookup_table = value * _leaf_shapley_values(
                np.array([fraction for fraction, _ in path.values()])
            )
            for feature, values_by_bitmask in zip(path, lookup_table):
                contributions[feature] += values_by_bitmask.take(bitmask, mode="clip")


_GAUSS_RULES = [np.polynomial.legendre.leggauss(n_points) for n_points in range(1, 17)]


def _leaf_shapley_values(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute Shapley values for reaching one leaf, indexed by feature and bitmask of satisfied conditions.

    The probability of reaching the leaf is a product with one factor per feature: 0 or 1 if the feature
    is known, otherwise its cover fraction. A Shapley value is the integral of that product's derivative
    along the diagonal (Owen, 1972), a polynomial that Gauss quadrature integrates exactly.
    """
    n_features = len(cover_fractions)
    nodes, weights = _GAUSS_RULES[(n_features - 1) // 2]
    deltas = (
        (np.arange(2**n_features) >> np.arange(n_features)[:, None]) & 1
    ) - cover_fractions[:, None]
    factors = cover_fractions[:, None, None] + deltas[:, :, None] * (nodes + 1) / 2
    return deltas * (factors.prod(axis=0) / factors * weights / 2).sum(axis=2)


def _to_column_major(features: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(to_matrix(features).T)


def ensemble_sums(
    ensembles: Sequence[Sequence[Tree]], features_col: str = "features"
) -> Column:
    """Return an array column with each ensemble's summed tree outputs. Rows with null features yield null."""

    @arrow_udf("array<double>")
    def sum_tree_outputs(batch: pa.Array) -> pa.Array:
        null_mask = batch.is_null().to_numpy(zero_copy_only=False)
        if null_mask.all():
            return pa.nulls(len(batch), pa.list_(pa.float64()))
        columns = _to_column_major(batch.drop_null())
        sums = np.zeros((len(ensembles), columns.shape[1]))
        for total, trees in zip(sums, ensembles):
            for tree in trees:
                total += tree.output(columns)
        return from_matrix(sums.T).take(
            pa.array(np.cumsum(~null_mask) - 1, mask=null_mask)
        )

    return sum_tree_outputs(features_col)


def shapley_values(trees: Sequence[Tree], features_col: str = "features") -> Column:
    """Return an array column with each feature's exact contribution to the summed tree outputs."""

    @arrow_udf("array<double>")
    def compute_contributions(batch: pa.Array) -> pa.Array:
        columns = _to_column_major(batch)
        contributions = np.zeros_like(columns)
        for tree in trees:
            tree.add_shapley_values(columns, contributions)
        contributions[np.abs(contributions) <= EPSILON] = 0.0
        return from_matrix(contributions.T)

    return compute_contributions(features_col)
