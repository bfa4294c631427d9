"""Anomaly detection with an isolation forest (Liu, Ting and Zhou, 2008).

Each tree is built in its own task from a small random sample, as the algorithm prescribes regardless
of dataset size. The score normalization bounds are exact quantiles over all training rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paysieve.functions.arrow import to_matrix
from paysieve.functions.decisions import normalize_anomaly_score
from paysieve.functions.draws import DEFAULT_SEED, random_uniform
from paysieve.functions.literals import with_sql_columns, double
from paysieve.models.trees import LEAF, Tree, ensemble_sums
from paysieve.operators.selection import exact_quantiles
from paysieve.runtime import materialize, ship_module_to_executors

ship_module_to_executors(__name__)

BOUND_QUANTILES = (0.005, 0.995)
DETECTOR_TREES = 100

_TREE_SCHEMA = """tree_no int, split_feature array<bigint>, split_at array<double>,
    left_node array<bigint>, right_node array<bigint>, leaf_value array<double>,
    node_rows array<bigint>"""


@dataclass(frozen=True)
class AnomalyDetector:
    """An isolation forest and the normalization bounds for its raw score. Leaves store full path lengths."""

    trees: Sequence[Tree]
    path_norm: float
    low: float | None = None
    high: float | None = None

    def raw_score(self, total_path_length: str) -> str:
        """Return a SQL expression mapping summed path lengths to a score in [-1, 0); lower is more anomalous."""
        return f"(-pow(2D, -({total_path_length} / {len(self.trees)}) / {double(self.path_norm)}))"

    def anomaly_score(self, raw_score: str) -> str:
        """Return a SQL expression for the normalized score in [0, 1]; higher is more anomalous."""
        if not self.trees or self.low is None or self.high is None:
            raise ValueError(
                "the detector lacks its trees or its bounds; fit it before scoring"
            )
        return normalize_anomaly_score(raw_score, self.low, self.high)

    @classmethod
    def from_record(cls, record: Mapping) -> AnomalyDetector:
        """Deserialize a detector from the output of ``to_record``."""
        return cls(
            **{**record, "trees": [Tree.from_record(tree) for tree in record["trees"]]}
        )

    def to_record(self) -> dict:
        """Serialize the detector to a JSON-compatible dict."""
        return {**vars(self), "trees": [tree.to_record() for tree in self.trees]}


def expected_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return n_rows - 1.0
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def _build_isolation_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    max_depth = math.ceil(math.log2(max(len(sample), 2)))
    nodes, queue = [], [(sample, 0)]
    for rows, depth in queue:
        mins, maxs = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_features):
            nodes.append(
                (
                    LEAF,
                    0.0,
                    LEAF,
                    LEAF,
                    depth + expected_path_length(len(rows)),
                    len(rows),
                )
            )
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        low, high = mins[feature], maxs[feature]
        threshold = low + rng.random() * (high - low)
        threshold = threshold if low <= threshold < high else low
        left_mask = rows[:, feature] <= threshold
        nodes.append((feature, threshold, len(queue), len(queue) + 1, 0.0, len(rows)))
        queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
    return Tree(*map(np.array, zip(*nodes)))


def _build_isolation_trees(
    df: DataFrame, n_rows: int, n_trees: int, sample_rows: int, seed: int
) -> list[Tree]:
    """Draw an independent sample for each tree and build the trees in parallel.

    Each tree Bernoulli-samples rows at a rate high enough to comfortably fill its sample. The first tree
    to select a row follows a geometric distribution, so rows that no tree selects are filtered before the explode.
    """
    fraction = min(1.0, (2 * sample_rows + 64) / n_rows)
    log_uniform_expr = f"ln(1D - {random_uniform('row_id', 'first tree', seed)})"
    first_tree_expr = (
        "0"
        if fraction == 1
        else f"floor({log_uniform_expr} / {double(math.log1p(-fraction))})"
    )
    candidates_df = (
        with_sql_columns(df, first_tree=first_tree_expr)
        .filter(f"first_tree < {n_trees}")
        .selectExpr(
            "*", f"explode(sequence(int(first_tree), {n_trees - 1})) AS tree_no"
        )
        .filter(
            f"tree_no = first_tree OR {random_uniform('row_id, tree_no', 'offer', seed)} < {double(fraction)}"
        )
        .selectExpr(
            "tree_no",
            "features",
            f"{random_uniform('row_id, tree_no', 'lot', seed)} AS lot",
        )
    )

    def build_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree_no"][0].as_py()
        sample = to_matrix(candidates.sort_by("lot")[:sample_rows]["features"])
        record = _build_isolation_tree(
            sample, np.random.default_rng([seed, tree_id])
        ).to_record()
        return pa.Table.from_pylist([record]).add_column(
            0, "tree_no", candidates["tree_no"][:1]
        )

    tree_records = (
        candidates_df.groupBy("tree_no")
        .applyInArrow(build_tree, _TREE_SCHEMA)
        .collect()
    )
    return [Tree.from_record(record) for record in sorted(tree_records)]


def fit_isolation_forest(
    df: DataFrame,
    n_rows: int,
    n_trees: int = DETECTOR_TREES,
    sample_rows: int = 256,
    seed: int = DEFAULT_SEED,
) -> AnomalyDetector:
    """Fit the trees on ``n_rows`` rows assumed to be inliers. The score bounds are left unset."""
    if n_rows < 2:
        raise ValueError(
            f"the detector needs at least two training rows, but there are {n_rows}"
        )
    return AnomalyDetector(
        _build_isolation_trees(df, n_rows, n_trees, sample_rows, seed),
        expected_path_length(min(n_rows, sample_rows)),
    )


def with_raw_score(df: DataFrame, detector: AnomalyDetector) -> DataFrame:
    """Add the detector's unnormalized score as ``raw_score``."""
    path_lengths_df = df.withColumn("_paths", ensemble_sums([detector.trees]))
    return with_sql_columns(
        path_lengths_df, raw_score=detector.raw_score("_paths[0]")
    ).drop("_paths")


def fit_bounds(detector: AnomalyDetector, scored_df: DataFrame) -> AnomalyDetector:
    """Return a copy of the detector with bounds set from the ``raw_score`` quantiles of its training rows."""
    low, high = exact_quantiles(scored_df, "raw_score", BOUND_QUANTILES)[None]
    return replace(detector, low=low, high=high)


def fit_detector(train_df: DataFrame, n_trees: int = DETECTOR_TREES) -> AnomalyDetector:
    """Fit the trees and score bounds on the legitimate training rows."""
    legitimate_df = train_df.filter("is_fraud = 0")
    detector = fit_isolation_forest(legitimate_df, legitimate_df.count(), n_trees)
    return fit_bounds(
        detector,
        materialize(with_raw_score(legitimate_df, detector).select("raw_score")),
    )


def with_normalized_anomaly(df: DataFrame, raw_score_col: str) -> DataFrame:
    """Add ``anomaly_score`` by normalizing ``raw_score_col`` with bounds computed from the legitimate rows."""
    bounds = exact_quantiles(
        df.filter("is_fraud = 0"), raw_score_col, BOUND_QUANTILES
    ).get(None)
    return with_sql_columns(
        df,
        anomaly_score=(
            normalize_anomaly_score(raw_score_col, *bounds)
            if bounds
            else "double(NULL)"
        ),
    )
