"""Fraud classifiers, trained on Spark and converted to a common representation used by all scoring code.

Training DataFrames need ``features`` and ``is_fraud`` columns, plus ``row_id`` for tree models. They are
scanned repeatedly and should be materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paysieve.functions.draws import DEFAULT_SEED
from paysieve.functions.literals import (
    double,
    double_array,
    to_named_columns,
    case_when,
)
from paysieve.functions.numeric import array_sum
from paysieve.models.bagging import grow_forest
from paysieve.models.boosting import grow_boosted
from paysieve.models.calibrators import (
    IDENTITY_CALIBRATOR,
    Calibrator,
    SigmoidCalibrator,
    calibrator_from_record,
)
from paysieve.models.trees import LEAF, Tree
from paysieve.operators.features import fit_scaling
from paysieve.operators.resampling import balanced_weights, class_sizes, sample_by_class
from paysieve.runtime import run_concurrently, materialize, new_scratch_path, task_count

# Spark ML trains trees one row at a time. Above this size, the same kind of trees are trained on packed row blocks.
MAX_UNPACKED_ROWS = 100_000

_ROWS_PER_LIGHT_TASK = (18_000, 100_000)


@dataclass(frozen=True)
class Classifier:
    """A fitted model: a margin (intercept + linear terms + trees) and a calibrator that maps it to a probability."""

    intercept: float = 0.0
    centers: Sequence[float] = ()
    spreads: Sequence[float] = ()
    weights: Sequence[float] = ()
    trees: Sequence[Tree] = ()
    calibrator: Calibrator = SigmoidCalibrator()

    def linear_margin(self, features: str) -> str:
        """Return a SQL expression for the intercept plus the sum of weight * (feature - center) / spread."""
        if not self.weights:
            return double(self.intercept)
        slopes = np.divide(self.weights, self.spreads)
        terms = f"zip_with({features}, {double_array(slopes)}, (x, slope) -> x * slope)"
        return array_sum(terms, self.intercept - math.fsum(slopes * self.centers))

    @classmethod
    def from_record(cls, record: Mapping) -> Classifier:
        """Deserialize a classifier from the output of ``to_record``."""
        trees = [Tree.from_record(tree) for tree in record["trees"]]
        return cls(
            **{
                **record,
                "trees": trees,
                "calibrator": calibrator_from_record(record["calibrator"]),
            }
        )

    def to_record(self) -> dict:
        """Serialize the classifier to a JSON-compatible dict."""
        trees = [tree.to_record() for tree in self.trees]
        return {**vars(self), "trees": trees, "calibrator": asdict(self.calibrator)}


def _require_both_classes(class_counts: Mapping[int, int]) -> Mapping[int, int]:
    if len(class_counts) < 2:
        raise ValueError(
            "a classifier needs both classes, but the training rows hold "
            f"{class_counts.get(1, 0)} frauds and {class_counts.get(0, 0)} legitimate payments"
        )
    return class_counts


def _to_ml_input(
    train_df: DataFrame, weights: Mapping[int, float], features: str = "features"
) -> DataFrame:
    """Select the feature vector, label and weight columns for Spark ML. Class weights default to 1."""
    weight_expr = case_when(
        "is_fraud", {label: double(value) for label, value in weights.items()}, "1D"
    )
    vector_col = array_to_vector(expr(features)).alias("features")
    return train_df.select(
        vector_col, *to_named_columns(label="double(is_fraud)", weight=weight_expr)
    )


def _coalesce_for_training(train_df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce small partitions for iterative fits where task launch overhead outweighs the per-row work."""
    return train_df.coalesce(task_count(n_rows, *_ROWS_PER_LIGHT_TASK))


def _extract_trees(
    model: MLWritable, leaf_value: str, get_tree_weight: Callable[[int], float]
) -> list[Tree]:
    """Extract the trees of a Spark ML ensemble from its saved node table, whose size is bounded by tree depth."""
    spark = SparkSession.active()
    model_path = new_scratch_path(spark, "ensemble")
    model.save(model_path)
    nodes_df = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            *to_named_columns(
                split_feature=f"IF(leftChild < 0, {LEAF}, split.featureIndex)",
                split_at="coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
                left_node="leftChild",
                right_node="rightChild",
                leaf_value=f"IF(leftChild < 0, {leaf_value}, 0D)",
                node_rows="rawCount",
            ),
        )
    )
    nodes_pdf = nodes_df.toArrow().to_pandas().sort_values("id")
    return [
        Tree.from_record(
            tree_pdf.assign(leaf_value=tree_pdf.leaf_value * get_tree_weight(tree_id))
        )
        for tree_id, tree_pdf in nodes_pdf.groupby("treeID")
    ]


@dataclass(frozen=True)
class LogisticLearner:
    """L2-regularized logistic regression on standardized features.

    It minimizes ``c`` times the weighted log loss plus half the sum of the squared coefficients.
    """

    balanced: bool = True
    c: float = 1.0
    max_iterations: int = 1000

    def fit(self, train_df: DataFrame) -> Classifier:
        """Fit the feature scaling and the coefficients."""
        class_counts, scaling = run_concurrently(
            lambda: class_sizes(train_df), lambda: fit_scaling(train_df)
        )
        n_rows = sum(_require_both_classes(class_counts).values())
        class_weights = balanced_weights(class_counts) if self.balanced else {}
        # Spark ML averages the loss over the total weight, which is n_rows with or without class balancing.
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / (self.c * n_rows),
            standardization=False,
            maxIter=self.max_iterations,
        ).fit(
            _to_ml_input(
                _coalesce_for_training(train_df, n_rows),
                class_weights,
                scaling.apply("features"),
            )
        )
        coefficients = model.coefficients.toArray().tolist()
        return Classifier(
            model.intercept, scaling.centers, scaling.spreads, coefficients
        )


@dataclass(frozen=True)
class RandomForestLearner:
    """A random forest trained on bootstrap samples with balanced class weights."""

    trees: int = 100
    depth: int = 10
    min_leaf_rows: int = 2
    seed: int = DEFAULT_SEED

    def fit(self, train_df: DataFrame) -> Classifier:
        """Fit the forest; the margin is the weighted leaf fraud rate averaged over all trees."""
        class_counts = _require_both_classes(class_sizes(train_df))
        n_rows = sum(class_counts.values())
        class_weights = balanced_weights(class_counts)
        if n_rows > MAX_UNPACKED_ROWS and min(self.trees, self.depth) > 0:
            params = self.trees, self.depth, self.min_leaf_rows
            trees = grow_forest(
                train_df,
                n_rows,
                (class_weights[0], class_weights[1]),
                *params,
                self.seed,
            )
            return Classifier(trees=trees, calibrator=IDENTITY_CALIBRATOR)
        model = RandomForestClassifier(
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=self.seed,
        ).fit(_to_ml_input(train_df, class_weights))
        fraud_rate_expr = "impurityStats[1] / (impurityStats[0] + impurityStats[1])"
        trees = _extract_trees(model, fraud_rate_expr, lambda _: 1 / self.trees)
        return Classifier(trees=trees, calibrator=IDENTITY_CALIBRATOR)


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees with log loss and an upweighted fraud class.

    Each level of each tree requires a pass over the data. ``max_fit_rows`` caps the training set with a
    stratified sample that preserves the fraud ratio, to within one row of rounding; by default all rows are used.
    """

    trees: int = 120
    depth: int = 5
    learning_rate: float = 0.05
    fraud_weight: float = 50.0
    feature_share: float = 0.8
    row_share: float = 1.0
    max_fit_rows: int | None = None
    seed: int = DEFAULT_SEED

    def fit(self, train_df: DataFrame) -> Classifier:
        """Fit the trees; the margin is in log-odds."""
        if self.max_fit_rows is not None:
            train_df = sample_by_class(train_df, self.max_fit_rows, seed=self.seed)
        n_rows = sum(_require_both_classes(class_sizes(train_df)).values())
        if n_rows > MAX_UNPACKED_ROWS and min(self.trees, self.depth) > 0:
            params = (
                self.learning_rate,
                self.fraud_weight,
                self.feature_share,
                self.row_share,
            )
            return Classifier(
                trees=grow_boosted(
                    train_df, n_rows, self.trees, self.depth, *params, self.seed
                )
            )
        n_partitions = task_count(n_rows, *_ROWS_PER_LIGHT_TASK)
        train_df = materialize(
            train_df.repartition(n_partitions, "row_id").sortWithinPartitions("row_id")
        )
        model = GBTClassifier(
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            featureSubsetStrategy=str(float(self.feature_share)),
            subsamplingRate=self.row_share,
            seed=self.seed,
        ).fit(_to_ml_input(train_df, {1: self.fraud_weight}))
        # Spark ML's margin is half the log-odds.
        tree_weights = 2 * np.array(model.treeWeights)
        return Classifier(trees=_extract_trees(model, "prediction", tree_weights.item))


Learner = LogisticLearner | RandomForestLearner | GradientBoostingLearner

# Candidate models for a release, in tie-breaking order.
CANDIDATE_LEARNERS: Mapping[str, Learner] = {
    "logistic": LogisticLearner(),
    "forest": RandomForestLearner(),
    "boosted_a": GradientBoostingLearner(),
    "boosted_b": GradientBoostingLearner(row_share=0.8),
}
