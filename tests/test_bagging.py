"""Tests that a random forest on packed rows samples from all rows and performs like Spark ML for any partitioning."""

from dataclasses import replace

import numpy as np
import pytest

from paysieve.functions.arrow import to_matrix
from paysieve.models import classifiers
from paysieve.models.classifiers import RandomForestLearner
from paysieve.models.trees import LEAF
from tests.support import make_labelled_points, roc_auc


def test_large_table_is_bootstrapped_from_all_rows_without_spark_ml_classifier(
    spark, monkeypatch
):
    monkeypatch.delattr(classifiers, "RandomForestClassifier")
    trees = (
        RandomForestLearner(trees=5, depth=4, min_leaf_rows=3_000)
        .fit(make_labelled_points(spark, 120_000))
        .trees
    )
    assert sorted({tree.node_rows[0] for tree in trees}) == pytest.approx(
        [120_000] * 5, rel=0.01
    )
    for tree in trees:
        leaf_sizes = tree.node_rows[tree.split_feature == LEAF]
        assert (
            1 < len(leaf_sizes) <= 2**4
            and leaf_sizes.min() >= 3_000
            and leaf_sizes.sum() == tree.node_rows[0]
        )


def test_packed_forest_probabilities_approximately_match_spark_ml(spark, monkeypatch):
    train_df = make_labelled_points(spark, 8_000)
    learner = RandomForestLearner(depth=5)
    table = train_df.toArrow()
    feature_columns = to_matrix(table["features"]).T
    labels = table["is_fraud"].to_pandas()
    spark_ml_probs = sum(
        tree.output(feature_columns) for tree in learner.fit(train_df).trees
    )
    monkeypatch.setattr(classifiers, "MAX_UNPACKED_ROWS", 0)
    packed_probs = sum(
        tree.output(feature_columns) for tree in learner.fit(train_df).trees
    )
    assert np.abs(packed_probs - spark_ml_probs).mean() < 0.02
    assert roc_auc(labels, packed_probs) == pytest.approx(
        roc_auc(labels, spark_ml_probs), abs=0.01
    )
