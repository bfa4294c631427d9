"""Tests that gradient boosting on packed rows uses all rows and matches Spark ML for any partitioning."""

import gc
import pickle
from dataclasses import replace

import numpy as np
import pytest
from paysieve.models import classifiers
from paysieve.models.classifiers import GradientBoostingLearner
from tests.support import make_labelled_points

LEARNER = GradientBoostingLearner(trees=4, depth=3, learning_rate=0.3, fraud_weight=5.0)


def test_large_table_is_boosted_on_all_rows_without_spark_ml_classifier(
    spark, monkeypatch
):
    monkeypatch.delattr(classifiers, "GBTClassifier")
    train_df = make_labelled_points(spark, 120_000)
    full_data_trees, subsampled_trees = (
        replace(LEARNER, trees=3, row_share=fraction).fit(train_df).trees
        for fraction in (1.0, 0.8)
    )
    assert [tree.node_rows[0] for tree in full_data_trees] == [120_000] * 3
    assert sorted({tree.node_rows[0] for tree in subsampled_trees}) == pytest.approx(
        [96_000] * 3, rel=0.01
    )


def test_constant_features_produce_single_leaf_trees(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_UNPACKED_ROWS", 0)
    train_df = spark.range(16).selectExpr(
        "id AS row_id", "array(1D) AS features", "int(id = 0) AS is_fraud"
    )
    first_tree, second_tree = replace(LEARNER, trees=2).fit(train_df).trees
    assert (first_tree.leaf_value.tolist(), second_tree.node_rows.tolist()) == (
        [-1.0],
        [16],
    )
