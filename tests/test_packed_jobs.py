"""Tests that classifier comparison jobs run end to end when tree models are trained on packed rows."""

import pytest

from paysieve.models import classifiers
from paysieve.models.classifiers import GradientBoostingLearner, RandomForestLearner
from paysieve.plans import experiments
from tests.support import run_sql_definition, records

LEARNERS = {
    "forest": RandomForestLearner(trees=20, depth=3),
    "boosted": GradientBoostingLearner(trees=2, depth=3),
}


@pytest.fixture(autouse=True)
def packed(monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.delattr(classifiers, "GBTClassifier")
    monkeypatch.delattr(classifiers, "RandomForestClassifier")


def test_benchmark_with_packed_training_evaluates_all_validation_rows(spark, realistic):
    results = records(experiments.model_benchmark(spark, realistic, learners=LEARNERS))
    n_validation_rows = sum(
        row["split_name"] == "validation"
        for row in run_sql_definition("time_split", realistic)
    )
    assert {row["model_name"]: row["n_rows"] for row in results} == dict.fromkeys(
        LEARNERS, n_validation_rows
    )
    assert all(row["roc_auc"] > 0.8 for row in results)
