"""Tests for training jobs: convergence to exact optima, held-out metrics and save/load round trips.

Most ensembles are smaller than their defaults to keep the tests fast; one test fits the full-size models.
"""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector

from paysieve.models.classifiers import (
    CANDIDATE_LEARNERS,
    GradientBoostingLearner,
    Classifier,
    RandomForestLearner,
    LogisticLearner,
)
from paysieve.models.detector import (
    AnomalyDetector,
    expected_path_length,
    fit_isolation_forest,
)
from paysieve.models.inference import with_scores
from paysieve.operators.datasets import SplitHistory
from paysieve.operators.splits import IS_TRAIN
from paysieve.plans import experiments
from paysieve.sources import releases
from paysieve.sources.outputs import VersionedTable, publish_documents, read_documents
from paysieve.sources.tables import read_history
from tests import sample_tables
from tests.support import (
    average_precision,
    collect_by_key,
    run_sql_definition,
    make_df,
    records,
    roc_auc,
    write_tables,
)

SMALL_LEARNERS = {
    "logistic": LogisticLearner(),
    "forest": RandomForestLearner(trees=12, depth=6),
    "boosted_a": GradientBoostingLearner(trees=4, depth=3),
    "boosted_b": GradientBoostingLearner(trees=4, depth=3, row_share=0.8),
}
INPUT_SCHEMA = "row_id bigint, features array<double>, is_fraud int"


@pytest.fixture(scope="module")
def history(realistic):
    return pd.DataFrame(run_sql_definition("history_features", realistic)).set_index(
        "row_id", drop=False
    )


def get_split(history, name):
    return history[history.split_name == name]


def fit_reference_logistic(train_pdf, balanced=True):
    """Fit L2-regularized logistic regression with Newton's method and return a function that predicts probabilities."""
    x = np.stack(train_pdf.features)
    y = train_pdf.is_fraud.to_numpy()
    mean = x.mean(axis=0)
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    weights = len(y) / (2 * np.bincount(y)[y]) if balanced else 1

    def build_design_matrix(pdf):
        return np.column_stack(
            [(np.stack(pdf.features) - mean) / scale, np.ones(len(pdf))]
        )

    design = build_design_matrix(train_pdf)
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    beta = np.zeros(len(penalty))
    for _ in range(80):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (weights * (p - y)) + penalty @ beta
        beta -= 0.5 * np.linalg.solve(
            design.T * weights * p * (1 - p) @ design + penalty, gradient
        )
    return lambda pdf: np.exp(-np.logaddexp(0, -build_design_matrix(pdf) @ beta))


def predict_probabilities(pdf, classifiers):
    scores_df = with_scores(
        make_df(pdf.to_dict("records"), INPUT_SCHEMA), {"p": classifiers}
    )
    return (
        scores_df.select("row_id", "p")
        .toPandas()
        .set_index("row_id")
        .p[pdf.row_id]
        .to_numpy()
    )


def test_candidate_learners_have_expected_hyperparameters():
    boosted = GradientBoostingLearner(
        trees=120,
        depth=5,
        learning_rate=0.05,
        fraud_weight=50,
        feature_share=0.8,
        row_share=1,
    )
    assert list(CANDIDATE_LEARNERS.items()) == [
        ("logistic", LogisticLearner(balanced=True, c=1, max_iterations=1000)),
        ("forest", RandomForestLearner(trees=100, depth=10, min_leaf_rows=2)),
        ("boosted_a", boosted),
        ("boosted_b", replace(boosted, row_share=0.8)),
    ]


def test_logistic_baseline_converges_to_exact_optimum(
    spark, realistic, history, tmp_path
):
    scores_pdf = experiments.train_logistic_baseline(
        spark, realistic, str(tmp_path)
    ).toPandas()
    held_out_pdf = history.loc[scores_pdf.row_id]
    assert sorted(scores_pdf.row_id) == sorted(
        history.row_id[history.split_name != "train"]
    )
    assert (
        np.abs(
            scores_pdf.probability
            - fit_reference_logistic(get_split(history, "train"))(held_out_pdf)
        ).mean()
        < 0.001
    )
    saved_model = Classifier.from_record(
        read_documents(spark, f"{tmp_path}/models")["logistic"]
    )
    assert predict_probabilities(held_out_pdf, [saved_model]) == pytest.approx(
        scores_pdf.probability.to_numpy(), abs=1e-9
    )


def test_random_forest_detects_held_out_fraud(spark, realistic):
    scores_pdf = experiments.train_random_forest(
        spark, realistic, learner=RandomForestLearner(trees=30, depth=6)
    ).toPandas()
    assert scores_pdf.probability.between(0, 1).all()
    assert roc_auc(scores_pdf.is_fraud, scores_pdf.probability) > 0.85


def test_boosted_trees_detect_held_out_fraud(spark, realistic, tmp_path):
    learners = (
        GradientBoostingLearner(
            trees=15, depth=3, learning_rate=0.2, row_share=fraction
        )
        for fraction in (1.0, 0.8)
    )
    scores_pdf = experiments.train_boosted_trees(
        spark, realistic, str(tmp_path), *learners
    ).toPandas()
    assert (
        set(scores_pdf.model_name)
        == set(read_documents(spark, f"{tmp_path}/models"))
        == {"boosted_a", "boosted_b"}
    )
    for _, group_pdf in scores_pdf.groupby("model_name"):
        assert roc_auc(group_pdf.is_fraud, group_pdf.probability) > 0.85


@pytest.mark.parametrize(
    "name, estimator",
    [("forest", "RandomForestClassifier"), ("boosted_b", "GBTClassifier")],
)
def test_extracted_trees_match_spark_ml_predictions(
    spark, history, monkeypatch, name, estimator
):
    estimator_cls = getattr(classification, estimator)
    fitted_models = []
    original_fit = estimator_cls.fit
    monkeypatch.setattr(
        estimator_cls,
        "fit",
        lambda self, df: fitted_models.append(original_fit(self, df))
        or fitted_models[-1],
    )
    test_pdf = get_split(history, "test")
    test_df = make_df(test_pdf.to_dict("records"), INPUT_SCHEMA)
    actual = predict_probabilities(test_pdf, [SMALL_LEARNERS[name].fit(test_df)])
    spark_ml_predictions = (
        fitted_models[0]
        .transform(test_df.withColumn("features", array_to_vector("features")))
        .collect()
    )
    assert actual == pytest.approx(
        [row.probability[1] for row in spark_ml_predictions], abs=1e-12
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward, tmp_path):
    held_out_ids = {
        row["row_id"]
        for row in run_sql_definition("time_split", awkward)
        if row["split_name"] != "train"
    }
    flipped_history = sample_tables.make_history()
    for row in flipped_history:
        if row["row_id"] in held_out_ids:
            row["is_fraud"] = 1 - row["is_fraud"]
    original_scores, flipped_scores = (
        collect_by_key(
            experiments.train_random_forest(
                spark, data_dir, learner=SMALL_LEARNERS["forest"]
            ).drop("is_fraud"),
            "row_id",
        )
        for data_dir in (
            awkward,
            write_tables(tmp_path, card_transactions=flipped_history[::-1]),
        )
    )
    assert original_scores == flipped_scores


def test_tree_models_are_independent_of_default_parallelism(
    spark, realistic, monkeypatch
):
    def fit_trees(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        train_df = SplitHistory.prepare(read_history(spark, realistic)).model_input(
            IS_TRAIN
        )
        return [
            SMALL_LEARNERS[name].fit(train_df).to_record()["trees"]
            for name in ("forest", "boosted_b")
        ]

    for serial_tree, parallel_tree in zip(
        sum(fit_trees(1), []), sum(fit_trees(6), []), strict=True
    ):
        assert serial_tree == {
            **parallel_tree,
            "leaf_value": pytest.approx(parallel_tree["leaf_value"]),
        }


def test_isolation_trees_sample_independently_from_all_rows(spark):
    # One row in 2,000 is an outlier, so a tree splits if and only if its sample contains one.
    df = spark.range(40_000).selectExpr(
        "id AS row_id", "array(double(id % 2000 = 0) * (1 + id)) AS features"
    )
    trees = fit_isolation_forest(df, 40_000, n_trees=300, sample_rows=500).trees
    assert {tree.node_rows[0] for tree in trees} == {500}
    assert np.mean([len(tree.node_rows) > 1 for tree in trees]) == pytest.approx(
        1 - (1 - 1 / 2000) ** 500, abs=0.07
    )


@pytest.mark.parametrize(
    "learner", [LogisticLearner(), RandomForestLearner(), GradientBoostingLearner()]
)
@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [2.0], 0)]], ids=["no rows", "no frauds"]
)
def test_missing_class_raises_value_error(spark, learner, rows):
    with pytest.raises(ValueError, match="both classes"):
        learner.fit(make_df(rows, INPUT_SCHEMA))


def test_detector_identifies_fraud_and_normalizes_scores_with_exact_quantiles(
    spark, realistic, tmp_path
):
    scores_pdf = experiments.train_anomaly_detector(
        spark, realistic, str(tmp_path)
    ).toPandas()
    documents = read_documents(spark, f"{tmp_path}/models")
    low, high = np.quantile(
        get_split(scores_pdf, "train").query("is_fraud == 0").raw_score, (0.005, 0.995)
    )
    validation_pdf = get_split(scores_pdf, "validation")
    assert scores_pdf.raw_score.between(-1, 0, "left").all()
    assert np.allclose(
        scores_pdf.anomaly_score,
        np.clip((high - scores_pdf.raw_score) / (high - low + 1e-6), 0, 1),
        0,
        1e-12,
    )
    assert documents["validation"]["roc_auc"] == pytest.approx(
        roc_auc(validation_pdf.is_fraud, validation_pdf.anomaly_score)
    )
    assert roc_auc(scores_pdf.is_fraud, scores_pdf.anomaly_score) > 0.75
    assert documents["detector"]["path_norm"] == pytest.approx(10.244771)
    assert [tree["node_rows"][0] for tree in documents["detector"]["trees"]] == [
        256
    ] * 100
    for tree in documents["detector"]["trees"]:
        assert (
            max(
                value - expected_path_length(n)
                for value, n in zip(tree["leaf_value"], tree["node_rows"])
            )
            < 8.001
        )


@pytest.mark.parametrize(
    "legitimate_only, node_rows", [(True, [5]), (False, [7, 5, 2])]
)
def test_detector_trains_on_frauds_only_when_labels_are_ignored(
    spark, tmp_path, legitimate_only, node_rows
):
    base_payment = sample_tables.make_history()[0]
    payments = [
        {**base_payment, "row_id": i, "v1": float(i > 4), "is_fraud": int(i > 4)}
        for i in range(10)
    ]
    data_dir = write_tables(tmp_path / "in", card_transactions=payments)
    experiments.train_anomaly_detector(spark, data_dir, str(tmp_path), legitimate_only)
    trees = read_documents(spark, f"{tmp_path}/models")["detector"]["trees"]
    assert [tree["node_rows"] for tree in trees] == [node_rows] * 100


def test_scoring_with_unfitted_detector_raises_value_error(spark):
    with pytest.raises(ValueError, match="fit it"):
        with_scores(make_df([], INPUT_SCHEMA), {}, AnomalyDetector([], path_norm=1.0))


def test_cross_validated_calibration_matches_observed_fraud_rate(
    spark, realistic, history, tmp_path
):
    scores_pdf = experiments.cross_validated_calibration(
        spark, realistic, str(tmp_path)
    ).toPandas()
    for calibrated in (scores_pdf.p_isotonic, scores_pdf.p_sigmoid):
        assert (
            np.square(calibrated - scores_pdf.is_fraud).mean()
            < np.square(scores_pdf.p_raw - scores_pdf.is_fraud).mean()
        )
        assert (
            roc_auc(scores_pdf.is_fraud, calibrated)
            > roc_auc(scores_pdf.is_fraud, scores_pdf.p_raw) - 0.02
        )
        assert 0.7 < calibrated.mean() / scores_pdf.is_fraud.mean() < 1.4
    folds_pdf = pd.DataFrame(run_sql_definition("stratified_folds", realistic))
    for fold_no, model in enumerate(
        read_documents(spark, f"{tmp_path}/models")["isotonic"]
    ):
        train_pdf = history.loc[folds_pdf.row_id[folds_pdf.fold_no != fold_no]]
        assert model["centers"] == pytest.approx(
            np.stack(train_pdf.features).mean(axis=0)
        )


def test_imbalance_experiment_resamples_only_training_rows(
    spark, realistic, history, tmp_path
):
    results = collect_by_key(
        experiments.imbalance_experiment(spark, realistic, str(tmp_path)), "strategy"
    )
    train_pdf = get_split(history, "train")
    validation_pdf = get_split(history, "validation")
    n_legitimate, n_frauds = np.bincount(train_pdf.is_fraud)
    assert {
        name: (row["n_train"], row["n_train_frauds"]) for name, row in results.items()
    } == {
        "unweighted": (len(train_pdf), n_frauds),
        "balanced": (len(train_pdf), n_frauds),
        "undersampled": (11 * n_frauds, n_frauds),
        "smote": (n_legitimate + n_legitimate // 20, n_legitimate // 20),
    }
    for row in results.values():
        assert (row["n_rows"], row["n_frauds"]) == (
            len(validation_pdf),
            validation_pdf.is_fraud.sum(),
        )
    for name in ("unweighted", "balanced"):
        reference_scores = fit_reference_logistic(train_pdf, name == "balanced")(
            validation_pdf
        )
        assert results[name]["pr_auc"] == pytest.approx(
            average_precision(validation_pdf.is_fraud, reference_scores), abs=0.01
        )
    assert VersionedTable(spark, f"{tmp_path}/precision_recall").read().count() == 8


def test_benchmark_metrics_can_be_recomputed_from_saved_probabilities(
    spark, awkward, tmp_path
):
    results = collect_by_key(
        experiments.model_benchmark(
            spark, awkward, str(tmp_path), learners=SMALL_LEARNERS
        ),
        "model_name",
    )
    probabilities_pdf, curves_pdf = (
        VersionedTable(spark, f"{tmp_path}/{name}").read().toPandas()
        for name in ("probabilities", "roc_points")
    )
    assert results.keys() == SMALL_LEARNERS.keys()
    for name, row in results.items():
        scores_pdf = probabilities_pdf[probabilities_pdf.model_name == name]
        curve_pdf = curves_pdf[curves_pdf.model_name == name].sort_values("point_no")
        assert row["pr_auc"] == pytest.approx(
            average_precision(scores_pdf.is_fraud, scores_pdf.score)
        )
        assert row["roc_auc"] == pytest.approx(
            np.trapezoid(curve_pdf.tpr, curve_pdf.fpr)
        )
        assert row["tp"] == scores_pdf.is_fraud[scores_pdf.score >= 0.5].sum()


def test_release_requires_only_classifiers_and_amount_statistics(spark, tmp_path):
    documents = {
        "classifiers": [Classifier().to_record()],
        "amount_figures": {"mean": 1, "median": 1, "iqr": 1},
    }
    for missing_key in documents:
        publish_documents(spark, str(tmp_path), **{**documents, missing_key: None})
        with pytest.raises(LookupError):
            releases.load_release(spark, str(tmp_path))
    publish_documents(spark, str(tmp_path), **documents)
    release = releases.load_release(spark, str(tmp_path))
    assert (release.version, release.detector) == ("1.0.0", None)
