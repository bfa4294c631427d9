"""Jobs that fit or compare models on the chronological split. None of them publishes a production model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.confusion import OUTCOMES
from paysieve.functions.literals import (
    with_sql_columns,
    create_literal_df,
    to_named_columns,
    case_when,
)
from paysieve.models import comparison
from paysieve.models.classifiers import (
    CANDIDATE_LEARNERS,
    GradientBoostingLearner,
    Classifier,
    RandomForestLearner,
    Learner,
    LogisticLearner,
)
from paysieve.models.cross_validation import METHODS, calibrate
from paysieve.models.detector import (
    DETECTOR_TREES,
    fit_bounds,
    fit_isolation_forest,
    with_raw_score,
)
from paysieve.models.inference import with_scores
from paysieve.operators import metrics, resampling
from paysieve.operators.datasets import SplitHistory
from paysieve.operators.splits import IS_HELD_OUT, IS_TRAIN, IS_VALIDATION
from paysieve.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    new_scratch_path,
)
from paysieve.settings import Costs
from paysieve.sources.outputs import publish, publish_documents
from paysieve.sources.tables import read_history

ROW_COLUMNS = ("row_id", "split_name", "is_fraud")
METRIC_COLUMNS = (
    "n_rows",
    "n_frauds",
    *OUTCOMES,
    "precision",
    "recall",
    "f1",
    "pr_auc",
    "roc_auc",
    "total_cost",
)
IMBALANCE_STRATEGIES = ("unweighted", "balanced", "undersampled", "smote")
BENCHMARK_LEARNERS: Mapping[str, Learner] = {
    **CANDIDATE_LEARNERS,
    "boosted_a": GradientBoostingLearner(trees=100, fraud_weight=100.0),
    "boosted_b": GradientBoostingLearner(trees=100, fraud_weight=100.0, row_share=0.8),
}

_IS_NOT_TEST = "split_name != 'test'"


def _read_model_input(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    return SplitHistory.prepare(read_history(spark, data_dir)).model_input(condition)


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    learners: Mapping[str, Learner],
) -> DataFrame:
    """Fit on the train split, save the models as ``models``, and return held-out probabilities in long format."""
    input_df = _read_model_input(spark, data_dir)
    fitted_models = comparison.fit_all(learners, input_df.filter(IS_TRAIN))
    records = {name: model.to_record() for name, (model,) in fitted_models.items()}
    publish_documents(
        spark,
        f"{output_dir or new_scratch_path(spark, 'experiment')}/models",
        **records,
    )
    cases_df = comparison.score_cases(
        input_df.filter(IS_HELD_OUT), fitted_models, keep=["row_id", "split_name"]
    )
    return cases_df.selectExpr("model_name", *ROW_COLUMNS, "score AS probability")


def train_logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: LogisticLearner = LogisticLearner(),
) -> DataFrame:
    """Fit and save the class-balanced logistic baseline, and score the held-out rows."""
    return _fit_and_score(spark, data_dir, output_dir, {"logistic": learner}).drop(
        "model_name"
    )


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: RandomForestLearner = RandomForestLearner(),
) -> DataFrame:
    """Fit and save a class-balanced random forest, and score the held-out rows."""
    return _fit_and_score(spark, data_dir, output_dir, {"forest": learner}).drop(
        "model_name"
    )


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosted_a: GradientBoostingLearner = CANDIDATE_LEARNERS["boosted_a"],
    boosted_b: GradientBoostingLearner = CANDIDATE_LEARNERS["boosted_b"],
) -> DataFrame:
    """Fit and save both gradient-boosted candidates, and score the held-out rows with each."""
    return _fit_and_score(
        spark, data_dir, output_dir, {"boosted_a": boosted_a, "boosted_b": boosted_b}
    )


def train_anomaly_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    legitimate_only: bool = True,
    trees: int = DETECTOR_TREES,
) -> DataFrame:
    """Fit the isolation forest and compute an anomaly score for every usable payment.

    Trains on the legitimate train rows or, if ``legitimate_only`` is false, on all train rows
    regardless of label. Saves the detector and its validation metrics as ``models``.
    """
    dataset = SplitHistory.prepare(read_history(spark, data_dir))
    features_df = dataset.feature_arrays()
    train_filter = f"{IS_TRAIN} AND is_fraud = 0" if legitimate_only else IS_TRAIN
    detector = fit_isolation_forest(
        features_df.filter(train_filter),
        dataset.outline.filter(train_filter).count(),
        trees,
    )
    raw_scores_df = materialize(
        with_raw_score(features_df, detector).select(*ROW_COLUMNS, "raw_score")
    )
    detector = fit_bounds(detector, raw_scores_df.filter(train_filter))
    scored_df = with_sql_columns(
        raw_scores_df, anomaly_score=detector.anomaly_score("raw_score")
    )
    validation_df = with_sql_columns(
        scored_df.filter(IS_VALIDATION), score="anomaly_score"
    )
    publish_documents(
        spark,
        f"{output_dir or new_scratch_path(spark, 'experiment')}/models",
        detector=detector.to_record(),
        validation=metrics.evaluate(validation_df)
        .select("roc_auc", "pr_auc")
        .first()
        .asDict(),
    )
    return scored_df


def cross_validated_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 3
) -> DataFrame:
    """Score held-out rows with the logistic baseline: raw, and with both cross-validated calibration methods.

    Saves each method's fold models with their calibrators as ``models``.
    """
    input_df = _read_model_input(spark, data_dir)
    train_df = input_df.filter(IS_TRAIN)
    learner = LogisticLearner()
    raw_model, calibrated_models = run_concurrently(
        lambda: learner.fit(train_df),
        lambda: calibrate(learner, train_df, METHODS, folds),
    )
    models = {"raw": [raw_model], **calibrated_models}
    records = {
        name: [model.to_record() for model in ensemble]
        for name, ensemble in models.items()
    }
    publish_documents(
        spark,
        f"{output_dir or new_scratch_path(spark, 'experiment')}/models",
        **records,
    )
    models_by_column = {f"p_{name}": ensemble for name, ensemble in models.items()}
    return with_scores(input_df.filter(IS_HELD_OUT), models_by_column).select(
        *ROW_COLUMNS, *models_by_column
    )


def _fit_with_strategy(
    train_df: DataFrame, strategy: str
) -> tuple[dict[int, int], list[Classifier]]:
    """Apply a class imbalance strategy and return the resulting class sizes and the fitted baseline."""
    if strategy == "undersampled":
        train_df = resampling.undersample(train_df)
    elif strategy == "smote":
        synthetic_df = resampling.synthesize_frauds(
            train_df, resampling.class_sizes(train_df)
        )
        train_df = resampling.oversampled(train_df, materialize(synthetic_df))
    return resampling.class_sizes(train_df), [
        LogisticLearner(balanced=strategy == "balanced").fit(train_df)
    ]


def imbalance_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: Costs = Costs(),
) -> DataFrame:
    """Compare no rebalancing, class weights, undersampling and SMOTE on the original validation rows.

    Overwrites ``comparison`` and ``precision_recall`` (long format), and returns the comparison.
    """
    input_df = _read_model_input(spark, data_dir, _IS_NOT_TEST)
    train_df = input_df.filter(IS_TRAIN)
    fit_results = map_concurrently(
        lambda strategy: _fit_with_strategy(train_df, strategy), IMBALANCE_STRATEGIES
    )
    class_sizes, models = (
        dict(zip(IMBALANCE_STRATEGIES, values)) for values in zip(*fit_results)
    )
    cases_df = comparison.score_cases(input_df.filter(IS_VALIDATION), models)
    comparison_df = comparison.measure(cases_df, list(models), costs).select(
        *to_named_columns(
            strategy="model_name",
            n_train=case_when(
                "model_name",
                {
                    name: f"{sum(sizes.values())}L"
                    for name, sizes in class_sizes.items()
                },
            ),
            n_train_frauds=case_when(
                "model_name",
                {name: f"{sizes[1]}L" for name, sizes in class_sizes.items()},
            ),
        ),
        *METRIC_COLUMNS,
    )
    output_dir = output_dir or new_scratch_path(spark, "experiment")
    comparison_df = publish(comparison_df, f"{output_dir}/comparison")
    publish(
        comparison_df.unpivot("strategy", ["precision", "recall"], "metric", "score"),
        f"{output_dir}/precision_recall",
    )
    return comparison_df


def model_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: Costs = Costs(),
    learners: Mapping[str, Learner] = BENCHMARK_LEARNERS,
) -> DataFrame:
    """Benchmark the four classifier families, uncalibrated, on the validation rows.

    Overwrites ``probabilities``, ``comparison``, ``precision_recall_points`` and ``roc_points``, and
    returns the comparison.
    """
    output_dir = output_dir or new_scratch_path(spark, "experiment")
    input_df = _read_model_input(spark, data_dir, _IS_NOT_TEST)
    fitted_models = comparison.fit_all(learners, input_df.filter(IS_TRAIN))
    cases_df = comparison.score_cases(
        input_df.filter(IS_VALIDATION), fitted_models, keep=["row_id"]
    )
    cases_df, models_df = publish(
        cases_df, f"{output_dir}/probabilities"
    ), create_literal_df(spark, model_name=learners)
    table_builders = {
        "comparison": lambda: comparison.measure(
            cases_df, list(learners), costs
        ).select("model_name", *METRIC_COLUMNS),
        "precision_recall_points": lambda: metrics.precision_recall_curve(
            cases_df, models_df
        ),
        "roc_points": lambda: metrics.roc_curve(cases_df, models_df),
    }
    return map_concurrently(
        lambda name: publish(table_builders[name](), f"{output_dir}/{name}"),
        table_builders,
    )[0]
