"""Jobs that evaluate the scores in the ``holdout_scores`` table and select thresholds for them.

A model's scores are in the column ``p_<model name>``. Unlabelled cases and scores outside [0, 1]
are filtered out separately for each model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.literals import (
    double,
    create_literal_df,
    to_named_columns,
    case_when,
)
from paysieve.functions.numeric import is_label, is_probability
from paysieve.models.calibrators import fit_isotonic, fit_sigmoids
from paysieve.models.detector import with_normalized_anomaly
from paysieve.operators import metrics, thresholds
from paysieve.runtime import new_scratch_path
from paysieve.settings import Costs
from paysieve.sources.outputs import publish
from paysieve.sources.tables import read_table

CANDIDATE_MODELS = ("logistic", "forest", "boosted_a", "boosted_b")
ALL_MODELS = (*CANDIDATE_MODELS, "calibrated")


def _read_cases(
    spark: SparkSession, data_dir: str, models: Sequence[str], condition: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Return the models' scored cases in long format and a DataFrame of the model names."""
    wide_df = read_table(spark, data_dir, "holdout_scores").filter(condition)
    cases_df = metrics.unpivot_scores(wide_df, {name: f"p_{name}" for name in models})
    return cases_df, create_literal_df(spark, model_name=models)


def evaluation_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, costs: Costs = Costs()
) -> DataFrame:
    """Compute each model's confusion counts, rates, exact ranking metrics, Brier score and monetary cost."""
    cases_df, models_df = _read_cases(spark, data_dir, ALL_MODELS)
    return metrics.evaluate(cases_df, ["model_name"], threshold, costs, models_df).drop(
        "n_cases", "n_frauds"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's average precision and ROC AUC without shuffling the cases."""
    cases_df, _ = _read_cases(spark, data_dir, ALL_MODELS)
    return metrics.estimate_ranking(cases_df, ALL_MODELS)


def model_selection(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Rank the candidates by average precision on the cases that all of them scored."""
    scored_by_all = " AND ".join(
        is_probability(f"p_{name}") for name in CANDIDATE_MODELS
    )
    cases_df, models_df = _read_cases(spark, data_dir, CANDIDATE_MODELS, scored_by_all)
    metrics_df = metrics.evaluate(
        cases_df, ["model_name"], costs=costs, expected=models_df
    )
    metric_columns = (
        "n_cases",
        "pr_auc",
        "roc_auc",
        "recall",
        "precision",
        "f1",
        "total_cost",
    )
    ranked_df = metrics.rank_models(metrics_df, CANDIDATE_MODELS)
    return ranked_df.selectExpr(
        "model_name", "model_rank", "model_rank = 1 AS selected", *metric_columns
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each candidate's precision-recall curve."""
    return metrics.precision_recall_curve(
        *_read_cases(spark, data_dir, CANDIDATE_MODELS)
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's ROC curve, dropping intermediate points that do not affect its shape."""
    return metrics.roc_curve(*_read_cases(spark, data_dir, CANDIDATE_MODELS))


def anomaly_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the unsupervised anomaly score ranks fraud on its own."""
    scored_df = with_normalized_anomaly(
        read_table(spark, data_dir, "holdout_scores"), "anomaly_raw"
    )
    cases_df = metrics.unpivot_scores(scored_df, {"detector": "anomaly_score"})
    return metrics.evaluate(cases_df).select("n_cases", "n_frauds", "roc_auc", "pr_auc")


def calibration_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score of boosted_a before and after calibration, and the percentage improvement."""
    return metrics.brier_gain(
        read_table(spark, data_dir, "holdout_scores"), "p_boosted_a", "p_calibrated"
    )


def reliability_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare each model's predicted probability with the observed fraud rate in each bin."""
    cases_df, _ = _read_cases(spark, data_dir, ALL_MODELS)
    return metrics.reliability_curve(cases_df, ["model_name"], bins)


def isotonic_fit(
    spark: SparkSession, data_dir: str, model: str = "logistic"
) -> DataFrame:
    """Fit an isotonic calibrator to a model's scores and apply it to all cases with a valid score."""
    cases_df = read_table(spark, data_dir, "holdout_scores")
    scored_df = cases_df.selectExpr(
        "case_id", f"p_{model} AS score", "is_fraud"
    ).filter(is_probability("score"))
    calibrator = fit_isotonic(scored_df.filter(is_label("is_fraud")))
    calibrated_expr = calibrator.apply("score") if calibrator else "double(NULL)"
    return scored_df.select(
        "case_id", "score", *to_named_columns(calibrated=calibrated_expr)
    )


def sigmoid_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-parameter sigmoid to each candidate's scores and report the calibrated Brier score."""
    cases_df, models_df = _read_cases(spark, data_dir, CANDIDATE_MODELS)
    calibrators = fit_sigmoids(cases_df, by="model_name").items()

    def build_per_model_expr(branches: dict[str, str]) -> str:
        return case_when("model_name", branches, "double(NULL)")

    calibrated_expr = build_per_model_expr(
        {name: calibrator.apply("score") for name, calibrator in calibrators}
    )
    return (
        cases_df.unionByName(models_df, allowMissingColumns=True)
        .groupBy("model_name")
        .agg(
            *to_named_columns(
                n_cases="count(score)",
                slope=build_per_model_expr(
                    {name: double(calibrator.slope) for name, calibrator in calibrators}
                ),
                intercept=build_per_model_expr(
                    {
                        name: double(calibrator.intercept)
                        for name, calibrator in calibrators
                    }
                ),
                brier_score=f"avg(pow({calibrated_expr} - is_fraud, 2))",
            )
        )
    )


def cost_curve(
    spark: SparkSession,
    data_dir: str,
    costs: Costs = Costs(),
    candidates: Sequence[float] | None = None,
) -> DataFrame:
    """Compute each model's monetary loss at 99 thresholds, or at ``candidates``, and flag the minimum."""
    grid = thresholds.COARSE_GRID.unless_given(candidates)
    return thresholds.losses_by_threshold(
        *_read_cases(spark, data_dir, ALL_MODELS), costs, grid
    )


def threshold_table(
    spark: SparkSession,
    data_dir: str,
    costs: Costs = Costs(),
    candidates: Sequence[float] | None = None,
) -> DataFrame:
    """Compute per-model rates, cost and counts at 197 thresholds, or at ``candidates``, to choose operating points."""
    grid = thresholds.FINE_GRID.unless_given(candidates)
    return thresholds.rates_by_threshold(
        *_read_cases(spark, data_dir, ALL_MODELS), costs, grid
    )


def threshold_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: Costs = Costs(),
    min_recall: float = 0.90,
    min_precision: float = 0.85,
    candidates: Sequence[float] | None = None,
) -> DataFrame:
    """Recommend cost-optimal, F1-optimal, review and decline thresholds for each model.

    Overwrites ``threshold_table`` and ``recommendations``, and returns the latter.
    """
    output_dir = output_dir or new_scratch_path(spark, "thresholds")
    rates_df = publish(
        threshold_table(spark, data_dir, costs, candidates),
        f"{output_dir}/threshold_table",
    )
    recommendations_df = thresholds.recommend_thresholds(
        rates_df, ["model_name"], min_recall, min_precision
    )
    return publish(recommendations_df, f"{output_dir}/recommendations")


def cost_sensitivity(
    spark: SparkSession,
    data_dir: str,
    fp_costs: Sequence[float] = range(5, 201, 5),
    fn_costs: Sequence[float] = range(50, 2001, 25),
    model: str = "calibrated",
) -> DataFrame:
    """Find a model's cost-optimal threshold for each pair of false positive and false negative unit costs."""
    counts_df = thresholds.counts_by_threshold(
        *_read_cases(spark, data_dir, [model]), thresholds.COARSE_GRID
    )
    return thresholds.optimal_thresholds_by_cost(counts_df, fp_costs, fn_costs)
