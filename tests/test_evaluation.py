"""Tests for evaluation metrics, calibrator fits and the error bounds of approximate metrics."""

from collections import defaultdict
from math import isfinite

import numpy as np
import pyarrow.parquet as pq
import pytest

from paysieve.models.calibrators import fit_sigmoids
from paysieve.operators import metrics
from paysieve.operators.thresholds import recommend_thresholds
from paysieve.plans import drift, evaluation, operations
from paysieve.settings import Costs
from paysieve.sources.outputs import VersionedTable
from tests.support import (
    assert_same_rows,
    average_precision,
    collect_by_key,
    run_sql_definition,
    make_df,
    records,
    roc_auc,
)

SCORES_SCHEMA = "is_fraud int, score double"


@pytest.fixture(params=["realistic", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_holdout_scores(data_dir, model):
    scores_pdf = pq.read_table(f"{data_dir}/holdout_scores.parquet").to_pandas()
    return scores_pdf[scores_pdf[f"p_{model}"].between(0, 1)].rename(
        columns={f"p_{model}": "score"}
    )


def test_perfect_model_has_zero_cost(spark):
    scores_df = make_df(
        zip([0, 0, 0, 0, 1, 1], [0.1, 0.2, 0.3, 0.4, 0.8, 0.9]), SCORES_SCHEMA
    )
    row = metrics.evaluate(scores_df, costs=Costs(10, 100)).first()
    assert (
        row.precision,
        row.recall,
        row.f1,
        row.pr_auc,
        row.roc_auc,
        row.total_cost,
    ) == (1, 1, 1, 1, 1, 0)


def test_total_cost_sums_false_positive_and_false_negative_costs(spark):
    row = metrics.evaluate(
        make_df(zip([0, 0, 1, 1], [0.0, 1.0, 0.0, 1.0]), SCORES_SCHEMA)
    ).first()
    assert (row.fp, row.fn, row.total_cost, row.cost_per_transaction) == (
        1,
        1,
        275,
        68.75,
    )


def test_roc_points_are_independent_of_block_boundaries(spark, awkward, monkeypatch):
    monkeypatch.setattr(metrics, "POINTS_PER_BLOCK", 3)
    assert_same_rows(
        evaluation.roc_points(spark, awkward), run_sql_definition("roc_points", awkward)
    )


@pytest.mark.parametrize(
    "threshold, quality, review, decline",
    [(0.35, 1.0, 0.17, 0.35), (0.04, 1.0, 0.05, 0.04), (0.5, 0.1, 0.20, 0.65)],
)
def test_recommended_thresholds_are_adjusted_or_fall_back_to_defaults(
    spark, threshold, quality, review, decline
):
    schema = "step_no int, threshold double, precision double, recall double, f1 double, total_cost double"
    recommendation = recommend_thresholds(
        make_df([(0, threshold, quality, quality, quality, 0.0)], schema), []
    ).first()
    assert (recommendation.review_threshold, recommendation.decline_threshold) == (
        review,
        decline,
    )


def test_threshold_recommendations_respect_targets_and_write_threshold_table(
    spark, realistic, tmp_path
):
    result_df = evaluation.threshold_recommendations(
        spark, realistic, str(tmp_path), Costs(0, 1), min_precision=0.0
    )
    assert {
        (row["cost_optimal_threshold"], row["decline_threshold"])
        for row in records(result_df)
    } == {(0.01, 0.01)}
    assert (
        VersionedTable(spark, f"{tmp_path}/threshold_table").read().count() == 5 * 197
    )


def test_isotonic_fit_matches_pool_adjacent_violators(spark, data_dir):
    scores_pdf = read_holdout_scores(data_dir, "logistic")
    groups = (
        scores_pdf[scores_pdf.is_fraud.isin([0, 1])]
        .groupby("score")
        .is_fraud.agg(["sum", "count"])
    )
    pools = []
    for n_frauds, n in groups.to_numpy():
        pools.append(np.array([n_frauds, n, 1]))
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools[-2:] = [pools[-2] + pools[-1]]
    fitted = [n_frauds / n for n_frauds, n, width in pools for _ in range(int(width))]
    expected = [
        {
            "case_id": case_id,
            "score": score,
            "calibrated": float(np.interp(score, groups.index, fitted)),
        }
        for case_id, score in zip(scores_pdf.case_id, scores_pdf.score)
    ]
    assert_same_rows(evaluation.isotonic_fit(spark, data_dir), expected)


def assert_sigmoid_is_optimal(labels, scores, slope, intercept):
    n_frauds = labels.sum()
    n_legitimate = (1 - labels).sum()
    probabilities = 1 / (1 + np.exp(-(slope * scores + intercept)))
    residuals = probabilities - np.where(
        labels == 1, (n_frauds + 1) / (n_frauds + 2), 1 / (n_legitimate + 2)
    )
    standardized = (scores - scores.mean()) / scores.std()
    assert [residuals.mean(), (residuals * standardized).mean()] == pytest.approx(
        [0, 0], abs=1e-9
    )
    return probabilities


def test_sigmoid_fit_converges_to_zero_gradient(spark, data_dir):
    fits = collect_by_key(evaluation.sigmoid_fit(spark, data_dir), "model_name")
    for model in evaluation.CANDIDATE_MODELS:
        scores_pdf = read_holdout_scores(data_dir, model).query("is_fraud in [0, 1]")
        fit = fits[model]
        assert fit["n_cases"] == len(scores_pdf)
        if scores_pdf.score.nunique() < 2:
            assert (fit["slope"], fit["intercept"], fit["brier_score"]) == (
                None,
                None,
                None,
            )
        else:
            probabilities = assert_sigmoid_is_optimal(
                scores_pdf.is_fraud, scores_pdf.score, fit["slope"], fit["intercept"]
            )
            assert fit["brier_score"] == pytest.approx(
                np.square(probabilities - scores_pdf.is_fraud).mean()
            )


@pytest.mark.parametrize(
    "offset, scale", [(0.5, 1e-7), (-40.0, 0.3)], ids=["crowded", "wide"]
)
def test_sigmoid_fit_converges_on_separable_scores(spark, offset, scale):
    scores = offset + scale * np.arange(300)
    labels = (np.arange(300) > 290).astype(int)
    sigmoid = fit_sigmoids(
        make_df(zip(labels.tolist(), scores.tolist()), SCORES_SCHEMA)
    )[None]
    assert_sigmoid_is_optimal(labels, scores, sigmoid.slope, sigmoid.intercept)


def test_approx_ranking_metrics_are_close_to_exact_metrics(spark, data_dir):
    estimates = collect_by_key(
        evaluation.approx_ranking_metrics(spark, data_dir), "model_name"
    )
    for exact in run_sql_definition("evaluation_metrics", data_dir):
        assert estimates[exact["model_name"]] == {
            "model_name": exact["model_name"],
            "n_cases": exact["tp"] + exact["fp"] + exact["fn"] + exact["tn"],
            "n_frauds": exact["tp"] + exact["fn"],
            "pr_auc": pytest.approx(exact["pr_auc"], abs=0.005),
            "roc_auc": pytest.approx(exact["roc_auc"], abs=0.002),
        }


def test_ranking_estimates_are_accurate_with_high_fraud_rate_and_clustered_scores(
    spark,
):
    rng = np.random.default_rng(0)
    labels = (rng.random(9000) < 0.7).astype(int)
    scores = np.where(
        rng.random(9000) < 0.3, 0.5, 0.5 + 1e-10 * (rng.normal(size=9000) + labels)
    )
    scores_df = make_df(
        zip(labels.tolist(), scores.tolist()), SCORES_SCHEMA
    ).selectExpr("*", "'m' AS model_name")
    estimate = metrics.estimate_ranking(scores_df, ["m"]).first()
    assert estimate.pr_auc == pytest.approx(
        average_precision(labels, scores), abs=0.005
    )
    assert estimate.roc_auc == pytest.approx(roc_auc(labels, scores), abs=0.002)


def assert_near_quantile(values, estimate, q, rank_error):
    tolerance = rank_error + 1 / len(values)
    assert (
        np.mean(values < estimate) <= q + tolerance
        and np.mean(values <= estimate) >= q - tolerance
    )


def test_approx_latency_percentiles_are_within_rank_error(spark, data_dir):
    latencies_by_group = defaultdict(list)
    for row in run_sql_definition("current_writes", data_dir):
        if row["latency_ms"] is not None and isfinite(row["latency_ms"]):
            latencies_by_group[row["logged_at"].date(), row["known_version"]].append(
                row["latency_ms"]
            )
    for row in records(operations.approx_latency_percentiles(spark, data_dir)):
        latencies = np.array(
            latencies_by_group.pop((row["log_date"], row["model_version"]))
        )
        assert row["n_transactions"] == len(latencies)
        assert_near_quantile(latencies, row["latency_p50_ms"], 0.5, 0.002)
        assert_near_quantile(latencies, row["latency_p95_ms"], 0.95, 0.002)
    assert not latencies_by_group


def test_approx_drift_screen_is_within_error_bounds(spark, data_dir):
    history = pq.read_table(f"{data_dir}/card_transactions.parquet")
    requests = run_sql_definition("valid_requests", data_dir)
    drift_by_feature = collect_by_key(
        drift.approx_drift_screen(spark, data_dir), "feature"
    )
    assert drift_by_feature.keys() == set(drift.DRIFT_FEATURES)
    for feature, row in drift_by_feature.items():
        reference, current = history[feature].to_numpy(), np.sort(
            [request[feature] for request in requests]
        )
        reference = np.sort(reference[np.isfinite(reference)])
        assert (row["n_reference"], row["n_current"]) == (len(reference), len(current))
        if not len(reference):
            assert (row["edges"], row["psi"], row["ks_statistic"]) == ([], 0, 0)
            continue
        for k in range(1, 10):
            assert_near_quantile(reference, row["edges"][k - 1], k / 10, 0.001)
        bin_edges, points = [-np.inf, *np.unique(row["edges"]), np.inf], np.concatenate(
            [reference, current]
        )
        ref_dist, cur_dist = (
            np.histogram(sample, bin_edges)[0] / len(sample) + 1e-4
            for sample in (reference, current)
        )
        assert row["psi"] == pytest.approx(
            (
                (cur_dist - ref_dist) / ref_dist.sum() * np.log(cur_dist / ref_dist)
            ).sum(),
            abs=1e-9,
        )
        ref_dist, cur_dist = (
            np.searchsorted(sample, points, "right") / len(sample)
            for sample in (reference, current)
        )
        assert row["ks_statistic"] == pytest.approx(
            np.abs(cur_dist - ref_dist).max(), abs=0.005
        )


def test_drift_report_skips_features_missing_from_either_dataset(
    spark, awkward, tmp_path
):
    drift.drift_report(
        spark, awkward, str(tmp_path), features=["amount", "is_fraud", "no_such_column"]
    )
    expected = [
        row
        for row in run_sql_definition("drift_report", awkward)
        if row["feature"] == "amount"
    ]
    assert_same_rows(VersionedTable(spark, f"{tmp_path}/drift_report").read(), expected)
