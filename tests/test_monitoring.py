"""Tests for reports on a persisted audit table and for drift, threshold and policy report settings."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import log

import pytest

from paysieve.functions.exact_ks import exact_p_value, with_exact_p_values
from paysieve.functions.stability import BinningConfig
from paysieve.operators import feedback
from paysieve.operators.drift import feature_drift, psi_by_bin
from paysieve.plans import drift, evaluation, operations, outcomes
from paysieve.sources.outputs import VersionedOutput
from tests import sample_tables
from tests.expected import expected_responses
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    make_df,
    records,
    write_tables,
)


def test_missing_audit_table_raises(spark, awkward, tmp_path):
    with pytest.raises(FileNotFoundError):
        operations.service_metrics(spark, awkward, str(tmp_path))


def test_dashboard_reflects_scoring_audit_log(spark, awkward, tmp_path):
    def refresh_dashboard(data_dir):
        rows = operations.score_then_monitor(
            spark, data_dir, f"{tmp_path}/out"
        ).collect()
        return {(row.panel, row.item): row.figure for row in rows}

    no_traffic_metrics = refresh_dashboard(
        write_tables(
            tmp_path / "in",
            **{**sample_tables.make_all_tables(), "request_messages": []},
        )
    )
    assert {panel for panel, _ in no_traffic_metrics} == {
        "kpi",
        "cohort",
    } and no_traffic_metrics["cohort", "roc_auc"] is None

    metrics = refresh_dashboard(awkward)
    responses = sorted(
        expected_responses(awkward, "linear_r3"), key=lambda row: row["message_id"]
    )
    latest_responses = {row["transaction_id"]: row for row in responses}
    labels = collect_by_key(
        run_sql_definition("latest_labels", awkward), "transaction_id"
    )
    cohort = [
        (row["risk_score"], labels[key]["is_fraud"])
        for key, row in latest_responses.items()
        if key in labels
    ]

    def get_panel(name):
        return {
            item: value
            for (panel_name, item), value in metrics.items()
            if panel_name == name
        }

    assert get_panel("decision") == Counter(
        row["decision"] for row in latest_responses.values()
    )
    assert (
        get_panel("kpi")["total_transactions"]
        == sum(get_panel("histogram").values())
        == len(latest_responses)
    )
    assert (get_panel("cohort")["n_audited"], get_panel("cohort")["n_cohort"]) == (
        len(latest_responses),
        len(cohort),
    )
    assert get_panel("cohort")["brier_score"] == pytest.approx(
        sum((p - y) ** 2 for p, y in cohort) / len(cohort)
    )
    assert [len(get_panel(name)) for name in ("kpi", "drift", "cohort", "recent")] == [
        5,
        2,
        17,
        0,
    ]
    recent_df = spark.read.parquet(
        f"{VersionedOutput(spark, f'{tmp_path}/out/dashboard').latest_folder()}/recent"
    )
    assert (
        recent_df.filter("recency = 1").first().transaction_id
        == responses[-1]["transaction_id"]
    )


def test_psi_uses_configured_bins_and_smoothing(spark):
    reference_df, current_df = (
        make_df([(float(x),) for x in sample], "amount double")
        for sample in ([1, 2, 3, 4], [1, 3, 3, 9])
    )
    binning = BinningConfig(bins=2, smoothing=0.5)
    # Bin proportions of 1/4 and 3/4 are smoothed to 3/8 and 5/8.
    expected_terms = [-log(0.75) / 8, log(1.25) / 8]
    assert feature_drift(
        reference_df, current_df, binning=binning
    ).first().psi == pytest.approx(sum(expected_terms))
    bins = records(
        psi_by_bin(reference_df, current_df, binning=binning).orderBy("bin_no")
    )
    assert [row["bin_high"] for row in bins] == [2.5, None]
    assert [row["psi_term"] for row in bins] == pytest.approx(expected_terms)


@pytest.mark.parametrize("n, m", [(1, 1), (3, 3), (4, 7), (9, 2)])
def test_exact_p_value_matches_exhaustive_permutation_test(n, m):
    def compute_ks_statistic(sample_ranks):
        counts = [
            sum(rank < cutoff for rank in sample_ranks) for cutoff in range(n + m)
        ]
        return max(
            abs(Fraction(i, n) - Fraction(cutoff - i, m))
            for cutoff, i in enumerate(counts)
        )

    ks_stats = [
        compute_ks_statistic(sample_ranks)
        for sample_ranks in combinations(range(n + m), n)
    ]
    for observed in {*ks_stats, 0}:
        assert exact_p_value(float(observed), n, m) == pytest.approx(
            sum(stat >= observed for stat in ks_stats) / len(ks_stats)
        )


def test_exact_p_value_approaches_asymptotic_value_for_unequal_sample_sizes():
    statistic = 1.358 / (9000 * 2000 / 11_000) ** 0.5
    assert exact_p_value(statistic, 9000, 2000) == pytest.approx(0.05, abs=0.002)
    assert exact_p_value(0.4, 9000, 2000) == pytest.approx(0, abs=1e-9)


def test_large_samples_keep_asymptotic_p_value(spark):
    rows = [(1.0, 1, 10_000, 0.27), (1.0, 1, 10_001, 0.27), (0.0, 5, 0, 1.0)]
    report_df = make_df(
        rows,
        "ks_statistic double, n_reference bigint, n_current bigint, ks_p_value double",
    )
    assert [row.ks_p_value for row in with_exact_p_values(report_df).collect()] == [
        0.0002,
        0.27,
        1.0,
    ]


def test_cost_curve_accepts_custom_thresholds(spark, tmp_path):
    score_rows = [
        {"is_fraud": y, "p_forest": p}
        for y, p in [(0, 0.1), (0, 0.35), (1, 0.35), (1, 0.5), (0, 0.9)]
    ]
    curve_df = evaluation.cost_curve(
        spark,
        write_tables(tmp_path, holdout_scores=score_rows),
        candidates=[0.8, 0.35, 0.351],
    )
    points = (
        curve_df.filter("model_name = 'forest'")
        .select("threshold", "total_loss", "is_optimal")
        .collect()
    )
    assert sorted(points) == [
        (0.35, 50.0, True),
        (0.351, 275.0, False),
        (0.8, 525.0, False),
    ]


def test_policy_replay_is_independent_of_scenario_chunk_size(
    spark, awkward, monkeypatch
):
    original_scenario_chunks = feedback.scenario_chunks
    monkeypatch.setattr(
        feedback,
        "scenario_chunks",
        lambda scenarios: original_scenario_chunks(scenarios, size=2),
    )
    assert_same_rows(
        outcomes.policy_replay(spark, awkward),
        run_sql_definition("policy_replay", awkward),
    )
