"""Tests for physical plan properties that matter at scale but have no visible effect on small datasets."""

import re

import pytest

from paysieve.models.serving import build_responses
from paysieve.operators.features import ScalingParams
from paysieve.operators.splits import split_by_time
from paysieve.plans import drift, evaluation, operations, outcomes, sampling, scoring
from paysieve.settings import Policy
from paysieve.sources.releases import read_releases
from paysieve.sources.requests import (
    filter_valid_requests,
    validate_requests,
    validate_and_deduplicate,
)
from paysieve.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        sampling.fraud_neighbours,
        evaluation.cost_sensitivity,
        outcomes.label_maturity,
        outcomes.policy_replay,
        drift.daily_drift,
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(spark, awkward, plan_of, job):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan_of(job(spark, awkward)))
    )


def test_applying_time_split_needs_no_shuffle_sort_or_window(spark, awkward, plan_of):
    split = split_by_time(read_table(spark, awkward, "card_transactions"))
    assert not {"Exchange", "Sort", "Window"} & set(
        extract_operators(plan_of(split.payments))
    )


@pytest.mark.parametrize("version", ["linear_r3", "boosted_r4"])
def test_scoring_has_no_shuffle_and_one_arrow_udf_node(
    spark, awkward, plan_of, version
):
    requests_df = filter_valid_requests(
        validate_requests(read_table(spark, awkward, "request_messages"))
    )
    plan = plan_of(
        build_responses(
            requests_df, *read_releases(spark, awkward, version), {}, Policy()
        )
    )
    assert [
        name for name in extract_operators(plan) if re.search("Exchange|Python", name)
    ] == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    "job", [scoring.parse_requests, scoring.release_probabilities, drift.psi_bins]
)
def test_filters_and_releases_do_not_duplicate_from_json_calls(
    spark, awkward, plan_of, job
):
    assert plan_of(job(spark, awkward)).count("from_json(") == 2


@pytest.mark.parametrize(
    "job, unused",
    [(scoring.parse_requests, "payload#"), (drift.psi_bins, "payload#|v1#")],
)
def test_requests_are_parsed_and_columns_pruned_before_shuffle(
    spark, awkward, plan_of, job, unused
):
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(job(spark, awkward)))
    assert shuffle_inputs and not any(
        re.search(unused, columns) for columns in shuffle_inputs
    )


def test_scoring_shuffles_payloads_only_for_rejected_requests(spark, awkward, plan_of):
    plan = plan_of(
        validate_and_deduplicate(read_table(spark, awkward, "request_messages"))
    )
    assert re.search(
        r"if \(isnull\(failed_field#\d+\)\) null else payload#",
        plan.partition(") Exchange\n")[0],
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward, plan_of):
    assert "top_reason" not in plan_of(operations.service_metrics(spark, awkward))
    plan = plan_of(evaluation.calibration_gain(spark, awkward))
    assert (
        "ReadSchema: struct<is_fraud:int,p_boosted_a:double,p_calibrated:double>"
        in plan
    )
    assert re.search(r"PushedFilters: .*In\(is_fraud", plan)


def test_recent_transactions_uses_partial_aggregation_before_shuffle(
    spark, awkward, plan_of
):
    assert "partial_max_by" in plan_of(operations.recent_transactions(spark, awkward))


def test_feature_scaling_avoids_interpreted_lambda_functions(spark, plan_of):
    features_df = spark.range(2).selectExpr(
        "IF(id = 0, NULL, array(double(id), 8D)) AS features"
    )
    scaled_df = features_df.selectExpr(
        ScalingParams([3.0, 2.0], [4.0, 0.5]).apply("features")
    )
    assert [row[0] for row in scaled_df.collect()] == [None, [-0.5, 12.0]]
    assert "lambdafunction" not in plan_of(scaled_df)
