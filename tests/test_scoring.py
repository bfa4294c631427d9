"""Tests for scoring responses, reason codes and tree attributions against brute-force references."""

from collections import defaultdict
from itertools import combinations
from math import comb

import numpy as np
import pytest

from paysieve.models.serving import score_and_decide
from paysieve.models.trees import Tree
from paysieve.operators.features import FEATURES
from paysieve.plans import scoring
from paysieve.settings import Policy
from paysieve.sources.audit_log import AuditLog
from paysieve.sources.outputs import VersionedTable
from paysieve.sources.releases import resolve_release
from paysieve.sources.requests import IS_VALID, validate_and_deduplicate
from paysieve.sources.tables import read_table
from tests import sample_tables
from tests.expected import assert_audited, assert_responses, expected_responses
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    records,
    write_tables,
)


def expected_tree_output(tree, x, known_features, node=0):
    feature = tree["split_feature"][node]
    children = (tree["left_node"][node], tree["right_node"][node])
    if feature < 0:
        return np.full(len(x), tree["leaf_value"][node])
    left, right = (
        expected_tree_output(tree, x, known_features, child) for child in children
    )
    if feature in known_features:
        return np.where(x[:, feature] <= tree["split_at"][node], left, right)
    return np.average(
        [left, right], axis=0, weights=[tree["node_rows"][child] for child in children]
    )


def shapley_by_enumeration(trees, x):
    values = np.zeros_like(x)
    for tree in trees:
        split_features = set(tree["split_feature"]) - {-1}
        for feature in split_features:
            for size in range(len(split_features)):
                for subset in combinations(split_features - {feature}, size):
                    marginal_contribution = expected_tree_output(
                        tree, x, {*subset, feature}
                    ) - expected_tree_output(tree, x, subset)
                    values[:, feature] += marginal_contribution / (
                        len(split_features) * comb(len(split_features) - 1, size)
                    )
    return np.where(np.abs(values) <= 1e-12, 0.0, values)


@pytest.fixture(scope="module")
def attributions(awkward):
    inputs = [
        row
        for row in run_sql_definition("release_inputs", awkward)
        if row["model_version"] == "boosted_r4"
    ]
    trees = [
        t
        for t in sample_tables.make_static_tables()["model_trees"]
        if (t["tree_kind"], t["fold_no"]) == ("classifier", 0)
    ]
    values = shapley_by_enumeration(
        trees, np.array([row["features"] for row in inputs])
    )
    return {
        row["message_id"]: contributions
        for row, contributions in zip(inputs, values.tolist())
    }


def test_deep_tree_predictions_and_shapley_values_match_brute_force():
    rng = np.random.default_rng(11)
    candidate_trees = [
        sample_tables.make_random_tree(rng, 12, (-1, 1), range(5)) for _ in range(30)
    ]
    record = max(candidate_trees, key=lambda tree: len(tree["split_at"]))
    x = rng.normal(size=(40, 6)).round(0)
    tree = Tree.from_record(record)
    shapley_values = np.zeros((6, 40))
    tree.add_shapley_values(x.T, shapley_values)
    assert len(record["split_at"]) > 256
    assert (
        tree.output(x.T).tolist() == expected_tree_output(record, x, range(6)).tolist()
    )
    assert shapley_values.T == pytest.approx(
        shapley_by_enumeration([record], x), abs=1e-12
    )


def test_attributions_match_shapley_values(spark, awkward, attributions):
    actual = collect_by_key(scoring.tree_attributions(spark, awkward), "message_id")
    assert {key: row["contributions"] for key, row in actual.items()} == {
        key: pytest.approx(values, abs=1e-12) for key, values in attributions.items()
    }


def test_attributions_sum_to_margin(spark, realistic):
    actual = collect_by_key(scoring.tree_attributions(spark, realistic), "message_id")
    for expected in run_sql_definition("release_probabilities", realistic):
        if expected["model_version"] == "boosted_r4":
            row = actual.pop(expected["message_id"])
            assert [
                row["margin"],
                row["base_value"] + sum(row["contributions"]),
            ] == pytest.approx([expected["first_margin"]] * 2, abs=1e-10)
    assert not actual


def test_feature_importance_is_mean_absolute_contribution(spark, awkward, attributions):
    linear_contributions = defaultdict(lambda: [0.0] * len(FEATURES))
    for row in run_sql_definition("linear_contributions", awkward):
        linear_contributions[row["message_id"]][row["feature_no"]] = row["contribution"]
    expected = []
    for version, contributions in (
        ("linear_r3", linear_contributions),
        ("boosted_r4", attributions),
    ):
        means = np.abs(list(contributions.values())).mean(axis=0)
        expected += [
            {
                "model_version": version,
                "feature": FEATURES[i],
                "importance": float(means[i]),
                "importance_rank": rank,
            }
            for rank, i in enumerate(np.argsort(-means, kind="stable"), 1)
        ]
    assert_same_rows(scoring.global_feature_importance(spark, awkward), expected)


def test_scoring_is_idempotent_for_responses_audit_log_and_quarantine(
    spark, awkward, tmp_path
):
    expected = expected_responses(awkward, "linear_r3")
    for _ in range(2):
        assert_responses(
            scoring.score_requests(spark, awkward, str(tmp_path)), expected
        )
    assert_audited(AuditLog(spark, f"{tmp_path}/audit").read(), expected)
    assert (
        VersionedTable(spark, f"{tmp_path}/quarantine").read().count()
        == sample_tables.N_INVALID_PAYLOADS
    )


def test_realistic_requests_return_expected_responses(spark, realistic):
    assert_responses(
        scoring.score_requests(spark, realistic),
        expected_responses(realistic, "linear_r3"),
    )


def test_tree_release_returns_top_contributions_as_reasons(
    spark, awkward, attributions, tmp_path
):
    expected = expected_responses(awkward, "boosted_r4", attributions)
    assert_responses(
        scoring.score_requests_explained(spark, awkward, str(tmp_path)), expected
    )
    assert_audited(AuditLog(spark, f"{tmp_path}/audit").read(), expected)


def test_reason_count_is_configurable(spark, awkward):
    response = scoring.score_requests(spark, awkward, reasons=5).first()
    assert [reason.feature for reason in response.top_reasons] == [
        "v14",
        "v10",
        "v4",
        "v12",
        "amount_to_median_ratio",
    ]


def test_invalid_messages_are_not_scored(spark, awkward):
    validated_df = validate_and_deduplicate(
        read_table(spark, awkward, "request_messages")
    )
    decisions_pdf = score_and_decide(
        validated_df, resolve_release(spark, awkward, "boosted_r4"), only=IS_VALID
    ).toPandas()
    for column in ("raw_score", "risk", "decision"):
        assert decisions_pdf[column].isna().equals(decisions_pdf.failed_field.notna())


def test_single_request_equal_to_mean_uses_fallback_reasons(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **sample_tables.make_static_tables(),
        request_messages=sample_tables.messages()[:1],
    )
    reasons_df = scoring.linear_reason_codes(spark, data_dir)
    assert [row.feature for row in reasons_df.orderBy("reason_no").collect()] == [
        "v14",
        "v10",
        "v4",
    ]
    assert_same_rows(reasons_df, run_sql_definition("linear_reason_codes", data_dir))


def test_release_without_detector_has_zero_anomaly_score(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **{**sample_tables.make_all_tables(), "model_trees": []}
    )
    for row in records(scoring.score_requests(spark, data_dir)):
        assert (row["anomaly_score"], row["risk_score"]) == (
            0,
            round(0.8 * row["supervised_probability"], 4),
        )


def test_release_without_detector_ignores_detectors_of_other_releases(spark, tmp_path):
    tables = sample_tables.make_all_tables()
    tables["model_trees"] = [
        tree for tree in tables["model_trees"] if tree["model_version"] == "boosted_r4"
    ]
    scores_pdf = scoring.release_anomaly_scores(
        spark, write_tables(tmp_path, **tables)
    ).toPandas()
    assert scores_pdf.raw_score.isna().equals(scores_pdf.model_version == "linear_r3")


@pytest.mark.parametrize(
    "damage, complaint",
    [
        ({"model_folds": []}, "no classifier"),
        ({"model_releases": []}, "no release"),
        ({"model_releases": [{"model_version": "linear_r3"}]}, "no amount figures"),
    ],
)
def test_incomplete_release_raises_lookup_error(spark, tmp_path, damage, complaint):
    with pytest.raises(LookupError, match=complaint):
        scoring.score_requests(
            spark,
            write_tables(tmp_path, **{**sample_tables.make_static_tables(), **damage}),
        )


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_requests_explained,
        scoring.global_feature_importance,
        scoring.risk_routing,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert records(job(spark, empty)) == []


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
def test_routing_decisions_use_unrounded_scores(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_by_key(scoring.risk_routing(spark, data_dir), "case_id")
    unrounded = collect_by_key(
        run_sql_definition("unrounded_routing", data_dir), "case_id"
    )
    assert actual == {
        key: pytest.approx(row, abs=0.5e-4 + 1e-12) for key, row in unrounded.items()
    }
    assert all(
        row["risk_score"] == round(row["risk_score"], 4) for row in actual.values()
    )


def test_routing_reads_policy_from_arguments_or_environment(
    spark, awkward, monkeypatch
):
    monkeypatch.setenv("FRAUD_THRESHOLD", "0")
    assert {
        row["decision"] for row in records(scoring.risk_routing(spark, awkward))
    } == {"DECLINE"}
    assert {
        row["decision"]
        for row in records(scoring.risk_routing(spark, awkward, Policy(0, 2)))
    } == {"REVIEW"}
