"""Score validated requests and produce decisions with reason codes. Shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from paysieve.functions.decisions import decision, combine_risk_scores
from paysieve.functions.literals import (
    array,
    with_sql_columns,
    double,
    to_named_columns,
    text,
)
from paysieve.functions.numeric import snap_to_zero, round_exact
from paysieve.functions.reasons import (
    fallback_reasons,
    round_reasons,
    top_positive_reasons,
)
from paysieve.functions.times import ELAPSED_MS
from paysieve.models.inference import with_contributions, with_scores
from paysieve.models.release import ModelRelease
from paysieve.operators.features import fit_scaling, with_feature_array
from paysieve.settings import Policy

RESPONSE_DECIMALS = 4
DEFAULT_REASON_COUNT = 3
RESPONSE_SCHEMA = """
    message_id bigint, transaction_id string, risk_score double, decision string,
    supervised_probability double, anomaly_score double,
    thresholds struct<review_threshold: double, decline_threshold: double>,
    top_reasons array<struct<feature: string, description: string, contribution: double>>,
    model_version string, processing_time_ms double"""


def with_release_features(requests_df: DataFrame, release: ModelRelease) -> DataFrame:
    """Add ``features`` using the feature configuration the release was trained with."""
    return with_feature_array(
        requests_df, release.amount_figures, release.feature_names
    )


def with_release_scores(
    featured: DataFrame, release: ModelRelease, classify: bool = True
) -> DataFrame:
    """Add ``anomaly_score`` (0 without a detector) and, if ``classify`` is set, ``supervised_probability``."""
    models = {"supervised_probability": release.classifiers} if classify else {}
    scored_df = with_scores(featured, models, release.detector)
    return (
        scored_df
        if release.detector
        else with_sql_columns(scored_df, raw_score="double(NULL)", anomaly_score="0D")
    )


def with_decision(scored_df: DataFrame, policy: Policy) -> DataFrame:
    """Combine ``supervised_probability`` and ``anomaly_score`` into an unrounded ``risk``, and add ``decision``."""
    risk_expr = combine_risk_scores(
        "supervised_probability", "anomaly_score", *map(double, policy.weights)
    )
    thresholds = double(policy.review_threshold), double(policy.decline_threshold)
    return with_sql_columns(
        with_sql_columns(scored_df, risk=risk_expr),
        decision=decision("risk", *thresholds),
    )


def score_and_decide(
    requests_df: DataFrame,
    release: ModelRelease,
    policy: Policy | None = None,
    only: str = "true",
) -> DataFrame:
    """Add the release's probability, anomaly score, unrounded risk and decision to each request.

    Rows that do not match the SQL predicate ``only`` are not scored and get a null risk and decision.
    """
    features_df = with_sql_columns(
        with_release_features(requests_df, release),
        features=f"IF({only}, features, NULL)",
    )
    decisions_df = with_decision(
        with_release_scores(features_df, release), release.policy_in_force(policy)
    )
    return with_sql_columns(
        decisions_df,
        risk=f"IF({only}, risk, NULL)",
        decision=f"IF({only}, decision, NULL)",
    )


def mean_features(featured: DataFrame, release: ModelRelease) -> Sequence[float]:
    """Return the mean of each feature, used as the Shapley background for a linear model."""
    scaling = fit_scaling(featured)
    return scaling.centers if scaling else [0.0] * len(release.feature_names)


def with_reasons(
    featured: DataFrame,
    release: ModelRelease,
    descriptions: Mapping[str, str],
    background: Sequence[float] | None = None,
    count: int = DEFAULT_REASON_COUNT,
) -> DataFrame:
    """Add ``reasons``: the top positive feature contributions from the release's first classifier.

    Fallback reasons are used for rows with no positive contribution, and for all rows if the
    classifier is linear and no ``background`` is given.
    """
    classifier = release.classifiers[0]
    feature_names = release.feature_names
    fallback_expr = fallback_reasons("features", feature_names, descriptions, count)
    if not classifier.trees and background is None:
        return with_sql_columns(featured, reasons=fallback_expr)
    explained_df = with_contributions(featured, classifier, background)
    ranked_df = with_sql_columns(
        explained_df,
        reasons=top_positive_reasons(
            "contributions", feature_names, descriptions, count
        ),
    )
    return with_sql_columns(
        ranked_df, reasons=f"IF(size(reasons) > 0, reasons, {fallback_expr})"
    )


def build_responses(
    requests_df: DataFrame,
    release: ModelRelease,
    descriptions: Mapping[str, str],
    policy: Policy | None = None,
    passthrough_cols: Sequence[str] = (),
    reason_count: int = DEFAULT_REASON_COUNT,
) -> DataFrame:
    """Build one response row per request, appending the request columns in ``passthrough_cols``.

    ``processing_time_ms`` is measured from the start of the query or micro-batch to the row's decision.
    """
    if reason_count < 1:
        raise ValueError("a response gives at least one reason")
    policy = release.policy_in_force(policy)
    scored_df = with_release_scores(
        with_release_features(requests_df, release), release
    )
    decisions_df = with_decision(
        with_reasons(scored_df, release, descriptions, count=reason_count), policy
    )
    thresholds_expr = f"""named_struct(
        'review_threshold', {double(policy.review_threshold)},
        'decline_threshold', {double(policy.decline_threshold)})"""
    return decisions_df.selectExpr(
        "message_id",
        "transaction_id",
        f"{round_exact('risk', RESPONSE_DECIMALS)} AS risk_score",
        "decision",
        "supervised_probability",
        "anomaly_score",
        f"{thresholds_expr} AS thresholds",
        f"{round_reasons('reasons', RESPONSE_DECIMALS)} AS top_reasons",
        f"{text(release.version)} AS model_version",
        f"{ELAPSED_MS} AS processing_time_ms",
        *passthrough_cols,
    )


def feature_importance(requests_df: DataFrame, release: ModelRelease) -> DataFrame:
    """Compute and rank each feature's mean absolute contribution over the requests.

    For a linear model, ``requests_df`` is scanned twice and should be materialized.
    """
    features_df = with_release_features(requests_df, release)
    classifier = release.classifiers[0]
    background = None if classifier.trees else mean_features(features_df, release)
    explained_df = with_contributions(features_df, classifier, background)
    importance_df = (
        explained_df.selectExpr(
            "posexplode(contributions) AS (feature_no, contribution)"
        )
        .groupBy("feature_no")
        .agg(*to_named_columns(importance=snap_to_zero("avg(abs(contribution))")))
    )
    return importance_df.select(
        *to_named_columns(
            model_version=text(release.version),
            feature=f"{array(map(text, release.feature_names))}[feature_no]",
            importance="importance",
            importance_rank="row_number() OVER (ORDER BY importance DESC, feature_no)",
        )
    )
