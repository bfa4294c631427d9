"""Jobs that validate live requests, score them with saved releases and explain the decisions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.literals import (
    array,
    with_sql_columns,
    double,
    to_named_columns,
    text,
)
from paysieve.functions.numeric import is_probability, round_exact
from paysieve.functions.times import truncate_to_day
from paysieve.models import serving
from paysieve.models.detector import with_normalized_anomaly
from paysieve.models.inference import with_margin_breakdown, with_scores
from paysieve.models.release import ModelRelease
from paysieve.operators import feedback
from paysieve.operators.features import with_feature_array
from paysieve.runtime import run_concurrently, materialize, new_scratch_path
from paysieve.settings import Policy
from paysieve.sources import releases, requests
from paysieve.sources.audit_log import AuditLog
from paysieve.sources.outputs import publish
from paysieve.sources.releases import LIVE_RELEASE, SHADOW_RELEASE
from paysieve.sources.requests import read_requests
from paysieve.sources.tables import read_table


def _read_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_and_deduplicate(
        read_table(spark, data_dir, "request_messages")
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid scoring requests as typed, deduplicated rows with defaults applied."""
    return read_requests(spark, data_dir)


def rejected_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected messages to ``quarantine``, each with the first field that failed validation."""
    rejected_df = requests.filter_invalid_messages(
        _read_validated_messages(spark, data_dir)
    )
    return publish(
        rejected_df, f"{output_dir or new_scratch_path(spark, 'requests')}/quarantine"
    )


def daily_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by day and failed field, to show when a producer started sending invalid data."""
    counts_df = (
        _read_validated_messages(spark, data_dir)
        .groupBy(
            *to_named_columns(sent_date=truncate_to_day("sent_at")), "failed_field"
        )
        .count()
    )
    metric_columns = to_named_columns(
        n_rejected="count",
        share_pct="100D * count / sum(count) OVER (PARTITION BY sent_date)",
    )
    return counts_df.select("sent_date", "failed_field", *metric_columns).filter(
        f"NOT {requests.IS_VALID}"
    )


def request_features(
    spark: SparkSession, data_dir: str, version: str = LIVE_RELEASE
) -> DataFrame:
    """Build the feature array for each valid request using a release's saved amount statistics."""
    amount_stats = releases.read_amount_stats(spark, data_dir, version)
    features_df = with_feature_array(read_requests(spark, data_dir), amount_stats)
    return features_df.select("message_id", "transaction_id", "features")


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str = LIVE_RELEASE,
    policy: Policy | None = None,
    reasons: int = serving.DEFAULT_REASON_COUNT,
) -> DataFrame:
    """Score each valid request, attach up to ``reasons`` reason codes and log the decisions.

    ``release`` is a version in the model tables or the path of a published release. Overwrites
    ``responses`` (including amounts) and ``quarantine``, upserts into ``audit``, and returns the responses.
    """
    output_dir = output_dir or new_scratch_path(spark, "scoring")
    (model_release, descriptions), validated_df = run_concurrently(
        lambda: releases.resolve_release_with_descriptions(spark, data_dir, release),
        lambda: materialize(_read_validated_messages(spark, data_dir)),
    )
    responses_df = serving.build_responses(
        requests.filter_valid_requests(validated_df),
        model_release,
        descriptions,
        policy,
        ["amount"],
        reasons,
    )
    published_df, _ = run_concurrently(
        lambda: publish(responses_df, f"{output_dir}/responses"),
        lambda: publish(
            requests.filter_invalid_messages(validated_df), f"{output_dir}/quarantine"
        ),
    )
    AuditLog(spark, f"{output_dir}/audit").record(published_df)
    return published_df.drop("amount")


def score_requests_explained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy | None = None,
    reasons: int = serving.DEFAULT_REASON_COUNT,
) -> DataFrame:
    """Run ``score_requests`` with the boosted-tree release, whose reason codes use exact tree attributions."""
    return score_requests(spark, data_dir, output_dir, SHADOW_RELEASE, policy, reasons)


def _apply_all_releases(
    spark: SparkSession,
    data_dir: str,
    apply: Callable[[DataFrame, ModelRelease], DataFrame],
    outputs: Sequence[str],
) -> DataFrame:
    """Apply every release in a single pass over the requests, returning one row per request and release."""
    requests_df = read_requests(spark, data_dir)
    result_columns = []
    for release in releases.read_releases(spark, data_dir):
        result_columns.append(f"_result_{len(result_columns)}")
        result_expr = (
            f"struct({text(release.version)} AS model_version, {', '.join(outputs)})"
        )
        requests_df = with_sql_columns(
            apply(serving.with_release_features(requests_df, release), release),
            **{result_columns[-1]: result_expr},
        )
    return requests_df.selectExpr("message_id", f"inline({array(result_columns)})")


def release_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibrated fraud probability for each valid request and saved release."""
    return _apply_all_releases(
        spark,
        data_dir,
        lambda df, release: with_scores(df, {"probability": release.classifiers}),
        ["probability_margin AS first_margin", "probability"],
    )


def release_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and normalized anomaly scores for each valid request and saved release."""
    return _apply_all_releases(
        spark,
        data_dir,
        partial(serving.with_release_scores, classify=False),
        ["raw_score", "anomaly_score"],
    )


def shadow_release_comparison(
    spark: SparkSession,
    data_dir: str,
    live: str = LIVE_RELEASE,
    shadow: str = SHADOW_RELEASE,
    policy: Policy | None = None,
) -> DataFrame:
    """Cross-tabulate the live and shadow decisions on the same requests, with outcomes from delayed labels."""
    requests_df = read_requests(spark, data_dir)
    for role, release in zip(
        ("live", "shadow"), releases.read_releases(spark, data_dir, live, shadow)
    ):
        decisions_df = serving.score_and_decide(requests_df, release, policy)
        requests_df = decisions_df.withColumnRenamed("decision", f"{role}_decision")
    return feedback.decision_agreement(
        requests_df, read_table(spark, data_dir, "label_feedback")
    )


def linear_reason_codes(
    spark: SparkSession,
    data_dir: str,
    release: str = LIVE_RELEASE,
    reasons: int = serving.DEFAULT_REASON_COUNT,
) -> DataFrame:
    """Return up to ``reasons`` features that most increase each request's fraud score relative to the feature means."""
    (model_release, descriptions), requests_df = run_concurrently(
        lambda: releases.resolve_release_with_descriptions(spark, data_dir, release),
        lambda: materialize(read_requests(spark, data_dir)),
    )
    features_df = serving.with_release_features(requests_df, model_release)
    explained_df = serving.with_reasons(
        features_df,
        model_release,
        descriptions,
        serving.mean_features(features_df, model_release),
        reasons,
    )
    exploded_df = explained_df.selectExpr(
        "message_id", "posexplode_outer(reasons) AS (place, reason)"
    )
    return exploded_df.selectExpr("message_id", "place + 1 AS reason_no", "reason.*")


def tree_attributions(
    spark: SparkSession, data_dir: str, release: str = SHADOW_RELEASE
) -> DataFrame:
    """Decompose each request's margin under a tree-based release into exact per-feature Shapley values."""
    model_release = releases.resolve_release(spark, data_dir, release)
    features_df = serving.with_release_features(
        read_requests(spark, data_dir), model_release
    )
    explained_df = with_margin_breakdown(features_df, model_release.classifiers[0])
    return explained_df.select("message_id", "base_value", "margin", "contributions")


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of every saved release by their mean absolute contribution on live traffic."""
    model_releases, requests_df = run_concurrently(
        lambda: releases.read_releases(spark, data_dir),
        lambda: materialize(read_requests(spark, data_dir)),
    )
    return reduce(
        DataFrame.unionByName,
        (
            serving.feature_importance(requests_df, release)
            for release in model_releases
        ),
    )


def anomaly_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw anomaly scores to [0, 1] using robust bounds computed from the legitimate cases."""
    holdout_df = with_normalized_anomaly(
        read_table(spark, data_dir, "holdout_scores"), "anomaly_raw"
    )
    return holdout_df.select("case_id", "anomaly_score")


def risk_routing(
    spark: SparkSession, data_dir: str, policy: Policy | None = None
) -> DataFrame:
    """Fuse each case's precomputed probability and anomaly score, then route it to approve, review or decline."""
    policy = policy or Policy.resolve()
    holdout_df = with_normalized_anomaly(
        read_table(spark, data_dir, "holdout_scores"), "anomaly_raw"
    )
    scores_df = with_sql_columns(
        holdout_df.filter(is_probability("p_calibrated")),
        supervised_probability="p_calibrated",
        anomaly_score="coalesce(anomaly_score, 0D)",
    )
    return serving.with_decision(scores_df, policy).select(
        "case_id",
        *to_named_columns(
            risk_score=round_exact("risk", serving.RESPONSE_DECIMALS),
            decision="decision",
            supervised_probability=round_exact(
                "supervised_probability", serving.RESPONSE_DECIMALS
            ),
            anomaly_score=round_exact("anomaly_score", serving.RESPONSE_DECIMALS),
            review_threshold=double(policy.review_threshold),
            decline_threshold=double(policy.decline_threshold),
        ),
    )
