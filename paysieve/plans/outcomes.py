"""Jobs that evaluate logged decisions against labels (chargeback or confirmed legitimate) that arrive months later.

Each transaction uses its latest audit write and latest conclusive label. Unlabelled transactions are
never assumed to be legitimate. Jobs read the audit table written by a scoring job at ``audit_dir`` or, by
default, ``audit_writes``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.confusion import OUTCOMES, loss_metrics
from paysieve.functions.decisions import IS_ALERT, decision_counts
from paysieve.functions.literals import with_sql_columns, to_named_columns, text
from paysieve.functions.numeric import is_probability
from paysieve.functions.reasons import NO_REASON
from paysieve.functions.times import truncate_to_week
from paysieve.operators import feedback
from paysieve.operators.audit import KNOWN_VERSION
from paysieve.operators.metrics import evaluate, reliability_curve
from paysieve.runtime import run_concurrently, materialize, new_scratch_path
from paysieve.settings import Costs, Policy
from paysieve.sources.audit_log import read_latest_records
from paysieve.sources.outputs import publish
from paysieve.sources.tables import read_table

DECLINE_THRESHOLD = Policy().decline_threshold


def _read_audit_and_feedback(
    spark: SparkSession, data_dir: str, audit_dir: str | None, *columns: str
) -> tuple[DataFrame, DataFrame]:
    return read_latest_records(spark, data_dir, audit_dir, *columns), read_table(
        spark, data_dir, "label_feedback"
    )


def chargeback_cohort_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DECLINE_THRESHOLD,
    costs: Costs = Costs(),
    audit_dir: str | None = None,
) -> DataFrame:
    """Write the labelled ``cohort`` and evaluate the logged risk scores against its labels."""
    latest_df, feedback_df = _read_audit_and_feedback(
        spark, data_dir, audit_dir, "risk_score", "decision", "model_version"
    )
    cohort_path = f"{output_dir or new_scratch_path(spark, 'chargebacks')}/cohort"
    cohort_df, n_audited = run_concurrently(
        lambda: publish(feedback.labelled_cohort(latest_df, feedback_df), cohort_path),
        latest_df.count,
    )
    return feedback.compute_cohort_metrics(cohort_df, n_audited, threshold, costs)


def weekly_model_performance(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DECLINE_THRESHOLD,
    costs: Costs = Costs(),
    audit_dir: str | None = None,
) -> DataFrame:
    """Compute weekly performance metrics for each deployed model to track degradation."""
    cohort_df = feedback.labelled_cohort(
        *_read_audit_and_feedback(
            spark, data_dir, audit_dir, "risk_score", "model_version"
        )
    )
    group_exprs = {
        "week_start": truncate_to_week("logged_at"),
        "model_version": KNOWN_VERSION,
    }
    scores_df = cohort_df.select(
        *to_named_columns(**group_exprs, score="risk_score"), "is_fraud"
    )
    metric_columns = (
        "precision",
        "recall",
        "pr_auc",
        "roc_auc",
        "brier_score",
        "total_cost",
    )
    metrics_df = evaluate(scores_df, list(group_exprs), threshold, costs)
    return metrics_df.selectExpr(
        *group_exprs, "n_cases AS n_cohort", *OUTCOMES, *metric_columns
    )


def label_maturity(
    spark: SparkSession,
    data_dir: str,
    wait_days: Sequence[int] = (30, 45, 60, 75, 90),
    threshold: float = DECLINE_THRESHOLD,
    audit_dir: str | None = None,
) -> DataFrame:
    """Compute label coverage, precision and recall as of each ``wait_days`` delay after scoring."""
    return feedback.metrics_by_label_delay(
        *_read_audit_and_feedback(spark, data_dir, audit_dir, "risk_score"),
        wait_days,
        threshold,
    )


def decision_cost(
    spark: SparkSession,
    data_dir: str,
    costs: Costs = Costs(),
    audit_dir: str | None = None,
) -> DataFrame:
    """Compute the misclassification cost of logged decisions, treating declines, then all alerts, as positives."""
    labelled_df = feedback.with_labels(
        *_read_audit_and_feedback(spark, data_dir, audit_dir, "decision")
    )
    confusion_df = feedback.confusion_counts_by_rule(
        labelled_df, {"decline": "decision = 'DECLINE'", "alert": IS_ALERT}
    )
    return with_sql_columns(confusion_df, **loss_metrics(costs))


def deployed_reliability(
    spark: SparkSession, data_dir: str, bins: int = 10, audit_dir: str | None = None
) -> DataFrame:
    """Compute each deployed model's calibration curve: logged probability versus observed fraud rate."""
    labelled_df = feedback.with_labels(
        *_read_audit_and_feedback(
            spark, data_dir, audit_dir, "supervised_prob", "model_version"
        )
    )
    scores_df = with_sql_columns(
        labelled_df, model_version=KNOWN_VERSION, score="supervised_prob"
    )
    return reliability_curve(
        scores_df.filter(is_probability("score")), ["model_version"], bins
    )


def reason_code_outcomes(
    spark: SparkSession, data_dir: str, audit_dir: str | None = None
) -> DataFrame:
    """Compute alert counts and precision for each top reason code."""
    latest_df, feedback_df = _read_audit_and_feedback(
        spark, data_dir, audit_dir, "decision", "top_reason"
    )
    alerts_df = feedback.with_labels(
        latest_df.filter(IS_ALERT), feedback_df, how="left"
    )
    return alerts_df.groupBy(
        *to_named_columns(top_reason=f"coalesce(top_reason, {text(NO_REASON)})")
    ).agg(
        *to_named_columns(
            n_alerts="count(*)",
            n_labelled="count(is_fraud)",
            n_frauds="count_if(is_fraud = 1)",
            precision="avg(is_fraud)",
        )
    )


def policy_replay(
    spark: SparkSession, data_dir: str, audit_dir: str | None = None
) -> DataFrame:
    """Replay each of the ``policy_scenarios`` on the logged scores and return its review volume and cost."""
    latest_df, feedback_df = _read_audit_and_feedback(
        spark, data_dir, audit_dir, "supervised_prob", "anomaly_score"
    )
    replayable_df = feedback.with_labels(
        feedback.filter_replayable(latest_df), feedback_df, how="left"
    )
    chunks = feedback.scenario_chunks(read_table(spark, data_dir, "policy_scenarios"))
    results_df = reduce(
        DataFrame.union,
        (
            materialize(feedback.replay_scenarios(replayable_df, chunk))
            for chunk in chunks
        ),
    )
    return results_df.select("scenario", *decision_counts(), "fp", "fn", "total_cost")


def tuned_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    tuning_share: float = 0.7,
    costs: Costs = Costs(),
    audit_dir: str | None = None,
) -> DataFrame:
    """Tune thresholds on earlier labelled traffic and compare them with the defaults on later traffic."""
    cohort_df = feedback.labelled_cohort(
        *_read_audit_and_feedback(spark, data_dir, audit_dir, "risk_score")
    )
    results_df = feedback.backtest_thresholds(
        materialize(cohort_df.drop("transaction_id")), tuning_share, costs
    )
    return results_df.selectExpr(
        "scenario AS policy_name",
        "review_threshold",
        "decline_threshold",
        *decision_counts(),
        "frauds_reviewed",
        "fp",
        "fn",
        "total_cost",
    )


def fusion_weight_sweep(
    spark: SparkSession,
    data_dir: str,
    anomaly_pcts: Sequence[int] = range(0, 101, 10),
    threshold: float = DECLINE_THRESHOLD,
    costs: Costs = Costs(),
    audit_dir: str | None = None,
) -> DataFrame:
    """Compute AUC metrics and cost of the fused risk score for each anomaly weight (0 to 100% by default)."""
    latest_df, feedback_df = _read_audit_and_feedback(
        spark, data_dir, audit_dir, "supervised_prob", "anomaly_score"
    )
    labelled_df = feedback.with_labels(
        feedback.filter_replayable(latest_df), feedback_df
    )
    results_df = feedback.sweep_fusion_weights(
        labelled_df, anomaly_pcts, threshold, costs
    )
    return results_df.select(
        "anomaly_pct", "n_cases", "pr_auc", "roc_auc", "fp", "fn", "total_cost"
    )
