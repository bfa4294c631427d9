"""Streaming monitoring metrics. Cost scales with batch size, and late rows count toward their event-time window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paysieve.functions import stability
from paysieve.functions.confusion import classify_outcome
from paysieve.functions.decisions import decision_counts
from paysieve.functions.literals import (
    array,
    with_sql_columns,
    double,
    double_array,
    to_named_columns,
    case_when,
)
from paysieve.functions.numeric import is_probability
from paysieve.functions.times import truncate_to_day, truncate_to_window
from paysieve.models.release import ModelRelease
from paysieve.models.serving import score_and_decide
from paysieve.operators.audit import WRITE_ORDER
from paysieve.operators.drift import Bins
from paysieve.operators.feedback import REPORT_ORDER, filter_conclusive_reports
from paysieve.settings import Policy
from paysieve.sources.requests import IS_VALID, validate_and_deduplicate, valid_requests


def hourly_decisions(
    messages: DataFrame, release: ModelRelease, policy: Policy | None = None
) -> DataFrame:
    """Aggregate message, rejection and decision counts and mean risk by hour of ``sent_at``."""
    scored = score_and_decide(
        validate_and_deduplicate(messages), release, policy, only=IS_VALID
    )
    return scored.groupBy(
        *to_named_columns(hour_start=truncate_to_window("sent_at"))
    ).agg(
        *to_named_columns(
            n_messages="count(*)",
            n_rejected="count(failed_field)",
            **decision_counts(),
            average_risk="avg(risk)",
        )
    )


def requests_per_window(messages: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Count each account's valid requests in tumbling windows of each length, aligned to midnight."""
    if any(length < 1 or 24 % length for length in hours):
        raise ValueError("window lengths must divide a day")
    requests = valid_requests(messages, ["account_id", "sent_at"]).filter(
        "account_id IS NOT NULL"
    )
    windows = requests.selectExpr(
        "account_id", "sent_at", f"explode({array(map(str, hours))}) AS window_hours"
    )
    return windows.groupBy(
        "account_id",
        "window_hours",
        *to_named_columns(window_start=truncate_to_window("sent_at", "window_hours")),
    ).agg(*to_named_columns(n_requests="count(*)"))


@dataclass(frozen=True)
class DriftBaseline:
    """The reference distribution for drift monitoring: each feature's decile edges and bin shares."""

    edges: Mapping[str, Sequence[float]]
    shares: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, history: DataFrame, features: Sequence[str]) -> DriftBaseline:
        """Fit the baseline on historical data. Features without any values have no shares."""
        bins = Bins.fit(history, features)
        shares = bins.binning.shares(
            bins.binning.counts("bin_no"), "count(*)", f"size({bins.edges_sql}) + 1"
        )
        return cls(
            bins.edges,
            dict(
                bins.assign(history)
                .groupBy("feature")
                .agg(*to_named_columns(shares=shares))
                .collect()
            ),
        )


def daily_stability(messages: DataFrame, baseline: DriftBaseline) -> DataFrame:
    """Compute the population stability index (PSI) and drift status per feature and request date."""
    bins = Bins(baseline.edges)
    binned = bins.assign(
        valid_requests(messages, ["sent_at", *bins.edges]),
        keep=[f"{truncate_to_day('sent_at')} AS sent_date"],
    )
    bin_counts = binned.groupBy("sent_date", "feature").agg(
        *to_named_columns(n_current="count(*)", in_bins=bins.binning.counts("bin_no"))
    )
    expected = case_when(
        "feature",
        {name: double_array(shares) for name, shares in baseline.shares.items()},
        double_array([]),
    )
    observed = bins.binning.shares("in_bins", "n_current", f"size({expected})")
    daily_psi = with_sql_columns(
        bin_counts, psi=stability.psi(expected, observed)
    ).drop("in_bins")
    return with_sql_columns(daily_psi, status=stability.drift_status("psi"))


def match_scores_with_labels(
    writes: DataFrame, feedback: DataFrame, threshold: float
) -> DataFrame:
    """Return each transaction's latest risk score and label, once both have arrived.

    A stream-stream join would retain and pair every write with every report. Aggregating their union
    keeps only the latest of each, regardless of arrival order. ``outcome`` is null if the latest write
    has no valid score, which excludes the transaction from the cohort.
    """
    scores = writes.selectExpr(
        "transaction_id", f"struct({', '.join(WRITE_ORDER)}, risk_score) AS write"
    )
    labels = filter_conclusive_reports(feedback).selectExpr(
        "transaction_id",
        f"struct({', '.join(REPORT_ORDER)}, ground_truth_label) AS report",
    )
    latest = (
        scores.unionByName(labels, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(*to_named_columns(write="max(write)", report="max(report)"))
    )
    matched = latest.filter("write IS NOT NULL AND report IS NOT NULL").select(
        "transaction_id",
        "write.risk_score",
        "report.ground_truth_label",
        "report.reported_at",
    )
    outcome_expr = classify_outcome(
        f"risk_score >= {double(threshold)}", "ground_truth_label"
    )
    return with_sql_columns(
        matched, outcome=f"IF({is_probability('risk_score')}, {outcome_expr}, NULL)"
    )
