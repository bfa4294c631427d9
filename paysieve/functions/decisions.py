"""SQL expressions for combining risk scores and making approve/review/decline decisions."""

from __future__ import annotations

from paysieve.functions.literals import double
from paysieve.functions.numeric import clip, snap_to_zero, is_finite

DECISIONS = ("APPROVE", "REVIEW", "DECLINE")
IS_ALERT = "decision IN ('REVIEW', 'DECLINE')"

# Avoids division by zero when the anomaly score's lower and upper bounds are equal.
_BOUNDS_TOLERANCE = 1e-6


def normalize_anomaly_score(raw_score: str, low: float, high: float) -> str:
    """Scale a raw detector score to [0, 1], inverting it so that higher means more anomalous."""
    scaled = (
        f"({double(high)} - {raw_score}) / {double(high - low + _BOUNDS_TOLERANCE)}"
    )
    return f"IF({is_finite(raw_score)}, {clip(snap_to_zero(scaled))}, NULL)"


def combine_risk_scores(
    probability: str, anomaly_score: str, supervised_weight: str, anomaly_weight: str
) -> str:
    """Compute the weighted sum of fraud probability and anomaly score, clipped to [0, 1]."""
    return clip(
        f"{supervised_weight} * {probability} + {anomaly_weight} * {anomaly_score}"
    )


def decision(risk_score: str, review_threshold: str, decline_threshold: str) -> str:
    """Map a risk score to a decision. DECLINE takes precedence, so inverted thresholds never yield REVIEW."""
    return f"""CASE
        WHEN {risk_score} >= {decline_threshold} THEN 'DECLINE'
        WHEN {risk_score} >= {review_threshold} THEN 'REVIEW'
        ELSE 'APPROVE' END"""


def decision_counts() -> dict[str, str]:
    """Build the n_approve, n_review and n_decline aggregates. Only exact matches are counted."""
    return {f"n_{name.lower()}": f"count_if(decision = '{name}')" for name in DECISIONS}
