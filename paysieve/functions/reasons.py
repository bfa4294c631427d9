"""Reason codes: human-readable descriptions of the features that raised a payment's fraud score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from paysieve.functions.literals import array, text
from paysieve.functions.numeric import round_exact

NO_REASON = "Normal profile"

# Known fraud signals, in priority order, used when a model provides no reasons of its own.
FALLBACK_FEATURES = ("v14", "v10", "v4", "v12", "amount_to_median_ratio", "is_night")


def _reason_struct(feature: str, description: str, contribution: str) -> str:
    return f"""named_struct(
        'feature', {feature}, 'description', {description}, 'contribution', {contribution})"""


def fallback_reasons(
    features: str, names: Sequence[str], descriptions: Mapping[str, str], top_k: int
) -> str:
    """Build reasons from the first ``top_k`` available fallback features, using absolute values as contributions."""
    selected_names = [name for name in FALLBACK_FEATURES if name in names][:top_k]
    return array(
        _reason_struct(
            text(name),
            text(descriptions.get(name, f"Elevated deviation on {name}")),
            f"abs({features}[{names.index(name)}])",
        )
        for name in selected_names
    )


def top_positive_reasons(
    contributions: str,
    names: Sequence[str],
    descriptions: Mapping[str, str],
    top_k: int,
) -> str:
    """Build reasons for up to ``top_k`` positive contributions, largest first, breaking ties by feature order."""
    sort_keys = (
        f"transform({contributions}, (c, i) -> named_struct('negated', -c, 'place', i))"
    )
    top_contributions = (
        f"slice(sort_array(filter({sort_keys}, c -> c.negated < 0D)), 1, {top_k})"
    )
    name_array = array(map(text, names))
    description_array = array(
        text(descriptions.get(name, f"Abnormal behavior on {name}")) for name in names
    )
    reason = _reason_struct(
        f"{name_array}[c.place]", f"{description_array}[c.place]", "-c.negated"
    )
    return f"transform({top_contributions}, c -> {reason})"


def round_reasons(reasons: str, digits: int) -> str:
    """Round each reason's contribution for display."""
    reason = _reason_struct(
        "r.feature", "r.description", round_exact("r.contribution", digits)
    )
    return f"transform({reasons}, r -> {reason})"


def top_reason(reasons: str) -> str:
    """Return the first reason's description, or ``NO_REASON`` if there is none."""
    return f"coalesce(get({reasons}, 0).description, {text(NO_REASON)})"
