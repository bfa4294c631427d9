"""SQL expressions for confusion matrix counts (tp, fp, fn, tn) and the rates and costs derived from them."""

from __future__ import annotations

from paysieve.functions.literals import double
from paysieve.functions.numeric import safe_divide
from paysieve.settings import Costs

OUTCOMES = ("tp", "fp", "fn", "tn")

_PRECISION = safe_divide("tp", "tp + fp")
_RECALL = safe_divide("tp", "tp + fn")

RATES = {
    "precision": _PRECISION,
    "recall": _RECALL,
    "f1": safe_divide(f"2D * {_PRECISION} * {_RECALL}", f"{_PRECISION} + {_RECALL}"),
    "fpr": safe_divide("fp", "fp + tn"),
    "fnr": safe_divide("fn", "fn + tp"),
}


def classify_outcome(flagged: str, label: str) -> str:
    """Classify a labelled row as tp, fp, fn or tn."""
    return f"IF({flagged}, IF({label} = 1, 'tp', 'fp'), IF({label} = 1, 'fn', 'tn'))"


def sum_if(condition: str, count: str) -> str:
    """Build an aggregate that sums ``count`` over rows matching ``condition``, or 0 if there are none."""
    return f"coalesce(sum(IF({condition}, {count}, 0L)), 0L)"


def confusion_counts(
    flagged: str, fraud_count: str, legitimate_count: str
) -> dict[str, str]:
    """Build tp, fp, fn and tn aggregates from per-row counts of fraudulent and legitimate transactions."""
    not_flagged = f"({flagged}) IS NOT TRUE"
    return {
        "tp": sum_if(flagged, fraud_count),
        "fp": sum_if(flagged, legitimate_count),
        "fn": sum_if(not_flagged, fraud_count),
        "tn": sum_if(not_flagged, legitimate_count),
    }


def total_cost(costs: Costs) -> str:
    """Compute the total cost of false positives and false negatives."""
    return f"({double(costs.fp_cost)} * fp + {double(costs.fn_cost)} * fn)"


def cost_per_transaction(costs: Costs) -> str:
    """Compute the average cost per transaction, or 0 if there are no transactions."""
    return safe_divide(total_cost(costs), "tp + fp + fn + tn")


def loss_metrics(costs: Costs) -> dict[str, str]:
    """Build expressions for the loss by error type, in total and per transaction."""
    return {
        "fp_loss": f"{double(costs.fp_cost)} * fp",
        "fn_loss": f"{double(costs.fn_cost)} * fn",
        "total_loss": total_cost(costs),
        "cost_per_transaction": cost_per_transaction(costs),
    }
