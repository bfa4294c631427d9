"""Business settings: misclassification costs and the policy that maps scores to decisions."""

from __future__ import annotations

import os
from dataclasses import dataclass

# Maps each decision policy field to the environment variable that overrides its default.
POLICY_VARIABLES = {
    "review_threshold": "REVIEW_THRESHOLD",
    "decline_threshold": "FRAUD_THRESHOLD",
    "supervised_weight": "SUPERVISED_WEIGHT",
    "anomaly_weight": "ANOMALY_WEIGHT",
}


@dataclass(frozen=True)
class Costs:
    """Monetary cost per false positive and per false negative (missed fraud)."""

    fp_cost: float = 25.0
    fn_cost: float = 250.0


@dataclass(frozen=True)
class Policy:
    """Decision thresholds and the weights that fuse fraud probability and anomaly score into a risk score."""

    review_threshold: float = 0.30
    decline_threshold: float = 0.65
    supervised_weight: float = 0.80
    anomaly_weight: float = 0.20

    @classmethod
    def resolve(cls, **overrides: float | None) -> Policy:
        """Resolve each setting in order of precedence: argument, environment variable, default."""
        resolved = {
            name: value for name, value in overrides.items() if value is not None
        }
        for name, env_var in POLICY_VARIABLES.items():
            if name not in resolved and os.environ.get(env_var):
                resolved[name] = os.environ[env_var]
        return cls(**{name: float(value) for name, value in resolved.items()})

    @property
    def weights(self) -> tuple[float, float]:
        """The supervised and anomaly weights, normalized to sum to 1 if their total is positive."""
        total = self.supervised_weight + self.anomaly_weight
        scale = total if total > 0 else 1.0
        return self.supervised_weight / scale, self.anomaly_weight / scale
