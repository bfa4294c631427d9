"""Model releases, which bundle the artifacts a scoring job needs to turn requests into decisions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from paysieve.models.classifiers import Classifier
from paysieve.models.detector import AnomalyDetector
from paysieve.operators.features import FEATURES, AmountStats
from paysieve.settings import Policy

DEFAULT_VERSION = "1.0.0"


@dataclass(frozen=True)
class ModelRelease:
    """Calibrated classifiers (one per fold), their feature configuration, and an optional detector and policy."""

    amount_figures: AmountStats
    classifiers: Sequence[Classifier]
    detector: AnomalyDetector | None = None
    feature_names: Sequence[str] = FEATURES
    metadata: Mapping[str, Any] = field(default_factory=dict)
    policy: Policy | None = None

    def __post_init__(self) -> None:
        if not self.classifiers:
            raise LookupError(f"release {self.version} has no classifier")
        if self.amount_figures is None:
            raise LookupError(f"release {self.version} has no amount figures")

    @property
    def version(self) -> str:
        """The model version logged with this release's decisions."""
        return self.metadata.get("model_name", DEFAULT_VERSION)

    def policy_in_force(self, override: Policy | None = None) -> Policy:
        """Return the effective policy, in order of precedence: ``override``, the release, then the environment."""
        return override or self.policy or Policy.resolve()
