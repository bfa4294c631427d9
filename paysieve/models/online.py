"""An online fraud model, updated incrementally from new payments without reprocessing history.

The model is Gaussian naive Bayes. The PCA features are nearly uncorrelated, which suits its independence
assumption, and its sufficient statistics are just the per-class counts, means and variances. A single
aggregation over the new rows updates them, and the result is equivalent to a full retrain.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paysieve.columns import PCA_COLUMNS
from paysieve.functions.literals import array, double
from paysieve.functions.numeric import sigmoid
from paysieve.operators.features import CLOCK_FEATURES, LOG_AMOUNT

_INPUTS = (
    LOG_AMOUNT,
    CLOCK_FEATURES["hour_sin"],
    CLOCK_FEATURES["hour_cos"],
    *PCA_COLUMNS,
)

# Pseudo-count for shrinking each class's variances toward the pooled variances. This stabilizes
# the estimates in the first days, when only a few fraud labels are available.
_PRIOR_ROWS = 50.0
_SMALLEST_VARIANCE = 1e-6


@dataclass(frozen=True)
class _Moments:
    """Total weight, feature means and sums of squared deviations for one class."""

    weight: float
    means: np.ndarray
    squares: np.ndarray

    def faded(self, decay_factor: float) -> _Moments:
        return _Moments(
            self.weight * decay_factor, self.means, self.squares * decay_factor
        )

    def merged(self, other: _Moments) -> _Moments:
        weight = self.weight + other.weight
        delta = other.means - self.means
        correction = delta**2 * self.weight * other.weight / weight
        return _Moments(
            weight,
            self.means + delta * other.weight / weight,
            self.squares + other.squares + correction,
        )


@dataclass(frozen=True)
class OnlineModel:
    """A Gaussian naive Bayes model, stored as running moments per class."""

    classes: Mapping[int, _Moments] = field(default_factory=dict)

    def updated(self, payments_df: DataFrame, decay_factor: float = 1.0) -> OnlineModel:
        """Return a model updated with a batch of valid payments. ``decay_factor`` below 1 downweights earlier data."""
        if not 0 < decay_factor <= 1:
            raise ValueError("memory must lie above 0 and at most at 1")
        summary = Summarizer.metrics("count", "mean", "variance").summary(
            array_to_vector(expr(array(_INPUTS)))
        )
        class_moments = {
            label: moments.faded(decay_factor)
            for label, moments in self.classes.items()
        }
        for label, (n, means, variances) in (
            payments_df.groupBy("is_fraud").agg(summary).collect()
        ):
            batch_moments = _Moments(n, means.toArray(), variances.toArray() * (n - 1))
            class_moments[label] = (
                class_moments[label].merged(batch_moments)
                if label in class_moments
                else batch_moments
            )
        return OnlineModel(class_moments)

    def probability(self) -> str:
        """Return a SQL expression for a payment's fraud probability; null until both classes have been seen."""
        if len(self.classes) < 2:
            return "double(NULL)"
        legitimate = self.classes[0]
        fraud = self.classes[1]
        pooled_variances = (legitimate.squares + fraud.squares) / (
            legitimate.weight + fraud.weight
        )
        constant = linear = quadratic = 0.0
        for sign, moments in ((-1, legitimate), (1, fraud)):
            variances = (moments.squares + _PRIOR_ROWS * pooled_variances) / (
                moments.weight + _PRIOR_ROWS
            )
            variances = np.maximum(variances, _SMALLEST_VARIANCE)
            constant += sign * -(np.log(variances) + moments.means**2 / variances) / 2
            linear += sign * moments.means / variances
            quadratic += sign * -0.5 / variances
        prior_log_odds = math.log(fraud.weight / legitimate.weight)
        terms = (
            f"({double(a)} * {x} + {double(b)}) * {x}"
            for x, a, b in zip(_INPUTS, quadratic, linear)
        )
        log_odds = " + ".join([double(prior_log_odds + constant.sum()), *terms])
        # Inputs that overflow under both classes produce NaN. They are extreme outliers, so assign probability 1.
        return f"nanvl({sigmoid(log_odds)}, 1D)"

    @classmethod
    def from_record(cls, record: Mapping) -> OnlineModel:
        """Deserialize a model from the output of ``to_record``."""
        return cls(
            {
                int(label): _Moments(
                    moments["weight"],
                    np.array(moments["means"]),
                    np.array(moments["squares"]),
                )
                for label, moments in record.items()
            }
        )

    def to_record(self) -> dict:
        """Serialize the model to a JSON-compatible dict."""
        return {
            label: {
                "weight": moments.weight,
                "means": moments.means.tolist(),
                "squares": moments.squares.tolist(),
            }
            for label, moments in self.classes.items()
        }
