"""Fit and apply calibrators that map model scores to fraud probabilities."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from paysieve.functions.literals import (
    Scalar,
    array,
    with_sql_columns,
    double,
    double_array,
    to_named_columns,
    case_when,
)
from paysieve.functions.numeric import interpolate, log_scale_bin, sigmoid
from paysieve.operators.metrics import CLASS_COUNTS
from paysieve.runtime import materialize, task_count

_SCORES_PER_TASK = (50_000, 1_000_000)
_MAX_NEWTON_STEPS = 100
_NEWTON_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing calibration curve, linear between its knots and constant outside their range."""

    knot_margins: Sequence[float]
    knot_probs: Sequence[float]

    def apply(self, score: str) -> str:
        """Return a SQL expression that maps ``score`` to a calibrated probability."""
        return interpolate(score, self.knot_margins, self.knot_probs)


@dataclass(frozen=True)
class SigmoidCalibrator:
    """A logistic calibration curve. The defaults convert log-odds to a probability."""

    slope: float = 1.0
    intercept: float = 0.0

    def apply(self, score: str) -> str:
        """Return a SQL expression that maps ``score`` to a calibrated probability."""
        return sigmoid(f"{double(self.slope)} * {score} + {double(self.intercept)}")


Calibrator = IsotonicCalibrator | SigmoidCalibrator
IDENTITY_CALIBRATOR = IsotonicCalibrator((0.0, 1.0), (0.0, 1.0))


def calibrator_from_record(record: Mapping) -> Calibrator:
    """Deserialize a calibrator, inferring its type from the record's fields."""
    return (
        SigmoidCalibrator(**record)
        if "slope" in record
        else IsotonicCalibrator(**record)
    )


def fit_isotonic(scored_df: DataFrame) -> IsotonicCalibrator | None:
    """Fit an isotonic regression of ``is_fraud`` on ``score``. Return ``None`` for empty input.

    Rows are pre-aggregated by score, so even a heavily skewed score becomes a single weighted row.
    Spark ML holds each partition in memory and collects its fit, so the partition count scales with distinct scores.
    """
    aggregated_df = materialize(
        scored_df.groupBy("score").agg(
            *to_named_columns(rate="avg(is_fraud)", weight="double(count(*))")
        )
    )
    aggregated_df = aggregated_df.repartition(
        task_count(aggregated_df.count(), *_SCORES_PER_TASK)
    )
    model = IsotonicRegression(
        featuresCol="score", labelCol="rate", weightCol="weight"
    ).fit(aggregated_df)
    margins = model.boundaries.toArray()
    probabilities = model.predictions.toArray()
    return (
        IsotonicCalibrator(margins.tolist(), probabilities.clip(0, 1).tolist())
        if len(margins)
        else None
    )


class _NewtonSolver:
    """Damped Newton solver for one group's sigmoid, on scores rescaled to [0, 1].

    It warm-starts on a histogram of the scores, so few iterations over the full dataset are needed.
    """

    def __init__(self, histogram: np.ndarray):
        fraud_counts, legitimate_counts, bin_means, bin_mins, bin_maxs = histogram.T
        min_score = bin_mins.min()
        score_range = bin_maxs.max() - bin_mins.min()
        targets = (fraud_counts.sum() + 1) / (fraud_counts.sum() + 2), 1 / (
            legitimate_counts.sum() + 2
        )
        self.constants = (min_score, score_range, *targets)
        self.position = np.array(
            [0.0, math.log((fraud_counts.sum() + 1) / (legitimate_counts.sum() + 1))]
        )
        self.step = np.zeros(2)
        self.loss = math.inf
        self.is_done = False

        design = np.stack(
            [(bin_means - min_score) / score_range, np.ones(len(bin_means))]
        )
        n = fraud_counts + legitimate_counts
        target_sums = fraud_counts * targets[0] + legitimate_counts * targets[1]
        for _ in range(_MAX_NEWTON_STEPS):
            z = self.position @ design
            p = np.exp(-np.logaddexp(0, -z))
            loss = n @ np.logaddexp(0, z) - target_sums @ z
            self.advance(
                loss,
                design @ (n * p - target_sums),
                design * n * p * (1 - p) @ design.T,
            )
            if self.is_done:
                break
        self.loss, self.is_done = math.inf, False

    def advance(
        self, loss: float, gradient: Sequence[float], hessian: Sequence[float]
    ) -> None:
        """Take a Newton step, or backtrack by half of the previous step if the loss increased."""
        if loss > self.loss * (1 + 1e-10):
            self.step /= 2
            self.position -= self.step
            return
        self.loss = loss
        self.step = -np.linalg.lstsq(np.reshape(hessian, (2, 2)), gradient, rcond=None)[
            0
        ]
        self.position += self.step
        self.is_done = np.abs(self.step).max() <= _NEWTON_TOLERANCE * (
            1 + np.abs(self.position).max()
        )

    def result(self) -> SigmoidCalibrator:
        """Return the fitted calibrator on the original score scale."""
        (min_score, score_range, _, _), (slope, intercept) = (
            self.constants,
            self.position,
        )
        return SigmoidCalibrator(
            float(slope / score_range),
            float(intercept - slope * min_score / score_range),
        )


def _compute_newton_terms(
    scored_df: DataFrame, solvers: Mapping[Scalar, _NewtonSolver]
) -> DataFrame:
    """Compute each group's loss, gradient and Hessian at its current parameters in a single pass."""
    states = {
        group: double_array([*solver.constants, *solver.position])
        for group, solver in solvers.items()
    }
    df = with_sql_columns(scored_df, state=case_when("_group", states)).filter(
        "state IS NOT NULL"
    )
    df = df.selectExpr(
        "_group",
        "(score - state[0]) / state[1] AS x",
        "IF(is_fraud = 1, state[2], state[3]) AS target",
        "state[4] * x + state[5] AS z",
        f"{sigmoid('z')} AS p",
    )
    return df.groupBy("_group").agg(
        *to_named_columns(
            loss="sum(greatest(z, 0D) + log1p(exp(-abs(z))) - target * z)",
            gradient="array(sum((p - target) * x), sum(p - target))",
            hessian=array(
                f"sum(p * (1D - p) * {factor})" for factor in ("x * x", "x", "x", "1D")
            ),
        )
    )


def fit_sigmoids(
    scored_df: DataFrame, by: str | None = None
) -> dict[Scalar, SigmoidCalibrator]:
    """Fit Platt scaling (Platt, 1999) with smoothed targets per group, sharing passes across a small number of groups.

    Groups with fewer than two distinct scores have no unique fit and are omitted.
    """
    scored_df = with_sql_columns(scored_df, _group=by or "int(NULL)")
    bins_df = scored_df.groupBy(
        "_group", *to_named_columns(cell=log_scale_bin("score", 512))
    ).agg(
        *to_named_columns(
            **CLASS_COUNTS, mean="avg(score)", low="min(score)", high="max(score)"
        )
    )
    histograms = defaultdict(list)
    for group, _, *bin_stats in bins_df.collect():
        histograms[group].append(bin_stats)
    solvers = {
        group: _NewtonSolver(np.array(sorted(histogram)))
        for group, histogram in histograms.items()
        if len({bound for bin_stats in histogram for bound in bin_stats[-2:]}) > 1
    }
    for _ in range(_MAX_NEWTON_STEPS):
        active_solvers = {
            group: solver for group, solver in solvers.items() if not solver.is_done
        }
        if not active_solvers:
            return {group: solver.result() for group, solver in solvers.items()}
        for group, *terms in _compute_newton_terms(scored_df, active_solvers).collect():
            active_solvers[group].advance(*terms)
    raise ArithmeticError("the sigmoid fit did not converge")
