"""Threshold selection. One pass counts the cases per grid step; the rest uses only those counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paysieve.functions.confusion import OUTCOMES, RATES, loss_metrics, total_cost
from paysieve.functions.literals import (
    array,
    with_sql_columns,
    double,
    double_array,
    literal,
    to_named_columns,
)
from paysieve.functions.numeric import count_at_most, round_exact
from paysieve.operators.metrics import CLASS_COUNTS
from paysieve.settings import Costs

# Recommended when no threshold meets the recall or the precision target.
FALLBACK_REVIEW_THRESHOLD = 0.20
FALLBACK_DECLINE_THRESHOLD = 0.65
LOWEST_REPAIRED_THRESHOLD = 0.05


@dataclass(frozen=True)
class ThresholdGrid:
    """A grid of ``size`` evenly spaced thresholds."""

    start: float
    step: float
    size: int

    def point(self, step_no: str) -> str:
        """Return SQL for the unrounded threshold of a step."""
        return f"({double(self.start)} + {step_no} * {double(self.step)})"

    def last_step_reached(self, score: str) -> str:
        """Return SQL for the highest step whose threshold is at or below the score, or -1."""
        position = f"({score} - {double(self.start)}) / {double(self.step)}"
        nearest_step = f"int(least(greatest(rint({position}), 0), {self.size - 1}))"
        return f"{nearest_step} - int({score} < {self.point(nearest_step)})"

    def unless_given(
        self, thresholds: Sequence[float] | None
    ) -> ThresholdGrid | CustomThresholds:
        """Return the given thresholds, falling back to this grid if there are none."""
        return CustomThresholds(thresholds) if thresholds else self


class CustomThresholds:
    """User-supplied thresholds, deduplicated and sorted ascending, for use in place of a ``ThresholdGrid``."""

    def __init__(self, thresholds: Sequence[float]):
        self.thresholds = sorted(set(map(float, thresholds)))
        self.size = len(self.thresholds)

    def point(self, step_no: str) -> str:
        """Return SQL for the threshold of a step."""
        return f"get({double_array(self.thresholds)}, {step_no})"

    def last_step_reached(self, score: str) -> str:
        """Return SQL for the highest step whose threshold is at or below the score, or -1."""
        return f"{count_at_most(self.thresholds, score)} - 1"


COARSE_GRID = ThresholdGrid(0.01, 0.01, 99)
FINE_GRID = ThresholdGrid(0.01, 0.005, 197)


def counts_by_threshold(
    cases_df: DataFrame, groups_df: DataFrame, grid: ThresholdGrid | CustomThresholds
) -> DataFrame:
    """Compute confusion counts for every group in ``groups_df`` at every step of the grid."""
    group_columns = groups_df.columns
    binned_df = cases_df.select(
        *group_columns,
        *to_named_columns(step_no=grid.last_step_reached("score")),
        "is_fraud",
    )
    all_steps_df = groups_df.selectExpr(
        *group_columns, f"explode(sequence(0, {grid.size - 1})) AS step_no"
    )
    grouped = binned_df.unionByName(all_steps_df, allowMissingColumns=True).groupBy(
        *group_columns, "step_no"
    )
    window_prefix = f"PARTITION BY {', '.join(group_columns)} ORDER BY step_no DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative_window = f"OVER ({window_prefix} CURRENT ROW)"
    total_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    columns = to_named_columns(
        threshold=round_exact(grid.point("step_no"), 4),
        tp=f"sum(frauds) {cumulative_window}",
        fp=f"sum(legitimate) {cumulative_window}",
        fn=f"sum(frauds) {total_window} - sum(frauds) {cumulative_window}",
        tn=f"sum(legitimate) {total_window} - sum(legitimate) {cumulative_window}",
    )
    return (
        grouped.agg(*to_named_columns(**CLASS_COUNTS))
        .select(*group_columns, "step_no", *columns)
        .filter("step_no >= 0")
    )


def losses_by_threshold(
    cases_df: DataFrame,
    groups_df: DataFrame,
    costs: Costs = Costs(),
    grid: ThresholdGrid | CustomThresholds = COARSE_GRID,
) -> DataFrame:
    """Compute the monetary loss at every threshold; ``is_optimal`` flags each group's first minimum."""
    losses_df = with_sql_columns(
        counts_by_threshold(cases_df, groups_df, grid), **loss_metrics(costs)
    )
    window = f"PARTITION BY {', '.join(groups_df.columns)} ORDER BY total_loss, step_no"
    return with_sql_columns(losses_df, is_optimal=f"row_number() OVER ({window}) = 1")


def rates_by_threshold(
    cases_df: DataFrame,
    groups_df: DataFrame,
    costs: Costs = Costs(),
    grid: ThresholdGrid | CustomThresholds = FINE_GRID,
) -> DataFrame:
    """Compute rates, total cost and confusion counts at every threshold."""
    rate_columns = to_named_columns(**RATES, total_cost=total_cost(costs))
    counts_df = counts_by_threshold(cases_df, groups_df, grid)
    return counts_df.select(
        *groups_df.columns, "step_no", "threshold", *rate_columns, *OUTCOMES
    )


def recommend_thresholds(
    rates_df: DataFrame,
    by: Sequence[str],
    min_recall: float = 0.90,
    min_precision: float = 0.85,
) -> DataFrame:
    """Select operating points from the output of ``rates_by_threshold``, with rates rounded to 4 decimals.

    The review threshold is the highest that still meets ``min_recall``, and the decline threshold
    the lowest that meets ``min_precision``. If the review threshold is not below the decline
    threshold, it is reset to half of it, but no lower than ``LOWEST_REPAIRED_THRESHOLD``.
    """
    rounded_df = with_sql_columns(
        rates_df,
        **{name: round_exact(name, 4) for name in ("precision", "recall", "f1")},
    )
    review_expr = f"max(IF(recall >= {double(min_recall)}, threshold, NULL))"
    decline_expr = f"min(IF(precision >= {double(min_precision)}, threshold, NULL))"
    recommendations_df = rounded_df.groupBy(*by).agg(
        *to_named_columns(
            cost_optimal_threshold="min_by(threshold, struct(total_cost, step_no))",
            cost_optimal_total_loss="min(total_cost)",
            f1_optimal_threshold="min_by(threshold, struct(-f1, step_no))",
            f1_optimal_score="max(f1)",
            review_threshold=f"coalesce({review_expr}, {double(FALLBACK_REVIEW_THRESHOLD)})",
            decline_threshold=f"coalesce({decline_expr}, {double(FALLBACK_DECLINE_THRESHOLD)})",
        )
    )
    half_decline_expr = round_exact("decline_threshold / 2D", 2)
    adjusted_review_expr = (
        f"greatest({double(LOWEST_REPAIRED_THRESHOLD)}, {half_decline_expr})"
    )
    return with_sql_columns(
        recommendations_df,
        review_threshold=f"IF(review_threshold >= decline_threshold, {adjusted_review_expr}, review_threshold)",
    )


def optimal_thresholds_by_cost(
    counts_df: DataFrame, fp_costs: Sequence[float], fn_costs: Sequence[float]
) -> DataFrame:
    """Find the minimum-loss threshold in one group's ``counts_by_threshold`` for each pair of unit costs."""
    curve_df = counts_df.agg(
        *to_named_columns(curve="collect_list(struct(threshold, fp, fn))")
    )
    cost_pairs_df = curve_df.selectExpr(
        "curve", f"explode({array(map(literal, fp_costs))}) AS fp_cost"
    )
    cost_pairs_df = cost_pairs_df.selectExpr(
        "*", f"explode({array(map(literal, fn_costs))}) AS fn_cost"
    )
    loss_expr = "double(fp_cost) * point.fp + double(fn_cost) * point.fn"
    best_point_expr = f"array_min(transform(curve, point -> named_struct('total_loss', {loss_expr}, 'point', point)))"
    return with_sql_columns(cost_pairs_df, best=best_point_expr).select(
        "fp_cost", "fn_cost", "best.point.*", "best.total_loss"
    )
