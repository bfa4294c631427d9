"""Exact binary classification metrics, computed for any number of groups at once.

A *cases* DataFrame has the columns ``score`` and ``is_fraud``. It is first aggregated to one row per
distinct score, so heavily tied scores do not cause skew, and every metric is derived from running
totals over those rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from paysieve.functions.confusion import (
    OUTCOMES,
    RATES,
    confusion_counts,
    cost_per_transaction,
    total_cost,
)
from paysieve.functions.literals import (
    Scalar,
    with_sql_columns,
    double,
    create_literal_df,
    literal,
    to_named_columns,
    case_when,
)
from paysieve.functions.numeric import (
    is_label,
    is_probability,
    safe_divide,
    round_exact,
)
from paysieve.operators.running import running_totals, with_row_number
from paysieve.runtime import materialize
from paysieve.settings import Costs

CLASS_COUNTS = {
    "frauds": "count_if(is_fraud = 1)",
    "legitimate": "count_if(is_fraud = 0)",
}

POINTS_PER_BLOCK = 1 << 14

_BINS_PER_LOG_ODDS = 1024


def unpivot_scores(
    wide: DataFrame,
    scores: Mapping[Scalar, str],
    name: str = "model_name",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot score columns into cases, dropping unlabelled rows and invalid scores."""
    stack_args = ", ".join(f"{literal(key)}, {sql}" for key, sql in scores.items())
    stacked = wide.filter(is_label("is_fraud")).selectExpr(
        *keep, f"stack({len(scores)}, {stack_args}) AS ({name}, score)", "is_fraud"
    )
    return stacked.filter(is_probability("score"))


def _score_counts(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    return cases.groupBy(*by, "score").agg(*to_named_columns(**CLASS_COUNTS))


def _sweep_thresholds(
    counts: DataFrame, by: Sequence[str], *extra_measures: str
) -> DataFrame:
    """Compute cumulative class counts at each score threshold, in descending order."""
    measures = dict.fromkeys((*CLASS_COUNTS, *extra_measures), by)
    return running_totals(materialize(counts), "score", measures, descending=True)


_CUMULATIVE_PRECISION = "frauds_so_far / (frauds_so_far + legitimate_so_far)"
_RANKING_AGGS = {
    "n_cases": "coalesce(sum(frauds + legitimate), 0L)",
    "n_frauds": "coalesce(sum(frauds), 0L)",
    "pr_auc": safe_divide(f"sum(frauds * ({_CUMULATIVE_PRECISION}))", "sum(frauds)"),
    "roc_auc": """try_divide(
        sum(legitimate * (frauds_so_far - frauds / 2D)), double(sum(frauds)) * sum(legitimate))""",
}


def evaluate(
    cases: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    costs: Costs = Costs(),
    expected: DataFrame | None = None,
) -> DataFrame:
    """Compute confusion counts, rates, ranking metrics, Brier score and cost for each group.

    ``pr_auc`` is the average precision, without interpolation, and ``roc_auc`` counts a tie as half.
    Groups listed in ``expected`` get a row even if they have no cases.
    """
    cumulative = _sweep_thresholds(_score_counts(cases, by), by)
    if expected is not None:
        cumulative = cumulative.unionByName(expected, allowMissingColumns=True)
    squared_error = "frauds * pow(1D - score, 2) + legitimate * pow(score, 2)"
    summary = cumulative.groupBy(*by).agg(
        *to_named_columns(
            **confusion_counts(f"score >= {double(threshold)}", "frauds", "legitimate"),
            **_RANKING_AGGS,
            brier_score=f"sum({squared_error}) / sum(frauds + legitimate)",
        )
    )
    return summary.select(
        *by,
        "n_cases",
        "n_frauds",
        *to_named_columns(threshold=double(threshold)),
        *OUTCOMES,
        *to_named_columns(**RATES),
        "pr_auc",
        "roc_auc",
        "brier_score",
        *to_named_columns(
            total_cost=total_cost(costs),
            cost_per_transaction=cost_per_transaction(costs),
        ),
    )


def compute_ranking_metrics(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute only the counts, ``pr_auc`` and ``roc_auc`` for each group; scores need not be probabilities."""
    return (
        _sweep_thresholds(_score_counts(cases, by), by)
        .groupBy(*by)
        .agg(*to_named_columns(**_RANKING_AGGS))
    )


def rank_models(metrics: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``model_rank`` by average precision rounded to 4 decimals, breaking ties by position in ``names``."""
    tiebreaker = case_when("model_name", {name: str(i) for i, name in enumerate(names)})
    order = f"{round_exact('pr_auc', 4)} DESC, {tiebreaker}"
    return with_sql_columns(metrics, model_rank=f"row_number() OVER (ORDER BY {order})")


def precision_recall_curve(cases: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each group's precision-recall curve: point 0 at recall 0, then one point per distinct score."""
    by = groups.columns
    cumulative = _sweep_thresholds(
        with_sql_columns(_score_counts(cases, by), points="1L"), by, "points"
    )
    start_point = to_named_columns(
        point_no="0L", threshold="double(NULL)", precision="1D", recall="0D"
    )
    points = to_named_columns(
        point_no="points_so_far",
        threshold="score",
        precision=_CUMULATIVE_PRECISION,
        recall=safe_divide("frauds_so_far", "frauds_total"),
    )
    return cumulative.select(*by, *points).unionByName(groups.select(*by, *start_point))


def _drop_intermediate_points(cumulative: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the highest score and every score whose class counts differ from the next lower score's.

    The window is partitioned by block, so each block's first row is copied into the previous block for ``lead``.
    """
    own_block = f"points_so_far DIV {POINTS_PER_BLOCK}"
    blocks = f"sequence((points_so_far - 1) DIV {POINTS_PER_BLOCK}, {own_block})"
    window = f"PARTITION BY {', '.join([*by, 'block'])} ORDER BY points_so_far"
    counts_struct = "struct(frauds, legitimate)"
    compared = with_sql_columns(
        cumulative.selectExpr("*", f"explode({blocks}) AS block"),
        is_straight=f"{counts_struct} <=> lead({counts_struct}) OVER ({window})",
    )
    return compared.filter(
        f"block = {own_block} AND (points_so_far = 1 OR NOT is_straight)"
    )


def roc_curve(cases: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each group's ROC curve from the origin (point 0), dropping points between identical steps."""
    by = groups.columns
    cumulative = _sweep_thresholds(
        with_sql_columns(_score_counts(cases, by), points="1L"), by, "points"
    )
    rates = to_named_columns(
        threshold="score",
        fpr="try_divide(legitimate_so_far, legitimate_total)",
        tpr="try_divide(frauds_so_far, frauds_total)",
    )
    vertices = _drop_intermediate_points(cumulative, by).select(*by, *rates)
    points = with_row_number(vertices, "point_no", "threshold", by, descending=True)
    origin = to_named_columns(
        point_no="0L", threshold="double(NULL)", fpr="0D", tpr="0D"
    )
    return groups.select(*by, *origin).unionByName(points)


def reliability_curve(
    cases: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed fraud rate in equal-width, right-closed bins, omitting empty bins."""
    bin_no = " + ".join(
        ["0", *(f"int(score > {double(i * (1 / bins))})" for i in range(1, bins))]
    )
    return cases.groupBy(*by, *to_named_columns(bin_no=bin_no)).agg(
        *to_named_columns(
            n_cases="count(*)",
            mean_probability="avg(score)",
            fraud_share="avg(is_fraud)",
        )
    )


def brier_gain(
    wide: DataFrame, uncalibrated_col: str, calibrated_col: str
) -> DataFrame:
    """Compute both columns' Brier scores and the percentage improvement, on labelled rows where both are valid."""
    cases = wide.filter(
        f"{is_label('is_fraud')} AND {is_probability(uncalibrated_col)} AND {is_probability(calibrated_col)}"
    )
    scores = cases.agg(
        *to_named_columns(
            n_cases="count(*)",
            brier_uncalibrated=f"avg(pow({uncalibrated_col} - is_fraud, 2))",
            brier_calibrated=f"avg(pow({calibrated_col} - is_fraud, 2))",
        )
    )
    gain = (
        "try_divide(100D * (brier_uncalibrated - brier_calibrated), brier_uncalibrated)"
    )
    return with_sql_columns(scores, improvement_pct=gain)


def estimate_ranking(
    cases: DataFrame,
    models: Sequence[str],
    pr_tolerance: float = 0.005,
    roc_tolerance: float = 0.002,
) -> DataFrame:
    """Estimate each model's ``pr_auc`` and ``roc_auc`` within tolerance, normally in one scan without a full shuffle.

    Scores are grouped into narrow log-odds bins, which preserves resolution near 0 and 1. Only the
    order within a bin is lost, so the best-case and worst-case orderings bound the error. Models
    whose error bound exceeds the tolerance fall back to exact evaluation.
    """
    log_odds = "ln(score + 1e-300D) - ln(1D - score + 1e-300D)"
    bin_counts = cases.groupBy(
        "model_name",
        *to_named_columns(cell=f"floor(({log_odds}) * {_BINS_PER_LOG_ODDS})"),
    ).agg(*to_named_columns(**CLASS_COUNTS, is_pooled="min(score) < max(score)"))
    window = "PARTITION BY model_name ORDER BY cell DESC"
    padded_counts = bin_counts.unionByName(
        create_literal_df(cases.sparkSession, model_name=models),
        allowMissingColumns=True,
    )
    cumulative = with_sql_columns(
        padded_counts,
        **{f"{name}_so_far": f"sum({name}) OVER ({window})" for name in CLASS_COUNTS},
    )
    max_precision = "frauds_so_far / (frauds_so_far + legitimate_so_far - legitimate)"
    min_precision = "(frauds_so_far - frauds + 1) / (frauds_so_far - frauds + 1 + legitimate_so_far)"
    pr_bound = safe_divide(
        f"sum(IF(is_pooled AND frauds > 0, frauds * ({max_precision} - {min_precision}), 0D))",
        "sum(frauds)",
    )
    roc_bound = safe_divide(
        "sum(IF(is_pooled, frauds / 2D * legitimate, 0D))",
        "double(sum(frauds)) * sum(legitimate)",
    )
    within_tolerance = f"{pr_bound} <= {double(pr_tolerance)} AND {roc_bound} <= {double(roc_tolerance)}"
    estimates = materialize(
        cumulative.groupBy("model_name").agg(
            *to_named_columns(**_RANKING_AGGS, is_close=within_tolerance)
        )
    )

    result = estimates.filter("is_close").drop("is_close")
    if fallback_models := [
        row["model_name"] for row in estimates.filter("NOT is_close").collect()
    ]:
        exact_metrics = evaluate(
            cases.filter(cases["model_name"].isin(fallback_models)), ["model_name"]
        )
        result = result.unionByName(exact_metrics.select(result.columns))
    return result
