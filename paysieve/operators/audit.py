"""Operational metrics for the audit log. All metrics expect the latest record per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from paysieve.functions.decisions import decision_counts
from paysieve.functions.literals import (
    with_sql_columns,
    double,
    double_array,
    to_named_columns,
)
from paysieve.functions.numeric import count_at_most, is_finite, finite_or
from paysieve.functions.stability import BinningConfig
from paysieve.functions.times import truncate_to_day
from paysieve.operators.drift import feature_drift
from paysieve.operators.keyed import latest_per_key
from paysieve.operators.selection import exact_quantiles

WRITE_ORDER = ("logged_at", "write_id")
MODEL_VERSION_OR_UNKNOWN = (
    5  # Minimum number of audit records required to report drift.
)
KNOWN_VERSION = "coalesce(model_version, 'unknown')"

# An empty log has no declines, so the approval rate defaults to 100%.
_RATES = {
    "approval_rate": "coalesce(try_divide(100D * n_approve, total_transactions), 100D)",
    "review_rate": "coalesce(try_divide(100D * n_review, total_transactions), 0D)",
    "decline_rate": "coalesce(try_divide(100D * n_decline, total_transactions), 0D)",
}
SUMMARY_METRICS = (
    "total_transactions",
    *_RATES,
    "average_risk_score",
    "latency_p50_ms",
    "latency_p95_ms",
)


def get_latest_records(audit_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per transaction, keeping only its id, the write order columns and ``columns``."""
    projected_df = audit_df.select("transaction_id", *WRITE_ORDER, *columns)
    return latest_per_key(projected_df, ["transaction_id"], WRITE_ORDER)


def compute_summary_metrics(current: DataFrame) -> DataFrame:
    """Return one row with the transaction count, decision counts and rates, mean risk score and mean latency."""
    count_exprs = decision_counts()
    mean_exprs = {
        f"average_{name}": f"coalesce(avg({finite_or(name)}), 0D)"
        for name in ("risk_score", "latency_ms")
    }
    totals_df = current.agg(
        *to_named_columns(total_transactions="count(*)", **count_exprs, **mean_exprs)
    )
    return totals_df.select(
        "total_transactions", *count_exprs, *to_named_columns(**_RATES), *mean_exprs
    )


def get_most_recent(current: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recent rows, ranked by ``recency`` (1 is the newest)."""
    recent_df = current.orderBy(*map(desc, WRITE_ORDER)).limit(limit)
    order_by = ", ".join(f"{name} DESC" for name in WRITE_ORDER)
    return with_sql_columns(
        recent_df, recency=f"row_number() OVER (ORDER BY {order_by})"
    )


def operating_summary(current: DataFrame, recent: int = 10) -> DataFrame:
    """Return one row with volume, decision rates, mean risk score, exact latency percentiles and the latest ids.

    ``current`` is read several times and should be materialized.
    """
    p50, p95 = exact_quantiles(current, "latency_ms", (0.5, 0.95)).get(None, (0.0, 0.0))
    ids_oldest_first = "sort_array(collect_list(struct(recency, transaction_id)), false).transaction_id"
    latest_ids_df = get_most_recent(current, recent).agg(
        *to_named_columns(ids=ids_oldest_first)
    )
    metrics_df = with_sql_columns(
        compute_summary_metrics(current),
        latency_p50_ms=double(p50),
        latency_p95_ms=double(p95),
    )
    return metrics_df.select(
        *SUMMARY_METRICS, latest_ids_df.scalar().alias("latest_ids")
    )


def decision_shares(current: DataFrame) -> DataFrame:
    """Return the count and percentage of each distinct non-null decision."""
    decisions_df = current.filter("decision IS NOT NULL")
    counts_df = decisions_df.groupBy("decision").agg(
        *to_named_columns(n_transactions="count(*)")
    )
    total = counts_df.agg(F.sum("n_transactions")).scalar()
    return counts_df.withColumn("share_pct", expr("100D * n_transactions") / total)


def risk_distribution(current: DataFrame, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram over the range of the finite risk scores, including empty bins.

    ``current`` is read twice and should be materialized.
    """
    scores_df = current.filter(is_finite("risk_score"))
    low, high = scores_df.selectExpr("min(risk_score)", "max(risk_score)").first()
    n_output_bins = 0 if low is None else bins
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5
    edges = [round(low + i * (high - low) / bins, 9) for i in range(bins + 1)]
    binned_df = scores_df.select(
        *to_named_columns(bin_no=count_at_most(edges[1:-1], "risk_score"), weight="1L")
    )
    all_bins_df = current.sparkSession.range(0, n_output_bins, 1, 1).select(
        *to_named_columns(bin_no="int(id)", weight="0L")
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy("bin_no")
        .agg(
            *to_named_columns(
                bin_low=f"{double_array(edges)}[bin_no]",
                bin_high=f"{double_array(edges)}[bin_no + 1]",
                n_transactions="sum(weight)",
            )
        )
    )


def logged_amount_drift(
    history_df: DataFrame, current: DataFrame, binning: BinningConfig = BinningConfig()
) -> DataFrame:
    """Compute the drift of logged amounts against the history. The result is empty if the log has too few rows."""
    has_enough_rows = (
        len(current.select("amount").take(MODEL_VERSION_OR_UNKNOWN))
        == MODEL_VERSION_OR_UNKNOWN
    )
    report_df = feature_drift(history_df, current, ["amount"], binning)
    return report_df if has_enough_rows else report_df.limit(0)


def daily_latency(current: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate p50 and p95 latency per day and model version, with a relative rank error of at most 1/accuracy."""
    group_cols = to_named_columns(
        log_date=truncate_to_day("logged_at"), model_version=KNOWN_VERSION
    )
    percentiles = f"percentile_approx(latency_ms, array(0.5D, 0.95D), {accuracy})"
    agg_cols = to_named_columns(
        n_transactions="count(*)",
        latency_p50_ms=f"{percentiles}[0]",
        latency_p95_ms=f"{percentiles}[1]",
    )
    return current.filter(is_finite("latency_ms")).groupBy(*group_cols).agg(*agg_cols)
