"""Jobs that maintain the audit table and build operational reports for the scoring service.

Reports read the audit table written by a scoring job at ``audit_dir`` or, by default, ``audit_writes``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.literals import text
from paysieve.functions.stability import BinningConfig
from paysieve.operators import audit, feedback
from paysieve.plans.scoring import score_requests
from paysieve.runtime import map_concurrently, materialize, new_scratch_path
from paysieve.settings import Policy
from paysieve.sources.audit_log import AuditLog, read_latest_records
from paysieve.sources.outputs import VersionedOutput
from paysieve.sources.releases import LIVE_RELEASE
from paysieve.sources.tables import read_table

RECENT_COLUMNS = ("amount", "risk_score", "decision", "latency_ms", "top_reason")
RECENT_ROWS = 15


def _select_recent(current: DataFrame, count: int = RECENT_ROWS) -> DataFrame:
    return audit.get_most_recent(current, count).select(
        "recency", "transaction_id", *RECENT_COLUMNS
    )


def audit_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all audit writes into ``audit`` and return the table, with one row per transaction."""
    audit_log = AuditLog(
        spark, f"{output_dir or new_scratch_path(spark, 'upsert')}/audit"
    )
    audit_log.apply_writes(read_table(spark, data_dir, "audit_writes"))
    return audit_log.read()


def audit_daily_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the audit writes into ``audit`` one day at a time and return per-day merge statistics.

    Days that have already been merged are skipped unless their writes have changed.
    """
    audit_log = AuditLog(
        spark, f"{output_dir or new_scratch_path(spark, 'merge')}/audit"
    )
    return audit_log.merge_days(read_table(spark, data_dir, "audit_writes"))


def operations_summary(
    spark: SparkSession, data_dir: str, audit_dir: str | None = None
) -> DataFrame:
    """Return volume, decision rates, mean risk, exact latency percentiles and the last ten transactions."""
    latest_df = read_latest_records(
        spark, data_dir, audit_dir, "risk_score", "decision", "latency_ms"
    )
    return audit.operating_summary(materialize(latest_df))


def service_metrics(
    spark: SparkSession, data_dir: str, audit_dir: str | None = None
) -> DataFrame:
    """Return the service KPIs: decision counts and rates, mean risk and mean latency."""
    latest_df = read_latest_records(
        spark, data_dir, audit_dir, "risk_score", "decision", "latency_ms"
    )
    return audit.compute_summary_metrics(latest_df)


def recent_transactions(
    spark: SparkSession,
    data_dir: str,
    count: int = RECENT_ROWS,
    audit_dir: str | None = None,
) -> DataFrame:
    """Return the most recently scored transactions, newest first."""
    return _select_recent(
        read_latest_records(spark, data_dir, audit_dir, *RECENT_COLUMNS), count
    )


def risk_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20, audit_dir: str | None = None
) -> DataFrame:
    """Compute an equal-width histogram of the logged risk scores."""
    scores_df = read_latest_records(spark, data_dir, audit_dir, "risk_score").select(
        "risk_score"
    )
    return audit.risk_distribution(materialize(scores_df), bins)


def decision_breakdown(
    spark: SparkSession, data_dir: str, audit_dir: str | None = None
) -> DataFrame:
    """Return the count and share of each decision in the audit log, including unexpected values."""
    return audit.decision_shares(
        read_latest_records(spark, data_dir, audit_dir, "decision")
    )


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, audit_dir: str | None = None
) -> DataFrame:
    """Estimate p50 and p95 scoring latency per day and model using mergeable sketches."""
    return audit.daily_latency(
        read_latest_records(spark, data_dir, audit_dir, "model_version", "latency_ms")
    )


def _unpivot_exprs(names: Sequence[str]) -> list[str]:
    stack_args = ", ".join(f"{text(name)}, double({name})" for name in names)
    return [f"stack({len(names)}, {stack_args}) AS (item, figure)"]


# SQL expressions that convert each dashboard panel to long format: (item, figure).
_PANEL_ITEMS = {
    "kpi": _unpivot_exprs(audit.SUMMARY_METRICS),
    "decision": ["decision AS item", "double(n_transactions) AS figure"],
    "histogram": ["string(bin_no) AS item", "double(n_transactions) AS figure"],
    "recent": ["transaction_id AS item", "risk_score AS figure"],
    "drift": _unpivot_exprs(["psi", "ks_statistic"]),
    "cohort": _unpivot_exprs(feedback.COHORT_METRICS),
}


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    audit_dir: str | None = None,
    binning: BinningConfig = BinningConfig(),
    cohort: bool = False,
) -> DataFrame:
    """Rebuild the five monitoring dashboard panels from a single snapshot of the audit log.

    ``cohort`` adds a sixth panel that evaluates the logged scores against delayed labels. Panels are written as
    tables in one version of ``dashboard``, so they are replaced atomically. Returns their metrics in long format.
    """
    latest_df = materialize(
        read_latest_records(spark, data_dir, audit_dir, *RECENT_COLUMNS)
    )
    history_df = read_table(spark, data_dir, "card_transactions")
    panel_builders = {
        "kpi": audit.operating_summary,
        "decision": audit.decision_shares,
        "histogram": audit.risk_distribution,
        "recent": _select_recent,
        "drift": lambda df: audit.logged_amount_drift(history_df, df, binning),
    }
    if cohort:
        feedback_df = read_table(spark, data_dir, "label_feedback")
        panel_builders["cohort"] = lambda df: feedback.compute_cohort_metrics(
            feedback.labelled_cohort(df, feedback_df), df.count()
        )
    dashboard = VersionedOutput(
        spark, f"{output_dir or new_scratch_path(spark, 'monitoring')}/dashboard"
    )
    with dashboard.writing() as version_dir:

        def refresh_panel(name: str) -> DataFrame:
            panel_df = panel_builders[name](latest_df)
            panel_df.write.parquet(f"{version_dir}/{name}")
            written_df = spark.read.schema(panel_df.schema).parquet(
                f"{version_dir}/{name}"
            )
            return written_df.selectExpr(f"{text(name)} AS panel", *_PANEL_ITEMS[name])

        panel_dfs = map_concurrently(refresh_panel, panel_builders)
    return reduce(DataFrame.unionByName, panel_dfs)


def score_then_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str = LIVE_RELEASE,
    policy: Policy | None = None,
    binning: BinningConfig = BinningConfig(),
) -> DataFrame:
    """Score the requests, log them to ``audit`` and refresh all six ``dashboard`` panels from that table.

    Returns the dashboard metrics, excluding latencies and recent transactions, which depend on wall-clock time.
    """
    output_dir = output_dir or new_scratch_path(spark, "scoring")
    score_requests(spark, data_dir, output_dir, release, policy)
    metrics_df = dashboard_refresh(
        spark, data_dir, output_dir, f"{output_dir}/audit", binning, cohort=True
    )
    return metrics_df.filter(
        "panel != 'recent' AND NOT (panel = 'kpi' AND startswith(item, 'latency'))"
    )
