"""Jobs that measure feature and score drift against a reference distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.columns import PCA_COLUMNS
from paysieve.functions.exact_ks import with_exact_p_values
from paysieve.functions.literals import (
    with_sql_columns,
    double,
    create_literal_df,
    to_named_columns,
)
from paysieve.functions.numeric import is_finite
from paysieve.functions.stability import SIGNIFICANCE_LEVEL, BinningConfig
from paysieve.functions.times import truncate_to_day, truncate_to_week
from paysieve.operators import drift
from paysieve.operators.audit import KNOWN_VERSION, logged_amount_drift
from paysieve.operators.drift import TRACKED_FEATURES
from paysieve.operators.keyed import lookup_join
from paysieve.operators.splits import IS_HELD_OUT, IS_TRAIN, split_by_time
from paysieve.runtime import materialize, new_scratch_path, repartition_if_small
from paysieve.sources.audit_log import read_latest_records
from paysieve.sources.outputs import publish
from paysieve.sources.requests import read_requests
from paysieve.sources.tables import read_history, read_table

DRIFT_FEATURES = ("amount", *PCA_COLUMNS)


def _read_history_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_history(spark, data_dir, required=()), read_requests(spark, data_dir)


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = TRACKED_FEATURES,
    binning: BinningConfig = BinningConfig(),
) -> DataFrame:
    """Write ``drift_report``: population stability index (PSI), KS test and status per tracked feature.

    Live requests are compared with the full history. Features missing from either dataset are
    skipped. The p-value is exact when neither sample has more than 10,000 values.
    """
    report_df = with_exact_p_values(
        drift.feature_drift(
            *_read_history_and_requests(spark, data_dir), features, binning
        )
    )
    return publish(
        report_df, f"{output_dir or new_scratch_path(spark, 'drift')}/drift_report"
    )


def psi_bins(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = TRACKED_FEATURES,
    binning: BinningConfig = BinningConfig(),
) -> DataFrame:
    """Break the PSI down by bin to show where in its range a feature has drifted."""
    return drift.psi_by_bin(
        *_read_history_and_requests(spark, data_dir), features, binning
    )


def daily_drift(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = TRACKED_FEATURES,
    binning: BinningConfig = BinningConfig(),
) -> DataFrame:
    """Compare each day of live requests with the history to find when drift began."""
    history_df, requests_df = _read_history_and_requests(spark, data_dir)
    dated_requests_df = with_sql_columns(
        requests_df, sent_date=truncate_to_day("sent_at")
    )
    report_df = drift.feature_drift(
        history_df, dated_requests_df, features, binning, periods=["sent_date"]
    )
    return with_sql_columns(
        report_df, significant=f"ks_p_value < {double(SIGNIFICANCE_LEVEL)}"
    )


def approx_drift_screen(
    spark: SparkSession, data_dir: str, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Run a cheap drift check on all raw inputs, using sketches instead of exact ranks."""
    history_df, requests_df = _read_history_and_requests(spark, data_dir)
    common_features = drift.get_common_features(features, history_df, requests_df)
    return drift.screen_drift(
        repartition_if_small(history_df.select(common_features)),
        materialize(requests_df.select(common_features)),
        common_features,
    )


def split_drift(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = DRIFT_FEATURES,
    binning: BinningConfig = BinningConfig(),
) -> DataFrame:
    """Measure the drift of every raw input in the validation and test splits against the train split."""
    split_df = repartition_if_small(
        split_by_time(read_history(spark, data_dir)).payments.selectExpr(
            "split_name", *features
        )
    )
    holdout_splits_df = create_literal_df(spark, split_name=["validation", "test"])
    train_and_holdout = split_df.filter(IS_TRAIN), split_df.filter(IS_HELD_OUT)
    return drift.feature_drift(
        *train_and_holdout,
        features,
        binning,
        periods=["split_name"],
        expected=holdout_splits_df,
    )


def audit_amount_drift(
    spark: SparkSession,
    data_dir: str,
    audit_dir: str | None = None,
    binning: BinningConfig = BinningConfig(),
) -> DataFrame:
    """Compare the distribution of amounts in the audit log with that of the history."""
    latest_df = read_latest_records(spark, data_dir, audit_dir, "amount")
    history_df = read_table(spark, data_dir, "card_transactions")
    return logged_amount_drift(
        history_df, materialize(latest_df.select("amount")), binning
    )


def risk_score_drift(
    spark: SparkSession,
    data_dir: str,
    audit_dir: str | None = None,
    binning: BinningConfig = BinningConfig(),
) -> DataFrame:
    """Compare each model's weekly risk scores with its first week to detect drift before labels arrive."""
    latest_df = read_latest_records(
        spark, data_dir, audit_dir, "risk_score", "model_version"
    )
    columns = to_named_columns(
        model_version=KNOWN_VERSION,
        week_start=truncate_to_week("logged_at"),
        value="risk_score",
    )
    scores_df = materialize(
        latest_df.filter(is_finite("risk_score")).select("write_id", *columns)
    )
    first_weeks_df = scores_df.groupBy("model_version").agg(
        *to_named_columns(first_week="min(week_start)")
    )
    joined_df = lookup_join(
        scores_df, materialize(first_weeks_df), ["model_version"], spread_by="write_id"
    )
    report_df = drift.compare_distributions(
        joined_df.filter("week_start = first_week").select("model_version", "value"),
        joined_df.filter("week_start > first_week").select(
            "model_version", "week_start", "value"
        ),
        series=["model_version"],
        periods=["week_start"],
        binning=binning,
    )
    return report_df.select(
        "model_version",
        *(name for name in report_df.columns if name != "model_version"),
    )
