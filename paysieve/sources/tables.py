"""Input tables and their declared schemas. Each is stored as ``<name>.parquet`` in one data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from paysieve.columns import (
    RAW_INPUT_COLUMNS,
    double_columns_ddl,
    missing_columns,
    require_columns,
)

SCHEMAS = {
    "card_transactions": f"row_id bigint, account_id bigint, {double_columns_ddl(RAW_INPUT_COLUMNS)}, is_fraud int",
    "export_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "request_messages": "message_id bigint, account_id bigint, sent_at timestamp_ntz, payload string",
    "audit_writes": """
        write_id bigint, transaction_id string, logged_at timestamp_ntz, amount double,
        risk_score double, decision string, supervised_prob double, anomaly_score double,
        model_version string, latency_ms double, top_reason string""",
    "label_feedback": """
        feedback_id bigint, transaction_id string, reported_at timestamp_ntz,
        ground_truth_label int""",
    "holdout_scores": """
        case_id bigint, is_fraud int, p_logistic double, p_forest double, p_boosted_a double,
        p_boosted_b double, p_calibrated double, anomaly_raw double""",
    "feature_catalog": "feature string, feature_no int, description string",
    "model_releases": """
        model_version string, classifier_kind string, amount_mean double, amount_median double,
        amount_iqr double, path_norm double, anomaly_low double, anomaly_high double""",
    "model_folds": """
        fold_key string, model_version string, fold_no int, intercept double,
        centers array<double>, spreads array<double>, weights array<double>,
        knot_margins array<double>, knot_probs array<double>""",
    "model_trees": """
        tree_key string, model_version string, tree_kind string, fold_no int, tree_no int,
        split_feature array<int>, split_at array<double>, left_node array<int>,
        right_node array<int>, leaf_value array<double>, node_rows array<int>""",
    "policy_scenarios": """
        scenario string, review_threshold double, decline_threshold double,
        supervised_weight double, anomaly_weight double, fp_cost double, fn_cost double""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in the data directory, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def write_history(payments_df: DataFrame, data_dir: str) -> None:
    """Create the history table from labelled payments, with a generated ``row_id`` and a null ``account_id``."""
    id_exprs = ("monotonically_increasing_id() AS row_id", "bigint(NULL) AS account_id")
    payments_df.selectExpr(*id_exprs, *RAW_INPUT_COLUMNS, "is_fraud").write.parquet(
        table_path(data_dir, "card_transactions")
    )


def read_history(
    spark: SparkSession,
    data_dir: str,
    required: Iterable[str] = ("row_id", *RAW_INPUT_COLUMNS, "is_fraud"),
) -> DataFrame:
    """Read the labelled history, keeping only the declared columns that exist in its files.

    With a declared schema alone, a missing column would be read as nulls and make every row unusable,
    so a missing required column raises an error here.
    """
    stored_df = spark.read.parquet(table_path(data_dir, "card_transactions"))
    require_columns(stored_df, required)
    history_df = read_table(spark, data_dir, "card_transactions")
    return history_df.drop(*missing_columns(stored_df, history_df.columns))
