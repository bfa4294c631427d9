"""Jobs that load labelled transactions from CSV files into typed tables and export them back to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.literals import to_named_columns
from paysieve.operators.splits import PROFILE_AGGS
from paysieve.runtime import run_concurrently, new_scratch_path
from paysieve.sources import csv_exports
from paysieve.sources.outputs import publish, publish_documents
from paysieve.sources.tables import read_table, write_history


def load_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Load the CSV exports at ``data_dir`` into a typed table and quarantine malformed records.

    Overwrites ``transactions``, ``quarantine`` (file, reason and line) and ``report`` (row count, fraud count
    and fraud rate) in the output directory, and returns the transactions. If ``history_dir`` is set, also
    overwrites the ``card_transactions`` table in that data directory for use by the training jobs.
    """
    output_dir = output_dir or new_scratch_path(spark, "load")
    transactions_df, quarantine_df = csv_exports.read_exports(spark, data_dir)
    published_df, _, profile = run_concurrently(
        lambda: publish(transactions_df, f"{output_dir}/transactions"),
        lambda: publish(quarantine_df, f"{output_dir}/quarantine"),
        transactions_df.agg(*to_named_columns(**PROFILE_AGGS)).first,
    )
    publish_documents(spark, f"{output_dir}/report", profile=profile.asDict())
    if history_dir:
        write_history(published_df, history_dir)
    return published_df


def load_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the CSV files archived in ``export_lines`` and load them."""
    restored_dir = new_scratch_path(spark, "exports")
    csv_exports.restore_files(read_table(spark, data_dir, "export_lines"), restored_dir)
    return load_csv_exports(spark, restored_dir, output_dir)


def export_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the transaction history to CSV, overwriting any previous export, and read it back."""
    export_dir = f"{output_dir or new_scratch_path(spark, 'export')}/transactions_csv"
    csv_exports.write_history_export(
        read_table(spark, data_dir, "card_transactions"), export_dir
    )
    return csv_exports.read_history_export(spark, export_dir)
