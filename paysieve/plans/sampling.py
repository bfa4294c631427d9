"""Jobs that split, sample and rebalance the labelled transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.draws import DEFAULT_SEED
from paysieve.functions.literals import with_sql_columns, to_named_columns
from paysieve.operators import resampling, splits
from paysieve.operators.datasets import SplitHistory
from paysieve.operators.neighbours import nearest_neighbours
from paysieve.operators.splits import IS_TRAIN
from paysieve.runtime import materialize, new_scratch_path
from paysieve.sources.outputs import publish
from paysieve.sources.tables import read_history


def _read_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_by_time(read_history(spark, data_dir)).outline.filter(IS_TRAIN)


def time_split(
    spark: SparkSession,
    data_dir: str,
    validation_share: float = 0.15,
    test_share: float = 0.15,
) -> DataFrame:
    """Split the usable history chronologically into train, validation and test sets to avoid data leakage."""
    split = splits.split_by_time(
        read_history(spark, data_dir), validation_share, test_share
    )
    return split.outline.select("row_id", "time_s", "is_fraud", "split_name")


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, fraud rate and time range of each time split, the unusable rows and the full history."""
    history_df = read_history(spark, data_dir)
    return splits.profile_split(history_df, splits.split_by_time(history_df))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    validation_share: float = 0.15,
    test_share: float = 0.15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the usable history into train, validation and test sets, stratified by fraud label."""
    split = splits.split_by_class(
        read_history(spark, data_dir), validation_share, test_share, seed
    )
    return split.outline.select("row_id", "is_fraud", "split_name")


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` labelled rows (20% by default), preserving the history's fraud rate."""
    history_df = read_history(spark, data_dir, required=["is_fraud"])
    sample_df = resampling.sample_by_class(
        history_df, size, 0.2 if size is None else None, seed
    )
    return sample_df.select("row_id", "time_s", "amount", "is_fraud")


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Assign the training rows to contiguous calibration folds, stratified by fraud label."""
    return splits.with_folds(_read_train_rows(spark, data_dir), folds).select(
        "row_id", "is_fraud", "fold_no"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights, so fraud and legitimate training rows have equal total weight."""
    class_counts_df = (
        _read_train_rows(spark, data_dir)
        .groupBy("is_fraud")
        .agg(*to_named_columns(n_rows="count(*)"))
    )
    return with_sql_columns(
        class_counts_df,
        class_weight="sum(n_rows) OVER () / (count(*) OVER () * n_rows)",
    )


def undersample_legitimate(
    spark: SparkSession,
    data_dir: str,
    fraud_ratio: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly undersample legitimate training rows (ten per fraud by default), keeping all fraud rows."""
    undersampled_df = resampling.undersample(
        _read_train_rows(spark, data_dir), fraud_ratio, seed
    )
    return undersampled_df.select("row_id", "time_s", "is_fraud")


def fraud_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, reach: float = 1.0
) -> DataFrame:
    """Find each training fraud's exact k nearest neighbours among the others, using all features unscaled."""
    dataset = SplitHistory.prepare(read_history(spark, data_dir))
    return nearest_neighbours(
        materialize(dataset.feature_arrays(f"{IS_TRAIN} AND is_fraud = 1")), k, reach
    )


def approx_fraud_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, reach: float = 0.5
) -> DataFrame:
    """Find each training fraud's approximate nearest neighbours using a reduced search radius."""
    return fraud_neighbours(spark, data_dir, k, reach)


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraud_ratio: float = 0.05,
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample fraud rows with SMOTE, by default up to one fraud per twenty legitimate rows.

    Writes all training rows plus the synthetic rows to ``resampled`` and returns only the synthetic rows.
    """
    dataset = SplitHistory.prepare(read_history(spark, data_dir))
    train_df = dataset.feature_arrays(IS_TRAIN)
    class_counts = resampling.class_sizes(dataset.outline.filter(IS_TRAIN))
    synthetic_df = materialize(
        resampling.synthesize_frauds(train_df, class_counts, fraud_ratio, k, seed)
    )
    output_dir = output_dir or new_scratch_path(spark, "oversample")
    publish(resampling.oversampled(train_df, synthetic_df), f"{output_dir}/resampled")
    return synthetic_df
