"""Train, validation and test splits, calibration folds and random subsets, all of exact size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from paysieve.columns import RAW_INPUT_COLUMNS, require_columns
from paysieve.functions.draws import DEFAULT_SEED, random_key
from paysieve.functions.literals import (
    with_sql_columns,
    create_literal_df,
    to_named_columns,
)
from paysieve.functions.numeric import all_finite, finite_or, is_label
from paysieve.functions.times import epoch_micros
from paysieve.operators.selection import PositionSelector, build_segment_expr
from paysieve.runtime import materialize

SPLITS = ("train", "validation", "test")
IS_TRAIN = "split_name = 'train'"
IS_VALIDATION = "split_name = 'validation'"
IS_HELD_OUT = "split_name != 'train'"
IS_USABLE = f"{all_finite(RAW_INPUT_COLUMNS)} AND {is_label('is_fraud')}"

# Aggregate expressions for profiling a set of payments.
PROFILE_AGGS = {
    "n_rows": "count(*)",
    "n_labelled": f"count_if({is_label('is_fraud')})",
    "n_frauds": "count_if(is_fraud = 1)",
    "fraud_pct": f"try_divide(100D * count_if(is_fraud = 1), count_if({is_label('is_fraud')}))",
    "first_time_s": f"min({finite_or('time_s')})",
    "last_time_s": f"max({finite_or('time_s')})",
}

_TIME_ORDER = ("time_s", "row_id")


def filter_usable_rows(history: DataFrame) -> DataFrame:
    """Return the rows usable for training: all inputs finite, and a label of 0 or 1."""
    require_columns(history, (*RAW_INPUT_COLUMNS, "is_fraud"))
    return history.filter(IS_USABLE)


def _split_starts(validation_share: float, test_share: float) -> tuple[float, float]:
    if (
        min(validation_share, test_share) < 0
        or not 0 < validation_share + test_share < 1
    ):
        raise ValueError(
            "the validation and test shares must not be negative, "
            "and their sum must lie strictly between 0 and 1"
        )
    return 1.0 - validation_share - test_share, 1.0 - test_share


class Split(NamedTuple):
    """The usable rows of a payment history with their ``split_name``.

    Filtering for usable rows scans every column, so it is done once and materialized as the narrow
    projection ``outline``. The passes that compute split boundaries, folds and amount statistics
    then read only that projection.
    """

    payments: DataFrame
    outline: DataFrame
    rule: str


def _build_split(
    history: DataFrame,
    keys: Sequence[str],
    starts: PositionSelector,
    by: str | None = None,
) -> Split:
    usable_df = filter_usable_rows(history)
    narrow_df = materialize(
        usable_df.selectExpr("row_id", "time_s", "amount", "is_fraud")
    )
    split_expr = f"array('train', 'validation', 'test')[{build_segment_expr(narrow_df, keys, starts, by)}]"
    return Split(
        with_sql_columns(usable_df, split_name=split_expr),
        with_sql_columns(narrow_df, split_name=split_expr),
        split_expr,
    )


def split_by_time(
    history: DataFrame, validation_share: float = 0.15, test_share: float = 0.15
) -> Split:
    """Split chronologically, with the oldest rows in the train set and the newest in the test set.

    Ties in time are broken by ``row_id``, so the sizes are exact even when many rows share a timestamp.
    """
    start_fractions = _split_starts(validation_share, test_share)

    def get_start_positions(sizes: Mapping[None, int]) -> dict[None, list[int]]:
        return {
            group: [math.floor(n * fraction) for fraction in start_fractions]
            for group, n in sizes.items()
        }

    return _build_split(history, _TIME_ORDER, get_start_positions)


def split_by_class(
    history: DataFrame,
    validation_share: float = 0.15,
    test_share: float = 0.15,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Split randomly, stratified by label so that every split has the same fraud ratio."""
    start_fractions = _split_starts(validation_share, test_share)

    def get_start_positions(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [round(n * fraction) for fraction in start_fractions]
            for label, n in sizes.items()
        }

    return _build_split(
        history,
        (random_key("row_id", "split", seed), "row_id"),
        get_start_positions,
        by="is_fraud",
    )


def split_history(history: DataFrame, method: str) -> Split:
    """Split by the named method, ``time`` or ``stratified``, using the default proportions."""
    methods = {"time": split_by_time, "stratified": split_by_class}
    if method not in methods:
        raise ValueError(
            f"unknown split method {method!r}; use one of {', '.join(methods)}"
        )
    return methods[method](history)


def profile_split(history: DataFrame, split: Split) -> DataFrame:
    """Compute summary statistics for each split, for the ``unusable`` rows and for ``all`` rows."""
    split_names_expr = f"explode(array('all', IF({IS_USABLE}, {split.rule}, 'unusable'))) AS split_name"
    split_names_df = create_literal_df(
        history.sparkSession, split_name=(*SPLITS, "unusable", "all")
    )
    exploded_df = history.selectExpr("row_id", "time_s", "is_fraud", split_names_expr)
    grouped = exploded_df.unionByName(split_names_df, allowMissingColumns=True).groupBy(
        "split_name"
    )
    return grouped.agg(*to_named_columns(**{**PROFILE_AGGS, "n_rows": "count(row_id)"}))


def with_folds(train_df: DataFrame, n_folds: int = 3) -> DataFrame:
    """Add ``fold_no``, splitting each class chronologically into near-equal folds, larger ones first."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")

    def get_start_positions(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [
                fold * (n // n_folds) + min(fold, n % n_folds)
                for fold in range(1, n_folds)
            ]
            for label, n in sizes.items()
        }

    return with_sql_columns(
        train_df,
        fold_no=build_segment_expr(
            train_df, _TIME_ORDER, get_start_positions, "is_fraud"
        ),
    )


def with_later_flag(
    df: DataFrame, timestamp: str, tiebreaker: str, earlier_share: float
) -> DataFrame:
    """Add ``is_later``, which is false for the first ``earlier_share`` of the rows in time order."""
    fraction = Fraction(str(earlier_share))
    segment_expr = build_segment_expr(
        df,
        (epoch_micros(timestamp), tiebreaker),
        lambda sizes: {group: [math.floor(n * fraction)] for group, n in sizes.items()},
    )
    return with_sql_columns(df, is_later=f"{segment_expr} = 1")
