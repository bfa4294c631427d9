"""The history made ready for models: split, with features learned from the train split only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from paysieve.operators.features import (
    AmountStats,
    add_features,
    summarize_amounts,
    with_feature_array,
)
from paysieve.operators.splits import IS_TRAIN, split_history
from paysieve.runtime import materialize, repartition_if_small, task_count

_TRAIN_ROWS_PER_TASK = (4_000, 200_000)


@dataclass(frozen=True)
class SplitHistory:
    """The usable payments with their ``split_name``, and the amount figures of the train split."""

    payments: DataFrame
    outline: DataFrame
    amount_figures: AmountStats
    n_train: int

    @classmethod
    def prepare(cls, history: DataFrame, method: str = "time") -> SplitHistory:
        """Find the split borders and the amount figures. No payment is shuffled for either."""
        split = split_history(history, method)
        amounts = summarize_amounts(split.outline.filter(IS_TRAIN))
        return cls(split.payments, split.outline, amounts.figures, amounts.n_rows)

    def feature_columns(self) -> DataFrame:
        """The payments with one column per derived feature."""
        return add_features(repartition_if_small(self.payments), self.amount_figures)

    def feature_arrays(self, condition: str = "true") -> DataFrame:
        """Id, time, split and label of the payments that meet a condition, and their ``features``."""
        return self._with_arrays(repartition_if_small(self.payments.filter(condition)))

    def model_input(self, condition: str = "true") -> DataFrame:
        """The same rows, materialized once for the many passes of all fits.

        Partition and place follow from ``row_id`` alone, so a fit's random draws repeat exactly and
        cannot depend on any held-out value. Each pass is a job, so small inputs get few tasks.
        """
        tasks = task_count(self.n_train, *_TRAIN_ROWS_PER_TASK)
        dealt = (
            self.payments.filter(condition)
            .repartition(tasks, "row_id")
            .sortWithinPartitions("row_id")
        )
        return materialize(self._with_arrays(dealt))

    def _with_arrays(self, payments: DataFrame) -> DataFrame:
        featured = with_feature_array(payments, self.amount_figures)
        return featured.selectExpr(
            "row_id", "time_s", "split_name", "is_fraud", "features"
        )
