"""Tests that the shared training data is split into partitions of bounded size."""

from dataclasses import replace

from paysieve.models.classifiers import _coalesce_for_training
from paysieve.operators.datasets import SplitHistory
from paysieve.sources.tables import read_history


def test_partition_size_stays_bounded_as_history_grows(spark, awkward):
    split_history = SplitHistory.prepare(read_history(spark, awkward))
    for n_train in (2_000_000, 6_000_000):
        assert (
            n_train
            / replace(split_history, n_train=n_train)
            .model_input()
            .rdd.getNumPartitions()
            <= 200_000
        )


def test_coalesces_fold_partitions_only_when_small(spark):
    df = spark.range(0, 30, 1, 30)
    assert [
        _coalesce_for_training(df, n_rows).rdd.getNumPartitions()
        for n_rows in (30_000, 4_000_000)
    ] == [2, 30]
