"""Tests for feature order and edge cases. Feature values are checked against the SQL definitions."""

import pyarrow.parquet as pq
import pytest

from paysieve.operators.features import FEATURES, AmountStats, add_features
from tests.support import make_df


def test_feature_order_matches_catalog(realistic):
    catalog = pq.read_table(f"{realistic}/feature_catalog.parquet").sort_by(
        "feature_no"
    )
    assert list(FEATURES) == catalog["feature"].to_pylist()


def test_degenerate_amount_stats_do_not_cause_division_by_zero(spark):
    row = add_features(
        make_df([(2.0,)], "amount double"), AmountStats(mean=-1.0, median=0.0, iqr=0.0)
    ).first()
    assert (
        row.amount_to_mean_ratio,
        row.amount_to_median_ratio,
        row.amount_robust_scaled,
    ) == (2e4, 2e4, 2.0)
