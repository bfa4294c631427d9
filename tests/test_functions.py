"""Tests for row-level SQL expressions and policy settings."""

from datetime import date, datetime, timezone
from math import inf, nan

import numpy as np
import pytest

from paysieve.functions import numeric, times
from paysieve.functions.literals import double, double_array, text
from paysieve.models.serving import with_decision
from paysieve.settings import POLICY_VARIABLES, Policy
from tests.support import make_df


def evaluate_sql_expr(sql, values, data_type="double"):
    return (
        make_df([(value,) for value in values], f"x {data_type}")
        .selectExpr(sql)
        .toArrow()[0]
        .to_pylist()
    )


def test_literals_round_trip_exactly(spark):
    numbers = [0.1, -2.5e-320, 1.7976931348623157e308, inf, -inf]
    strings = ["", "plain", "it's", 'a"b\\n', "${spark.app.name}", "é🧾\n"]
    row = (
        spark.range(1)
        .selectExpr(double_array(numbers), *map(double, numbers), *map(text, strings))
        .first()
    )
    assert list(row) == [numbers, *numbers, *strings]


@pytest.mark.parametrize("digits", [0, 2, 4, 9])
def test_round_exact_matches_python_round(spark, digits):
    rng = np.random.default_rng(digits)
    midpoints = (rng.integers(-(10**6), 10**6, 3000) + 0.5) / 10**digits
    values = [
        0.175,
        0.125,
        2.675,
        0.0,
        1e300,
        *midpoints.tolist(),
        *rng.normal(0, 50, 1000).tolist(),
    ]
    assert evaluate_sql_expr(numeric.round_exact("x", digits), values) == [
        round(value, digits) for value in values
    ]


def test_numeric_helpers_handle_non_finite_null_and_out_of_range_values(spark):
    values = [0.5, -1e308, nan, inf, -inf, None]
    assert evaluate_sql_expr(numeric.is_finite("x"), values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate_sql_expr(numeric.all_finite(["x", "1e308D"]), values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate_sql_expr(numeric.is_probability("x"), values) == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]
    assert evaluate_sql_expr(numeric.clip("x"), [-1.0, 0.5, 2.0, None]) == [
        0.0,
        0.5,
        1.0,
        None,
    ]


@pytest.mark.parametrize("n_edges", [0, 1, 5, 64, 65, 1024])
def test_count_at_most_matches_numpy_searchsorted(spark, n_edges):
    edges = [float(i // 2) for i in range(n_edges)]
    values = [i / 2 for i in range(-2, n_edges + 2)]
    assert (
        evaluate_sql_expr(numeric.count_at_most(edges, "x"), values)
        == np.searchsorted(edges, values, "right").tolist()
    )


@pytest.mark.parametrize("n_knots", [1, 2, 7, 64])
def test_interpolate_matches_numpy_interp(spark, n_knots):
    rng = np.random.default_rng(n_knots)
    xs = np.sort(rng.normal(size=n_knots))
    ys = np.sort(rng.random(n_knots))
    values = [*xs.tolist(), *rng.normal(0, 2, 100).tolist(), inf, -inf]
    actual = evaluate_sql_expr(numeric.interpolate("x", xs, ys), [*values, None])
    assert actual == pytest.approx([*np.interp(values, xs, ys), None], abs=1e-14)


def test_time_functions_ignore_session_time_zone(spark):
    new_york_dst_gap = datetime(2031, 3, 9, 2, 30, 0, 7)

    def evaluate(sql):
        return evaluate_sql_expr(sql, [new_york_dst_gap], "timestamp_ntz")[0]

    assert evaluate(times.truncate_to_window("x")) == datetime(2031, 3, 9, 2)
    assert evaluate(times.truncate_to_window("x", "6")) == datetime(2031, 3, 9)
    assert evaluate(times.truncate_to_week("x")) == date(2031, 3, 3)
    assert (
        evaluate(times.epoch_micros("x"))
        == int(new_york_dst_gap.replace(tzinfo=timezone.utc).timestamp()) * 10**6 + 7
    )
    assert (
        evaluate(times.to_utc(f"timestamp_micros({times.epoch_micros('x')})"))
        == new_york_dst_gap
    )


def test_decision_combines_supervised_and_anomaly_scores(spark):
    scores_df = make_df(
        [(0.10, 0.10), (0.45, 0.40), (0.90, 0.80)],
        "supervised_probability double, anomaly_score double",
    )
    rows = with_decision(scores_df, Policy()).collect()
    assert [row.decision for row in rows] == ["APPROVE", "REVIEW", "DECLINE"]
    assert [row.risk for row in rows] == pytest.approx([0.10, 0.44, 0.88])


def test_risk_equal_to_threshold_gets_stricter_decision(spark):
    scores_df = make_df(
        [(0.30, 0.0), (0.65, 0.0)],
        "supervised_probability double, anomaly_score double",
    )
    rows = with_decision(
        scores_df, Policy(supervised_weight=5, anomaly_weight=0)
    ).collect()
    assert [row.decision for row in rows] == ["REVIEW", "DECLINE"]


def test_policy_precedence_is_arguments_then_env_vars_then_defaults(monkeypatch):
    for env_var in POLICY_VARIABLES.values():
        monkeypatch.delenv(env_var, raising=False)
    monkeypatch.setenv("REVIEW_THRESHOLD", "0.1")
    monkeypatch.setenv("FRAUD_THRESHOLD", "0.9")
    assert Policy.resolve(review_threshold=0.0, anomaly_weight=None) == Policy(
        0.0, 0.9, 0.8, 0.2
    )


@pytest.mark.parametrize(
    "given, used", [((3, 1), (0.75, 0.25)), ((0, 0), (0, 0)), ((1, -2), (1, -2))]
)
def test_weights_are_normalized_only_if_sum_is_positive(given, used):
    assert Policy(0.3, 0.65, *given).weights == used
