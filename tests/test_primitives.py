"""Tests comparing order statistics, running totals and skew-resistant joins with brute-force results."""

from math import inf, nan

import numpy as np
import pytest

from paysieve.operators import keyed, selection
from paysieve.operators.running import running_totals, with_row_number
from paysieve.sources.tables import read_table
from tests.support import assert_same_rows, make_df, records

QUANTILES = (0.0, 0.005, 0.3, 0.5, 0.95, 1.0)


@pytest.fixture(params=[4, selection.CELLS_PER_PASS], ids=["many passes", "few passes"])
def cells_per_pass(request, monkeypatch):
    monkeypatch.setattr(selection, "CELLS_PER_PASS", request.param)


def test_quantiles_are_exact_for_any_distribution(spark, cells_per_pass):
    rng = np.random.default_rng(0)
    groups = {
        "crowded": 5 + rng.random(500) * 1e-9,
        "tied": rng.choice([-0.0, 0.0, 0.0, 1e-5, 7.0], 500),
        "wide": rng.normal(size=500) * 10.0 ** rng.integers(-5, 300, 500),
        "single": np.array([3.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), nan, inf, None]
    ]
    actual = selection.exact_quantiles(
        make_df([*rows, ("none", nan)], "g string, x double"), "x", QUANTILES, by="g"
    )
    assert actual == {
        name: pytest.approx(np.quantile(x, QUANTILES), rel=1e-13, abs=0)
        for name, x in groups.items()
    }


def test_ties_are_broken_by_ids_beyond_double_precision(spark, cells_per_pass):
    ids = [-(2**63), 2**63 - 1, *(2**62 + i for i in range(300))]
    rows = [(float(i % 7 == 0), row_id) for i, row_id in enumerate(ids, 1)]
    ranks = [0, 1, 100, 258, 259, 301, 302]
    actual = selection.order_statistics(
        make_df(rows, "t double, id bigint"), ["t", "id"], lambda _: {None: ranks}
    )
    assert actual == {None: (302, {rank: sorted(rows)[rank] for rank in ranks[:-1]})}


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_with_nested_and_null_groups(spark, descending):
    rng = np.random.default_rng(1)
    rows = [
        {
            "g": [None, "a", "a", "b"][i % 4],
            "h": i % 3,
            "x": float(rng.integers(60)),
            "m": i,
            "n": i % 5,
        }
        for i in range(300)
    ]
    sign = -1 if descending else 1

    def compute_totals(row, measure, group_cols):
        group_rows = [
            other
            for other in rows
            if all(other[name] == row[name] for name in group_cols)
        ]
        return (
            sum(
                other[measure]
                for other in group_rows
                if sign * other["x"] < sign * row["x"]
            ),
            sum(
                other[measure]
                for other in group_rows
                if sign * other["x"] <= sign * row["x"]
            ),
            sum(other[measure] for other in group_rows),
        )

    measures = {"m": ["g"], "n": ["g", "h"]}
    df = make_df(rows, "g string, h int, x double, m bigint, n bigint")
    actual = records(running_totals(df, "x", measures, descending, ties=True))
    assert sorted(row["m"] for row in actual) == list(range(300))
    for row in actual:
        for measure, group_cols in measures.items():
            assert tuple(
                row[f"{measure}_{suffix}"] for suffix in ("before", "so_far", "total")
            ) == compute_totals(row, measure, group_cols)


def test_row_numbering_spreads_skewed_group_across_partitions(spark):
    numbered_df = with_row_number(
        spark.range(40_000).selectExpr("'hot' AS g", "id"), "place", "id", ["g"]
    )
    checks_df = numbered_df.selectExpr(
        "spark_partition_id() AS task", "place = id + 1 AS is_right"
    )
    partition_counts = checks_df.groupBy("task", "is_right").count().collect()
    assert all(row.is_right for row in partition_counts)
    assert (
        len(partition_counts) == 4
        and max(row["count"] for row in partition_counts) < 20_000
    )


@pytest.mark.parametrize(
    "limit", [0, keyed.MAX_BROADCAST_ROWS], ids=["salted", "broadcast"]
)
def test_left_lookup_join_preserves_all_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", limit)
    lookup = {"hot": "H", "rare": "R", "unused": "U"}
    rows = [
        {"k": key, "id": i}
        for i, key in enumerate(["hot"] * 50 + ["rare", "unknown", None])
    ]
    joined_df = keyed.lookup_join(
        make_df(rows, "k string, id int"),
        make_df(lookup.items(), "k string, name string"),
        ["k"],
        "id",
        "left",
    )
    assert_same_rows(joined_df, [{**row, "name": lookup.get(row["k"])} for row in rows])


def test_latest_per_key_takes_all_columns_from_same_row(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("a", None, 99, "unordered"),
    ]
    latest_df = keyed.latest_per_key(
        make_df(rows, "k string, t int, id int, v string"), ["k"], ["t", "id"]
    )
    assert [tuple(row) for row in latest_df.collect()] == [("a", 2, 2, None)]
