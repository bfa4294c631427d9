"""Tests for random splits, resampling and nearest-neighbour search."""

import math
from collections import Counter

import numpy as np
import pytest

from paysieve.operators import neighbours, splits
from paysieve.plans import sampling
from paysieve.sources.outputs import VersionedTable
from paysieve.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    make_df,
    records,
)

POINTS_SCHEMA = "row_id bigint, features array<double>, is_fraud int"


def count_labels(rows):
    return Counter(row["is_fraud"] for row in rows)


def assert_unbiased(sample, population, column):
    median = np.median([row[column] for row in population])
    expected_fraction = np.mean([row[column] < median for row in population])
    assert np.mean([row[column] < median for row in sample]) == pytest.approx(
        expected_fraction, abs=2.5 / math.sqrt(len(sample))
    )


def test_stratified_sample_has_exact_class_counts_and_is_unbiased(spark, realistic):
    population = records(
        read_table(spark, realistic, "card_transactions").where("is_fraud IN (0, 1)")
    )
    sample = collect_by_key(
        sampling.stratified_sample(spark, realistic), "row_id"
    ).values()
    n = len(population)
    assert count_labels(sample) == {
        label: round(size * (n // 5) / n)
        for label, size in count_labels(population).items()
    }
    assert_unbiased(sample, population, "row_id")


def test_stratified_split_preserves_fraud_ratio_and_is_unbiased(spark, realistic):
    usable_rows = collect_by_key(run_sql_definition("time_split", realistic), "row_id")
    assignments = collect_by_key(sampling.stratified_split(spark, realistic), "row_id")
    assert assignments.keys() == usable_rows.keys()
    for name, fraction in zip(splits.SPLITS, (0.7, 0.15, 0.15)):
        split_rows = [
            usable_rows[key]
            for key, row in assignments.items()
            if row["split_name"] == name
        ]
        assert all(
            abs(count_labels(split_rows)[label] - fraction * n) < 2
            for label, n in count_labels(usable_rows.values()).items()
        )
        for column in ("row_id", "time_s"):
            assert_unbiased(split_rows, usable_rows.values(), column)


def test_split_depends_on_seed_not_input_order(spark, awkward):
    history_df = read_table(spark, awkward, "card_transactions")

    def assign_splits(df, seed):
        return collect_by_key(splits.split_by_class(df, seed=seed).outline, "row_id")

    assert (
        assign_splits(history_df.repartition(5, "amount"), 1)
        == assign_splits(history_df, 1)
        != assign_splits(history_df, 2)
    )


@pytest.mark.parametrize("shares", [(0.0, 0.0), (0.5, 0.5), (0.9, 0.2), (-0.1, 0.3)])
def test_time_split_rejects_invalid_fractions(spark, awkward, shares):
    with pytest.raises(ValueError, match="shares"):
        sampling.time_split(spark, awkward, *shares)


def test_undersampling_keeps_all_frauds_and_ten_legitimate_rows_per_fraud(
    spark, realistic
):
    train = collect_by_key(
        [
            row
            for row in run_sql_definition("time_split", realistic)
            if row["split_name"] == "train"
        ],
        "row_id",
    )
    sample = [
        train[key]
        for key in collect_by_key(
            sampling.undersample_legitimate(spark, realistic), "row_id"
        )
    ]
    n_frauds = count_labels(train.values())[1]
    assert count_labels(sample) == {1: n_frauds, 0: 10 * n_frauds}
    assert_unbiased(sample, train.values(), "time_s")


def make_two_class_df(n_frauds, n_legitimate):
    return make_df(
        [(i, [1.0 * i], int(i < n_frauds)) for i in range(n_frauds + n_legitimate)],
        POINTS_SCHEMA,
    )


def test_smote_interpolates_between_nearest_neighbours(spark, realistic, tmp_path):
    train = collect_by_key(
        [
            row
            for row in run_sql_definition("history_features", realistic)
            if row["split_name"] == "train"
        ],
        "row_id",
    )
    neighbour_ranks = {
        (n["row_id"], n["neighbour_row_id"]): n["neighbour_no"]
        for n in run_sql_definition("fraud_neighbours", realistic)
    }
    synthetic = collect_by_key(
        sampling.smote_oversample(spark, realistic, str(tmp_path)), "synthetic_no"
    )
    class_counts = count_labels(train.values())
    assert sorted(synthetic) == list(
        range(1, class_counts[0] // 20 - class_counts[1] + 1)
    )
    for row in synthetic.values():
        parent, neighbour = (
            np.array(train[row[id_column]]["features"])
            for id_column in ("parent_row_id", "neighbour_row_id")
        )
        assert 0 <= row["gap"] < 1
        assert row["features"] == pytest.approx(
            parent + row["gap"] * (neighbour - parent), rel=1e-9, abs=1e-9
        )
    rank_counts = Counter(
        neighbour_ranks[row["parent_row_id"], row["neighbour_row_id"]]
        for row in synthetic.values()
    )
    assert [
        rank_counts[rank] / len(synthetic) for rank in range(1, 6)
    ] == pytest.approx([0.2] * 5, abs=2 / len(synthetic) ** 0.5)
    assert np.mean([row["gap"] for row in synthetic.values()]) == pytest.approx(
        0.5, abs=5 / (12 * len(synthetic)) ** 0.5
    )
    assert count_labels(
        records(VersionedTable(spark, f"{tmp_path}/resampled").read())
    ) == {0: class_counts[0], 1: class_counts[0] // 20}


def brute_force_knn(points, k):
    rows = []
    for i, point in enumerate(points):
        distances = np.sqrt(np.square(points - point).sum(axis=1))
        nearest = sorted(
            (distance, j) for j, distance in enumerate(distances.tolist()) if j != i
        )[:k]
        rows += [
            {
                "row_id": i,
                "neighbour_no": rank,
                "neighbour_row_id": j,
                "distance": distance,
            }
            for rank, (distance, j) in enumerate(nearest, 1)
        ]
    return rows


def search(points, **options):
    return neighbours.nearest_neighbours(
        make_df([(i, p, 1) for i, p in enumerate(points.tolist())], POINTS_SCHEMA),
        **options,
    )


@pytest.mark.parametrize(
    "levels", [2, 13], ids=["boxes cut again in tasks", "one step of cuts"]
)
def test_knn_is_exact_with_ties_duplicates_and_outliers(spark, monkeypatch, levels):
    monkeypatch.setattr(neighbours, "LEVELS_PER_STEP", levels)
    rng = np.random.default_rng(0)
    lattice = rng.integers(0, 5, (200, 4)) + [1e9, 0, 0, 0]
    points = rng.permutation(
        np.vstack(
            [
                lattice,
                rng.normal(size=(200, 4)) * [30, 9, 3, 1],
                np.ones((200, 4)),
                [[1e12] * 4],
            ]
        )
    )
    assert_same_rows(search(points, block_rows=8), brute_force_knn(points, 5))


def test_knn_block_probes_per_row_stay_bounded_as_input_grows(spark, monkeypatch):
    probe_counts = []
    original_search = neighbours._search
    monkeypatch.setattr(neighbours, "LEVELS_PER_STEP", 5)
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: probe_counts.append(args[1].count()) or original_search(*args),
    )
    for size in (1024, 16_384):
        search(np.random.default_rng(size).random((size, 2)), block_rows=32)
    assert probe_counts[3] / 16_384 < 1.5 * probe_counts[1] / 1024 < 2


def test_knn_distances_do_not_overflow_for_large_coordinates(spark):
    points = np.array([[1e200, 0], [3e200, 0], [4e200, 0], [0, 0], [3, 4], [np.nan, 0]])
    actual = {
        row.row_id: (row.neighbour_row_id, row.distance)
        for row in search(points, k=1).collect()
    }
    approx_distance = pytest.approx(1e200)
    assert actual == {
        0: (3, 1e200),
        1: (2, approx_distance),
        2: (1, approx_distance),
        3: (4, 5.0),
        4: (3, 5.0),
        5: (0, np.inf),
    }


@pytest.mark.parametrize("n_points", [0, 1, 2, 5])
def test_knn_returns_fewer_than_k_neighbours_for_small_inputs(spark, n_points):
    points = np.arange(2.0 * n_points).reshape(-1, 2)
    assert_same_rows(search(points), brute_force_knn(points, 5))


def test_approximate_knn_stays_within_error_bound(spark):
    points = np.random.default_rng(1).normal(size=(1500, 20)) * [200, 30, 10, *[1] * 17]
    exact_distances = np.array(
        [row["distance"] for row in brute_force_knn(points, 5)]
    ).reshape(-1, 5)
    result_pdf = (
        search(points, reach=0.5, block_rows=32)
        .orderBy("row_id", "neighbour_no")
        .toPandas()
    )
    approx_distances = result_pdf.distance.to_numpy().reshape(-1, 5)
    assert approx_distances.ravel() == pytest.approx(
        np.linalg.norm(
            points[result_pdf.row_id] - points[result_pdf.neighbour_row_id], axis=1
        )
    )
    assert (approx_distances <= 2 * exact_distances).all()
    assert np.mean(approx_distances <= exact_distances[:, -1:] * (1 + 1e-12)) >= 0.9


def test_approximate_fraud_neighbours_have_high_recall(spark, realistic):
    exact_pairs = {
        (row["row_id"], row["neighbour_row_id"])
        for row in run_sql_definition("fraud_neighbours", realistic)
    }
    approx_pairs = (
        sampling.approx_fraud_neighbours(spark, realistic)
        .select("row_id", "neighbour_row_id")
        .collect()
    )
    assert len(approx_pairs) == len(exact_pairs)
    assert len(exact_pairs.intersection(approx_pairs)) >= 0.9 * len(exact_pairs)
