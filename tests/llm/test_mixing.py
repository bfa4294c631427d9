"""Test weighted source targets, exact and unbiased shard assignment, and deterministic mixing."""

import math
from collections import Counter, defaultdict

import pytest

from paysieve.llm.mixing import (
    MixConfig,
    mix_sources,
    compute_source_targets,
    compute_document_sizes,
)
from paysieve.llm.queries import assign_round_robin_weights, source_mix
from paysieve.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.llm.corpora import get_physical_plan, split
from tests.support import make_df

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
SMALL_RECIPE = MixConfig(block_words=40, shard_blocks=16)


@pytest.fixture(scope="module")
def rows():
    """Return rows for a dominant source, a tiny one that hits the epoch cap, one with no words, and edge cases."""
    sources = ["big"] * 300 + ["Small"] * 4 + ["é"] * 60 + [None] * 50 + [""] * 40
    regular_rows = [
        (doc_id, "w " * (1 + doc_id % 23), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (None, "no id", "big"),
        (900, None, "big"),
        (901, " ", "void"),
        (902, "long " * 3000, "big"),
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        *[regular_rows[310]] * 30,
        (5, "same id", "é"),
    ]


def collect_source_targets(spark, source_sizes, weights, config=MixConfig()):
    doc_sizes_df = compute_document_sizes(
        make_df(
            [(1, "w " * size, source) for source, size in source_sizes.items()],
            SOURCE_DOCUMENTS_SCHEMA,
        )
    )
    return {
        row.source: row.target
        for row in compute_source_targets(
            doc_sizes_df, make_df(weights, WEIGHTS_SCHEMA), config
        ).collect()
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    targets = collect_source_targets(
        spark,
        {"a": 10, "b": 90, "c": 400, None: 500},
        [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0)],
    )
    assert targets == pytest.approx({"a": 30, "b": 270, "c": 350, None: 350})


def test_targets_are_zero_for_unweighted_sources_and_capped_at_max_epochs(spark):
    weights = [("a", 1.0), ("b", None), ("c", math.nan), ("absent", 9.0)]
    assert collect_source_targets(
        spark, {"a": 10, "b": 50, "c": 5}, weights, MixConfig(max_epochs=2)
    ) == {"a": 20, "b": 0, "c": 0}


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark, rows):
    weights = dict(
        assign_round_robin_weights(make_df(rows, SOURCE_DOCUMENTS_SCHEMA)).collect()
    )
    assert weights == {"": 5, "Small": 2, "big": 1, "void": 5, "é": 2, None: 1}


def test_each_source_is_within_half_a_document_of_its_target(spark, rows, tmp_path):
    make_df(rows, SOURCE_DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, str(tmp_path), SMALL_RECIPE).collect():
        rows_by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(len(split(row[1])) for row in rows))
    for source, source_rows in rows_by_source.items():
        expected_docs = Counter(
            (doc_id, len(split(text)))
            for doc_id, text, doc_source in rows
            if doc_source == source
        )
        assert Counter((row.doc_id, row.size) for row in source_rows) == expected_docs
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = source_rows[0].target / max(source_rows[0].source_size, 1)
        assert all(
            row.taken in (math.floor(epochs) * row.size, math.ceil(epochs) * row.size)
            for row in source_rows
        )
        assert epochs <= 3


def test_selects_best_fitting_document_for_remaining_budget(spark):
    docs_df = make_df(
        [(doc_id, "w " * (900 if doc_id else 30), "a") for doc_id in range(11)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    mix_df = mix_sources(
        docs_df, make_df([("a", 1.0)], WEIGHTS_SCHEMA), MixConfig(share=0.104)
    )
    assert sorted(len(split(row.text)) for row in mix_df.collect()) == [30, 900]


def test_mix_is_independent_of_row_order_and_preserves_extra_columns(spark, rows):
    def collect_mix(rows, num_partitions):
        docs_df = make_df(
            [(*row, "own", "old") for row in rows],
            f"{SOURCE_DOCUMENTS_SCHEMA}, use string, shard string",
        )
        mix_df = mix_sources(
            docs_df.repartition(num_partitions),
            assign_round_robin_weights(docs_df),
            SMALL_RECIPE,
        )
        assert "Python" not in get_physical_plan(mix_df)
        return mix_df.orderBy("shard", "position").collect()

    mixed_rows = collect_mix(rows, 2)
    assert mixed_rows == collect_mix(rows[::-1], 5)
    assert {row.use for row in mixed_rows} == {"own"} and {
        tuple(row[:3]) for row in mixed_rows
    } <= set(rows)
    assert Counter(
        row.doc_id for row in mixed_rows if row.source == "Small"
    ) == dict.fromkeys(range(300, 304), 3)
    shard_sizes = Counter(row.shard for row in mixed_rows)
    assert len(shard_sizes) > 8 and [row.position for row in mixed_rows] == [
        i for size in shard_sizes.values() for i in range(size)
    ]


def test_empty_input_produces_empty_mix(spark):
    docs_df = make_df([], SOURCE_DOCUMENTS_SCHEMA)
    assert mix_sources(docs_df, assign_round_robin_weights(docs_df)).collect() == []


@pytest.mark.parametrize("shards", [1, 150])
def test_assigns_each_block_once_to_balanced_shards_with_hypergeometric_variance(
    spark, shards
):
    quotas = {1: 3001, 2: 1500, 3: 1, 4: 0, 5: 4500}
    assignments = assign_blocks_to_shards(
        make_df(list(quotas.items()), "source_key bigint, quota bigint"), shards
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (key, block) for key, quota in quotas.items() for block in range(quota)
    ]
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    first_source_counts = Counter(
        row.shard for row in assignments if row.source_key == 1
    )
    variance = (
        sum(
            (first_source_counts[shard] - size * 3001 / 9002) ** 2
            for shard, size in shard_sizes.items()
        )
        / shards
    )
    assert variance == pytest.approx(
        9002 / shards * (2 / 9) * (1 - 1 / shards), rel=0.35
    )


def test_samples_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(20_000).selectExpr(
        f"{sample_hypergeometric('7L', '5L', '8L', 'id', 1)} AS good"
    )
    observed_counts = dict(samples_df.groupBy("good").count().collect())
    expected_pmf = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert {k: count / 20_000 for k, count in observed_counts.items()} == pytest.approx(
        expected_pmf, abs=0.012
    )
