"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm import near_duplicates
from paysieve.llm.components import connected_components
from paysieve.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from paysieve.llm.sketches import ShingleBlock, SimilarityConfig
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_paragraph,
    prose,
    split,
)
from tests.support import assert_same_rows, make_df


def find_connected_components(edges) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, similarity):
    width, shingle_sets = similarity.shingle_words, []
    for doc_id, text in rows:
        words = split(text, lower=True)
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[i : i + width])
                    for i in range(max(len(words) - width + 1, 1))
                    if words
                },
            )
        )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    component_by_doc = find_connected_components(
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 100 * len(x & y) >= similarity.percent * len(x | y)
    )
    component_ids = [
        component_by_doc.get(doc_id, doc_id) if shingles else doc_id
        for doc_id, shingles in shingle_sets
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for (doc_id, shingles), component_id in zip(shingle_sets, component_ids)
    ]


@pytest.fixture(scope="module")
def tangled():
    """Return a large group with outliers, a long transitive chain, short texts sharing a passage, small groups and edge cases."""
    original = prose(1, 150)
    chain_words = prose(2, 700)
    passage = prose(3, 50)
    long_doc = prose(4, 30_000)
    texts = [replace_random_words(original, seed % 7, seed) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 8)]
    texts += [" ".join(passage + prose(seed, seed % 25)) for seed in range(80)]
    texts += [
        replace_random_words(prose(group, 20 * group), variant * group // 4, variant)
        for group in range(5, 25)
        for variant in range(4)
    ]
    texts += [
        " ".join(long_doc),
        replace_random_words(long_doc, 400, 1),
        replace_random_words(long_doc, 4000, 2),
        "\n".join(original).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(Random(5).sample(range(-500, 2**40, 2**29), len(texts)), texts))
    duplicate_id_rows = [
        (7, make_paragraph(70)),
        (7, make_paragraph(71)),
        (8, make_paragraph(70) + " a"),
        (6, make_paragraph(71) + " b"),
    ]
    return [
        *rows,
        *rows[:3],
        (None, texts[0]),
        (None, None),
        *duplicate_id_rows,
        (7, None),
    ]


@pytest.mark.parametrize(
    ("similarity", "block_documents"),
    [
        (SimilarityConfig(shingle_words=4), 512),
        (SimilarityConfig(), 8),
        (SimilarityConfig(2, 90, 32), 30),
    ],
)
def test_groups_match_brute_force_across_block_sizes(
    spark, tangled, similarity, block_documents
):
    groups_df = group_near_duplicates(
        make_df(tangled, DOCUMENTS_SCHEMA).repartition(3), similarity, block_documents
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(tangled, similarity))


def test_large_group_with_many_outliers_avoids_all_pairs_comparison(spark, monkeypatch):
    input_row_counts = []
    original_links = near_duplicates._links
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda *args: input_row_counts.append(args[0].count()) or original_links(*args),
    )
    original = prose(1, 150)
    docs_df = make_documents_df(
        [replace_random_words(original, 1 + seed % 7, seed) for seed in range(3000)]
        + [" ".join(original)]
    )
    groups_df = group_near_duplicates(docs_df, block_documents=32)
    assert (
        1000 < groups_df.filter("kept").count() < 2000
        and sum(input_row_counts) < 2 * 3000
    )


def test_links_pair_at_similarity_threshold_but_not_below(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    groups_df = group_near_duplicates(
        make_documents_df(
            [
                make_text("a", 1000),
                make_text("a", 800),
                make_text("b", 1000),
                make_text("b", 799),
            ]
        )
    )
    assert [row.component_id for row in groups_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = make_paragraph(1)
    text_b = make_paragraph(2)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (3, text_b),
        (None, text_b),
        (4, None),
        (5, None),
    ]
    docs_df = make_df(
        [(*row, "mine", 9, "x") for row in rows],
        f"{DOCUMENTS_SCHEMA}, kept string, special int, `a.row` string",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, "mine", 9, "x") for row in rows[:1] + rows[3:]
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(make_documents_df([])).collect() == []


def test_union_sketch_counts_values_missing_from_either_set():
    shingle_sets = [
        sorted(Random(seed).sample(range(60), size))
        for seed, size in enumerate([40, 3, 45, 10, 60])
    ]
    misses = ShingleBlock(pa.array(shingle_sets), 16).sketch_misses(0, np.arange(5))
    assert misses.tolist() == [
        len(
            set(sorted({*shingle_sets[0], *shingles})[:16])
            - (set(shingle_sets[0]) & set(shingles))
        )
        for shingles in shingle_sets
    ]


def test_finds_connected_components_across_tasks(spark):
    path = Random(1).sample(range(1000), 40)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1001, 1030)),
        (3000, 3001),
        (3001, 3000),
    ]
    edges_df = make_df(
        [*edges, (5000, 5000), (None, 1)], "a bigint, b bigint"
    ).repartition(4)
    actual = dict(connected_components(edges_df, edges_per_task=25).collect())
    assert actual == {
        node: component_id
        for node, component_id in find_connected_components(edges).items()
        if node != component_id
    }
