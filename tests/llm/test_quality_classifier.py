"""Test that the quality classifier generalizes to unseen texts, is calibrated and depends only on the text."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm.context_sums import lookup_sums, open_shard, pack_shard
from paysieve.llm.learning import fit_temperature, sigmoid
from paysieve.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    quality_score,
    with_quality_score,
)
from paysieve.llm.word_vectors import (
    DIMENSIONS,
    _compute_partial_sums,
    fit_word_vectors,
    pool_word_vectors,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    make_paragraph,
    get_physical_plan,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXTS = [
    junk(doc_id // 4) if doc_id % 4 == 0 else make_paragraph(doc_id)
    for doc_id in range(600)
]
TRUE_LABELS = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(400)]


def scores(model, texts):
    return [
        row[0]
        for row in make_documents_df(texts)
        .coalesce(1)
        .select(quality_score(model))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        make_documents_df(TEXTS), make_df(TRUE_LABELS, LABELS_SCHEMA)
    )


def test_classifies_unlabelled_and_unseen_texts(model):
    texts = [*TEXTS[400:], make_paragraph(9001, 100_000), junk(9001, 100_000)]
    expected = [doc_id % 4 != 0 for doc_id in range(400, 600)] + [True, False]
    assert [score >= 0.3 for score in scores(model, texts)] == expected


def test_edge_case_scores_are_valid_probabilities_and_deterministic(model):
    actual = scores(model, [*EDGE_CASE_TEXTS, *TEXTS[:9], *EDGE_CASE_TEXTS])
    assert all(0 <= score <= 1 for score in actual)
    assert (
        actual[: len(EDGE_CASE_TEXTS)] == actual[-len(EDGE_CASE_TEXTS) :]
        and actual[0] == actual[1]
    )


def test_row_order_and_invalid_labels_do_not_affect_scores(model):
    labels = [
        *TRUE_LABELS[::-1],
        *TRUE_LABELS[:50],
        (None, 0),
        (401, None),
        (402, 7),
        (99_999, 0),
    ]
    retrained_model = fit_quality_model(
        make_documents_df(TEXTS).repartition(5), make_df(labels, LABELS_SCHEMA)
    )
    assert scores(retrained_model, TEXTS[390:420]) == scores(model, TEXTS[390:420])


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [([], [], 0.5), (TEXTS[:9], [(1, 1), (2, 1), (3, 1)], 0.8)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, texts, labels, score
):
    assert scores(
        fit_quality_model(make_documents_df(texts), make_df(labels, LABELS_SCHEMA)),
        ["any", None],
    ) == [score, score]


def test_respects_max_training_rows(spark):
    model = fit_quality_model(
        make_documents_df(TEXTS),
        make_df([(doc_id, 1) for doc_id in range(600)], LABELS_SCHEMA),
        max_training_rows=8,
    )
    assert scores(model, ["any"]) == [0.9]


def test_drop_low_quality_preserves_conflicting_columns_without_shuffle(model):
    rows = [
        (None, make_paragraph(1), 0.0),
        (1, make_paragraph(2), None),
        (1, make_paragraph(2), None),
        (2, junk(1), 1.0),
    ]
    filtered_df = drop_low_quality(
        make_df(rows, f"{DOCUMENTS_SCHEMA}, score double"), model
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert [tuple(row) for row in filtered_df.collect()] == rows[:3]


def test_words_with_same_context_have_same_vector(spark):
    word_vectors = fit_word_vectors(
        make_documents_df(["the cat sleeps", "the dog sleeps", "stocks fell sharply"])
    )
    cat_vector, dog_vector, fell_vector = pool_word_vectors(
        word_vectors, pa.array(["cat", "dog", "fell"])
    )[:, :DIMENSIONS]
    assert (
        np.allclose(cat_vector, dog_vector)
        and np.linalg.norm(cat_vector - fell_vector) > 1
    )


def test_large_vocabulary_has_no_context_collisions(spark):
    cat_words, dog_words = (
        [f"{prefix}{i}xx" for i in range(20_000)] for prefix in ("cat", "dog")
    )
    word_vectors = fit_word_vectors(
        make_documents_df(
            [f"{word} purrs" for word in cat_words]
            + [f"{word} barks" for word in dog_words]
        )
    )
    cat_vectors, dog_vectors = (
        np.unique(
            pool_word_vectors(word_vectors, pa.array(words))[:, :DIMENSIONS], axis=0
        )
        for words in (cat_words, dog_words)
    )
    assert (len(cat_vectors), len(dog_vectors)) == (1, 1)
    assert np.linalg.norm(cat_vectors - dog_vectors) > 1


def test_joined_and_broadcast_vectors_produce_same_scores(model):
    join_model = fit_quality_model(
        make_documents_df(TEXTS).repartition(3),
        make_df(TRUE_LABELS, LABELS_SCHEMA),
        max_broadcast_bytes=0,
    )
    texts = [*TEXTS[390:420], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    actual = (
        with_quality_score(make_documents_df(texts), join_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == scores(model, texts)


def test_pack_shard_round_trips_sums_of_any_magnitude():
    sums = np.zeros((3, DIMENSIONS), np.int64)
    sums[0, :7], sums[2, -1] = [127, 128, -127, -128, -129, 1 << 40, 1], -(1 << 33)
    shard = open_shard(pack_shard(np.array([2, 4, 6], np.uint64), sums))
    assert np.array_equal(
        lookup_sums(shard, np.array([6, 1, 2, 4, 9], np.uint64)), sums[[2, 1, 0, 1, 1]]
    )


def test_pack_shard_round_trips_sparse_and_dense_sums():
    rng = np.random.default_rng(1)
    keys = np.arange(3_000, dtype=np.uint64)
    sums = np.rint(
        rng.normal(size=(3_000, DIMENSIONS)) * np.geomspace(0.1, 300, 3_000)[:, None]
    ).astype(np.int32)
    lookup_keys = rng.choice(keys, 9_000)
    assert np.array_equal(
        lookup_sums(open_shard(pack_shard(keys, sums)), lookup_keys), sums[lookup_keys]
    )


def test_singleton_words_have_low_memory_overhead_per_key():
    sums = np.zeros((10_000, DIMENSIONS), np.int32)
    sums[:, [3, 17, 40, 63]] = [1, -1, -1, 1]
    shard = open_shard(pack_shard(np.arange(10_000, dtype=np.uint64), sums))
    assert sum(field.nbytes for field in shard) <= 13 * 10_000


def test_partial_sums_use_bounded_memory_for_large_vocabulary():
    texts = [
        " ".join(f"word{i:012}" for i in range(start, start + 900))
        for start in range(0, 900_000, 900)
    ]
    batches = iter([pa.record_batch({"text": texts})])
    tracemalloc.start()
    try:
        keys = [
            open_shard(batch["sums"][0].as_py())[0]
            for batch in _compute_partial_sums(batches, 64)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(np.unique(np.concatenate(keys))) == 900_000 + 1
    assert peak_bytes < 200 << 20


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.06)
