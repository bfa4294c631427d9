"""Test that quality metrics match reference counts and the likelihood ratio separates prose from low-quality text."""

import math
from collections import Counter

import pytest

from paysieve.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    fit_log_ratios,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    make_paragraph,
    get_physical_plan,
    split,
)
from tests.support import assert_same_rows, make_df


def expected_quality_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated_words,
        "base_failed": len(words) < 50 or 2 * num_repeated_words > len(words),
    }


def test_metrics_match_reference_counts_including_edge_cases(spark):
    unique_words = [f"w{i}" for i in range(75)]
    half_repeated = [
        " ".join(unique_words[:count] + unique_words[:25]) for count in (74, 75)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n\n \nx\nx \nx\r\n \nx",
        *half_repeated,
        make_paragraph(1, 150_000),
    ]
    texts += [
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        *map(junk, range(4)),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, None)]
    actual_df = apply_quality_rules(make_df(rows, DOCUMENTS_SCHEMA), [0])
    expected = [
        {
            "doc_id": doc_id,
            **expected_quality_metrics(text),
            "kept": not expected_quality_metrics(text)["base_failed"],
        }
        for doc_id, text in rows
    ]
    assert_same_rows(actual_df.drop("text", "log_ratio"), expected)


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    texts = ["a b a c", "a a b", "c d c d c"]
    num_buckets = 7

    def hash_ngrams(word, next_word):
        bigram_hash_sql = "shiftrightunsigned(xxhash64(?), 7) ^ xxhash64(?)"
        return spark.sql(
            f"SELECT pmod(xxhash64(?), 7), pmod({bigram_hash_sql}, 7)",
            [word, word, next_word],
        ).first()

    doc_buckets = [
        [
            bucket
            for bigram in zip(words, [*words[1:], ""])
            for bucket in hash_ngrams(*bigram)
        ]
        for words in map(split, texts)
    ]
    corpus_counts = Counter(sum(doc_buckets, []))
    trusted_counts = Counter(doc_buckets[0])

    def compute_log_ratio(bucket):
        corpus_prob = (corpus_counts[bucket] + 1) / (
            corpus_counts.total() + num_buckets
        )
        return math.log(
            (trusted_counts[bucket] + 70 * corpus_prob)
            / (trusted_counts.total() + 70)
            / corpus_prob
        )

    log_ratios = fit_log_ratios(
        make_documents_df(texts), make_documents_df(texts[:1]), num_buckets
    )
    actual = [
        row.log_ratio
        for row in apply_quality_rules(make_documents_df(texts), log_ratios)
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == pytest.approx(
        [
            sum(map(compute_log_ratio, buckets)) / len(buckets)
            for buckets in doc_buckets
        ],
        abs=5e-4,
    )


def test_keeps_unseen_prose_and_rejects_low_quality_text_that_passes_base_rules(spark):
    good_texts = [make_paragraph(seed, 400) for seed in range(1200)]
    bad_texts = [junk(4 * seed + seed % 2, 400) for seed in range(200)]
    corpus_df = make_documents_df(good_texts + bad_texts).repartition(4)
    actual = (
        apply_quality_rules(
            corpus_df, fit_log_ratios(corpus_df, make_documents_df(good_texts[:600]))
        )
        .drop("text")
        .collect()
    )
    assert not any(row.base_failed for row in actual)
    assert {row.doc_id for row in actual if row.kept} == set(range(1200))


def test_falls_back_to_base_rules_when_trusted_set_or_corpus_is_empty(spark):
    docs_df = make_documents_df([make_paragraph(1), "short"])
    assert (
        fit_log_ratios(docs_df, make_documents_df([]), 4)
        == fit_log_ratios(make_documents_df([]), make_documents_df([]), 4)
        == [0] * 4
    )
    assert [
        row.kept
        for row in apply_quality_rules(docs_df, [0] * 4).orderBy("doc_id").collect()
    ] == [True, False]
    assert apply_quality_rules(make_documents_df([]), [0]).collect() == []


def test_score_threshold_is_inclusive_and_output_overwrites_conflicting_columns(spark):
    schema = (
        f"{DOCUMENTS_SCHEMA}, kept string, record string, words string, step string"
    )
    docs_df = make_df([(1, "a b", "old", "own", "own", "own")], schema)
    filtered_df = apply_quality_rules(
        docs_df, [-250], QualityThresholds(min_words=1, min_log_ratio=-0.25)
    ).filter("kept")
    assert filtered_df.select(
        "kept", "record", "words", "step", "log_ratio"
    ).first() == (True, "own", "own", "own", -0.25)
    assert not any(
        operator in get_physical_plan(filtered_df)
        for operator in ("Python", "Exchange")
    )
