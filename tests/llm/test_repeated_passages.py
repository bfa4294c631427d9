"""Tests that automaton-based repeated passage removal matches a brute-force n-gram lookup."""

from random import Random

import pytest

from paysieve.llm.repeated_passages import locate_repeats, remove_repeats
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
    split,
)
from tests.support import assert_same_rows, make_df, records


def expected_removed_positions(rows, width):
    def get_ngrams(text):
        words = split(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram.update(dict.fromkeys(get_ngrams(text), doc_id))
    return [
        {
            start + offset
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
            for offset in range(width)
        }
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def borrowing():
    """Documents with partly or fully shared passages, near-duplicates of a very long text, and repeated words."""
    passage = prose(1, 70)
    long_words = prose(2, 20_000)
    texts = [
        " ".join(prose(n, n % 9) + passage[n % 20 : 10 + n] + prose(-n - 99, n % 30))
        for n in range(3, 90)
    ]
    texts += [
        " ".join(long_words),
        replace_random_words(long_words, 300, 1),
        "\t\n".join(long_words[8000:8400]),
        "la " * 500,
        "x " + "la " * 14,
    ]
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(Random(3).sample(range(-(2**62), 2**62, 2**52), len(texts)), texts))


def test_removal_matches_brute_force_with_null_and_duplicate_ids(spark, borrowing):
    duplicate_text = " ".join(prose(500, 40))
    rows = [
        *borrowing,
        *borrowing[:4],
        (None, duplicate_text),
        (5, duplicate_text),
        (5, "a " + duplicate_text),
        (5, borrowing[60][1]),
        (6, duplicate_text),
    ]
    actual = records(remove_repeats(make_df(rows, DOCUMENTS_SCHEMA).repartition(5)))
    expected = [
        {
            "doc_id": doc_id,
            "text": text
            and " ".join(
                word for i, word in enumerate(split(text)) if i not in removed_positions
            ),
            "n_words": len(split(text)),
            "n_removed": len(removed_positions),
        }
        for (doc_id, text), removed_positions in zip(
            rows, expected_removed_positions(rows, 13)
        )
    ]
    assert_same_rows(
        [
            row | {"text": row["text"] and " ".join(split(row["text"]))}
            for row in actual
        ],
        expected,
    )


@pytest.mark.parametrize("width", [1, 4])
def test_small_shards_match_brute_force_and_reference_earlier_documents(
    spark, borrowing, width
):
    rows = [(doc_id, text and text[:3000]) for doc_id, text in borrowing]
    positions_by_doc = {doc_id: set() for doc_id, _ in rows}
    for span in locate_repeats(
        make_df(rows, DOCUMENTS_SCHEMA).repartition(7),
        width,
        shard_phrases=5,
        followers=2,
    ).collect():
        assert span.witness_id < span.doc_id
        positions_by_doc[span.doc_id].update(range(span.start, span.end))
    assert list(positions_by_doc.values()) == expected_removed_positions(rows, width)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [(1, "a b c", "own", "old"), (2, " Title\n\na  b\tc\nEnd.\n", "own", "old")]
    cleaned_df = remove_repeats(
        make_df(rows, f"{DOCUMENTS_SCHEMA}, repeats string, n_words string"),
        window_words=3,
    )
    assert sorted(map(tuple, cleaned_df.collect())) == [
        (1, "a b c", "own", 3, 0),
        (2, " Title\n\nEnd.\n", "own", 5, 3),
    ]


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_input_without_ngrams_is_unchanged(spark, texts):
    assert [
        row.text
        for row in remove_repeats(make_documents_df(texts)).orderBy("doc_id").collect()
    ] == texts
