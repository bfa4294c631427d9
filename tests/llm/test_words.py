"""Tests that vectorized word tokenization and hashing agree with a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.arrays import merge_ranges, slice_by_size
from paysieve.llm.words import (
    ALPHANUMERIC_TOKEN_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    TokenizedTexts,
    ngram_hashes,
)
from tests.llm.corpora import split

TEXTS = st.lists(
    st.none() | st.text("aB9 \t\n\x0b\x00\x1c.é 😀", max_size=60), max_size=6
)


@settings(deadline=None)
@given(
    TEXTS,
    st.sampled_from([WHITESPACE_TOKEN_PATTERN, ALPHANUMERIC_TOKEN_PATTERN]),
    st.booleans(),
)
def test_tokens_match_pattern_and_hash_without_collisions(texts, pattern, lowercase):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), pattern, lowercase)
    expected = [split(text, lowercase, pattern) for text in texts]
    actual = [
        tokenized.passage(i, i + 1).decode() for i in range(len(tokenized.starts))
    ]
    assert actual == sum(expected, []) and tokenized.counts.tolist() == [
        len(tokens) for tokens in expected
    ]
    assert (
        len(set(zip(actual, tokenized.hashes())))
        == len(set(actual))
        == len(set(tokenized.hashes()))
    )


def test_hash_depends_on_every_byte_of_long_token():
    variants = [
        "a" * position + "b" + "a" * (size - position)
        for size in range(70)
        for position in range(size + 1)
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == len(variants)


def test_ngram_hash_depends_on_token_order():
    first_hash, swapped_hash, repeated_hash = ngram_hashes(
        TokenizedTexts(pa.array(["a b a b"])).hashes(), 2
    )
    assert first_hash == repeated_hash != swapped_hash


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_ranges_cover_same_positions_without_overlap(ranges):
    starts, lengths = np.array(ranges, int).reshape(-1, 2).T
    covered = [
        position
        for start, end in merge_ranges(starts, starts + lengths)
        for position in range(start, end)
    ]
    assert covered == sorted(
        {start + offset for start, length in ranges for offset in range(length)}
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 50)))
def test_slices_cover_all_items_within_size_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in slice_by_size(np.array(sizes, int), 20)
    ]
    assert sum(batches, []) == sizes and all(sum(batch[1:]) < 20 for batch in batches)
