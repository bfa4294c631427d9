"""Tests that chunked tokenization produces exactly the same tokens as tokenizing the full text."""

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.token_counts import (
    ChunkedTokenizer,
    token_count,
    token_ids,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_paragraph,
)
from tests.support import make_df

TEXT_FRAGMENTS = [
    *" \n\t '!<İΣß9日😀̣́",
    "  ",
    "e",
    "'ll",
    "word",
    "Tokenization ",
    "<|endoftext|>",
    "<s>",
    "가",
]
FRAGMENT_RUNS = st.lists(
    st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 30])),
    min_size=20,
    max_size=120,
)


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def whole(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def splicers(path):
    return [
        ChunkedTokenizer(path, *sizes) for sizes in ((7, 1), (50, 40), (10_000, 100))
    ]


@settings(deadline=None, max_examples=120)
@given(FRAGMENT_RUNS)
def test_chunked_tokens_match_full_text_tokens_for_any_boundary(whole, splicers, runs):
    text = "".join(fragment * n_repeats for fragment, n_repeats in runs)
    for tokenizer in splicers:
        assert sum(tokenizer.pieces(text), []) == whole(text)
        assert tokenizer.counts(pa.array([text])).tolist() == [len(whole(text))]


def test_prose_splits_at_every_chunk_boundary_and_long_word_extends_overlap(
    path, whole
):
    tokenizer = ChunkedTokenizer(path, 500, 100)
    text = make_paragraph(1, 2000)
    assert len(list(tokenizer.pieces(text))) >= len(text) // 650
    long_word_text = f"{text[:450]}{'xy' * 1000} {text[:2000]}"
    chunks = list(tokenizer.pieces(long_word_text))
    assert (
        sum(chunks, []) == whole(long_word_text)
        and len(chunks) > 1
        and len(chunks[0]) >= len(whole(long_word_text[:2450]))
    )


def test_token_columns_handle_edge_cases_and_long_texts(spark, path, whole):
    texts = [
        *EDGE_CASE_TEXTS,
        make_paragraph(2, 30_000),
        make_paragraph(3),
        make_paragraph(3),
        "a<|endoftext|>b",
    ]
    docs_df = make_df(
        [(None, text, -1) for text in texts], f"{DOCUMENTS_SCHEMA}, n_tokens int"
    ).coalesce(1)
    actual = docs_df.select(token_count(path), token_ids(path)).collect()
    assert [tuple(row) for row in actual] == [
        (len(ids), ids) for ids in (whole(text or "") for text in texts)
    ]
    assert make_documents_df([]).select(token_count(path)).collect() == []


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="json or .model"):
        token_count("ranks.tiktoken")
