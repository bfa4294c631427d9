"""Test the prefix-filtered join against a brute-force sliding-window search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.benchmark_index import PrefixIndex, Windows
from paysieve.llm.decontamination import drop_contaminated, mark_contamination
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_paragraph,
    get_physical_plan,
    prose,
    split,
)
from tests.support import assert_same_rows, make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def find_ngram_overlaps(text, items, width=13, min_overlap_percent=100):
    """Return the word count, matched word positions and matching benchmark item IDs, using brute force."""

    def tokenize(text):
        return split(text, lower=True, pattern="[0-9a-z\x80-\U0010ffff]+")

    def get_positional_trigrams(window):
        return {(i, *window[i : i + 3]) for i in range(max(len(window) - 2, 1))}

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        window_size = min(width, len(item_words))
        doc_windows = [
            get_positional_trigrams(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        for item_window in (
            get_positional_trigrams(item_words[i : i + window_size])
            for i in range(len(item_words) - window_size + 1)
        ):
            for start, doc_window in enumerate(doc_windows):
                if 100 * len(item_window & doc_window) >= min_overlap_percent * len(
                    item_window
                ):
                    hit_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from("aAb"), max_size=14).map(" ".join),
        max_size=8,
    ),
    st.integers(1, 7),
    st.sampled_from([100, 100, 75, 40]),
)
def test_prefix_index_matches_brute_force(texts, width, percent):
    items = list(enumerate(texts[::2]))
    texts = texts[1::2]
    windows = Windows(
        [str(item_id) for item_id, _ in items],
        pa.array([item_text for _, item_text in items], pa.string()),
        width,
    )
    shingles = windows.shingles()
    index = PrefixIndex(
        windows,
        shingles,
        np.random.default_rng(width).integers(3, size=len(shingles.hashes)),
        percent,
    )
    for text, (word_count, hit_ranges, item_ids) in zip(
        texts, index.search(pa.array(texts, pa.string()))
    ):
        hit_positions = {
            position for start, end in hit_ranges for position in range(start, end)
        }
        assert (
            word_count,
            hit_positions,
            sorted(set(item_ids)),
        ) == find_ngram_overlaps(text, items, width, percent)


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_mark_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    long_item = prose(1, 24)
    extra_words = prose(2, 15)
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:20] + extra_words)),
        (2, "Short, but WHOLE"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "nameless item"), items[0], (2, "same id again")]
    texts = [
        ", ".join(long_item).upper(),
        " ".join(long_item[3:15]),
        " ".join(prose(3, 9) + long_item[2:] + extra_words),
        "short but",
    ]
    texts += [
        "a nameless-item",
        "same id again; short but whole",
        make_paragraph(4, 20_000) + " short but whole",
    ]
    texts += [
        " ".join(["filler"] * count + ["short but whole"]) for count in (57, 58)
    ] + EDGE_CASE_TEXTS
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[5]),
        (None, texts[2]),
        (None, texts[5]),
    ]

    marked_df = mark_contamination(
        make_df(rows, DOCUMENTS_SCHEMA).repartition(3),
        make_df(items, ITEMS_SCHEMA),
        block_bytes=block_bytes,
    )
    expected = []
    for doc_id, text in rows:
        word_count, hit_positions, item_ids = find_ngram_overlaps(text, items)
        overlap_stats = {
            "n_words": word_count,
            "n_hit": len(hit_positions),
            "item_ids": item_ids,
        }
        expected.append(
            {
                "doc_id": doc_id,
                **overlap_stats,
                "contaminated": 0 < word_count <= 20 * len(hit_positions),
            }
        )
    assert_same_rows(marked_df.drop("text", "hit_ranges"), expected)


def test_drop_contaminated_preserves_conflicting_columns_without_shuffle(spark):
    rows = [
        (1, "the answer is here", "a", False),
        (2, "clean", "b", True),
        (None, None, None, None),
    ]
    docs_df = make_df(rows, f"{DOCUMENTS_SCHEMA}, found string, contaminated boolean")
    clean_df = drop_contaminated(docs_df, make_df([(1, "answer is")], ITEMS_SCHEMA))
    assert "Exchange" not in get_physical_plan(clean_df)
    assert [tuple(row) for row in clean_df.collect()] == rows[1:]


def test_empty_inputs_produce_no_hits(spark):
    assert (
        mark_contamination(
            make_documents_df([]), make_df([(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert [
        row.n_hit
        for row in mark_contamination(
            make_documents_df(["a b"]), make_df([], ITEMS_SCHEMA)
        ).collect()
    ] == [0]
