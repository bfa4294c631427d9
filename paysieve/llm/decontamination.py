"""Detect benchmark contamination in documents with a prefix-filtered set join.

The benchmark is split into size-bounded blocks. For each block, one corpus scan counts shingle
frequencies, and a second joins the documents with the rarest shingles of each window and verifies
the candidates. No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    sort_array,
    struct,
    xxhash64,
)

from paysieve.functions.literals import with_sql_columns, to_named_columns
from paysieve.llm.arrays import slice_by_text_bytes
from paysieve.llm.benchmark_index import PrefixIndex, ShingleSet, Windows
from paysieve.llm.frames import (
    make_text_udf,
    checkpoint_and_clean_shuffle,
    unique_column_name,
    with_struct_fields,
)
from paysieve.llm.words import ALPHANUMERIC_TOKEN_PATTERN, TokenizedTexts

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20

_ITEM_BYTES = "64 + octet_length(text) + coalesce(octet_length(item_id), 0)"
_MATCH_SCHEMA = "struct<n_words: bigint, ranges: array<struct<start: bigint, end: bigint>>, item_ids: array<string>>"


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into blocks of at most ``block_bytes``, not counting each block's largest item."""
    items = (
        benchmark.filter("text IS NOT NULL")
        .selectExpr("string(item_id)", "text")
        .distinct()
    )
    num_blocks = 1
    while True:
        bucketed = with_sql_columns(
            items,
            block=f"pmod(xxhash64(item_id, text), {num_blocks})",
            size=_ITEM_BYTES,
        )
        block_sizes = bucketed.groupBy("block").agg(
            *to_named_columns(size="sum(size) - max(size)")
        )
        max_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            return [
                bucketed.filter(col("block") == block).select("item_id", "text")
                for block in range(num_blocks)
            ]
        num_blocks = math.ceil(num_blocks * 1.1 * max_size / block_bytes)


def _count_corpus_shingles(docs: DataFrame, shingles: ShingleSet) -> np.ndarray:
    """Count the occurrences of each shingle across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(len(shingles.hashes), np.int64)
        for batch in batches:
            for rows in slice_by_text_bytes(batch["text"]):
                for _, _, hash_idx in shingles.occurrences(
                    TokenizedTexts(
                        batch["text"][rows], ALPHANUMERIC_TOKEN_PATTERN, lower=True
                    )
                ):
                    np.add.at(local_counts, hash_idx, 1)
        yield pa.record_batch(
            {
                "shingle": np.flatnonzero(local_counts),
                "seen": local_counts[local_counts > 0],
            }
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "shingle bigint, seen bigint"
    )
    totals = (
        partial_counts.groupBy("shingle")
        .agg(*to_named_columns(seen="sum(seen)"))
        .toArrow()
    )
    counts = np.zeros(len(shingles.hashes), np.int64)
    counts[totals["shingle"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _search(
    docs: DataFrame, block: DataFrame, window_words: int, containment_percent: int
) -> Column:
    items = block.toArrow()
    windows = Windows(items["item_id"].to_pylist(), items["text"], window_words)
    shingles = windows.shingles()
    index = PrefixIndex(
        windows, shingles, _count_corpus_shingles(docs, shingles), containment_percent
    )
    return make_text_udf(index.search, _MATCH_SCHEMA)("text")


def _count_covered_words(ranges: Column) -> Column:
    """Count the words in the union of the ranges."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        word_count = acc.words + max_end - greatest(acc.reach, span.start)
        return struct(word_count.alias("words"), max_end.alias("reach"))

    return aggregate(
        sort_array(ranges), expr("struct(0L AS words, 0L AS reach)"), add_span
    ).words


def _evaluate_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    containment_percent: int,
    hit_percent: int,
    block_bytes: int,
) -> tuple[DataFrame, Column, list[str]]:
    """Return the documents with temporary columns, a result struct over those columns, and their names."""
    if window_words < 1 or not 0 < containment_percent <= 100:
        raise ValueError(
            "window_words must be positive, and containment_percent between 1 and 100"
        )
    search_exprs = (
        _search(docs, block, window_words, containment_percent)
        for block in _split_benchmark(benchmark, block_bytes)
    )
    hits_col = unique_column_name(docs, "found")
    extra_hits_col = unique_column_name(docs, "more")
    annotated = docs.withColumn(hits_col, next(search_exprs))
    ranges = col(hits_col).ranges
    item_ids = col(hits_col).item_ids

    # Checkpoint the hits of the remaining blocks one block at a time, then join them back to the documents.
    row_key = struct("doc_id", xxhash64("text").alias("text_key"))
    extra_hits = None
    for search_expr in search_exprs:
        hits = checkpoint_and_clean_shuffle(
            docs.select(row_key.alias("key"), search_expr.alias("found")).filter(
                "size(found.ranges) > 0"
            )
        )
        extra_hits = hits if extra_hits is None else extra_hits.union(hits)
    if extra_hits is not None:
        agg_exprs = to_named_columns(
            ranges="flatten(collect_set(found.ranges))",
            item_ids="flatten(collect_set(found.item_ids))",
        )
        extra_hits = (
            extra_hits.groupBy("key")
            .agg(*agg_exprs)
            .select(struct("*").alias(extra_hits_col))
        )
        annotated = annotated.join(
            extra_hits, row_key == col(extra_hits_col)["key"], "left"
        )
        ranges = concat(ranges, coalesce(col(extra_hits_col).ranges, array()))
        item_ids = concat(item_ids, coalesce(col(extra_hits_col).item_ids, array()))

    n_words = col(hits_col).n_words
    n_hit = _count_covered_words(ranges)
    result = struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        sort_array(ranges).alias("hit_ranges"),
        sort_array(array_distinct(item_ids)).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= hit_percent * n_words)).alias("contaminated"),
    )
    return annotated, result, [hits_col, extra_hits_col]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment_percent: int = 100,
    hit_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_ranges``, ``item_ids`` and ``contaminated`` to every document.

    Text is tokenized on ASCII whitespace and punctuation, with A to Z lowercased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item
    if it is shorter. A document span of the same length matches if it has ``containment_percent`` of the
    window's three-word shingles at the same offsets; its words then count as hits. A document is
    contaminated if it has hits on at least ``hit_percent`` of its words.

    Null texts have no words. Items with a null id produce hits but are not listed, and duplicate items
    count once. Each row is evaluated on its own text, regardless of its id. The added columns replace
    input columns with the same names.
    """
    annotated, result, temp_cols = _evaluate_contamination(
        docs, benchmark, window_words, containment_percent, hit_percent, block_bytes
    )
    return with_struct_fields(annotated, result).drop(*temp_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment_percent: int = 100,
    hit_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_contamination`` does not flag, with their columns unchanged."""
    annotated, result, temp_cols = _evaluate_contamination(
        docs, benchmark, window_words, containment_percent, hit_percent, block_bytes
    )
    return annotated.filter(~result.contaminated).drop(*temp_cols)
