"""Build word vectors with random indexing (Kanerva et al., 2000) and pool them into document vectors.

Each word has a sparse random index vector derived from its hash. Its context vector is the sum of its
neighbours' index vectors across the corpus, and is stored separately under the word's 64-bit hash.
Each word shape (capitalization and trailing punctuation) also has a context vector, which provides a
representation for rare and out-of-vocabulary words.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from paysieve.llm.arrays import slice_by_text_bytes
from paysieve.llm.context_sums import (
    DIMENSIONS,
    Shard,
    SumAccumulator,
    group_by_shard,
    lookup_sums,
    open_shard,
    pack_shard,
)
from paysieve.llm.frames import (
    map_rows,
    make_text_udf,
    checkpoint_and_clean_shuffle,
    unique_column_name,
)
from paysieve.llm.words import TokenizedTexts, mix_bits
from paysieve.runtime import ship_module_to_executors, get_shuffle_partitions

ship_module_to_executors(__name__)

POOLED_SIZE = 3 * DIMENSIONS + 2
MAX_BROADCAST_BYTES = 256 << 20

_MIN_SHARDS = 64
# A task buffers one dense row per key until it flushes its sums. This many keys take 64 MB.
_KEYS_PER_FLUSH = 1 << 18
# Each word adds at most 4 to a sum, so this limit prevents int32 overflow in a task's sums.
_WORDS_PER_FLUSH = 1 << 27
_BLOCK_BYTES = 16 << 20
_FIXED_POINT = 1 << 24
_INDEX_ENTRIES = 2
_WORDS_PER_BATCH = 2048
_CHAR_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


def _hash_words_and_shapes(words: TokenizedTexts) -> np.ndarray:
    """Return the hash of each word, followed by the hash of each word's shape."""
    data = np.frombuffer(words.data, np.uint8)
    shapes = np.zeros(len(words.starts), np.uint64)
    for offsets in (
        words.starts,
        np.maximum(words.starts, words.ends - 2),
        words.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _CHAR_CLASSES[data[offsets]]
    return np.concatenate([words.hashes(), mix_bits(shapes)])


def _accumulate_context_vectors(sums: SumAccumulator, words: TokenizedTexts) -> None:
    keys = _hash_words_and_shapes(words)
    hashes = keys[: len(words.starts)]
    adjacency_mask = np.zeros(max(len(hashes) - 1, 0), np.int32)
    adjacency_mask[words.windows(2)[1]] = 1
    row_offsets = np.split(sums.rows_for(keys) * DIMENSIONS, 2)
    for entry in range(_INDEX_ENTRIES):
        bits = hashes.view(np.int64) >> (32 + 8 * entry)
        dimensions = (bits >> 1) & (DIMENSIONS - 1)
        signs = (bits & 1).astype(np.int32) * 2 - 1
        for target, neighbour in (
            (slice(1, None), slice(-1)),
            (slice(-1), slice(1, None)),
        ):
            for offsets in row_offsets:
                np.add.at(
                    sums.values.reshape(-1),
                    offsets[target] + dimensions[neighbour],
                    signs[neighbour] * adjacency_mask,
                )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class WordVectorLookup:
    """Task-local lookup table for context vectors. ``load`` returns the shards, keyed by shard ID."""

    center: np.ndarray
    shards: int
    load: Callable[[], dict[int, Shard]]

    def vectors(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's mean-centered, L2-normalized context vector, or zeros if the key has no context."""
        loaded_shards = self.load()
        vectors = np.zeros((len(keys), DIMENSIONS), np.float32)
        for shard_id, indices in group_by_shard(keys, self.shards):
            if shard_id in loaded_shards:
                sums = lookup_sums(loaded_shards[shard_id], keys[indices]).astype(
                    np.float32
                )
                vectors[indices] = _l2_normalize(
                    _l2_normalize(sums) - self.center
                ) * sums.any(axis=1, keepdims=True)
        return vectors


@dataclass(frozen=True)
class DistributedWordVectors:
    """Context vectors too large to broadcast, stored as a DataFrame of ``shard`` and packed ``sums``."""

    center: np.ndarray
    shards: int
    rows: DataFrame


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial sums by shard, flushing whenever the key or word limit is reached."""

    def flush(sums: SumAccumulator) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in group_by_shard(sums.keys, shards):
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "sums": [pack_shard(sums.keys[rows], sums.values[rows])],
                }
            )

    sums, word_count = SumAccumulator(np.int32), 0
    for batch in batches:
        for rows in slice_by_text_bytes(batch["text"]):
            words = TokenizedTexts(batch["text"][rows])
            _accumulate_context_vectors(sums, words)
            word_count += len(words.starts)
            if len(sums.keys) >= _KEYS_PER_FLUSH or word_count >= _WORDS_PER_FLUSH:
                yield from flush(sums)
                sums, word_count = SumAccumulator(np.int32), 0
    yield from flush(sums)


def _merge_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each shard's ID, merged sums, number of keys with a context and the sum of their unit vectors."""
    for shard_id, shard_rows in groupby(rows, key=lambda row: row[0]):
        sums = SumAccumulator(np.int64)
        for _, packed in shard_rows:
            partial_shard = open_shard(packed)
            indices = sums.rows_for(partial_shard[0])
            sums.values[indices] += lookup_sums(partial_shard, partial_shard[0])
        order = np.argsort(sums.keys)
        nonzero_count = int(sums.values.any(axis=1).sum())
        batches = np.array_split(sums.values, len(order) // _WORDS_PER_BATCH + 1)
        unit_vector_sum = sum(
            np.rint(_l2_normalize(batch) * _FIXED_POINT).astype(np.int64).sum(axis=0)
            for batch in batches
        )
        yield shard_id, pack_shard(
            sums.keys[order], sums.values[order]
        ), nonzero_count, unit_vector_sum.tolist()


def fit_word_vectors(
    docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> WordVectorLookup | DistributedWordVectors:
    """Fit context vectors for all words. Broadcast them if their measured size allows, otherwise keep them distributed.

    The sums use integer arithmetic, so the result does not depend on row order or partitioning.
    """
    spark = docs.sparkSession
    shards = max(_MIN_SHARDS, get_shuffle_partitions(spark))
    partial_sums_df = docs.select("text").mapInArrow(
        partial(_compute_partial_sums, shards=shards), "shard bigint, sums binary"
    )
    partitioned_df = partial_sums_df.repartition("shard").sortWithinPartitions("shard")
    merged_df = checkpoint_and_clean_shuffle(
        map_rows(
            partitioned_df,
            _merge_shards,
            "shard bigint, sums binary, known bigint, total array<bigint>",
        )
    )
    shard_stats = sorted(
        merged_df.selectExpr(
            "shard", "octet_length(sums) AS size", "known", "total"
        ).collect()
    )
    unit_vector_sum = sum(
        (np.array(row.total) for row in shard_stats), np.zeros(DIMENSIONS, np.int64)
    )
    center = (
        unit_vector_sum / _FIXED_POINT / max(sum(row.known for row in shard_stats), 1)
    ).astype(np.float32)
    shards_df = merged_df.select("shard", "sums")
    if sum(row.size for row in shard_stats) > max_broadcast_bytes:
        return DistributedWordVectors(center, shards, shards_df)
    broadcasts = {
        shard_id: spark.sparkContext.broadcast(open_shard(packed))
        for shard_id, packed in shards_df.toLocalIterator()
    }
    return WordVectorLookup(
        center,
        shards,
        lambda: {
            shard_id: broadcast.value for shard_id, broadcast in broadcasts.items()
        },
    )


def pool_word_vectors(lookup: WordVectorLookup, texts: pa.Array) -> np.ndarray:
    """Pool each text's word vectors into a single feature vector.

    The features are the per-dimension mean, standard deviation and mean absolute difference between adjacent
    words, followed by the distinct-word ratio (counted per batch) and the inverse square root of the word count.
    """
    words = TokenizedTexts(texts)
    key_indices, keys = pd.factorize(_hash_words_and_shapes(words))
    (word_indices, shape_indices), embeddings = np.split(
        key_indices, 2
    ), lookup.vectors(keys)
    sums, square_sums, abs_diff_sums = np.zeros((3, len(texts), DIMENSIONS))
    distinct_counts = np.zeros((len(texts), 1))
    for text_index, (first_word, end_word) in enumerate(
        zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    ):
        for start in range(first_word, end_word, _WORDS_PER_BATCH):
            window = slice(start, min(start + _WORDS_PER_BATCH + 1, end_word))
            vectors = embeddings.take(word_indices[window], axis=0)
            vectors += embeddings.take(shape_indices[window], axis=0)
            batch_vectors = vectors[:_WORDS_PER_BATCH]
            abs_diffs = np.abs(vectors[1:] - vectors[:-1])
            sums[text_index] += np.einsum("ij->j", batch_vectors)
            square_sums[text_index] += np.einsum(
                "ij,ij->j", batch_vectors, batch_vectors
            )
            abs_diff_sums[text_index] += np.einsum("ij->j", abs_diffs)
            distinct_counts[text_index] += len(
                set(word_indices[window][:_WORDS_PER_BATCH].tolist())
            )
    counts = np.maximum(words.counts, 1)[:, None]
    means = sums / counts
    stddevs = np.sqrt(np.maximum(square_sums / counts - means**2, 0))
    return np.hstack(
        [
            means,
            stddevs,
            abs_diff_sums / np.maximum(counts - 1, 1),
            distinct_counts / counts,
            counts**-0.5,
        ]
    )


def _lookup_block_sums(
    texts_df: DataFrame, vectors: DistributedWordVectors
) -> DataFrame:
    """Look up the packed ``sums`` for the words in each ``block`` of texts, with one row per block and ``shard``."""
    shards = vectors.shards
    schema = "shard bigint, block bigint, sums binary"

    def build_requests(block: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks()
        keys = pd.unique(
            np.concatenate(
                [
                    pd.unique(_hash_words_and_shapes(TokenizedTexts(texts[rows])))
                    for rows in slice_by_text_bytes(texts)
                ]
            )
        )
        keys_by_shard = {
            shard_id: keys[indices].tobytes()
            for shard_id, indices in group_by_shard(keys, shards)
        }
        columns = [
            list(keys_by_shard),
            [block["block"][0].as_py()] * len(keys_by_shard),
            list(keys_by_shard.values()),
        ]
        return pa.table(
            columns,
            schema=pa.schema(
                {"shard": pa.int64(), "block": pa.int64(), "data": pa.binary()}
            ),
        )

    def resolve_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
        loaded_shards = {}
        for shard_id, block_id, data in rows:
            if block_id is None:
                loaded_shards = {shard_id: open_shard(data)}
            elif shard_id in loaded_shards:
                keys = np.frombuffer(data, np.uint64)
                yield shard_id, block_id, pack_shard(
                    keys, lookup_sums(loaded_shards[shard_id], keys)
                )

    # Shard rows have a null block and sort before their lookup requests, which avoids copying a shard per request.
    requests_df = texts_df.groupBy("block").applyInArrow(
        build_requests, "shard bigint, block bigint, data binary"
    )
    combined_df = requests_df.union(
        vectors.rows.selectExpr("shard", "bigint(NULL)", "sums")
    )
    return map_rows(
        combined_df.repartition("shard").sortWithinPartitions("shard", "block"),
        resolve_requests,
        schema,
    )


def with_pooled_vectors(
    docs: DataFrame,
    vectors: WordVectorLookup | DistributedWordVectors,
    output_col: str,
    transform: Callable[[np.ndarray], Iterable],
    result_type: str,
) -> DataFrame:
    """Add ``output_col`` by applying ``transform`` to the text features from ``pool_word_vectors``.

    Distributed vectors are joined to blocks of deduplicated texts and give the same results as broadcast vectors.
    """
    if isinstance(vectors, WordVectorLookup):
        return docs.withColumn(
            output_col,
            make_text_udf(
                lambda texts: transform(pool_word_vectors(vectors, texts)), result_type
            )("text"),
        )
    center = vectors.center
    shards = vectors.shards
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def transform_block(block: pa.Table, block_sums: pa.Table) -> pa.Table:
        loaded_shards = dict(
            zip(
                block_sums["shard"].to_pylist(),
                map(open_shard, block_sums["sums"].to_pylist()),
            )
        )
        lookup = WordVectorLookup(center, shards, lambda: loaded_shards)
        texts = block["text"].combine_chunks()
        values = [
            pa.array(transform(pool_word_vectors(lookup, texts[rows])), arrow_type)
            for rows in slice_by_text_bytes(texts)
        ]
        return pa.table({"digest": block["digest"], "value": pa.concat_arrays(values)})

    text = coalesce("text", lit(""))
    estimated_bytes = docs.select(F.sum(octet_length(text) + 64)).first()[0] or 0
    num_blocks = max(
        math.ceil(estimated_bytes / _BLOCK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    texts_df = docs.select(
        pmod(xxhash64(text), lit(num_blocks)).alias("block"), text.alias("text")
    ).distinct()
    texts_df = checkpoint_and_clean_shuffle(
        texts_df.withColumn("digest", sha2("text", 256))
    )
    cogrouped = texts_df.groupBy("block").cogroup(
        _lookup_block_sums(texts_df, vectors).groupBy("block")
    )
    temp_col = unique_column_name(docs.withColumn(output_col, lit(None)), "pooled")
    results_df = checkpoint_and_clean_shuffle(
        cogrouped.applyInArrow(transform_block, f"digest string, value {result_type}")
    ).select(struct("*").alias(temp_col))
    joined_df = docs.join(results_df, sha2(text, 256) == col(temp_col).digest, "left")
    return joined_df.withColumn(output_col, col(temp_col).value).drop(temp_col)
