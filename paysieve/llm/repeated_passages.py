"""Detect passages that repeat an earlier document, using sharded Aho-Corasick automata.

1. Fingerprint every word window and shuffle by fingerprint. Each later document is assigned a
   witness: a section of an earlier document that contains a window with the same fingerprint.
2. Extract the repeated passages from the witnesses. Each witness section becomes one shard:
   an automaton over its phrases, with one symbol per word.
3. Scan all documents again and route each candidate span to its shard's automaton, which verifies
   and locates the occurrences by exact word match.

Matching whole documents against all shards would be quadratic in corpus size, so spans are routed by
fingerprint. A fingerprint match alone never causes text to be removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    isnull,
    octet_length,
    struct,
    xxhash64,
)

from paysieve.llm.arrays import (
    expand_ranges,
    merge_ranges,
    is_run_start,
    pack_binary,
    slice_by_text_bytes,
    to_batches,
    unpack_binary,
)
from paysieve.llm.frames import (
    map_rows,
    make_text_udf,
    checkpoint_and_clean_shuffle,
    unique_column_name,
    with_struct_fields,
)
from paysieve.llm.words import TokenizedTexts, ngram_hashes
from paysieve.runtime import ship_module_to_executors, get_shuffle_partitions

ship_module_to_executors(__name__)

WINDOW_WORDS = 13
SHARD_PHRASES = 8192
MAX_MATCHES_PER_WITNESS = 1024

_BUCKET_BYTES = 4 << 20
_CANDIDATE_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("fingerprint", np.int64),
        ("witness_id", np.int64),
        ("section", np.int32),
    ]
)
_PACKED_WINDOW_SCHEMA = (
    "bucket bigint, fingerprints binary, id_steps binary, sections binary"
)
_SPAN_SCHEMA = "witness_id bigint, section bigint, doc_id bigint, text_key bigint, start bigint, words binary"


def _pack_windows_by_bucket(
    batch: pa.RecordBatch, width: int, num_buckets: int, shard_phrases: int
) -> pa.RecordBatch:
    """Pack the word windows of a batch into one row per bucket. The batch must be sorted by ``doc_id``.

    Only the first window per fingerprint goes to its hash bucket, so a very common passage is sent there
    once per batch, which limits skew. Windows shared by documents within the batch go to a batch-local bucket.
    """
    words = TokenizedTexts(batch["text"])
    texts, starts = words.windows(width)
    fingerprints = ngram_hashes(words.hashes(), width)[starts]
    ids = batch["doc_id"].to_numpy()[texts]
    sections = ((starts - words.bounds[texts]) // shard_phrases).astype(np.int32)

    order = np.argsort(fingerprints)
    run_starts = np.flatnonzero(is_run_start(fingerprints[order]))
    first = np.minimum.reduceat(order, run_starts)
    last = np.maximum.reduceat(order, run_starts)
    repeated = np.sort(
        order[
            np.repeat(ids[first] != ids[last], np.diff(run_starts, append=len(order)))
        ]
    )
    first.sort()
    hash_buckets = (
        fingerprints[first].view(np.uint64) % np.uint64(num_buckets)
    ).astype(np.min_scalar_type(num_buckets))
    bucket_order = np.argsort(hash_buckets, kind="stable")
    output_idx = np.concatenate([first[bucket_order], repeated])
    local_bucket = ~(
        xxhash.xxh3_64_intdigest(ids[repeated] ^ fingerprints[repeated]) >> 1
    )
    bucket = np.concatenate(
        [hash_buckets[bucket_order], np.full(len(repeated), local_bucket)],
        dtype=np.int64,
    )

    bucket_starts = np.flatnonzero(is_run_start(bucket))
    # Ids are sorted within a bucket, so they compress very well when delta-encoded.
    id_deltas = np.diff(ids[output_idx], prepend=0)
    id_deltas[bucket_starts] = ids[output_idx[bucket_starts]]
    columns = {
        "fingerprints": fingerprints[output_idx],
        "id_steps": id_deltas,
        "sections": sections[output_idx],
    }
    return pa.record_batch(
        {"bucket": bucket[bucket_starts]}
        | {name: pack_binary(values, bucket_starts) for name, values in columns.items()}
    )


def _find_repeat_candidates(
    packed_windows: pa.Table, followers: int, num_buckets: int
) -> pa.Table:
    """Pair each repeated window in a bucket with a witness, and pack these candidates by ``doc_id`` bucket.

    Each witness also gets a candidate that points to itself. After every ``followers`` documents, the last
    one becomes the next witness, so no single shard has to process all copies of a passage.
    """
    fingerprints = unpack_binary(packed_windows["fingerprints"].to_pylist(), np.int64)
    ids = np.concatenate(
        [
            np.frombuffer(deltas, np.int64).cumsum()
            for deltas in packed_windows["id_steps"].to_pylist()
        ]
    )
    sections = unpack_binary(packed_windows["sections"].to_pylist(), np.int32)

    order = np.argsort(fingerprints)
    is_first = is_run_start(fingerprints[order])
    order = order[~(is_first & np.roll(is_first, -1))]
    order = order[np.lexsort((sections[order], ids[order], fingerprints[order]))]
    order = order[is_run_start(fingerprints[order], ids[order])]
    positions = np.arange(len(order))
    rank = positions - np.maximum.accumulate(
        np.where(is_run_start(fingerprints[order]), positions, 0)
    )
    duplicates = positions[rank > 0]
    witnesses = duplicates - 1 - (rank[duplicates] - 1) % followers
    unique_witnesses = witnesses[is_run_start(witnesses)]

    targets = order[np.concatenate([duplicates, unique_witnesses])]
    witness_idx = order[np.concatenate([witnesses, unique_witnesses])]
    bucket_order = np.lexsort((ids[targets], ids[targets] % num_buckets))
    targets = ids[targets[bucket_order]]
    witness_idx = witness_idx[bucket_order]
    candidates = np.rec.fromarrays(
        [targets, fingerprints[witness_idx], ids[witness_idx], sections[witness_idx]],
        dtype=_CANDIDATE_DTYPE,
    )
    bucket_starts = np.flatnonzero(is_run_start(targets % num_buckets))
    return pa.table(
        {
            "bucket": targets[bucket_starts] % num_buckets,
            "leads": pack_binary(candidates, bucket_starts),
        }
    )


def _attach_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield small document batches with each document's candidates. In each bucket, candidate rows must precede text rows."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(batch["bucket"].to_numpy())), len(batch)]
        )
    )
    for _, bucket_chunks in groupby(
        chunks, key=lambda chunk: chunk["bucket"][0].as_py()
    ):
        candidates, ids = np.zeros(0, _CANDIDATE_DTYPE), np.zeros(0, np.int64)
        for chunk in bucket_chunks:
            if packed := chunk["leads"].drop_null().to_pylist():
                candidates = np.concatenate(
                    [candidates, unpack_binary(packed, _CANDIDATE_DTYPE)]
                )
                candidates = candidates.take(np.argsort(candidates["doc_id"]))
                ids = candidates["doc_id"].copy()
            docs = chunk[len(packed) :]
            low, high = (
                np.searchsorted(ids, docs["doc_id"].to_numpy(), side)
                for side in ("left", "right")
            )
            docs, candidates_by_doc = docs.filter(low < high), [
                candidates[start:end] for start, end in zip(low, high) if start < end
            ]
            yield from (
                (docs[rows], candidates_by_doc[rows])
                for rows in slice_by_text_bytes(docs["text"])
            )


def _iter_candidate_spans(
    batch: pa.RecordBatch,
    candidates_by_doc: list[np.ndarray],
    width: int,
    shard_phrases: int,
) -> Iterator[tuple]:
    """Yield a text span for each run of consecutive windows that share a witness."""
    words = TokenizedTexts(batch["text"])
    fingerprints = ngram_hashes(words.hashes(), width)
    keys = zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist())
    for (doc_id, text_key), candidates, offset, count in zip(
        keys, candidates_by_doc, words.bounds, words.counts
    ):
        doc_fingerprints = fingerprints[offset : offset + max(count - width + 1, 0)]
        order = np.argsort(doc_fingerprints)
        candidate_idx, match_idx = expand_ranges(
            *(
                np.searchsorted(
                    doc_fingerprints[order], candidates["fingerprint"], side
                )
                for side in ("left", "right")
            )
        )
        windows = np.stack(
            [
                order[match_idx],
                candidates["section"][candidate_idx],
                candidates["witness_id"][candidate_idx],
            ]
        )
        windows = windows[
            :, (windows[2] != doc_id) | (windows[0] // shard_phrases == windows[1])
        ]
        windows = windows[:, np.lexsort(windows)]
        start, section, witness = windows[:, is_run_start(*windows)]
        is_span_start = is_run_start(witness, section, start - np.arange(len(start)))
        for first, last in zip(
            np.flatnonzero(is_span_start), np.flatnonzero(np.roll(is_span_start, -1))
        ):
            passage = words.passage(offset + start[first], offset + start[last] + width)
            yield witness[first], section[first], doc_id, text_key, start[
                first
            ], passage


def _find_occurrences(stretches: Iterator[tuple], width: int) -> Iterator[tuple]:
    """Build each shard's automaton from the witness spans, which must come first, and match the remaining spans."""
    for _, shard in groupby(stretches, key=lambda row: row[:2]):
        vocab, automaton = {}, ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for witness_id, _, doc_id, text_key, start, passage in shard:
            if doc_id == witness_id:
                encoded = "".join(
                    [
                        vocab.setdefault(word, chr(len(vocab) + 2))
                        for word in passage.split()
                    ]
                )
                for first in range(len(encoded) - width + 1):
                    automaton.add_word(encoded[first : first + width])
            elif vocab:
                automaton.make_automaton()
                encoded = "".join([vocab.get(word, "\x01") for word in passage.split()])
                ends = (
                    np.array([last for last, _ in automaton.iter(encoded)], np.int64)
                    + start
                    + 1
                )
                for first, end in merge_ranges(ends - width, ends):
                    yield doc_id, text_key, first, end, witness_id


def _next_prime(number: int) -> int:
    """Round ``number`` up to a prime. A prime bucket count avoids skew when ids have a regular stride."""
    while any(number % divisor == 0 for divisor in range(2, math.isqrt(number) + 1)):
        number += 1
    return number


def locate_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_phrases: int = SHARD_PHRASES,
    followers: int = MAX_MATCHES_PER_WITNESS,
) -> DataFrame:
    """Return the word ranges ``[start, end)`` whose windows also occur in a document with a smaller id.

    ``witness_id`` identifies one such document. ``text_key`` is ``xxhash64(text)`` and distinguishes rows
    that share an id. Ranges may overlap. ``shard_phrases`` and ``followers`` only control how work is partitioned.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").selectExpr(
        "bigint(doc_id)", "text"
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = _next_prime(
        max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(text_bytes / _BUCKET_BYTES),
        )
    )

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_text_bytes(batch["text"], _BUCKET_BYTES):
                yield _pack_windows_by_bucket(
                    batch[rows], window_words, num_buckets, shard_phrases
                )

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        int_fields = [
            (name, pa.int64())
            for name in ("witness_id", "section", "doc_id", "text_key", "start")
        ]
        schema = pa.schema([*int_fields, ("words", pa.binary())])
        for batch, candidates_by_doc in _attach_candidates(batches):
            yield from to_batches(
                _iter_candidate_spans(
                    batch, candidates_by_doc, window_words, shard_phrases
                ),
                schema,
            )

    # Sorting on both columns also makes the batches, and so the packed rows, deterministic across task retries.
    windows_by_bucket = (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_windows, _PACKED_WINDOW_SCHEMA)
        .groupBy("bucket")
    )
    candidates = checkpoint_and_clean_shuffle(
        windows_by_bucket.applyInArrow(
            lambda rows: _find_repeat_candidates(rows, followers, num_buckets),
            "bucket bigint, leads binary",
        )
    )
    spans = (
        texts.selectExpr(
            "*", "xxhash64(text) AS text_key", f"pmod(doc_id, {num_buckets}) AS bucket"
        )
        .unionByName(candidates, allowMissingColumns=True)
        .repartition("bucket")
        .sortWithinPartitions("bucket", isnull("leads"))
        .mapInArrow(extract_spans, _SPAN_SCHEMA)
        .repartition("witness_id", "section")
        .sortWithinPartitions("witness_id", "section", "doc_id")
    )
    schema = (
        "doc_id bigint, text_key bigint, start bigint, end bigint, witness_id bigint"
    )
    return checkpoint_and_clean_shuffle(
        map_rows(spans, partial(_find_occurrences, width=window_words), schema)
    )


def _remove_word_ranges(texts: pa.Array, ranges: pa.Array) -> Iterator[tuple]:
    words = TokenizedTexts(texts)
    for row, (text, text_ranges) in enumerate(zip(texts, ranges.to_pylist())):
        first, end = words.bounds[row : row + 2]
        cursor = words.text_starts[row]
        text_end = words.text_starts[row + 1] - 1
        segments, num_removed = [], 0
        for start, stop in (
            merge_ranges(*(np.array(text_ranges).T + first)) if text_ranges else ()
        ):
            segments.append(words.data[cursor : words.starts[start]])
            cursor = words.starts[stop] if stop < end else text_end
            num_removed += stop - start
        yield (
            b"".join([*segments, words.data[cursor:text_end]])
            if text.is_valid
            else None
        ), end - first, num_removed


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on whitespace, compared without normalization and removed with their trailing
    whitespace. Windows are matched against the original input. Adds or overwrites ``n_words`` and
    ``n_removed``, and preserves all rows and other columns. Null text stays null and counts as zero
    words. Repeats within a document or between rows that share an id are ignored, and rows with a null
    id are excluded from matching.
    """
    repeats_col = unique_column_name(docs, "repeats")
    repeats = locate_repeats(docs, window_words).groupBy("doc_id", "text_key")
    repeats = repeats.agg(collect_set(array("start", "end")).alias("ranges")).select(
        struct("*").alias(repeats_col)
    )
    join_condition = (col("doc_id") == col(repeats_col).doc_id) & (
        xxhash64("text") == col(repeats_col).text_key
    )
    remove_ranges_udf = make_text_udf(
        _remove_word_ranges, "struct<text: string, n_words: bigint, n_removed: bigint>"
    )
    return with_struct_fields(
        docs.join(repeats, join_condition, "left"),
        remove_ranges_udf("text", col(repeats_col).ranges),
    ).drop(repeats_col)
