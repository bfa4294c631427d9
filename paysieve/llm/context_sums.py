"""Accumulate integer vectors by 64-bit key and store the sums losslessly in sparse shards.

Most words are rare, so their sums can be encoded as a few small deltas from zero, at one byte per delta.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from paysieve.llm.arrays import expand_ranges, is_run_start
from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

DIMENSIONS = 64

# Sorted keys, the delta count per key and the encoded deltas. Then, for keys that would need too many deltas: their
# indices, their dense int8 rows, and the flat indices and values of the sums that overflow one byte.
Shard = tuple[np.ndarray, ...]

_LARGE = -128

# A delta is encoded as (index into this array) * DIMENSIONS + dimension.
_STEP_SIZES = np.array([1, 2, -1, -2])


class SumAccumulator:
    """Table of running sums that grows by one row for each new key."""

    def __init__(self, kind: type):
        self.keys = np.zeros(0, np.uint64)
        self.values = np.zeros((0, DIMENSIONS), kind)

    def rows_for(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row index, adding rows for new keys. Invalidates existing views of ``values``."""
        num_existing = len(self.keys)
        row_idx, self.keys = pd.factorize(np.concatenate([self.keys, keys]))
        self.values.resize((len(self.keys), DIMENSIONS), refcheck=False)
        return row_idx[num_existing:]


def group_by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each non-empty shard and the indices of its keys, sorted by key."""
    order = np.argsort(keys)
    shard_ids = (keys[order] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    for start, end in pairwise([*np.flatnonzero(is_run_start(shard_ids)), len(keys)]):
        yield int(shard_ids[start]), order[start:end]


def pack_shard(keys: np.ndarray, sums: np.ndarray) -> bytes:
    """Serialize sorted keys and their sums, encoding each row as deltas or dense values, whichever is smaller."""
    clipped = np.empty(sums.shape, np.int8)
    np.clip(sums, _LARGE + 1, -_LARGE - 1, out=clipped, casting="unsafe")
    delta_counts = (np.abs(clipped).view(np.uint8) + 1) // 2
    dense_idx = np.flatnonzero(delta_counts.sum(axis=1) >= DIMENSIONS)
    delta_counts[dense_idx] = 0
    flat_idx = np.flatnonzero(delta_counts > 0)
    values = clipped.take(flat_idx)
    counts = delta_counts.take(flat_idx)
    deltas = np.repeat(
        (flat_idx % DIMENSIONS + np.where(values < 0, 3, 1) * DIMENSIONS).astype(
            np.uint8
        ),
        counts,
    )
    deltas[np.cumsum(counts, dtype=np.int64)[values % 2 == 1] - 1] -= DIMENSIONS
    dense_rows = clipped[dense_idx]
    dense_sums = sums[dense_idx]
    overflow_idx = np.flatnonzero(dense_rows != dense_sums)
    dense_rows.put(overflow_idx, _LARGE)
    lengths = delta_counts.sum(axis=1, dtype=np.uint8)
    return pickle.dumps(
        (
            keys,
            lengths,
            deltas,
            dense_idx,
            dense_rows,
            overflow_idx,
            dense_sums.take(overflow_idx),
        )
    )


def open_shard(packed: bytes) -> Shard:
    """Deserialize a packed shard for lookups."""
    return pickle.loads(packed)


def _find_matching_indices(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the queries found in ``sorted_values`` and their positions in it."""
    positions = np.searchsorted(sorted_values, queries)
    query_idx = np.flatnonzero(positions < len(sorted_values))
    query_idx = query_idx[sorted_values[positions[query_idx]] == queries[query_idx]]
    return query_idx, positions[query_idx]


def lookup_sums(shard: Shard, query_keys: np.ndarray) -> np.ndarray:
    """Return the sums for each query key, or zeros if the key is not in the shard."""
    keys, lengths, deltas, dense_idx, dense_rows, overflow_idx, overflow_values = shard
    sums = np.zeros((len(query_keys), DIMENSIONS), np.int64)
    query_idx, key_idx = _find_matching_indices(keys, query_keys)
    ends = np.cumsum(lengths, dtype=np.int64)[key_idx]
    match_idx, delta_idx = expand_ranges(ends - lengths[key_idx], ends)
    matched_deltas = deltas[delta_idx]
    flat_idx = query_idx[match_idx] * DIMENSIONS + (matched_deltas & (DIMENSIONS - 1))
    np.add.at(
        sums.reshape(-1), flat_idx, _STEP_SIZES.take(matched_deltas // DIMENSIONS)
    )
    match_idx, row_idx = _find_matching_indices(dense_idx, key_idx)
    query_idx = query_idx[match_idx]
    matched_rows = dense_rows[row_idx]
    sums[query_idx] = matched_rows
    match_idx, dims = np.divmod(np.flatnonzero(matched_rows == _LARGE), DIMENSIONS)
    sums[query_idx[match_idx], dims] = overflow_values[
        np.searchsorted(overflow_idx, row_idx[match_idx] * DIMENSIONS + dims)
    ]
    return sums
