"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)

SLICE_BYTES = 2 << 20
_ROW_BYTES = 64


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into one or more contiguous slices, each with a total size of at most ``limit`` plus one item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def slice_by_text_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices of about ``limit`` bytes of text to bound memory use in vectorized operations."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def to_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Convert each text to a Python string, treating nulls as empty and replacing invalid UTF-8."""
    return [text.decode(errors="replace") for text in to_bytes(texts)]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and integer values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        ends - np.cumsum(lengths), lengths
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return list(
        zip(starts[is_start].tolist(), max_ends[np.roll(is_start, -1)].tolist())
    )


def pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack contiguous runs of values into a binary column to avoid per-element overhead in Spark."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack_binary(buffers: Iterable[bytes], dtype: np.dtype | type) -> np.ndarray:
    """Concatenate packed buffers into a single array of type ``dtype``."""
    return np.frombuffer(b"".join(buffers), dtype)


def to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group tuples into Arrow record batches of about ``SLICE_BYTES`` each."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if buffer_size >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
