"""Convert feature arrays between Arrow and NumPy on executors without creating a Python object per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from paysieve.runtime import ship_module_to_executors

ship_module_to_executors(__name__)


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def to_arrays(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split flat values into an Arrow list array with the given row lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_arrays(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
