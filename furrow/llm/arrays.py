"""NumPy run, range and interval helpers for vectorized processing of document batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group. Bounds must fit in 32 bits."""
    group_bits = groups.astype(np.int64) << 32
    starts = np.sort(group_bits | starts)
    ends = np.sort(group_bits | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def flatten_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and list lengths. Null lists count as empty."""
    return column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), pa.array(values)
    )


def flatten_bytes(column: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into an array of ``dtype`` and its row offsets."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat values and row offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
