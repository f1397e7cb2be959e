"""NumPy helpers for ragged arrays stored as flat values plus row offsets (``bounds``).

Row ``i`` of such an array is ``values[bounds[i]:bounds[i + 1]]``, as in Arrow's lists and strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values with a bijective mixer."""
    mixed = values.astype(np.uint64)
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> 31
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and their bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, bounds)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def concat_in_batches(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least ``size`` elements.

    The last batch may be smaller. Empty batches are never yielded.
    """
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= size:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield np.concatenate(buffer)


def record_array(dtype: DTypeLike, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from its fields. The first field must be an array."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a string or binary column. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data_buffer = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, data_buffer]
    )


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
