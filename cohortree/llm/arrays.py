"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, is less than `limit`."""
    return (
        slice(start, stop)
        for start, stop in pairwise(run_bounds(lengths_to_bounds(sizes)[:-1] // limit))
    )


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `limit` bytes of `text`, since derived arrays are many times larger."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in chunk_slices(sizes, limit))


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at `bounds`, without copying the data."""
    offsets = (bounds * data.itemsize).astype(np.int64)
    array = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return array.cast(pa.binary())


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and offsets of a string array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `bounds`."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def rows_as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of a list array and the length of each list. Nulls are treated as empty."""
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )
