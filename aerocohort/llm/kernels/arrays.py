"""Ragged array utilities. A ragged array stores many lists as flat values plus offsets."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a kernel processes at once. Its scratch memory is a multiple of this.
SLICE_BYTES = 2**20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened value's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return column.flatten().to_numpy(), sizes_to_offsets(sizes)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values. An empty array gives one empty slice."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous chunks. A chunk may exceed the limit by less than its last item."""
    return find_equal_runs(sizes_to_offsets(sizes)[:-1] // limit)


def split_column_by_size(column: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split a string or list column into size-bounded chunks of whole rows."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return split_by_size(length_fn(column).fill_null(0).to_numpy(), limit)


def make_chunked(
    kernel: Callable[[pa.Array], pa.Array], limit: int = SLICE_BYTES
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a one-value-per-row kernel to run in chunks, bounding memory for any batch size."""

    def apply_in_chunks(column: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [kernel(column[rows]) for rows in split_column_by_size(column, limit)]
        )
        # Workers are reused across tasks and would otherwise retain their peak scratch memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return results

    return apply_in_chunks
