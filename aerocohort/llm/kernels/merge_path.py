"""Merge the token end offsets of two tokenizations using equal-sized Merge Path partitions.

The merge is a path through a grid with a row per A token and a column per B token. A binary search
is enough to find where it crosses a diagonal, so the partitions between evenly spaced diagonals
are independent. All partitions advance in lockstep, regardless of text length.
"""

from typing import NamedTuple

import numpy as np

from aerocohort.llm.kernels.arrays import sizes_to_offsets

PIECE_STEPS = 64


class Overlaps(NamedTuple):
    """Token indices ``a`` and ``b`` and the alignment ``group`` of each overlap, in order."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Return how many A offsets the merge has consumed at each diagonal. Ties go to A."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        advance_a = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[advance_a]] = middle[advance_a] + 1
        high[active[~advance_a]] = middle[~advance_a]
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, partition_size: int = PIECE_STEPS
) -> Overlaps:
    """Find all overlapping token pairs from the end offsets of two tokenizations of the same bytes."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), partition_size)
    a = find_diagonal_crossings(a_ends, b_ends, diagonals)
    b = diagonals - a
    # Pad the last partition with empty tokens, which produce no overlaps.
    a_offsets, b_offsets = (
        np.pad(np.append(0, ends), (0, partition_size + 1), "edge")
        for ends in (a_ends, b_ends)
    )
    path = np.empty((len(Overlaps._fields), partition_size, len(diagonals)), np.int32)
    is_overlap = np.empty(path.shape[1:], bool)
    closed_groups = np.zeros(len(diagonals), np.int32)
    position = np.maximum(a_offsets[a], b_offsets[b])
    for step in range(partition_size):
        a_end, b_end = a_offsets[a + 1], b_offsets[b + 1]
        end = np.minimum(a_end, b_end)
        advance_a = a_end <= b_end
        path[:, step], is_overlap[step] = (a, b, closed_groups), end > position
        closed_groups += a_end == b_end
        a = a + advance_a
        b = b + ~advance_a
        position = end
    # Make group IDs global: a partition's first group continues the one left open before it.
    path[-1] += sizes_to_offsets(closed_groups)[:-1].astype(np.int32)
    overlap_indices = np.flatnonzero(is_overlap.T)
    return Overlaps(*(field.T.ravel()[overlap_indices] for field in path))
