"""Conversion of integer vectors to matrices, and batched top-k selection."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aerocohort.llm.kernels.arrays import flatten_lists

NO_SCORE = np.iinfo(np.int64).min

# Relative tolerance added to norm-based bounds so that rounding errors can't prune a valid row.
FLOAT_TOLERANCE = 1e-9


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's ``vector`` column to a matrix, zero-padded to a common width.

    Uses the fastest dtype in which all inner products between the tables are exact.
    """
    columns = [flatten_lists(table["vector"].combine_chunks()) for table in tables]
    width = max(np.diff(offsets).max(initial=0) for _, offsets in columns)
    matrices = []
    for values, offsets in columns:
        matrices.append(np.zeros((len(offsets) - 1, width), np.int64))
        matrices[-1][np.arange(width) < np.diff(offsets)[:, None]] = values
    max_product = max(row_norms(matrix).max(initial=0) for matrix in matrices) ** 2
    dtype = (
        np.float32
        if max_product < 2**23
        else np.float64 if max_product < 2**52 else np.int64
    )
    return [matrix.astype(dtype, copy=False) for matrix in matrices]


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))


class ScoredRows(NamedTuple):
    """Parallel arrays of top-k list ids, row indices and scores."""

    lists: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


class TopKAccumulator:
    """Tracks the ``size`` highest-scoring rows per list. Ties go to the lower row index."""

    def __init__(self, num_lists: int, size: int) -> None:
        self.size = size
        self._scores = np.full((num_lists, size), NO_SCORE)
        self._rows = np.zeros((num_lists, size), np.int64)

    def last_scores(self, list_ids: np.ndarray | slice) -> np.ndarray:
        """Return the k-th best score of each given list, or ``NO_SCORE`` if it is not yet full."""
        return self._scores[list_ids, -1]

    def is_full(self, list_ids: np.ndarray) -> bool:
        """Return whether all the given lists are full."""
        return bool((self.last_scores(list_ids) != NO_SCORE).all())

    def would_take(self, candidates: ScoredRows) -> np.ndarray:
        """Return a mask of the candidates that outrank the k-th entry of their list."""
        kth_scores = self.last_scores(candidates.lists)
        wins_tie = candidates.rows < self._rows[candidates.lists, -1]
        return (candidates.scores > kth_scores) | (
            (candidates.scores == kth_scores) & wins_tie
        )

    def offer(self, candidates: ScoredRows) -> None:
        """Merge candidates into the top-k lists. They must not have been offered before."""
        accepted = self.would_take(candidates)
        k = self.size
        if not accepted.any():
            return
        affected = np.unique(candidates.lists[accepted])
        current = ScoredRows(
            affected.repeat(k), self._rows[affected], self._scores[affected]
        )
        list_ids, rows, scores = (
            np.append(old, new[accepted]) for old, new in zip(current, candidates)
        )
        order = np.lexsort([rows, ~scores, list_ids])
        top_idx = order[
            np.searchsorted(list_ids[order], affected)[:, None] + np.arange(k)
        ]
        self._rows[affected], self._scores[affected] = rows[top_idx], scores[top_idx]

    def entries(self) -> ScoredRows:
        """Return all retained entries, ordered by list and then by descending score."""
        valid_mask = self._scores != NO_SCORE
        return ScoredRows(
            np.nonzero(valid_mask)[0], self._rows[valid_mask], self._scores[valid_mask]
        )
