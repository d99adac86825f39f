"""Fagin's threshold algorithm for top-k inner product search within one shard of vectors."""

import numpy as np
import pyarrow as pa

from aerocohort.llm.kernels.ranking import (
    FLOAT_TOLERANCE,
    ScoredRows,
    TopKAccumulator,
    to_padded_matrices,
    row_norms,
)

# Batch sizes: queries that scan the sorted lists together, and rows scored per matrix product.
_QUERIES_AT_ONCE, _ROWS_AT_ONCE = 256, 2048


class SortedLists:
    """An index with one sorted list per dimension, over shard rows already ordered by id.

    An additional list sorts rows by norm, which bounds scores regardless of dimensionality.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._order = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._lengths = row_norms(vectors) * (1 + FLOAT_TOLERANCE)
        self._longest_first = np.argsort(-self._lengths, kind="stable")
        self.products = 0

    def search(self, ids: np.ndarray, queries: np.ndarray, count: int) -> ScoredRows:
        """Return the top ``count`` rows for each query, excluding the row with the query's id.

        Lists are scanned in descending order for positive query weights and ascending order for
        negative ones. Ids break ties, so they are scanned as an additional list. Each row visited
        is fully scored once, unless its norm is too small to reach the top k. A query terminates
        as soon as no unseen row could displace its k-th result.
        """
        top_k = TopKAccumulator(len(queries), count)
        active = np.arange(len(queries))
        unseen = np.ones(len(self._ids), bool)
        depth = 0
        query_norms = row_norms(queries)
        while len(active):
            weights, scan_range = queries[active], slice(depth, depth := 2 * depth + 1)
            visited = np.zeros_like(unseen)
            visited[scan_range] = True
            visited[self._order[:, ::-1][(weights > 0).any(axis=0), scan_range]] = True
            visited[self._order[(weights < 0).any(axis=0), scan_range]] = True
            # Scan the norm-sorted list as fast as all the other lists combined.
            visited[self._longest_first[: 2 * len(self._order) * depth]] = True
            new_rows = self._longest_first[(visited & unseen)[self._longest_first]]
            for start in range(0, len(new_rows), _ROWS_AT_ONCE):
                rows = new_rows[start : start + _ROWS_AT_ONCE]
                eligible = active[
                    query_norms[active] * self._lengths[rows[0]]
                    >= top_k.last_scores(active)
                ]
                top_k.offer(
                    self._scored(
                        eligible, ids[eligible], queries[eligible], rows, top_k
                    )
                )
            unseen[new_rows] = False
            if not unseen.any():
                break
            upper_bound = ScoredRows(
                active, unseen.argmax(), self._thresholds(weights, depth)
            )
            can_improve = query_norms[active] * self._lengths[
                unseen
            ].max() >= top_k.last_scores(active)
            active = active[top_k.would_take(upper_bound) & can_improve]
        return top_k.entries()

    def _scored(
        self,
        active: np.ndarray,
        ids: np.ndarray,
        weights: np.ndarray,
        rows: np.ndarray,
        top_k: TopKAccumulator,
    ) -> ScoredRows:
        """Score ``rows`` and return those that meet each active query's top-k cutoff."""
        scores = weights @ self._vectors[rows].T
        self.products += scores.size
        cutoffs = top_k.last_scores(active).astype(scores.dtype)
        if len(rows) > top_k.size and not top_k.is_full(active):
            # Keep k + 1 candidates, since one of them may be a self-match.
            cutoffs = np.maximum(
                cutoffs, np.partition(scores, -top_k.size - 1)[:, -top_k.size - 1]
            )
        meets_cutoff = scores >= cutoffs[:, None]
        query_idx, row_idx = np.divmod(np.flatnonzero(meets_cutoff), len(rows))
        not_self = self._ids[rows[row_idx]] != ids[query_idx]
        query_idx = query_idx[not_self]
        row_idx = row_idx[not_self]
        return ScoredRows(
            active[query_idx],
            rows[row_idx],
            scores[query_idx, row_idx].astype(np.int64),
        )

    def _thresholds(self, weights: np.ndarray, depth: int) -> np.ndarray:
        """Compute an upper bound on unseen rows' scores from the next value in each sorted list."""
        dimensions = np.arange(len(self._order))
        upper, lower = (
            self._vectors[self._order[:, i], dimensions] for i in (-depth - 1, depth)
        )
        # The bound combines values from different rows, so it can overflow int64 for huge vectors.
        dtype = object if weights.dtype == np.int64 else np.int64
        values = np.where(weights > 0, upper, lower).astype(dtype)
        return (values * weights.astype(dtype)).sum(axis=1)


def search_shard(count: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the ``query_id``, ``vec_id`` and ``score`` of each query's top matches in a shard."""
    shard = shard.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    weights, vectors = to_padded_matrices(queries, shard)
    index = SortedLists(vec_ids, vectors)
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = slice(start, start + _QUERIES_AT_ONCE)
        top_k = index.search(query_ids[batch], weights[batch], count)
        results.append(
            np.stack([query_ids[batch][top_k.lists], vec_ids[top_k.rows], top_k.scores])
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
