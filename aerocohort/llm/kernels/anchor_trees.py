"""Find rows within score windows, pruning with bounds propagated down a spanning tree of anchors.

A row's scores against two anchors differ by at most the distance between the anchors times the
row's norm. An exact score or a score range at a parent therefore bounds the score at each child.
The origin, where every row scores 0, provides a second bound for every anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from aerocohort.llm.kernels.arrays import members, sizes_to_offsets
from aerocohort.llm.kernels.ranking import (
    FLOAT_TOLERANCE,
    ScoredRows,
    TopKAccumulator,
    to_padded_matrices,
    row_norms,
)

# Rows per tree traversal, sized so that their vectors stay in the CPU cache.
_ROWS_AT_ONCE = 4096


class AnchorTree(NamedTuple):
    """A minimum spanning tree rooted at anchor 0, whose own edge connects it to the origin.

    ``radii`` holds each anchor's distance from the origin.
    """

    children: list[list[int]]
    edges: np.ndarray
    radii: np.ndarray

    @classmethod
    def spanning(cls, anchors: np.ndarray) -> Self:
        """Build the tree with Prim's algorithm, ordering children by descending subtree size."""
        points = anchors.astype(np.float32)
        sq_norms = row_norms(anchors) ** 2
        parents = np.zeros(len(points), np.int64)
        min_sq_dists = np.full(len(points), np.inf)
        unvisited = np.ones(len(points), bool)
        visit_order = []
        for _ in points:
            visit_order.append(current := int(min_sq_dists.argmin()))
            unvisited[current], min_sq_dists[current] = False, np.inf
            sq_dists = sq_norms + sq_norms[current] - 2 * (points @ points[current])
            is_closer = unvisited & (sq_dists < min_sq_dists)
            parents[is_closer], min_sq_dists[is_closer] = current, sq_dists[is_closer]
        subtree_sizes = np.ones(len(points), np.int64)
        children = [[] for _ in points]
        for anchor in reversed(visit_order[1:]):
            subtree_sizes[parents[anchor]] += subtree_sizes[anchor]
        for anchor in sorted(visit_order[1:], key=subtree_sizes.item, reverse=True):
            children[parents[anchor]].append(anchor)
        edge_vectors = anchors - anchors[parents]
        edge_vectors[:1] = anchors[:1]
        tolerance = FLOAT_TOLERANCE * np.sqrt(sq_norms.max(initial=0))
        return cls(
            children, row_norms(edge_vectors) + tolerance, np.sqrt(sq_norms) + tolerance
        )

    def bounds(self, norms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each anchor with lower and upper score bounds for rows with the given norms.

        The caller's in-place updates to the two arrays propagate to the anchor's children. The
        largest subtree is visited last, so few ancestors' arrays are held in memory at once.
        """
        origin_scores = np.zeros(len(norms))
        stack = [(0, origin_scores, origin_scores)] if self.children else []
        while stack:
            anchor, lower, upper = stack.pop()
            slack = self.edges[anchor] * norms
            lower, upper = lower - slack, np.minimum(
                upper + slack, self.radii[anchor] * norms
            )
            yield anchor, lower, upper
            stack += [(child, lower, upper) for child in self.children[anchor]]


class WindowSearch:
    """Finds the top-scoring rows with a different label in each of the anchors' score windows.

    Anchor ``i`` owns windows ``offsets[i]:offsets[i + 1]`` and must have at least one. Each window
    spans the scores from its floor to its ceiling. The floor rises once its top-k list is full.
    """

    def __init__(
        self,
        anchors: np.ndarray,
        labels: np.ndarray,
        floors: np.ndarray,
        ceilings: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        self._anchors = anchors
        self._labels = labels
        self._tree = AnchorTree.spanning(anchors)
        self._floors = floors
        self._ceilings = ceilings
        self._offsets = offsets
        self.products = 0

    def search(self, vectors: np.ndarray, labels: np.ndarray, count: int) -> ScoredRows:
        """Return the top ``count`` rows per window, scoring only rows whose bounds overlap one.

        Rows with the largest norms go first: they raise the floors, which prunes later rows.
        """
        top_k = TopKAccumulator(len(self._floors), count)
        norms = row_norms(vectors)
        by_norm_desc = np.argsort(-norms, kind="stable")
        for start in range(0, len(vectors), _ROWS_AT_ONCE):
            batch = np.sort(by_norm_desc[start : start + _ROWS_AT_ONCE])
            floors = np.maximum(self._floors, top_k.last_scores(slice(None)))
            results = list(
                self._descend(
                    vectors[batch], norms[batch], labels[batch], floors, count
                )
            )
            if results:
                windows, rows, scores = map(np.concatenate, zip(*results))
                top_k.offer(ScoredRows(windows, batch[rows], scores))
        return top_k.entries()

    def _descend(
        self,
        vectors: np.ndarray,
        norms: np.ndarray,
        labels: np.ndarray,
        all_floors: np.ndarray,
        count: int,
    ) -> Iterator[ScoredRows]:
        """Traverse the tree with a batch of rows, yielding each anchor's top rows per window."""
        for anchor, lower, upper in self._tree.bounds(norms):
            window_slice = slice(*self._offsets[anchor : anchor + 2])
            floors = all_floors[window_slice]
            ceilings = self._ceilings[window_slice]
            overlaps = _overlaps_any_window(lower, upper, floors, ceilings)
            rows = np.flatnonzero(overlaps & (labels != self._labels[anchor]))
            scores = (vectors.take(rows, axis=0) @ self._anchors[anchor]).astype(
                np.int64
            )
            self.products += len(rows)
            lower[rows] = upper[rows] = scores.astype(lower.dtype)
            if len(candidates := np.flatnonzero(scores >= floors.min())):
                windows, top_k = _top_k_per_window(
                    scores[candidates], floors, ceilings, count
                )
                yield ScoredRows(
                    window_slice.start + windows,
                    rows[candidates[top_k]],
                    scores[candidates[top_k]],
                )


def _overlaps_any_window(
    lower: np.ndarray, upper: np.ndarray, floors: np.ndarray, ceilings: np.ndarray
) -> np.ndarray:
    """Flag ranges that overlap a window. Only those that may lie in a gap are tested per window."""
    overlaps = (upper >= floors.min()) & (lower <= ceilings.max())
    if len(inner := np.flatnonzero((lower > ceilings.min()) & (upper < floors.max()))):
        overlaps[inner] = (
            (upper[inner, None] >= floors) & (lower[inner, None] <= ceilings)
        ).any(axis=1)
    return overlaps


def _top_k_per_window(
    scores: np.ndarray, floors: np.ndarray, ceilings: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window and score indices of each window's top ``count``. Earlier scores win ties."""
    order = np.argsort(-scores, kind="stable")
    negated_scores = -scores[order]
    positions = negated_scores.searchsorted(-ceilings)[:, None] + np.arange(count)
    in_window = positions < negated_scores.searchsorted(-floors, "right")[:, None]
    return in_window.nonzero()[0], order[positions[in_window]]


def mine_shard(count: int, anchors: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the top ``count`` negatives in a shard for each of the anchors' ``windows``."""
    shard, windows = shard.sort_by("vec_id"), anchors["windows"].combine_chunks()
    window_counts = windows.value_lengths().to_numpy()
    positive_ids, floors, ceilings = (
        field.to_numpy() for field in windows.flatten().flatten()
    )
    all_labels = pa.concat_arrays(
        [table["label"].combine_chunks() for table in (anchors, shard)]
    )
    anchor_labels, shard_labels = np.split(
        all_labels.dictionary_encode().indices.to_numpy(), [len(anchors)]
    )
    anchor_vectors, shard_vectors = to_padded_matrices(anchors, shard)
    search = WindowSearch(
        anchor_vectors, anchor_labels, floors, ceilings, sizes_to_offsets(window_counts)
    )
    top_k = search.search(shard_vectors, shard_labels, count)
    return pa.table(
        {
            "anchor_id": anchors["vec_id"].take(members(window_counts)[0][top_k.lists]),
            "positive_id": positive_ids[top_k.lists],
            "positive_score": ceilings[top_k.lists],
            "vec_id": shard["vec_id"].take(top_k.rows),
            "score": top_k.scores,
        }
    )
