"""Shingling, circulant MinHash signatures, and exact Jaccard verification within a block."""

import hashlib
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from aerocohort.llm.kernels.arrays import (
    lists,
    sizes_to_offsets,
    ranges,
    records,
    segment_sums,
    flatten_lists,
)
from aerocohort.llm.kernels.hashing import GOLDEN_RATIO_64, hash_ngrams, mix64
from aerocohort.llm.kernels.texts import Texts

# Size of the hash space that shingles map into, and the length of both permutations.
UNIVERSE_SIZE = 2**20

_SHINGLE_BATCH_SIZE = 512


def iter_shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    texts = Texts.of(pc.ascii_lower(column))
    spans = texts.runs(
        (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
    )
    word_hashes = texts.hashes(spans.starts, spans.ends)
    shingles = hash_ngrams(word_hashes, words)
    for start, end in pairwise(spans.offsets.tolist()):
        if end - start < words:
            yield hash_ngrams(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : end - words + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]


def shingle_lists(words: int, column: pa.Array) -> pa.ListArray:
    """Return the shingle set of each text as a list column."""
    sets = list(iter_shingle_sets(column, words))
    values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
    return lists(values, sizes_to_offsets([len(s) for s in sets]))


class CirculantMinHash:
    """C-MinHash: applies an initial permutation, then ranks by circular shifts of a second one."""

    def __init__(self, words: int, bands: int, rows: int, seed: int) -> None:
        self._words = words
        self._bands = bands
        self._rows = rows
        self._seed = seed

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial and ranking permutations, regenerated from the seed in each task."""
        rng = np.random.RandomState(self._seed)
        initial, ranking = (
            rng.permutation(UNIVERSE_SIZE).astype(np.uint32) for _ in range(2)
        )
        return initial, ranking

    @cached_property
    def _shifted(self) -> np.ndarray:
        """A zero-copy view whose row ``i`` holds position ``i``'s rank under each circular shift."""
        ranking = self.permutations[1]
        num_shifts = self._bands * self._rows
        return sliding_window_view(
            np.append(ranking, ranking[: num_shifts - 1]), num_shifts
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the minimum shingle rank under each shift."""
        positions = self.permutations[0][shingles % UNIVERSE_SIZE]
        min_ranks = np.full(self._bands * self._rows, UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            ranks = self._shifted[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_ranks, ranks.min(axis=0), out=min_ranks)
        return min_ranks

    def summarise(self, column: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, shingle set digest and one LSH bucket per band."""
        sets = list(iter_shingle_sets(column, self._words))
        signatures = np.array([self.signature(s) for s in sets], np.uint64)
        buckets = np.tile(np.arange(self._bands, dtype=np.uint64), len(sets))
        for band_row in signatures.reshape(-1, self._rows).T:
            buckets = mix64(buckets * GOLDEN_RATIO_64 + band_row)
        return records(
            n_shingles=np.array([len(s) for s in sets], np.int64),
            digest=pa.array(
                [hashlib.sha256(s).digest()[:16] for s in sets], pa.binary()
            ),
            buckets=lists(
                buckets.view(np.int64), np.arange(len(sets) + 1) * self._bands
            ),
        )


class SetBlock:
    """A block of shingle sets, matched at a Jaccard similarity of at least ``threshold_pct``."""

    def __init__(self, threshold_pct: int, column: pa.ListArray) -> None:
        shingles, self._offsets = flatten_lists(column)
        self._codes = (
            pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.intp)
        )
        self._sizes = np.diff(self._offsets)
        self._held = np.zeros(len(shingles), bool)
        self._percent = threshold_pct

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``row`` meets the threshold."""
        probe = self._codes[self._offsets[row] : self._offsets[row + 1]]
        sizes = self._sizes[candidates]
        self._held[probe] = True
        hits = self._held[self._codes[ranges(self._offsets[candidates], sizes)]]
        self._held[probe] = False
        return candidates[
            self._suffices(
                segment_sums(hits, sizes_to_offsets(sizes)), sizes + len(probe)
            )
        ]

    def may_be_similar(self, row: int) -> np.ndarray:
        """Return a mask of the sets that pass the lossless length and prefix filters.

        A similar set can miss at most a fixed fraction of this set's shingles. Overlap is counted
        on a prefix of the rarest shingles just over that fraction, and all remaining shingles are
        assumed to match, which gives an upper bound on the intersection size.
        """
        postings, offsets = self._holders
        probe = self._codes[self._offsets[row] : self._offsets[row + 1]]
        suffix_len = max((self._percent * len(probe) - 1) // 100, 0)
        prefix = probe[
            np.argsort(offsets[probe + 1] - offsets[probe])[: len(probe) - suffix_len]
        ]
        hits = postings[ranges(offsets[prefix], offsets[prefix + 1] - offsets[prefix])]
        max_overlap = np.minimum(
            np.bincount(hits, minlength=len(self._sizes)) + suffix_len, self._sizes
        )
        return self._suffices(max_overlap, self._sizes + len(probe))

    @cached_property
    def _holders(self) -> tuple[np.ndarray, np.ndarray]:
        """An inverted index from shingles to sets, as concatenated posting lists and offsets."""
        set_ids = np.repeat(np.arange(len(self._sizes)), self._sizes)
        return set_ids[np.argsort(self._codes)], sizes_to_offsets(
            np.bincount(self._codes)
        )

    def _suffices(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self._percent * (size_sums - overlap)


def link_block(threshold_pct: int, block: pa.Table) -> pa.Table:
    """Return the edges that connect a block's components, verified by exact Jaccard similarity.

    If the leader is flagged in ``probes``, it is compared with all targets (flagged in ``hosts``).
    Sets in its component are then resolved and skip probing. Every other probe is checked against
    resolved targets and those with a higher node id, so no pair is compared twice. Only candidates
    that pass the length and prefix filters are verified in full.
    """
    block = block.sort_by([("leads", "descending"), ("node", "ascending")])
    sets = SetBlock(threshold_pct, block["shingles"].combine_chunks())
    nodes = block["node"].to_numpy()
    is_probe = block["probes"].to_numpy()
    is_target = block["hosts"].to_numpy() & ~block["leads"].to_numpy()
    components = block["component"].to_numpy().copy()
    edges = [np.zeros((0, 2), np.int64)]

    def link_matches(row: int, candidate_mask: np.ndarray) -> None:
        if candidate_mask.any() and len(
            matches := sets.similar(row, np.flatnonzero(candidate_mask))
        ):
            matched_components, first_idx = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[row]
            edges.append(
                np.column_stack([np.full(len(first_idx), row), matches[first_idx]])
            )

    if is_probe[0]:
        link_matches(0, is_target)
    resolved = components == components[0]
    for row in np.flatnonzero(is_probe & ~resolved):
        eligible = (
            is_target
            & (resolved | (nodes > nodes[row]))
            & (components != components[row])
        )
        if eligible.any():
            link_matches(row, eligible & sets.may_be_similar(row))
    return pa.table(list(nodes[np.concatenate(edges).T]), ["node", "other_node"])
