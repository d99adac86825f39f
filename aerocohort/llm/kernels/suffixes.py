"""Exact duplicate substring detection with per-bucket suffix arrays.

Every substring of ``length`` bytes has an *anchor*: a content-defined minimizer position within
its first ``width`` bytes. Adjacent substrings usually share an anchor and are shuffled together as
one *piece* of text. The *lead* is the bytes from the anchor onward that all of them contain, so
equal substrings fall in pieces with equal leads, at the same distance from the anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from aerocohort.llm.kernels.arrays import (
    lists,
    members,
    records,
    split_column_by_size,
    flatten_lists,
)
from aerocohort.llm.kernels.hashing import GOLDEN_RATIO_64, mix64
from aerocohort.llm.kernels.texts import Spans, Texts, sliding_uint64

# Factor by which the anchor window shrinks when pieces at bucket boundaries are split again.
NARROWING = 16

# Number of bytes that encode each word in word-level suffix arrays.
WORD_BYTES = 4

_POSITION_BATCH_SIZE = 2**15


def word_codes(column: pa.Array) -> pa.Array:
    """Split each text on ASCII whitespace and encode each word as a ``WORD_BYTES``-byte hash."""
    texts = Texts.of(column)
    spans = texts.runs(
        (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
    )
    codes = mix64(texts.hashes(spans.starts, spans.ends)).astype(f"<u{WORD_BYTES}")
    buffers = (spans.offsets * WORD_BYTES).astype(np.int32), codes
    return pa.Array.from_buffers(
        pa.binary(), len(column), [None, *map(pa.py_buffer, buffers)]
    )


def multikey_quicksort(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Argsort the suffixes at ``positions`` by at least their first ``depth`` bytes.

    Each range is partitioned three ways around an eight-byte pivot key, and only the equal
    partition advances to the next key. Each step is vectorized across all unsorted ranges.
    """
    all_keys = sliding_uint64(data, ">", padding=depth)
    rng = np.random.default_rng(0)
    order = np.arange(len(positions))
    active = np.arange(len(positions))
    is_start = active == 0
    prefix_len = np.zeros(len(positions), np.int64)
    while len(active):
        range_ids = np.cumsum(is_start) - 1
        starts = np.flatnonzero(is_start)
        keys = all_keys[positions[order[active]] + prefix_len]
        pivots = keys[rng.integers(starts, np.append(starts[1:], len(active)))][
            range_ids
        ]
        partitions = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partitions, kind="stable")
        order[active], partitions = order[active][permutation], partitions[permutation]
        prefix_len += 8 * (partitions % 3 == 1)
        is_start = np.diff(partitions, prepend=-1) != 0
        unsorted = ~(is_start & np.append(is_start[1:], True)) & (prefix_len < depth)
        active = active[unsorted]
        is_start = is_start[unsorted]
        prefix_len = prefix_len[unsorted]
    return order


class SuffixArray:
    """A sparse suffix array with longest common prefix (LCP) lengths capped at ``depth``."""

    def __init__(self, data: np.ndarray, positions: np.ndarray, depth: int) -> None:
        order = multikey_quicksort(data, positions, depth)
        prefixes = sliding_window_view(np.pad(data, (0, depth)), depth)[
            positions[order]
        ]
        mismatches = prefixes[1:] != prefixes[:-1]
        self._common = np.pad(
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth), 1
        )
        self._places = np.argsort(order)

    def longest_match(self) -> np.ndarray:
        """Return each suffix's maximum LCP length with any other suffix."""
        return np.maximum(self._common[:-1], self._common[1:])[self._places]

    def classes(self, depth: int) -> np.ndarray:
        """Return 1-based class ids, equal for suffixes that share their first ``depth`` bytes."""
        return np.cumsum(self._common < depth)[self._places]


class Pieces(NamedTuple):
    """Ordered ranges of a buffer. Adding ``shifts`` gives positions in each source row's text."""

    rows: np.ndarray
    shifts: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray


class Anchoring(NamedTuple):
    """Groups ``length``-byte substrings into pieces, up to ``width`` (a power of two) per piece."""

    length: int
    width: int

    @classmethod
    def widest(cls, length: int) -> "Anchoring":
        """Minimize the piece count, keeping leads at least ``length / 3`` so they rarely collide."""
        return cls(
            length, 1 if length < 24 else 2 ** ((2 * length // 3).bit_length() - 1)
        )

    @property
    def lead(self) -> int:
        """The number of bytes in a lead."""
        return self.length - self.width + 1

    def narrower(self) -> "Anchoring":
        """Return the anchoring used at bucket boundaries, with a smaller width and longer leads."""
        return self._replace(width=max(self.width // NARROWING, 1))

    def leads(self, column: pa.Array) -> pa.ListArray:
        """Return the hash, occurrence count and first piece index of each distinct lead."""
        texts = Texts.of(column)
        spans, anchors = self._anchored(texts)
        # Hash the leads in chunks, because every byte in a single-character run is an anchor.
        chunks = np.array_split(anchors, len(anchors) // _POSITION_BATCH_SIZE + 1)
        hashes = np.concatenate(
            [texts.hashes(pos, pos + self.lead) for pos in chunks]
        ).view(np.int64)
        _, first_idx, counts = np.unique(hashes, return_index=True, return_counts=True)
        first_idx, counts = np.sort(first_idx), counts[np.argsort(first_idx)]
        sizes = np.diff(spans.offsets)
        rows, piece_idx = members(sizes)
        lead_stats = records(
            lead=hashes[first_idx],
            copies=counts,
            piece=piece_idx[first_idx],
            pieces=sizes[rows[first_idx]],
        )
        return lists(lead_stats, np.searchsorted(first_idx, spans.offsets))

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each ``text`` into pieces, skipping the piece indices listed in ``lone``."""
        for batch in batches:
            for chunk in split_column_by_size(batch["text"]):
                texts = Texts.of(batch["text"][chunk])
                spans, anchors = self._anchored(texts)
                singleton_idx, offsets = flatten_lists(batch["lone"][chunk])
                keep_mask = np.ones(len(anchors), bool)
                keep_mask[
                    singleton_idx + np.repeat(spans.offsets[:-1], np.diff(offsets))
                ] = False
                rows = spans.owners()[keep_mask]
                positions = (
                    spans.starts[keep_mask],
                    anchors[keep_mask],
                    spans.ends[keep_mask],
                )
                pieces = Pieces(rows, -texts.offsets[rows], *positions)
                yield from _deduplicate_pieces(
                    batch["document"][chunk], texts.data, pieces
                )

    def sort_bucket(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a bucket's duplicate ranges, then narrower pieces for its first and last leads."""
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        bucket = pa.concat_batches(batches)
        encoded = bucket["bytes"].dictionary_encode()
        texts = Texts.of(encoded.dictionary)
        row_to_piece = encoded.indices.to_numpy()
        _, first_rows, counts = np.unique(
            row_to_piece, return_index=True, return_counts=True
        )
        row_anchors = bucket["anchor"].to_numpy()
        max_dist = (row_anchors - bucket["start"].to_numpy())[first_rows]
        min_dist = max_dist + self.length - np.diff(texts.offsets)
        anchors = texts.offsets[:-1] + max_dist

        forward_sa = SuffixArray(texts.data, anchors, self.length)
        dup_min, dup_max = self._repeated_distances(
            texts.data, anchors, forward_sa, min_dist, max_dist
        )
        dup_min, dup_max = np.where(
            counts > 1, (min_dist, max_dist), (dup_min, dup_max)
        )[:, row_to_piece]
        dup_rows = np.flatnonzero(dup_min <= dup_max)
        starts = row_anchors - dup_max
        ends = row_anchors - dup_min + self.length
        yield _build_range_batch(
            bucket["document"].take(dup_rows), starts[dup_rows], ends[dup_rows]
        )

        lead_ids = forward_sa.classes(self.lead)
        boundary_idx = np.flatnonzero((lead_ids == 1) | (lead_ids == lead_ids.max()))
        width = self.narrower().width
        parents, steps = members(
            max_dist[boundary_idx] // width - min_dist[boundary_idx] // width + 1
        )
        boundary_idx = boundary_idx[parents]
        deltas = (max_dist[boundary_idx] // width - steps) * width
        pieces = Pieces(
            rows=first_rows[boundary_idx],
            shifts=row_anchors[first_rows[boundary_idx]] - anchors[boundary_idx],
            starts=anchors[boundary_idx]
            - np.minimum(max_dist[boundary_idx], deltas + width - 1),
            anchors=anchors[boundary_idx] - deltas,
            ends=anchors[boundary_idx]
            - np.maximum(min_dist[boundary_idx], deltas)
            + self.length,
        )
        yield from _deduplicate_pieces(bucket["document"], texts.data, pieces)

    def _anchored(self, texts: Texts) -> tuple[Spans, np.ndarray]:
        """Return piece spans and anchors, placed at each window's leftmost minimum 8-byte hash."""
        num_bytes = len(texts.data)
        ngrams = sliding_uint64(texts.data, padding=self.width)
        anchors = np.empty(num_bytes, np.uint32)
        for start in range(0, num_bytes, _POSITION_BATCH_SIZE):
            end = min(start + _POSITION_BATCH_SIZE, num_bytes) + self.width - 1
            hashes = (ngrams[start:end] * GOLDEN_RATIO_64) >> 32
            minimizers = hashes << 32 | np.arange(start, end, dtype=np.uint64)
            for level in range(self.width.bit_length() - 1):
                minimizers = np.minimum(
                    minimizers[: -(2**level)], minimizers[2**level :]
                )
            anchors[start : start + len(minimizers)] = minimizers
        sizes = np.diff(texts.offsets)
        num_substrings = np.maximum(sizes - self.length + 1, 0)
        run_lengths = np.column_stack([num_substrings, sizes - num_substrings]).ravel()
        is_substring_start = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
        spans = texts.runs(is_substring_start, anchors != np.roll(anchors, 1))
        pieces = spans._replace(ends=spans.ends + self.length - 1)
        return pieces, anchors[spans.starts].astype(np.int64)

    def _repeated_distances(
        self,
        data: np.ndarray,
        anchors: np.ndarray,
        forward_sa: SuffixArray,
        min_dist: np.ndarray,
        max_dist: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum distance before each anchor at which a duplicate starts.

        Two substrings are equal if they match both from the anchor onward and up to the end of the
        lead. A second suffix array, built over the reversed bytes, checks the latter.
        """
        reverse_sa = SuffixArray(
            data[::-1], len(data) - anchors - self.lead, self.length
        )
        min_dist = np.maximum(min_dist, self.length - forward_sa.longest_match())
        max_dist = np.minimum(max_dist, reverse_sa.longest_match() - self.lead)
        dup_min = np.full(len(anchors), self.width)
        dup_max = np.full(len(anchors), -1)
        for dist in range(self.width):
            candidates = np.flatnonzero((min_dist <= dist) & (dist <= max_dist))
            if len(candidates) > 1:
                suffix_ids = forward_sa.classes(self.length - dist)[candidates]
                substring_keys = (
                    suffix_ids << 32 | reverse_sa.classes(self.lead + dist)[candidates]
                )
                _, inverse, counts = np.unique(substring_keys, False, True, True)
                dup_idx = candidates[counts[inverse] > 1]
                dup_min[dup_idx], dup_max[dup_idx] = (
                    np.minimum(dup_min[dup_idx], dist),
                    dist,
                )
        return dup_min, dup_max


def _deduplicate_pieces(
    documents: pa.Array, data: np.ndarray, pieces: Pieces
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's first occurrence, then ranges covering all copies of duplicated pieces."""
    seen: dict[bytes, int] = {}
    buffer = data.tobytes()
    bounds = enumerate(zip(pieces.starts.data, pieces.ends.data))
    first_idx = np.fromiter(
        (seen.setdefault(buffer[lo:hi], i) for i, (lo, hi) in bounds), np.int64
    )
    starts, anchors, ends = (
        pieces.shifts + pos for pos in (pieces.starts, pieces.anchors, pieces.ends)
    )
    distinct_idx = np.fromiter(seen.values(), np.int64)
    positions = starts[distinct_idx], ends[distinct_idx], anchors[distinct_idx]
    yield _build_range_batch(
        documents.take(pieces.rows[distinct_idx]), *positions, list(seen)
    )

    is_duplicate = np.bincount(first_idx)[first_idx] > 1
    rows = pieces.rows[is_duplicate]
    starts = starts[is_duplicate]
    ends = ends[is_duplicate]
    is_start = (np.diff(rows, prepend=-1) != 0) | (starts > np.roll(ends, 1))
    yield _build_range_batch(
        documents.take(rows[is_start]), starts[is_start], ends[np.roll(is_start, -1)]
    )


def _build_range_batch(
    documents: pa.Array,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray | None = None,
    contents: list[bytes] | None = None,
) -> pa.RecordBatch:
    """Build a batch of pieces to compare, or of duplicate ranges if ``contents`` is omitted."""
    nulls = [None] * len(documents)
    return pa.record_batch(
        {
            "document": documents,
            "start": starts,
            "end": ends,
            "anchor": pa.array(nulls if anchors is None else anchors, pa.int64()),
            "bytes": pa.array(nulls if contents is None else contents, pa.binary()),
        }
    )


def cut_out(text: pa.Array, ranges: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent ranges and remove them from each text. Ranges must be sorted."""
    spans, retained = [], []
    for value, row_ranges in zip(text, ranges):
        merged: list[list[int]] = []
        for start, end in row_ranges.as_py() or ():
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        data = value.as_py()
        bounds = [0, *(bound for span in merged for bound in span), len(data)]
        retained.append(
            b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
        spans.append([tuple(span) for span in merged])
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return records(
        spans=pa.array(spans, pa.list_(span_type)), kept=pa.array(retained, pa.binary())
    )
