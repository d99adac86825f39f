"""Seed-and-extend search for benchmark items: seeds locate passages, Smith-Waterman aligns them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerocohort.llm.kernels.arrays import (
    find_equal_runs,
    lists,
    members,
    sizes_to_offsets,
    split_by_size,
    split_column_by_size,
    flatten_lists,
)
from aerocohort.llm.kernels.hashing import MISSING, HashTable, hash_skipgrams
from aerocohort.llm.kernels.texts import Texts

# Score for a matching word, and penalties for a substitution and for an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1

_MAX_BATCH_CELLS = 2**16
_HITS_AT_ONCE = 2**18
_SCORE_UNIT = 2**32


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, ignoring case and punctuation, and each text's offset into them."""
    texts = Texts.of(pc.utf8_lower(column))
    words = texts.words(texts.kinds())
    return texts.hashes(words.starts, words.ends), words.offsets


def word_lists(column: pa.Array) -> pa.ListArray:
    """Return the word hashes of each text as an Arrow list."""
    hashes, offsets = hash_words(column)
    return lists(hashes.view(np.int64), offsets)


def seed_shapes(words: int) -> list[tuple[int, ...]]:
    """Return word offsets per seed shape: contiguous, gap before the last word, or gaps throughout.

    A seed of any shape in an item matches the same words in any shape in a text, so it tolerates
    a word being substituted, inserted or deleted in its gaps.
    """
    gap_before_last = (*range(words - 1), words) if words > 1 else (0,)
    return sorted({tuple(range(words)), gap_before_last, tuple(range(0, 2 * words, 2))})


class WordCounter:
    """Counts occurrences of the given distinct words across all texts in a task."""

    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        self._numbers = HashTable.of(words)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``uses`` per observed ``word``, counting out-of-vocabulary words under null."""
        counts = np.zeros(len(self._words) + 1, np.int64)
        for batch in batches:
            for chunk in split_column_by_size(batch["text"]):
                word_ids = self._numbers.get(hash_words(batch["text"][chunk])[0])
                counts += np.bincount(word_ids - MISSING, minlength=len(counts))
        observed = np.flatnonzero(counts)
        words = pa.array(np.append(0, self._words)[observed], mask=observed == 0)
        yield pa.record_batch({"word": words, "uses": counts[observed]})


def smith_waterman(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return the score, passage start and passage end of the best local alignment per row pair.

    The two matrices must use different padding values. Each cell packs its score in the high bits
    and its alignment's start in the low bits. A running maximum vectorises the gaps along a row.
    """
    initial_row = np.arange(passages.shape[1] + 1)
    gap_costs = initial_row * GAP * _SCORE_UNIT
    row = np.tile(initial_row, (len(passages), 1))
    best = row.copy()
    for word in items.T:
        diagonal = (
            row[:, :-1]
            + np.where(passages == word[:, None], MATCH, -MISMATCH) * _SCORE_UNIT
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] - GAP * _SCORE_UNIT), initial_row[1:]
        )
        row = np.maximum.accumulate(row + gap_costs, axis=1) - gap_costs
        np.maximum(best, row, out=best)
    ends = (best // _SCORE_UNIT).argmax(axis=1)
    return np.stack([*np.divmod(best[np.arange(len(best)), ends], _SCORE_UNIT), ends])


class BenchmarkIndex:
    """Inverted index of a block of items by their ``seeds``, given as (position, shape id)."""

    def __init__(self, items: pa.Table, seed_words: int) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._shapes = seed_shapes(seed_words)
        words, self._offsets = flatten_lists(items["words"].combine_chunks())
        self._words = words.view(np.uint64)
        seeds = items["seeds"].combine_chunks()
        positions, shape_ids = (field.to_numpy() for field in seeds.flatten().flatten())
        item_indices = members(seeds.value_lengths().to_numpy())[0]
        hashes = np.zeros(len(positions), "u8")
        for shape_id, shape in enumerate(self._shapes):
            mask = shape_ids == shape_id
            hashes[mask] = hash_skipgrams(self._words, shape)[
                self._offsets[item_indices[mask]] + positions[mask]
            ]
        order = np.argsort(hashes)
        unique_hashes, posting_counts = np.unique(hashes, return_counts=True)
        self._seeds = HashTable.of(unique_hashes)
        self._seed_offsets = sizes_to_offsets(posting_counts)
        self._seed_items = item_indices[order]
        self._seed_places = positions[order]

    def find(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the best alignment of each ``text`` with every item that shares a seed with it.

        Alignment columns are appended to the row's other columns. Results are streamed in batches
        so they don't accumulate in memory when many texts quote a passage shared by many items.
        """
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in split_column_by_size(batch["text"])
        ):
            words, offsets = hash_words(rows["text"])
            for hits, postings in self._hits(words, offsets):
                text_indices, item_indices, starts, ends = self._passages(
                    hits, postings, offsets
                )
                scores, match_starts, match_ends = self._align(
                    words, item_indices, starts, ends
                )
                order = np.lexsort([starts, -scores, item_indices, text_indices])
                best = order[
                    np.diff((text_indices << 32 | item_indices)[order], prepend=-1) != 0
                ]
                passage_offsets = starts - offsets[text_indices]
                passthrough = rows.drop_columns("text").take(text_indices[best])
                alignments = {
                    "item_id": self._ids.take(item_indices[best]),
                    "item_words": np.diff(self._offsets)[item_indices[best]],
                    "score": scores[best],
                    "first_word": (match_starts + passage_offsets)[best],
                    "end_word": (match_ends + passage_offsets)[best],
                }
                yield pa.record_batch(
                    dict(zip(passthrough.column_names, passthrough.columns))
                    | alignments
                )

    def _hits(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Join n-grams to seeds in batches. Only a batch's last item can overrun the hit limit."""
        hits_by_shape = []
        for shape in self._shapes:
            seeds = self._seeds.get(hash_skipgrams(words, shape))
            hits = np.flatnonzero(seeds != MISSING)
            hits = hits[
                hits + shape[-1] < offsets[np.searchsorted(offsets, hits, "right")]
            ]
            hits_by_shape.append(np.stack([hits, seeds[hits]]))
        hits, seeds = np.concatenate(hits_by_shape, axis=1)
        hits = hits[np.argsort(seeds)]
        matched_seeds, starts, counts = np.unique(
            np.sort(seeds), return_index=True, return_counts=True
        )
        group_ids, positions = members(np.diff(self._seed_offsets)[matched_seeds])
        postings = self._seed_offsets[matched_seeds[group_ids]] + positions

        order = np.argsort(self._seed_items[postings])
        postings = postings[order]
        starts = starts[group_ids[order]]
        counts = counts[group_ids[order]]
        item_indices = self._seed_items[postings]
        hits_before_item = sizes_to_offsets(counts)[
            np.searchsorted(item_indices, item_indices)
        ]
        for batch in find_equal_runs(hits_before_item // _HITS_AT_ONCE):
            group_ids, positions = members(counts[batch])
            yield hits[starts[batch][group_ids] + positions], postings[batch][group_ids]

    def _passages(
        self, hits: np.ndarray, postings: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand each hit to a passage of up to twice the item's length, and merge overlaps."""
        item_indices = self._seed_items[postings]
        positions = self._seed_places[postings]
        text_indices = np.searchsorted(offsets, hits, "right") - 1
        starts = np.maximum(hits - 2 * positions, offsets[text_indices])
        ends = np.minimum(
            hits + 2 * (np.diff(self._offsets)[item_indices] - positions),
            offsets[text_indices + 1],
        )

        order = np.lexsort([starts, item_indices])
        text_indices = text_indices[order]
        item_indices = item_indices[order]
        starts = starts[order]
        max_ends = np.maximum.accumulate(item_indices << 32 | ends[order])
        is_start = (item_indices << 32 | starts) >= np.append(0, max_ends)[:-1]
        return (
            text_indices[is_start],
            item_indices[is_start],
            starts[is_start],
            max_ends[np.roll(is_start, -1)] % 2**32,
        )

    def _align(
        self,
        words: np.ndarray,
        item_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Align (item, passage) pairs, bucketed by length to minimise padding."""
        item_starts = self._offsets[item_indices]
        item_ends = self._offsets[item_indices + 1]
        bucket_ids = (
            np.frexp(item_ends - item_starts)[1] * 64 + np.frexp(ends - starts)[1]
        )
        order = np.argsort(bucket_ids)
        results = np.zeros((3, len(item_indices)), np.int64)
        for bucket in (order[run] for run in find_equal_runs(bucket_ids[order])):
            for pairs in (
                bucket[chunk]
                for chunk in split_by_size((ends - starts)[bucket], _MAX_BATCH_CELLS)
            ):
                results[:, pairs] = smith_waterman(
                    _padded(self._words, item_starts[pairs], item_ends[pairs], 0),
                    _padded(words, starts[pairs], ends[pairs], 1),
                )
        return results


def _padded(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, pad_value: int
) -> np.ndarray:
    positions = starts[:, None] + np.arange((ends - starts).max(initial=0))
    return np.where(
        positions < ends[:, None],
        words.take(positions, mode="clip"),
        np.uint64(pad_value),
    )
