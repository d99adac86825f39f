"""Encode texts with two tokenizers, align their tokens, and count and score the aligned pairs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerocohort.llm.kernels.arrays import (
    SLICE_BYTES,
    lists,
    sizes_to_offsets,
    records,
    segment_sums,
    split_column_by_size,
    flatten_lists,
)
from aerocohort.llm.kernels.hashing import MISSING, HashTable
from aerocohort.llm.kernels.merge_path import Overlaps, find_overlaps
from aerocohort.llm.kernels.texts import SPACE, Texts

# Per-task limits: distinct words cached, and distinct pairs counted before flushing the counts.
_WORDS_HELD, _PAIRS_HELD = 400_000, 2**20

# Number of words passed to the tokenizer library per call.
_WORD_BATCH_SIZE = 2048

# Separator after an id in serialized groups: within a side, end of A, end of B and end of text.
_SEPARATORS = (",", "|", ";", "")


class Encoder(ABC):
    """Base tokenizer wrapper holding the serialized model and the bytes of each token id.

    No token may span a non-whitespace character and a following space. This allows a text to be
    encoded word by word, with each distinct word encoded only once.
    """

    def __init__(self, model: bytes, tokens: Sequence[bytes]) -> None:
        self._model = model
        self._tokens = pa.array(tokens, pa.binary())
        self.sizes = np.array([len(token) for token in tokens])

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. Every word must start with a space."""
        starts = range(0, len(words) + 1, _WORD_BATCH_SIZE)
        return pa.concat_arrays(
            [self._ids_of(words[i : i + _WORD_BATCH_SIZE]) for i in starts]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes."""
        return pc.binary_join(
            lists(self._tokens.take(ids.values), ids.offsets.to_numpy()), b""
        )

    @abstractmethod
    def _ids_of(self, words: list[str]) -> pa.ListArray:
        """Encode each word independently with the underlying tokenizer library."""


class ByteLevelEncoder(Encoder):
    """Byte-level BPE encoder backed by ``tokenizers`` that treats special tokens as plain text."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _ids_of(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        word_offsets = Texts.of(pa.array(words, "string")).offsets
        return lists(
            ids, np.searchsorted(sizes_to_offsets(self.sizes[ids]), word_offsets)
        )


class SentencePieceEncoder(Encoder):
    """Encoder backed by a SentencePiece model, which prepends a space to any non-empty text."""

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _ids_of(self, words: list[str]) -> pa.ListArray:
        encoded = self._processor.encode([word[1:] for word in words], num_threads=1)
        space_ids = [self._processor.piece_to_id("▁")]
        return pa.array([ids or space_ids for ids in encoded], pa.list_(pa.int32()))


class WordEncodingCache:
    """Bounded per-task cache of each encoder's token ids for the words seen so far."""

    def __init__(self, encoders: Sequence[Encoder]) -> None:
        self._encoders = encoders
        self._numbers = {}
        self._ids = []

    def encode(self, column: pa.Array) -> list[pa.ListArray]:
        """Return each encoder's token ids for each text, prefixed with a space.

        A text gets empty lists unless it is non-empty and round-trips through every encoder.
        """
        prefixed = pc.binary_join_element_wise(b" ", column.cast(pa.binary()), b"")
        texts = Texts.of(prefixed)
        is_word_start = (texts.data == ord(" ")) & np.roll(
            (texts.kinds() & SPACE) == 0, 1
        )
        spans = texts.runs(np.ones(len(texts.data), bool), is_word_start)
        words = texts.cut(spans.starts, spans.ends).dictionary_encode()
        cache_indices = self._numbered(words.dictionary.cast(pa.string()))[
            words.indices.to_numpy()
        ]
        encoded, is_lossless = [], pc.greater(pc.binary_length(column), 0)
        for encoder, ids in zip(self._encoders, self._ids):
            by_word = ids.take(cache_indices)
            encoded.append(
                lists(by_word.values, by_word.offsets.to_numpy()[spans.offsets])
            )
            is_lossless = pc.and_(
                is_lossless, pc.equal(encoder.decode(encoded[-1]), prefixed)
            )
        return [
            pc.if_else(is_lossless, ids, pa.scalar([], ids.type)) for ids in encoded
        ]

    def _numbered(self, distinct_words: pa.Array) -> np.ndarray:
        if not 0 < len(self._numbers) < _WORDS_HELD:
            self._numbers, self._ids = {}, [
                encoder.encode([]) for encoder in self._encoders
            ]
        words = distinct_words.to_numpy(zero_copy_only=False)
        indices = np.fromiter(
            map(self._numbers.get, words, repeat(MISSING)), np.int64, len(words)
        )
        new_words = words[indices == MISSING].tolist()
        cache_size = len(self._numbers)
        indices[indices == MISSING] = cache_size + np.arange(len(new_words))
        self._numbers.update(zip(new_words, count(cache_size)))
        id_chunks = zip(
            self._ids, (encoder.encode(new_words) for encoder in self._encoders)
        )
        self._ids = list(map(pa.concat_arrays, id_chunks))
        return indices


class TokenPairCodec(NamedTuple):
    """Packs token id pairs as ``a_id * b_ids + b_id``, in 4 bytes if they fit and 8 otherwise."""

    a_ids: int
    b_ids: int

    def pack(self, a: np.ndarray, b: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build the binary ``pairs`` column from the aligned token ids and per-text offsets."""
        pair_codes = (a.astype(np.int64) * self.b_ids + b).astype(self._type)
        byte_offsets = (offsets * self._type.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(pair_codes)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def total(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial ``count`` aggregates for each ``pair`` in the ``pairs`` column."""
        totals = pa.table(
            {"pair": np.zeros(0, np.int64), "count": np.zeros(0, np.int64)}
        )
        for batch in _slice_batches(batches, "pairs", 4 * SLICE_BYTES):
            batch_counts = pc.value_counts(self._unpacked(batch["pairs"])[0]).flatten()
            combined = pa.concat_tables(
                [totals, pa.table(batch_counts, totals.schema.names)]
            )
            totals = combined.group_by("pair", use_threads=False).aggregate(
                [("count", "sum")]
            )
            totals = totals.rename_columns({"count_sum": "count"})
            if len(totals) >= _PAIRS_HELD:
                yield from totals.to_batches()
                totals = totals.schema.empty_table()
        yield from totals.to_batches()

    def score(
        self, frequent_pairs: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum the broadcast statistics of each row's frequent ``pairs`` and list the rare ones."""
        pair_codes, counts, is_best = (
            column.to_numpy() for column in frequent_pairs.value.columns
        )
        lookup = HashTable.of(pair_codes)
        counts = np.append(counts, 0)
        is_best = np.append(is_best, False)
        for batch in _slice_batches(batches, "pairs", SLICE_BYTES):
            pairs, offsets = self._unpacked(batch["pairs"])
            indices = lookup.get(pairs)
            rare_positions = np.flatnonzero(indices == MISSING)
            yield _append_columns(
                batch.drop_columns("pairs"),
                n_best=segment_sums(is_best[indices], offsets),
                count_sum=segment_sums(counts[indices], offsets),
                rare=lists(
                    pairs[rare_positions], np.searchsorted(rare_positions, offsets)
                ),
            )

    def _unpacked(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = Texts.of(column)
        return data.view(self._type).astype(np.int64), offsets // self._type.itemsize

    @property
    def _type(self) -> np.dtype:
        return np.dtype("<u4" if self.a_ids * self.b_ids <= 2**32 else "<i8")


def align_texts(
    a: Encoder, b: Encoder, columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Align both tokenizations of each ``text`` and yield the requested columns per batch slice."""
    cache = WordEncodingCache([a, b])
    codec = TokenPairCodec(len(a.sizes), len(b.sizes))
    id_strings = pa.array(
        [f"{token}{sep}" for token in range(max(codec)) for sep in _SEPARATORS]
    )
    for batch in _slice_batches(batches, "text", SLICE_BYTES // 2):
        a_lists, b_lists = cache.encode(batch["text"])
        (a_ids, a_offsets), (b_ids, b_offsets) = flatten_lists(a_lists), flatten_lists(
            b_lists
        )
        # Every text ends on a token boundary on both sides, so one merge aligns all texts.
        overlaps = find_overlaps(np.cumsum(a.sizes[a_ids]), np.cumsum(b.sizes[b_ids]))
        link_offsets = np.searchsorted(overlaps.a, a_offsets)
        group_offsets = np.append(0, overlaps.group + 1)[link_offsets]
        text_starts = np.array([a_offsets, b_offsets, group_offsets], np.int32)[:, :-1]
        local_indices = np.array(overlaps) - text_starts.repeat(
            np.diff(link_offsets), axis=1
        )
        serialized_ids = id_strings.take(
            _encode_groups(a_ids, b_ids, b_offsets, overlaps)
        )
        yield _append_columns(
            batch.drop_columns("text"),
            a_ids=a_lists,
            b_ids=b_lists,
            links=lists(
                records(**dict(zip(overlaps._fields, local_indices))), link_offsets
            ),
            groups=pc.binary_join(lists(serialized_ids, a_offsets + b_offsets), ""),
            pairs=codec.pack(a_ids[overlaps.a], b_ids[overlaps.b], link_offsets),
            n_a=np.diff(a_offsets),
            n_b=np.diff(b_offsets),
            n_groups=np.diff(group_offsets),
            n_links=np.diff(link_offsets),
        ).select(columns)


def _encode_groups(
    a_ids: np.ndarray, b_ids: np.ndarray, b_offsets: np.ndarray, overlaps: Overlaps
) -> np.ndarray:
    """Encode each id and its trailing separator, ordered by group with A's ids before B's."""
    last_links = np.flatnonzero(np.diff(overlaps.group, append=-1))
    a_bounds = np.append(0, overlaps.a[last_links] + 1)
    b_bounds = np.append(0, overlaps.b[last_links] + 1)
    a_codes = a_ids * len(_SEPARATORS)
    b_codes = b_ids * len(_SEPARATORS)
    a_codes[a_bounds[1:] - 1] += _SEPARATORS.index("|")
    b_codes[b_bounds[1:] - 1] += _SEPARATORS.index(";")
    b_codes[b_offsets[b_offsets > 0] - 1] |= _SEPARATORS.index("")
    codes = np.empty(len(a_ids) + len(b_ids), np.int32)
    codes[np.arange(len(a_ids)) + np.repeat(b_bounds[:-1], np.diff(a_bounds))] = a_codes
    codes[np.arange(len(b_ids)) + np.repeat(a_bounds[1:], np.diff(b_bounds))] = b_codes
    return codes


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in split_column_by_size(batch[column], max_bytes)
    )


def _append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
