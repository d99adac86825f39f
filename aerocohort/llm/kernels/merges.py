"""Byte-level BPE vectorized over padded matrices, with one row per distinct pre-token in a batch."""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerocohort.llm.kernels.arrays import (
    lists,
    sizes_to_offsets,
    records,
    split_by_size,
)
from aerocohort.llm.kernels.hashing import MISSING, HashTable
from aerocohort.llm.kernels.texts import LETTER, NUMBER, SPACE, Spans, Texts

# Contraction suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Each pre-token goes into the narrowest bucket it fits. A matrix has about MATRIX_CELLS cells.
BUCKET_WIDTHS = np.array([4, 8, 12, 16, 24, 32, 64, 128, 256, 512])
MATRIX_CELLS = 2**18

_NO_PAIR = np.iinfo(np.uint32).max


def pretokenize(texts: Texts) -> Spans:
    r"""Return the spans matching the split pattern, derived from adjacent character classes.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    """
    num_bytes = len(texts.data)
    data = np.append(texts.data, np.zeros(2, np.uint8))
    char_classes = texts.kinds() & (SPACE | LETTER | NUMBER)
    is_text_start = np.zeros(num_bytes + 2, bool)
    is_text_start[texts.offsets] = True
    split_mask = is_text_start.copy()
    split_mask[1:num_bytes] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. A plain space joins the next pre-token.
    after_space = (
        np.flatnonzero((char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE)) + 1
    )
    after_space = after_space[~is_text_start[after_space]]
    last_space = after_space - 1
    for _ in range(2):
        last_space -= (data[last_space] & 0xC0) == 0x80
    split_mask[last_space] = True
    split_mask[after_space[data[last_space] == ord(" ")]] = False

    apostrophes = np.flatnonzero(split_mask & (data == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix.encode(), 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_text_start[matches + offset]
            ]
        split_mask[matches + 1] = False
        split_mask[matches + 1 + len(suffix)] = True
    return texts.runs(np.ones(num_bytes, bool), split_mask[:num_bytes])


class BytePairCoder:
    """BPE encoder and decoder for a ranked byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merge_rules = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = HashTable.of(
            *np.array(merge_rules, np.int64).reshape(-1, 2).T.copy()
        )

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = Texts.of(column)
        spans = pretokenize(texts)
        pretokens = texts.cut(spans.starts, spans.ends).dictionary_encode()
        encoded = self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
        return lists(encoded.values, encoded.offsets.to_numpy()[spans.offsets])

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids = column.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = lists(
            self._tokens.take(pc.if_else(in_range, ids, None)),
            column.offsets.to_numpy(),
        )
        decoded = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )
        return pc.if_else(column.is_valid(), decoded, None)

    def round_trip(self, column: pa.Array) -> pa.StructArray:
        """Return each text's token ids and the bytes decoded from them."""
        ids = self.encode(column)
        return records(token_ids=ids, decoded=self.decode(ids))

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token into the leading slots of its byte range, then drop unused slots."""
        data, offsets = Texts.of(pretokens)
        starts, sizes = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), MISSING, np.int32)
        ids[starts] = pc.index_in(pretokens, self._tokens).fill_null(MISSING).to_numpy()
        buckets = np.where(
            ids[starts] == MISSING, np.searchsorted(BUCKET_WIDTHS, sizes), MISSING
        )
        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            for chunk in split_by_size(np.full(len(rows), width), MATRIX_CELLS):
                valid_mask = np.arange(width) < sizes[rows[chunk], None]
                positions = (starts[rows[chunk], None] + np.arange(width))[valid_mask]
                matrix = np.full(valid_mask.shape, MISSING, np.int32)
                matrix[valid_mask] = self._byte_ids[data[positions]]
                ids[positions] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            positions = slice(offsets[row], offsets[row + 1])
            ids[positions] = self._merge_long(self._byte_ids[data[positions]])
        has_token = ids != MISSING
        return lists(ids[has_token], sizes_to_offsets(has_token)[offsets])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank (merged token id) of each pair. Padding never merges."""
        keys = left.astype(np.int64) << 32 | right
        return self._pairs.get(keys.ravel()).view(np.uint32).reshape(keys.shape)

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Repeatedly merge each row's leftmost lowest-rank pair until no merges remain."""
        merged = np.full_like(matrix, MISSING)
        rows = np.arange(len(matrix))
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=MISSING)
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), pos]
            done = min_rank == _NO_PAIR
            merged[rows[done], : ids.shape[1] - 2] = ids[done, 1:-1]
            rows, ids, ranks, pos, min_rank = (
                x[~done] for x in (rows, ids, ranks, pos, min_rank)
            )
            before_merge = np.arange(ids.shape[1] - 1) < pos[:, None]
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            ids[row_idx, pos] = min_rank
            ranks[row_idx, pos - 1] = self._ranks(ids[row_idx, pos - 1], min_rank)
            ranks[row_idx, pos] = self._ranks(min_rank, ids[row_idx, pos + 1])
        return merged

    def _merge_long(self, byte_ids: np.ndarray) -> np.ndarray:
        """Merge an oversized pre-token with a heap to avoid the matrix method's quadratic cost."""
        ids = np.pad(byte_ids, 1, constant_values=MISSING)
        prev_pos = np.arange(len(ids)) - 1
        next_pos = np.arange(len(ids)) + 1
        ranks = self._ranks(ids[:-1], ids[1:])
        heap = sorted(
            int(ranks[pos]) << 32 | pos
            for pos in np.flatnonzero(ranks != _NO_PAIR).data
        )
        rank_cache: dict[tuple[int, int], int] = {}
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = rank, MISSING, _NO_PAIR
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (int(prev_pos[pos]), pos):
                pair = ids.item(left), ids.item(next_pos[left])
                if pair not in rank_cache:
                    rank_cache[pair] = self._ranks(*np.array(pair)[:, None]).item()
                ranks[left] = rank_cache[pair]
                if rank_cache[pair] != _NO_PAIR:
                    heapq.heappush(heap, rank_cache[pair] << 32 | left)
        return ids[1:-1]
