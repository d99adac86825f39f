"""Text columns as contiguous UTF-8 byte buffers for vectorized processing with NumPy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerocohort.llm.kernels.arrays import members, sizes_to_offsets
from aerocohort.llm.kernels.hashing import GOLDEN_RATIO_64, mix64

# Character class bit flags. UNSPACED covers Han and kana, which have no spaces between words.
SPACE = 1
LETTER = 2
NUMBER = 4
MARK = 8
UPPER = 16
UNSPACED = 32
WORD_CHAR_MASK = LETTER | NUMBER | MARK


class Spans(NamedTuple):
    """Ordered byte ranges. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class Texts(NamedTuple):
    """Concatenated texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create an instance from an Arrow column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def kinds(self) -> np.ndarray:
        """Return the class flags of the character each byte belongs to. Requires valid UTF-8."""
        ascii_flags = _classify_characters(pa.array([chr(code) for code in range(128)]))
        flags = np.frombuffer(
            bytearray(self.data).translate(ascii_flags.tobytes() * 2), np.uint8
        )
        starts = np.flatnonzero(self.data >= 0xC0)
        widths = 2 + (self.data[starts] >= 0xE0) + (self.data[starts] >= 0xF0)
        chars = self.cut(starts, starts + widths).dictionary_encode()
        multibyte_flags = _classify_characters(chars.dictionary.cast(pa.string()))[
            chars.indices.to_numpy()
        ]
        flags[self.data >= 0x80] = np.repeat(multibyte_flags, widths)
        return flags

    def opens_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return (self.data & 0xC0) != 0x80

    def runs(self, mask: np.ndarray, split_mask: np.ndarray | None = None) -> Spans:
        """Find runs of true ``mask`` values per text, split before each byte in ``split_mask``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        if split_mask is not None:
            continues_run[:-1] &= ~split_mask
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self, char_classes: np.ndarray) -> Spans:
        """Return alphanumeric word spans. In scripts without spaces, each character is a word."""
        is_unspaced = (char_classes & UNSPACED) != 0
        split_mask = (is_unspaced | np.roll(is_unspaced, 1)) & self.opens_character()
        return self.runs((char_classes & WORD_CHAR_MASK) != 0, split_mask)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges into an Arrow column. They must be sorted and non-overlapping."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
        block_counts = (ends - starts + 7) // 8
        span_idx, block_idx = members(block_counts)
        blocks = sliding_uint64(self.data)[starts[span_idx] + 8 * block_idx]
        offsets = sizes_to_offsets(block_counts)
        blocks[offsets[1:] - 1] <<= (8 * ((starts - ends) % 8)).view(np.uint64)
        sums = np.add.reduceat(
            mix64(blocks + block_idx.view(np.uint64) * GOLDEN_RATIO_64), offsets[:-1]
        )
        return mix64(sums + (ends - starts).view(np.uint64))


def sliding_uint64(
    data: np.ndarray, byte_order: str = "<", padding: int = 0
) -> np.ndarray:
    """Return the uint64 starting at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=(1,))


def _classify_characters(characters: pa.Array) -> np.ndarray:
    class_masks = {
        SPACE: pc.match_substring_regex(characters, r"[\t-\r\x{85}\p{Z}]"),
        LETTER: pc.utf8_is_alpha(characters),
        NUMBER: pc.utf8_is_numeric(characters),
        MARK: pc.match_substring_regex(characters, r"\p{M}"),
        UPPER: pc.utf8_is_upper(characters),
        UNSPACED: pc.match_substring_regex(
            characters, r"[\p{Han}\p{Hiragana}\p{Katakana}]"
        ),
    }
    return sum(
        np.asarray(mask.cast(pa.uint8())) * flag for flag, mask in class_masks.items()
    )
