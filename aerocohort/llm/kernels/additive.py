"""Surface-level text features, and an additive model of lookup tables over the binned features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aerocohort.llm.kernels.arrays import lists, records, segment_sums
from aerocohort.llm.kernels.hashing import hash_ngrams
from aerocohort.llm.kernels.texts import WORD_CHAR_MASK, NUMBER, SPACE, UPPER, Texts

FEATURES = (
    "words",
    "word_length",
    "short_words",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
    "line_length",
)


def measure(column: pa.Array) -> np.ndarray:
    """Compute the ``FEATURES`` matrix, one row per text. An empty text yields all zeros."""
    texts = Texts.of(column)
    data = texts.data
    char_classes = texts.kinds()
    is_char_start = texts.opens_character()
    words = texts.words(char_classes)
    lines = texts.runs(data != ord("\n"))
    text_ids = words.owners()
    hashes = texts.hashes(words.starts, words.ends)
    word_count = np.diff(words.offsets)
    line_count = np.maximum(np.diff(lines.offsets), 1)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(mask & is_char_start), texts.offsets)
        )

    def count_per_text(row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, minlength=len(column))

    def count_duplicates(values: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(row_ids << 40 | (values >> 24).view(np.int64))
        return count_per_text(
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40
        )

    is_punctuation = _matches_any(data, b".,;:'\"()-")
    is_exclamation = _matches_any(data, b"!?")
    is_valid_trigram = text_ids[:-2] == text_ids[2:]
    per_word = (
        count_chars((char_classes & WORD_CHAR_MASK) != 0),
        segment_sums(words.ends - words.starts <= 3, words.offsets),
        count_chars((char_classes & UPPER) != 0),
        count_chars((char_classes & NUMBER) != 0),
        count_chars(is_punctuation),
        count_chars(is_exclamation),
        count_chars(
            ((char_classes & (WORD_CHAR_MASK | SPACE)) == 0)
            & ~is_punctuation
            & ~is_exclamation
        ),
        count_duplicates(hashes, text_ids),
        count_per_text(
            text_ids[1:][(hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])]
        ),
        count_duplicates(
            hash_ngrams(hashes, 3)[is_valid_trigram], text_ids[2:][is_valid_trigram]
        ),
    )
    per_line = (
        count_duplicates(texts.hashes(lines.starts, lines.ends), lines.owners()),
        word_count,
    )
    return np.column_stack(
        [word_count, *(per_word / np.maximum(word_count, 1)), *(per_line / line_count)]
    )


def measure_as_lists(column: pa.Array) -> pa.ListArray:
    """Compute the ``FEATURES`` of each text as an Arrow list."""
    return lists(measure(column).ravel(), np.arange(len(column) + 1) * len(FEATURES))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Term(NamedTuple):
    """A log-odds lookup table over one or two features, with each axis binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def name(self) -> str:
        """Return the term's joined feature names, e.g. ``symbols x words``."""
        return " x ".join(FEATURES[feature] for feature in self.features)

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the flat lookup table index for each row of the feature matrix."""
        bins = tuple(
            map(np.searchsorted, self.edges, feature_matrix.T[list(self.features)])
        )
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """Models log odds as an intercept plus one table lookup per term."""

    intercept: float
    terms: list[Term]

    def contributions(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds contributions, with one row per text and one column per term."""
        return np.column_stack(
            [term.table.ravel()[term.cells(feature_matrix)] for term in self.terms]
        )

    def score(self, column: pa.Array) -> pa.StructArray:
        """Return each text's probability of label 1 and its most negative term, if any."""
        contributions = self.contributions(measure(column))
        names = pa.array([term.name() for term in self.terms])
        return records(
            score=logistic(self.intercept + contributions.sum(axis=1)),
            weakest_term=names.take(
                pa.array(
                    contributions.argmin(axis=1), mask=contributions.min(axis=1) >= 0
                )
            ),
        )


def _matches_any(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])
