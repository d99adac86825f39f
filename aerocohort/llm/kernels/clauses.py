"""Split texts into clauses of word classes and score them with a weighted automaton."""

from collections import defaultdict
from collections.abc import Iterable
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerocohort.llm.kernels.arrays import find_equal_runs, lists, records, segment_sums
from aerocohort.llm.kernels.texts import WORD_CHAR_MASK, SPACE, Spans, Texts

# Suffix that marks a lexicon entry as a stem, matching any longer word with that prefix.
STEM_WILDCARD = "*"

CLAUSE_DELIMITERS = (".", "!", "?", ";", "\n", "。", "！", "？")


class Symbol(IntEnum):
    """Word classes, plus the two attack types that the grammar derives from them."""

    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    INTENSIFIER = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    ABUSE = 10
    MENACE = 11


class ContextZone(IntEnum):
    """A word's position relative to a hostile word in its clause: nearby, or further before it."""

    ELSEWHERE = 0
    BEFORE = 1
    AFTER = 2
    EARLIER = 3


class LexiconEntry(NamedTuple):
    """A word's class and, for a hostile word, the confidence that its use is hostile."""

    symbol: Symbol
    weight: float = 1.0

    def is_hostile(self) -> bool:
        """Return whether the word is an insult or a violent term."""
        return self.symbol in (Symbol.INSULT, Symbol.VIOLENCE)


class Automaton(NamedTuple):
    """A weighted automaton where ``arcs[state][symbol]`` lists (next state, weight) pairs.

    A cue stays in effect for at most ``memory`` words.
    """

    arcs: list[list[list[tuple[int, float]]]]
    finals: list[float]
    memory: int

    def weigh(self, clause: Iterable[LexiconEntry]) -> float:
        """Return the total weight of all paths. A hostile word may also match as a plain word."""
        state_weights = {0: 1.0}
        for entry in clause:
            alternatives = (
                (entry, (Symbol.WORD, 1.0)) if entry.is_hostile() else (entry,)
            )
            next_weights: dict[int, float] = defaultdict(float)
            for state, path_weight in state_weights.items():
                for symbol, weight in alternatives:
                    for target, arc_weight in self.arcs[state][symbol]:
                        next_weights[target] += path_weight * weight * arc_weight
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )


class ClauseScorer:
    """Finds and scores the clauses that match a grammar, using a lexicon of words and stems."""

    def __init__(self, grammar: Automaton, lexicon: dict[str, LexiconEntry]) -> None:
        self._grammar = grammar
        self._spellings = pa.array(["", *lexicon])
        self._entries = [LexiconEntry(Symbol.WORD), *lexicon.values()]
        self._hostile = np.array([entry.is_hostile() for entry in self._entries])
        self._stem_lengths = {
            len(word) - 1 for word in lexicon if word.endswith(STEM_WILDCARD)
        }

    def matches(self, column: pa.Array) -> pa.StructArray:
        """Return each text's word count, lowercased matching clauses, and their total weight."""
        texts, spans, is_word = _tokens(column)
        entry_ids, boundaries = self._clauses(texts, spans)
        hostile = np.flatnonzero(self._hostile[entry_ids])
        candidates = np.unique(np.searchsorted(boundaries, hostile, "right"))
        starts, ends = boundaries[candidates - 1], boundaries[candidates]
        weights = np.array(
            [self._weigh(entry_ids[a:b]) for a, b in zip(starts, ends)], float
        )
        starts, ends, weights = (
            starts[weights > 0],
            ends[weights > 0],
            weights[weights > 0],
        )
        offsets = np.searchsorted(starts, spans.offsets)
        clause_texts = texts.cut(spans.starts[starts], spans.ends[ends - 1]).cast(
            pa.string()
        )
        return records(
            n_words=segment_sums(is_word, spans.offsets),
            clause_weight=segment_sums(weights, offsets),
            clauses=lists(records(text=clause_texts, weight=weights), offsets),
        )

    def contexts(self, column: pa.Array) -> pa.ListArray:
        """Count ``uses`` of each plain ``word`` by ``zone`` around hostile words in its clause."""
        texts, spans, is_word = _tokens(column)
        entry_ids, boundaries = self._clauses(texts, spans)
        hostile = np.concatenate(
            [[-1], np.flatnonzero(self._hostile[entry_ids]), [len(entry_ids)]]
        )
        plain = np.flatnonzero(is_word & (entry_ids == 0))
        window = self._grammar.memory
        clause_ids = np.searchsorted(boundaries, plain, "right")
        next_indices = np.searchsorted(hostile, plain)
        prev_pos = hostile[next_indices - 1]
        next_pos = hostile[next_indices]
        has_next = next_pos < boundaries[clause_ids]
        has_prev = prev_pos >= boundaries[clause_ids - 1]
        zones = np.select(
            [
                has_next & (next_pos - plain <= window),
                has_prev & (plain - prev_pos <= window),
                has_next,
            ],
            [ContextZone.BEFORE, ContextZone.AFTER, ContextZone.EARLIER],
            ContextZone.ELSEWHERE,
        )
        in_context = zones != ContextZone.ELSEWHERE
        return _count_words_by_zone(texts, spans, plain[in_context], zones[in_context])

    def _clauses(self, texts: Texts, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's lexicon entry ID and the token indices of the clause boundaries."""
        tokens = texts.cut(spans.starts, spans.ends).dictionary_encode()
        terms = tokens.dictionary.cast(pa.string())
        indices = tokens.indices.to_numpy()
        is_delimiter = np.asarray(pc.is_in(terms, pa.array(CLAUSE_DELIMITERS)))[indices]
        boundaries = np.sort(np.append(spans.offsets, np.flatnonzero(is_delimiter) + 1))
        return self._look_up(terms)[indices], boundaries

    def _look_up(self, terms: pa.Array) -> np.ndarray:
        """Return each term's entry ID by exact match, falling back to its longest stem, then 0."""
        entry_ids = pc.index_in(terms, self._spellings).fill_null(0).to_numpy().copy()
        lengths = pc.utf8_length(terms).to_numpy()
        for length in sorted(self._stem_lengths, reverse=True):
            candidates = np.flatnonzero((entry_ids == 0) & (lengths > length))
            stems = pc.utf8_slice_codeunits(terms.take(candidates), 0, length)
            stem_keys = pc.binary_join_element_wise(stems, STEM_WILDCARD, "")
            entry_ids[candidates] = (
                pc.index_in(stem_keys, self._spellings).fill_null(0).to_numpy()
            )
        return entry_ids

    def _weigh(self, clause: np.ndarray) -> float:
        """Score a clause, skipping plain words beyond the grammar's memory as they have no effect."""
        runs = (clause[run].tolist() for run in find_equal_runs(clause))
        truncated = (run if run[0] else run[: self._grammar.memory] for run in runs)
        return self._grammar.weigh(
            self._entries[entry_id] for run in truncated for entry_id in run
        )


def word_counts(column: pa.Array) -> pa.ListArray:
    """Count each distinct word per text, using the scorer's tokenization."""
    texts, spans, is_word = _tokens(column)
    return _count_words_by_zone(
        texts, spans, np.flatnonzero(is_word), ContextZone.ELSEWHERE
    )


def _count_words_by_zone(
    texts: Texts, spans: Spans, token_indices: np.ndarray, zones: np.ndarray | int
) -> pa.ListArray:
    """Group the selected tokens by text, ``word`` and ``zone``, and count them as ``uses``."""
    words = texts.cut(
        spans.starts[token_indices], spans.ends[token_indices]
    ).dictionary_encode()
    keys = (
        spans.owners()[token_indices] << 32
        | words.indices.to_numpy() * len(ContextZone) + zones
    )
    keys, counts = np.unique(keys, return_counts=True)
    word_ids, zones = np.divmod(keys % 2**32, len(ContextZone))
    structs = records(
        word=words.dictionary.cast(pa.string()).take(word_ids), zone=zones, uses=counts
    )
    return lists(structs, np.searchsorted(keys >> 32, np.arange(len(spans.offsets))))


def _tokens(column: pa.Array) -> tuple[Texts, Spans, np.ndarray]:
    """Lowercase and tokenize texts into words, newlines, and other single non-space characters.

    Words keep their internal apostrophes.
    """
    texts = Texts.of(pc.replace_substring(pc.utf8_lower(column), "’", "'"))
    char_classes = texts.kinds()
    in_word = (char_classes & WORD_CHAR_MASK) != 0
    is_internal = np.append(np.roll(in_word, 1) & np.roll(in_word, -1), False)
    is_internal[texts.offsets] = is_internal[texts.offsets - 1] = False
    in_word |= is_internal[:-1] & (texts.data == ord("'"))
    is_boundary = ~(in_word & np.roll(in_word, 1)) & texts.opens_character()
    spans = texts.runs(
        ((char_classes & SPACE) == 0) | (texts.data == ord("\n")), is_boundary
    )
    return texts, spans, in_word[spans.starts]
