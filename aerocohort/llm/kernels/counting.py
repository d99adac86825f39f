"""Count tokens with a deterministic transducer compiled from a BPE tokenizer with word-end markers.

A state holds the unresolved input: the kind of the current word, and the trailing symbols whose
tokenization still depends on what follows. A transition consumes one character and emits the
number of tokens that it finalizes.
"""

import os
import re
import unicodedata
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers import Regex, normalizers, pre_tokenizers

from aerocohort.llm.kernels.arrays import sizes_to_offsets, segment_sums
from aerocohort.llm.kernels.hashing import MISSING, HashTable
from aerocohort.llm.kernels.merges import CONTRACTIONS

# Characters per chunk, and the number of chunks in one vectorized scan.
CHUNK, LANES = 64, 2**13

# Number of preceding characters used to predict a chunk's start state.
LOOK_BACK = 16

# The transducer resets once it has compiled more transitions than this, to bound its memory.
MAX_TRANSITIONS = 2**19

# Placeholder for a special token. Valid text never contains a lone surrogate.
_SPECIAL_TOKEN_SENTINEL = "\ud800"
_GAP = "gap"
_LETTERS = "letters"
_DIGIT = "digit"
_MARKS = "marks"
_CONTRACTION_FORMS = {f"'{suffix}" for suffix in CONTRACTIONS}
_CONTRACTION_PREFIXES = {
    word[:end] for word in _CONTRACTION_FORMS for end in range(1, len(word))
}


class Vocabulary(NamedTuple):
    """BPE merges in rank order, the end-of-word suffix, and the special tokens."""

    merges: list[tuple[str, str]]
    word_end: str
    special_tokens: list[str]


class State(NamedTuple):
    """The current word's kind (or a contraction prefix) and its pending symbols."""

    word: str = _GAP
    pending: str = ""


class TransitionRules:
    """Computes individual transitions from the tokenizer's definition."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._word_end = vocabulary.word_end
        self._ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        tokens = (
            "".join(pair).removesuffix(self._word_end) for pair in vocabulary.merges
        )
        self._beginnings = {
            token[:end] for token in tokens for end in range(2, len(token) + 1)
        }
        self._characters: dict[str, list[tuple[str, str]]] = {}
        self._known_ends: dict[str, tuple[int, ...]] = {}

    def forget(self) -> None:
        """Clear the cache of token end offsets."""
        self._known_ends.clear()

    def step(self, state: State, character: str) -> tuple[State, int]:
        """Consume a character and return the next state and the number of tokens emitted."""
        if character == _SPECIAL_TOKEN_SENTINEL:
            state, emitted = self._read(state, _GAP, "")
            return state, emitted + 1
        total = 0
        for kind, symbols in self._lowered(character):
            state, emitted = self._read(state, kind, symbols)
            total += emitted
        return state, total

    def _read(self, state: State, kind: str, symbols: str) -> tuple[State, int]:
        word, pending = state
        emitted = 0
        if word in _CONTRACTION_PREFIXES:
            if word + symbols in _CONTRACTION_FORMS:
                return State(), self._finish(word + symbols)
            if word + symbols in _CONTRACTION_PREFIXES and symbols:
                return State(word + symbols), 0
            if word == "'":
                word, pending = _MARKS, word
            else:
                word, pending, emitted = _LETTERS, word[1:], self._finish("'")
        if kind != word or kind == _DIGIT:
            emitted += self._finish(pending)
            pending = ""
            if symbols == "'":
                return State(symbols), emitted
        pending += symbols
        final_ends = self._certain_ends(pending)
        return State(kind, pending[max(final_ends, default=0) :]), emitted + len(
            final_ends
        )

    def _certain_ends(self, symbols: str) -> tuple[int, ...]:
        """Return the end offsets of tokens that are final regardless of how the word continues.

        Wherever the token containing the last symbol starts, the symbols before it merge as they
        would in isolation. Tokens common to all possible start positions are therefore final.
        """
        segmentations = []
        for start in range(len(symbols)):
            if start == len(symbols) - 1 or symbols[start:] in self._beginnings:
                prefix = symbols[:start]
                if prefix not in self._known_ends:
                    self._known_ends[prefix] = self._token_ends(list(prefix))
                segmentations.append(self._known_ends[prefix])
        return tuple(os.path.commonprefix(segmentations))

    def _finish(self, symbols: str) -> int:
        """Count the tokens in the trailing symbols of a word."""
        if not symbols:
            return 0
        return len(self._token_ends([*symbols[:-1], symbols[-1] + self._word_end]))

    def _token_ends(self, parts: list[str]) -> tuple[int, ...]:
        ends = list(range(1, len(parts) + 1))
        no_merge_rank = len(self._ranks) * 2
        while ranks := [
            self._ranks.get(pair, no_merge_rank) for pair in pairwise(parts)
        ]:
            index = ranks.index(min(ranks))
            if ranks[index] == no_merge_rank:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
            del ends[index]
        return tuple(ends)

    def _lowered(self, character: str) -> list[tuple[str, str]]:
        """Lowercase a character and return the kind and byte symbols of each resulting character.

        Uses the tokenizers library because its Unicode tables differ from Python's.
        """
        if character not in self._characters:
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            result = []
            for lower in normalizers.Lowercase().normalize_str(character):
                patterns = {_GAP: r"\s", _LETTERS: r"\p{L}", _DIGIT: r"\p{N}"}
                kinds = (
                    kind
                    for kind, pattern in patterns.items()
                    if _matches(pattern, lower)
                )
                kind = next(kinds, _MARKS)
                result.append(
                    (
                        kind,
                        (
                            ""
                            if kind == _GAP
                            else byte_level.pre_tokenize_str(lower)[0][0]
                        ),
                    )
                )
            self._characters[character] = result
        return self._characters[character]


class Transducer:
    """Counts tokens by running many chunks at once through a cached transition table.

    A vocabulary has too many states to enumerate, so transitions are compiled lazily on first use.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._rules = TransitionRules(vocabulary)
        longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._special = re.compile(
            "|".join(map(re.escape, longest_first)) or _SPECIAL_TOKEN_SENTINEL
        )
        self._start_afresh()

    def count(self, column: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        padded = [self._padded(text or "") for text in column.to_pylist()]
        stream = "".join(padded)
        counts, state = [np.zeros(0, np.int64)], State()
        for start in range(0, len(stream), CHUNK * LANES):
            encoded = stream[start : start + CHUNK * LANES].encode(
                "utf-32-le", "surrogatepass"
            )
            emitted, state = self._scan(
                np.frombuffer(encoded, "<u4").reshape(-1, CHUNK), state
            )
            counts.append(emitted)
        chunks_per_text = np.array([len(text) // CHUNK for text in padded], np.int64)
        return pa.array(
            segment_sums(np.concatenate(counts), sizes_to_offsets(chunks_per_text))
        )

    def _padded(self, text: str) -> str:
        """NFC-normalize a text and pad it with spaces to end its last word and fill its last chunk."""
        text = _SPECIAL_TOKEN_SENTINEL.join(
            map(_normalize_nfc, self._special.split(text))
        )
        return text + " " * (CHUNK - len(text) % CHUNK)

    def _scan(
        self, chunks: np.ndarray, initial_state: State
    ) -> tuple[np.ndarray, State]:
        """Scan consecutive chunks and return the token count of each and the final state."""
        if len(self._keys) > MAX_TRANSITIONS:
            self._start_afresh()
        start_states, end_states, emitted = self._state_maps(
            chunks, self._number(initial_state)
        )
        next_slots = (end_states[:-1, :, None] == start_states[1:, None, :]).argmax(
            axis=2
        )
        slots = np.append(0, compose_prefixes(next_slots)[:, 0])
        return (
            emitted[np.arange(len(chunks)), slots],
            self._states[end_states[-1, slots[-1]]],
        )

    def _state_maps(self, chunks: np.ndarray, initial_state_id: int) -> np.ndarray:
        """Return each chunk's candidate start states, with their end states and token counts.

        Each chunk is run speculatively from its predicted state, then from every other end state
        of the previous chunk. Word boundaries reset the state, so there are few candidates.
        """
        predicted, _ = self._run(
            np.zeros(len(chunks) - 1, np.int64), chunks[:-1, -LOOK_BACK:]
        )
        rows = np.arange(len(chunks))
        states = np.append(initial_state_id, predicted)
        maps = np.full((3, len(chunks), 0), MISSING)
        while len(rows):
            slots = (maps[0, rows] != MISSING).sum(axis=1)
            if slots.max() == maps.shape[2]:
                maps = np.pad(maps, ((0, 0), (0, 0), (0, 1)), constant_values=MISSING)
            end_states, emitted = self._run(states, chunks[rows])
            maps[:, rows, slots] = states, end_states, emitted
            has_next = rows + 1 < len(chunks)
            rows = rows[has_next] + 1
            states = end_states[has_next]
            unvisited = (maps[0, rows] != states[:, None]).all(axis=1)
            rows, states = rows[unvisited], states[unvisited]
        return maps

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        emitted = np.zeros(len(states), np.int64)
        for code_points in np.ascontiguousarray(chunks.T):
            keys = states << 21 | code_points
            arcs = self._table.get(keys)
            cache_misses = np.flatnonzero(arcs == MISSING)
            if len(cache_misses):
                self._compile(np.unique(keys[cache_misses]))
                arcs[cache_misses] = self._table.get(keys[cache_misses])
            emitted += arcs & 0xFF
            states = (arcs >> 8).astype(np.int64)
        return states, emitted

    def _compile(self, keys: np.ndarray) -> None:
        """Compile and cache transitions. Keys pack (state, character); arcs pack (state, count)."""
        steps = (
            self._rules.step(self._states[key >> 21], chr(key % 2**21))
            for key in keys.data
        )
        arcs = np.array(
            [self._number(state) << 8 | emitted for state, emitted in steps]
        )
        if len(self._keys) + len(keys) > self._capacity:
            self._capacity = 2 * (len(self._keys) + len(keys))
            existing_arcs = self._table.get(self._keys)
            self._table = HashTable(self._capacity)
            self._table.put(self._keys, existing_arcs)
        self._table.put(keys, arcs)
        self._keys = np.append(self._keys, keys)

    def _number(self, state: State) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _start_afresh(self) -> None:
        self._rules.forget()
        self._states, self._numbers = [State()], {State(): 0}
        self._keys, self._capacity = np.zeros(0, np.int64), 0
        self._table = HashTable(self._capacity)


def compose_prefixes(maps: np.ndarray) -> np.ndarray:
    """Compose each row's map with all earlier ones in place, using a doubling prefix scan."""
    stride = 1
    while stride < len(maps):
        maps[stride:] = np.take_along_axis(maps[stride:], maps[:-stride], axis=1)
        stride *= 2
    return maps


def count_tokens(shared: Broadcast, column: pa.Array) -> pa.Array:
    """Count tokens with a per-worker transducer, cached on the broadcast value across tasks."""
    cache = shared.value
    if "transducer" not in cache:
        cache["transducer"] = Transducer(Vocabulary(*cache["vocabulary"]))
    return cache["transducer"].count(column)


def _normalize_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


def _matches(pattern: str, character: str) -> bool:
    return not normalizers.Replace(Regex(pattern), "").normalize_str(character)
