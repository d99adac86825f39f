"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerocohort.llm.kernels.arrays import (
    find_equal_runs,
    lists,
    members,
    records,
    split_by_size,
    segment_sums,
)
from aerocohort.llm.kernels.hashing import MISSING, HashTable
from aerocohort.llm.kernels.texts import LETTER, MARK, Texts

UNDETERMINED = "und"

# Approximate limit on cells per lattice, with one cell for each byte and language.
LATTICE_CELLS = 2**19

# Longer words are processed in segments of this length, each continuing from the previous one.
SEGMENT_BYTES = 256


class Lattice(NamedTuple):
    """A lattice over a batch of words, with a node per byte boundary and an edge per piece match.

    Each slice in ``steps`` selects the edges that start at the same offset within their words.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    words: np.ndarray
    steps: list[slice]
    first_nodes: np.ndarray
    last_nodes: np.ndarray

    def forward(
        self, log_weights: np.ndarray, initial_alpha: np.ndarray | float = 0
    ) -> np.ndarray:
        """Return the log total weight of all paths to each node from the start of its word.

        If the word starts before the lattice, ``initial_alpha`` gives the first nodes' values.
        """
        alpha = np.full(
            (self.last_nodes.max(initial=0) + 1, *log_weights.shape[1:]), -np.inf
        )
        alpha[self.first_nodes] = initial_alpha
        for step in self.steps:
            incoming = alpha[self.sources[step]] + log_weights[step]
            targets = self.targets[step]
            alpha[targets] = np.logaddexp(alpha[targets], incoming)
        return alpha

    def edge_shares(
        self,
        log_weights: np.ndarray,
        initial_alpha: np.ndarray | float = 0,
        final_beta: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each edge's posterior: the fraction of its word's weight on paths through it.

        If the word continues past the lattice, ``final_beta`` is the log weight of the paths from
        the last nodes to the end of the word, normalized by the word's total weight.
        """
        alpha = self.forward(log_weights, initial_alpha)
        beta = np.full_like(alpha, -np.inf)
        beta[self.last_nodes] = (
            -alpha[self.last_nodes] if final_beta is None else final_beta
        )
        for step in reversed(self.steps):
            outgoing = beta[self.targets[step]] + log_weights[step]
            np.logaddexp.at(beta, self.sources[step], outgoing)
        return np.exp(alpha[self.sources] + log_weights + beta[self.targets])


class PieceTrie:
    """Finds all vocabulary pieces that occur in words. Every single byte must be a piece."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        self._children = HashTable.of(
            np.array(list(children)), np.array(list(children.values()))
        )
        self._piece_at = np.full(len(children) + 1, MISSING)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def lattice(self, column: pa.Array) -> Lattice:
        """Build the lattice for a column of words by walking the trie from every byte at once."""
        data, offsets = Texts.of(column)
        word_ids, positions = members(np.diff(offsets))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        edges = [np.zeros((3, 0), np.int64)]
        while len(starts):
            nodes = self._children.get(nodes << 8 | data[starts + length]).astype(
                np.int64
            )
            starts = starts[nodes != MISSING]
            nodes = nodes[nodes != MISSING]
            length = length + 1
            matches = np.stack([starts, starts + length, self._piece_at[nodes]])
            edges.append(matches[:, matches[2] != MISSING])
            has_next = starts + length < offsets[word_ids[starts] + 1]
            starts, nodes = starts[has_next], nodes[has_next]
        matches = np.concatenate(edges, axis=1)
        positions = positions.astype(np.min_scalar_type(positions.max(initial=0)))
        starts, ends, pieces = matches[
            :, np.argsort(positions[matches[0]], kind="stable")
        ]
        edge_words = word_ids[starts]
        rows = np.arange(len(column))
        steps = find_equal_runs(positions[starts])
        boundary_nodes = offsets[:-1] + rows, offsets[1:] + rows
        return Lattice(
            starts + edge_words,
            ends + edge_words,
            pieces,
            edge_words,
            steps,
            *boundary_nodes
        )


class SegmentedLattice:
    """A lattice for a word of any length, split into segments that hold the edges starting in them.

    Edges end within ``_reach`` nodes of the next segment, so a segment reduces to a small transfer
    matrix of weights between its entry and exit nodes. The matrices are computed in batches, and
    the sums are then propagated through them in order. The result is exact: no path is dropped.
    """

    def __init__(self, trie: PieceTrie, word: bytes) -> None:
        starts = range(0, len(word), SEGMENT_BYTES)
        self._trie = trie
        self._stretches = pa.array(
            [word[i : i + SEGMENT_BYTES + trie.longest] for i in starts]
        )
        lattices = (trie.lattice(self._stretches[rows]) for rows in self._groups(4))
        self._reach = max(
            (lattice.targets - lattice.sources).max() for lattice in lattices
        )
        self._identity = np.where(np.eye(self._reach), 0, -np.inf)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the word's log-likelihood for each language, marginalized over all paths."""
        return self._carried(self._crossings(log_probabilities))[-1, :, 0]

    def piece_uses(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece in the word for a single language."""
        matrices = list(self._crossings(log_probabilities[:, None]))
        alpha = np.vstack([self._identity[0], self._carried(matrices)[:, 0]])
        backward_sums = self._carried(
            matrix.swapaxes(1, 2) for matrix in reversed(matrices)
        )
        beta = (
            np.vstack([self._identity[0], backward_sums[:-1, 0]])[::-1] - alpha[-1, 0]
        )
        counts = np.zeros(self._trie.size)
        for rows in self._groups(4):
            lattice = self._lattice(rows)
            weights = log_probabilities[lattice.pieces]
            np.add.at(
                counts,
                lattice.pieces,
                lattice.edge_shares(weights, alpha[rows], beta[rows]),
            )
        return counts

    def _crossings(self, log_probabilities: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each segment's log transfer matrix, indexed by (language, exit node, entry node)."""
        for rows in self._groups(self._reach * log_probabilities.shape[1]):
            lattice = self._lattice(rows)
            weights = log_probabilities[lattice.pieces, :, None]
            weights_by_entry = np.broadcast_to(
                weights, (*weights.shape[:2], self._reach)
            )
            alpha = lattice.forward(weights_by_entry, self._identity[:, None])
            yield from alpha[lattice.last_nodes].swapaxes(1, 2)

    def _carried(self, matrices: Iterable[np.ndarray]) -> np.ndarray:
        """Apply transfer matrices in order, returning log sums by language and node after each."""

        def apply_transfer(totals: np.ndarray, matrix: np.ndarray) -> np.ndarray:
            return np.logaddexp.reduce(matrix + totals[:, None], axis=2)

        return np.array(
            list(accumulate(matrices, apply_transfer, initial=self._identity[:1]))[1:]
        )

    def _lattice(self, rows: slice) -> Lattice:
        """Build the lattice for the given segments, each with a row of entry and of exit nodes."""
        lattice = self._trie.lattice(self._stretches[rows])
        steps = lattice.steps[:SEGMENT_BYTES]
        padding = self._reach * np.arange(len(lattice.first_nodes))
        sources, targets, pieces, segment_ids = (
            column[: steps[-1].stop] for column in lattice[:4]
        )
        bounds = lattice.first_nodes, np.minimum(
            lattice.last_nodes, lattice.first_nodes + SEGMENT_BYTES
        )
        boundary_nodes = (
            (nodes + padding)[:, None] + np.arange(self._reach) for nodes in bounds
        )
        shifts = padding[segment_ids]
        return Lattice(
            sources + shifts,
            targets + shifts,
            pieces,
            segment_ids,
            steps,
            *boundary_nodes
        )

    def _groups(self, cells_per_node: int) -> list[slice]:
        return split_by_size(
            np.full(len(self._stretches), SEGMENT_BYTES * cells_per_node), LATTICE_CELLS
        )


class UnigramModel(NamedTuple):
    """A unigram model with a prior and a column of piece log probabilities for each language."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, column: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        words = spaced_words(column)
        texts = Texts.of(column)
        has_letter = segment_sums(texts.kinds() & LETTER, texts.offsets) > 0
        best = np.full(len(column), len(self.languages))
        scores = np.zeros(len(column))
        if self.languages:
            log_joint = self._log_likelihoods(words)[has_letter] + self.log_priors
            best[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1)[:, None]
            ).sum(axis=1)
        return records(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best), score=scores
        )

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield expected piece counts per language from ``language``, ``word``, ``count`` rows."""
        expected = np.zeros_like(self.log_probabilities)
        for batch in batches:
            words, sizes = batch["word"], pc.binary_length(batch["word"]).to_numpy()
            languages = batch["language"].to_numpy()
            counts = batch["count"].to_numpy()
            short_rows = np.flatnonzero(sizes <= SEGMENT_BYTES)
            for rows in (
                short_rows[chunk]
                for chunk in split_by_size(sizes[short_rows], LATTICE_CELLS // 4)
            ):
                lattice = self.trie.lattice(words.take(rows))
                cells = lattice.pieces, languages[rows][lattice.words]
                posteriors = lattice.edge_shares(self.log_probabilities[cells])
                np.add.at(expected, cells, posteriors * counts[rows][lattice.words])
            for row in np.flatnonzero(sizes > SEGMENT_BYTES):
                segmented = SegmentedLattice(self.trie, words[row].as_py())
                language = languages[row]
                piece_counts = segmented.piece_uses(self.log_probabilities[:, language])
                expected[:, language] += counts[row] * piece_counts
        pieces, languages = np.nonzero(expected)
        yield pa.record_batch(
            {
                "piece": pieces,
                "language": languages,
                "expected": expected[pieces, languages],
            }
        )

    def _log_likelihoods(self, words: pa.ListArray) -> np.ndarray:
        """Return log-likelihoods with a row per text and a column per language.

        Pieces never span words, so each distinct word is scored only once.
        """
        encoded = words.values.dictionary_encode()
        sizes = pc.binary_length(encoded.dictionary).to_numpy()
        word_scores = np.empty((len(self.languages), len(sizes)))
        short_rows = np.flatnonzero(sizes <= SEGMENT_BYTES)
        for chunk in split_by_size(
            sizes[short_rows] * len(self.languages), LATTICE_CELLS
        ):
            lattice = self.trie.lattice(encoded.dictionary.take(short_rows[chunk]))
            alpha = lattice.forward(self.log_probabilities[lattice.pieces])
            word_scores[:, short_rows[chunk]] = alpha[lattice.last_nodes].T
        for row in np.flatnonzero(sizes > SEGMENT_BYTES):
            segmented = SegmentedLattice(self.trie, encoded.dictionary[row].as_py())
            word_scores[:, row] = segmented.log_likelihoods(self.log_probabilities)
        indices = encoded.indices.to_numpy()
        offsets = words.offsets.to_numpy()
        return np.stack(
            [segment_sums(scores[indices], offsets) for scores in word_scores], axis=1
        )


def spaced_words(column: pa.Array) -> pa.ListArray:
    """Extract each text's letter runs, lowercased and space-prefixed to match the vocabulary."""
    texts = Texts.of(pc.utf8_lower(column))
    spans = texts.runs((texts.kinds() & (LETTER | MARK)) != 0)
    words = texts.cut(spans.starts, spans.ends).cast(pa.binary())
    return lists(pc.binary_join_element_wise(b" ", words, b""), spans.offsets)
