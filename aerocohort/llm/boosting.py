"""Fit an additive model with pairwise interactions by cyclic boosting of shallow trees.

Each tree splits only on one term's bins, so it can be added directly to that term's lookup table.
Round-robin updates with a small learning rate spread the effect across correlated features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from aerocohort.llm.kernels.additive import AdditiveModel, Term, logistic


@dataclass(frozen=True)
class BoostingTrainer:
    """Trainer with hyperparameters for feature binning, interaction count and tree growth."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 60
    step: float = 0.1
    penalty: float = 1.0

    def fit(self, feature_matrix: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit the main effects, then the pairwise interactions that best explain the residuals."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(labels), intercept)
        features = range(feature_matrix.shape[1])
        main_edges, pair_edges = (
            [_compute_bin_edges(values, bins) for values in feature_matrix.T]
            for bins in (self.bins, self.pair_bins)
        )
        main_effects = [_init_term((feature,), main_edges) for feature in features]
        self._boost(main_effects, feature_matrix, labels, log_odds)

        def estimate_gain(term: Term) -> float:
            gradients, hessians = _compute_histograms(
                term, term.cells(feature_matrix), labels, log_odds
            )
            return float((self._tree(gradients, hessians) * gradients).sum())

        candidates = [
            _init_term(pair, pair_edges) for pair in combinations(features, 2)
        ]
        interactions = sorted(candidates, key=estimate_gain, reverse=True)[: self.pairs]
        self._boost(interactions, feature_matrix, labels, log_odds)
        return AdditiveModel(intercept, main_effects + interactions)

    def _boost(
        self,
        terms: list[Term],
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        """Run the boosting rounds, updating the term tables and ``log_odds`` in place."""
        binned_terms = [(term, term.cells(feature_matrix)) for term in terms]
        for _ in range(self.cycles):
            for term, bin_indices in binned_terms:
                tree = self._tree(
                    *_compute_histograms(term, bin_indices, labels, log_odds)
                )
                term.table[...] += self.step * tree
                log_odds += self.step * tree.ravel()[bin_indices]

    def _tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Fit the best tree with up to four leaves and return each bin's Newton step."""
        if gradients.ndim == 1:
            return self._intervals(gradients, hessians, depth=2)
        return self._quadrants(gradients, hessians)

    def _intervals(
        self, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ) -> np.ndarray:
        """Recursively split one feature at the threshold with the highest gain."""
        total_grad = gradients.sum()
        total_hess = hessians.sum() + self.penalty
        left_grad = np.cumsum(gradients)[:-1]
        left_hess = np.cumsum(hessians)[:-1]
        gains = left_grad**2 / (left_hess + self.penalty) + (
            total_grad - left_grad
        ) ** 2 / (total_hess - left_hess)
        if not depth or gains.max(initial=0) <= total_grad**2 / total_hess:
            return np.full(gradients.shape, total_grad / total_hess)
        children = zip(
            *(
                np.split(histogram, [gains.argmax() + 1])
                for histogram in (gradients, hessians)
            )
        )
        return np.concatenate(
            [self._intervals(*child, depth - 1) for child in children]
        )

    def _quadrants(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Choose splits on two features jointly, since each may have no gain on its own."""
        grad_sums = _quadrant_sums(gradients)
        leaf_values = grad_sums / (_quadrant_sums(hessians) + self.penalty)
        split_row, split_col = np.unravel_index(
            (grad_sums * leaf_values).sum(axis=0).argmax(), gradients.shape
        )
        rows, columns = np.indices(gradients.shape)
        return leaf_values[
            2 * (rows > split_row) + (columns > split_col), split_row, split_col
        ]


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return a 2D histogram's four quadrant sums for a split after each row and column."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:, :]
    total = top_left[-1, -1]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left]
    )


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges midway between quantiles, so that a frequent value gets its own bin."""
    quantiles = (
        np.unique(np.quantile(values, np.linspace(0, 1, bins)))
        if len(values)
        else values
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
    )


def _compute_histograms(
    term: Term, bin_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-likelihood gradients and negated Hessians for each bin of a term's table."""
    probabilities = logistic(log_odds)
    return [
        np.bincount(bin_indices, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probabilities, probabilities * (1 - probabilities))
    ]
