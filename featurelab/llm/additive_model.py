"""A generalised additive model with pairwise interactions, for binary classification.

The log-odds are a sum of table lookups: one table per binned feature, plus a few for feature pairs. The tables are
learnt by cyclic boosting of shallow trees, one term at a time, so that contributions are spread across correlated
features (Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions", 2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Feature indices of a lookup table: one for a main effect, two for an interaction.
Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``damping`` is added to each leaf's Hessian, shrinking small leaves towards 0."""

    n_bins: int = 64
    n_pairs: int = 8
    n_cycles: int = 60
    learning_rate: float = 0.1
    damping: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. Bin i of a feature covers the interval (edge i - 1, edge i]."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each example. ``features`` has shape (n_features, n_examples)."""
        bins = _assign_bins(self.edges, features)
        return _sigmoid(
            self.intercept
            + sum(table[*bins[list(term)]] for term, table in self.tables.items())
        )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training examples, the model always predicts a probability of 0.5.
    """
    edges = [_compute_bin_edges(values, params.n_bins) for values in features]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    state = _BoostingState(
        _assign_bins(edges, features),
        [len(feature_edges) + 1 for feature_edges in edges],
        labels,
        intercept,
        params,
    )
    tables = state.boost([(feature,) for feature in range(len(features))])
    tables |= state.boost(
        state.strongest(list(combinations(range(len(features)), 2)), params.n_pairs)
    )
    return AdditiveModel(edges, intercept, tables)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, each at the midpoint between two observed values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.zeros(0)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _assign_bins(edges: Sequence[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features, strict=True)
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class _BoostingState:
    """The binned training examples and their current log-odds."""

    def __init__(
        self,
        bins: np.ndarray,
        n_bins: list[int],
        labels: np.ndarray,
        intercept: float,
        params: BoostingParams,
    ):
        self.bins = bins
        self.n_bins = n_bins
        self.labels = labels
        self.boosting = params
        self.log_odds = np.full(len(labels), intercept)

    def boost(self, terms: list[Term]) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        cell_indices = {term: self._cells(term) for term in terms}
        for _ in range(self.boosting.n_cycles):
            for term in terms:
                step = (
                    self.boosting.learning_rate
                    * self._best_tree(term, cell_indices[term])[1]
                )
                tables[term] += step
                self.log_odds += step.ravel()[cell_indices[term]]
        return tables

    def strongest(self, terms: list[Term], n: int) -> list[Term]:
        return sorted(
            terms, key=lambda term: -self._best_tree(term, self._cells(term))[0]
        )[:n]

    def _shape(self, term: Term) -> list[int]:
        return [self.n_bins[feature] for feature in term]

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(self.bins[list(term)], self._shape(term))

    def _best_tree(
        self, term: Term, cell_indices: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Find the best tree with one split per feature in ``term``; return its gain and its Newton step as a table."""
        shape = self._shape(term)
        probability = _sigmoid(self.log_odds)
        gradient, hessian = (
            _leaf_sums(
                np.bincount(cell_indices, weights, np.prod(shape)).reshape(shape)
            )
            for weights in (self.labels - probability, probability * (1 - probability))
        )
        steps = gradient / (hessian + self.boosting.damping)
        gains = (gradient * steps).sum(axis=0)
        splits = np.unravel_index(gains.argmax(), shape)
        branch_indices = [
            (np.arange(n) > split).astype(int) for n, split in zip(shape, splits)
        ]
        return (
            gains.max(),
            steps[:, *splits].reshape([2] * len(term))[np.ix_(*branch_indices)],
        )


def _leaf_sums(histogram: np.ndarray) -> np.ndarray:
    """Sum the histogram over each leaf, for every combination of candidate splits (one after each bin)."""
    leaves = [histogram]
    for axis in range(histogram.ndim):
        left_sums = [leaf.cumsum(axis) for leaf in leaves]
        leaves = [
            child
            for sums in left_sums
            for child in (sums, sums.take([-1], axis) - sums)
        ]
    return np.array(leaves)
