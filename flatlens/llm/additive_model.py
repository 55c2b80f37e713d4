"""A generalised additive model with pairwise interactions, for binary classification.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Shallow trees are boosted cyclically, one feature or feature pair at a time. Each term's
trees are summed into one lookup table, so the log-odds of a row are a sum of table entries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``shrinkage`` is the L2 regularization on leaf values."""

    bins: int = 64
    pair_bins: int = 12
    pairs: int = 6
    cycles: int = 60
    pair_cycles: int = 30
    leaves: int = 3
    learning_rate: float = 0.1
    shrinkage: float = 2.0


@dataclass(frozen=True)
class Term:
    """Lookup table of log-odds over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, inputs: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of ``inputs``."""
        bins = [
            np.searchsorted(e, inputs[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus lookup tables. Model size is independent of the number of training rows."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        settings: BoostingParams = BoostingParams(),
    ) -> "AdditiveModel":
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        With no training rows, the model always predicts 0.5.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, ())
        log_odds = np.full(len(labels), intercept)
        features = range(inputs.shape[1])
        main_effects = _init_terms(
            inputs, list(combinations(features, 1)), settings.bins
        )
        _boost(main_effects, inputs, labels, log_odds, settings.cycles, settings)

        grad_hess = _gradients_and_hessians(labels, log_odds)

        def compute_gain(term: Term) -> float:
            return _fit_interaction_tree(
                _histogram(term, term.cells(inputs), grad_hess), settings
            )[0]

        candidates = _init_terms(
            inputs, list(combinations(features, 2)), settings.pair_bins
        )
        interactions = sorted(candidates, key=compute_gain, reverse=True)[
            : settings.pairs
        ]
        _boost(interactions, inputs, labels, log_odds, settings.pair_cycles, settings)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        log_odds = np.full(len(inputs), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(inputs))
        return _logistic(log_odds)


def _init_terms(
    inputs: np.ndarray, feature_sets: Sequence[tuple[int, ...]], num_bins: int
) -> list[Term]:
    """Create zeroed terms over quantile bins, skipping feature sets with a constant feature."""
    edges = [_bin_edges(column, num_bins) for column in inputs.T]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in feature_sets
        if all(len(edges[f]) for f in features)
    ]


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at the quantiles and in the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 4]
    lower_idx = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _boost(
    terms: Sequence[Term],
    inputs: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
    settings: BoostingParams,
) -> None:
    """Add one shallow tree per term each round, updating the tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(inputs) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            histogram = _histogram(
                term, cells, _gradients_and_hessians(labels, log_odds)
            )
            fit_tree = (
                _fit_univariate_tree
                if len(term.features) == 1
                else _fit_interaction_tree
            )
            tree = np.zeros_like(term.table)
            for leaf in fit_tree(histogram, settings)[1]:
                gradient, hessian = (bin_sums[leaf].sum() for bin_sums in histogram)
                tree[leaf] = (
                    settings.learning_rate * gradient / (hessian + settings.shrinkage)
                )
            term.table[...] += tree
            log_odds += tree.take(cells)


def _fit_univariate_tree(
    histogram: np.ndarray, settings: BoostingParams
) -> tuple[float, list]:
    """Grow a single-feature tree, best split first, and return its gain and leaves."""
    bounds, total_gain = [0, histogram.shape[1]], 0.0
    for _ in range(settings.leaves - 1):
        candidates = []
        for start, end in pairwise(bounds):
            if end - start > 1:
                leaf_hist = histogram[:, start:end]
                gains = _split_scores(leaf_hist, settings) - _leaf_score(
                    leaf_hist.sum(axis=1), settings
                )
                candidates.append((gains.max(), start + gains.argmax() + 1))
        gain, split = max(candidates, default=(0.0, 0))
        if gain <= 0:
            break
        bounds, total_gain = sorted([*bounds, split]), total_gain + gain
    return total_gain, [slice(start, end) for start, end in pairwise(bounds)]


def _fit_interaction_tree(
    histogram: np.ndarray, settings: BoostingParams
) -> tuple[float, list]:
    """Return the best tree's gain and leaves, splitting on one feature, then each child on the other."""
    trees = []
    for axis_order in (1, -1):
        cumulative = (
            histogram if axis_order == 1 else histogram.swapaxes(1, 2)
        ).cumsum(axis=1)
        left_scores = _split_scores(cumulative[:, :-1], settings)
        right_scores = _split_scores(cumulative[:, -1:] - cumulative[:, :-1], settings)
        scores = left_scores.max(axis=1) + right_scores.max(axis=1)
        split = scores.argmax()
        leaves = [
            (outer_slice, inner_slice)[::axis_order]
            for outer_slice, child_scores in zip(
                _split_slices(split), (left_scores, right_scores)
            )
            for inner_slice in _split_slices(child_scores[split].argmax())
        ]
        trees.append(
            (scores[split] - _leaf_score(histogram.sum(axis=(1, 2)), settings), leaves)
        )
    return max(trees, key=lambda tree: tree[0])


def _split_slices(last_left_bin: int) -> tuple[slice, slice]:
    return slice(last_left_bin + 1), slice(last_left_bin + 1, None)


def _split_scores(histogram: np.ndarray, settings: BoostingParams) -> np.ndarray:
    """Return the sum of the left and right leaf scores for every split along the last axis."""
    cumulative = histogram.cumsum(axis=-1)
    left = cumulative[..., :-1]
    return _leaf_score(left, settings) + _leaf_score(
        cumulative[..., -1:] - left, settings
    )


def _leaf_score(totals: np.ndarray, settings: BoostingParams) -> np.ndarray:
    """Return twice the loss reduction of a Newton step, from a leaf's gradient and Hessian sums."""
    return totals[0] ** 2 / (totals[1] + settings.shrinkage)


def _histogram(
    term: Term, cells: np.ndarray, grad_hess: Sequence[np.ndarray]
) -> np.ndarray:
    totals = [np.bincount(cells, weights, term.table.size) for weights in grad_hess]
    return np.reshape(totals, (2, *term.table.shape))


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    probabilities = _logistic(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
