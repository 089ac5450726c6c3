"""A generalised additive model with pairwise interactions, trained by cyclic gradient boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). The log-odds are a sum of lookups, with one table per binned feature and per selected pair.
Each table accumulates many shallow trees. Tables are updated round-robin so that no single term
absorbs all the signal.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Model size and boosting hyperparameters. ``smoothing`` L2-regularises sparse leaves."""

    bins: int = 32
    pairs: int = 8
    cycles: int = 60
    pair_cycles: int = 20
    learning_rate: float = 0.05
    smoothing: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin ``edges`` per feature and a log-odds table per feature or pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, config: BoostingConfig
    ) -> "AdditiveModel":
        """Fit the main effects, then the pairwise interactions that best explain the residuals."""
        edges = [_compute_bin_edges(column, config.bins) for column in features.T]
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        model = cls(edges, intercept, {})
        bins = model._bins(features)
        log_odds = np.full(len(labels), intercept)

        def build_histogram(term: Term) -> tuple[np.ndarray, np.ndarray]:
            """Return each row's cell and per-cell log-loss negative gradient and Hessian sums."""
            shape = [len(edges[feature]) + 1 for feature in term]
            cells = np.ravel_multi_index(bins[list(term)], shape)
            probs = _logistic(log_odds)
            derivatives = (labels - probs, probs * (1 - probs))
            sums = [
                np.bincount(cells, values, np.prod(shape)) for values in derivatives
            ]
            return cells, np.stack(sums, axis=-1).reshape(*shape, 2)

        def boost(terms: list[Term], cycles: int) -> None:
            for term in terms * cycles:
                cells, histogram = build_histogram(term)
                step = config.learning_rate * _fit_tree(histogram, config.smoothing)
                model.tables[term] = model.tables.get(term, 0) + step
                log_odds[:] += step.ravel()[cells]

        def score_interaction(pair: Term) -> float:
            histogram = build_histogram(pair)[1]
            return (histogram[..., 0] * _fit_tree(histogram, config.smoothing)).sum()

        nonconstant_features = [
            feature for feature, bin_edges in enumerate(edges) if len(bin_edges)
        ]
        boost([(feature,) for feature in nonconstant_features], config.cycles)
        ranked_pairs = sorted(
            combinations(nonconstant_features, 2), key=score_interaction, reverse=True
        )
        boost(ranked_pairs[: config.pairs], config.pair_cycles)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self._bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return _logistic(log_odds)

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.searchsorted(*args) for args in zip(self.edges, features.T)]
        )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place edges between distinct values: at quantiles, and in the widest gaps between clusters."""
    distinct = np.unique(values).astype(np.float64)
    if len(distinct) < 2:
        return np.empty(0)
    widest_gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    quantile_levels = np.linspace(0, 1, num_bins - num_bins // 8, endpoint=False)[1:]
    quantile_idx = np.searchsorted(
        distinct, np.quantile(values, quantile_levels, method="lower")
    )
    lower_idx = np.union1d(widest_gap_idx, np.minimum(quantile_idx, len(distinct) - 2))
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _find_best_split(
    histogram: np.ndarray, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain and index of the best split along the last feature axis."""
    left_sums = np.cumsum(histogram, axis=-2)
    children = (left_sums, left_sums[..., -1:, :] - left_sums)
    gains = sum(child[..., 0] ** 2 / (child[..., 1] + smoothing) for child in children)
    return gains.max(axis=-1), gains.argmax(axis=-1) + 1


def _fit_stump(histogram: np.ndarray, smoothing: float) -> np.ndarray:
    """Fit a decision stump to a single-feature histogram and return each bin's Newton step."""
    if not len(histogram):
        return np.empty(0)
    leaves = np.split(histogram, [_find_best_split(histogram, smoothing)[1]])
    steps = [leaf[:, 0].sum() / (leaf[:, 1].sum() + smoothing) for leaf in leaves]
    return np.repeat(steps, [len(leaf) for leaf in leaves])


def _fit_tree(histogram: np.ndarray, smoothing: float) -> np.ndarray:
    """Fit a depth-2 tree and return each cell's Newton step.

    For a feature pair, the two levels split on different features.
    """
    if histogram.ndim == 2:
        children = np.split(histogram, [_find_best_split(histogram, smoothing)[1]])
        return np.concatenate([_fit_stump(child, smoothing) for child in children])

    def split_rows_first(pair_histogram: np.ndarray) -> np.ndarray:
        left = np.cumsum(pair_histogram, axis=0)
        right = left[-1] - left
        split_idx = np.argmax(
            _find_best_split(left, smoothing)[0] + _find_best_split(right, smoothing)[0]
        )
        is_left = np.arange(len(pair_histogram))[:, None] <= split_idx
        return np.where(
            is_left,
            _fit_stump(left[split_idx], smoothing),
            _fit_stump(right[split_idx], smoothing),
        )

    trees = (split_rows_first(histogram), split_rows_first(histogram.swapaxes(0, 1)).T)
    return max(trees, key=lambda steps: (histogram[..., 0] * steps).sum())
