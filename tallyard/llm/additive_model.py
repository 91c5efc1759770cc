"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

The log-odds are a sum of table lookups: one table per binned feature, and one per selected feature
pair. The tables are learned by cyclic boosting of shallow trees, one feature at a time, so that
each is interpretable on its own. See Lou, Caruana, Gehrke and Hooker, "Accurate intelligible
models with pairwise interactions" (2013).
"""

import json
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters.

    Training runs ``cycles`` passes over the features, then over the top ``pairs`` interactions.
    Features have up to ``bins`` bins. Each tree is scaled by ``learning_rate``, and ``smoothing``
    is the L2 penalty that shrinks leaves with little support.
    """

    bins: int = 32
    pairs: int = 6
    cycles: int = 40
    learning_rate: float = 0.05
    smoothing: float = 2.0


class AdditiveModel(NamedTuple):
    """Bin ``edges`` for each feature, and a log-odds lookup table per feature and per pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, params: BoostingParams
    ) -> "AdditiveModel":
        """Fit a model. If either class is missing, it predicts the smoothed positive rate."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(set(labels)) < 2:
            return cls(intercept, [], {})
        model = cls(
            intercept,
            [_compute_bin_edges(column, params.bins) for column in features.T],
            {},
        )
        booster = _Booster(model, features, labels, params)
        non_constant = [index for index, edges in enumerate(model.edges) if len(edges)]
        booster.learn([(index,) for index in non_constant])
        ranked_pairs = sorted(
            combinations(non_constant, 2), key=booster.interaction, reverse=True
        )
        booster.learn(ranked_pairs[: params.pairs])
        return model

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[index] for index in term)]
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        values = [self.intercept, self.edges, list(self.tables.items())]
        return json.dumps(dict(zip(self._fields, values)), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        state = json.loads(text)
        tables = {tuple(term): np.array(table) for term, table in state["tables"]}
        return cls(state["intercept"], list(map(np.array, state["edges"])), tables)


class _Booster:
    """Adds boosted trees to a model's lookup tables and updates the training rows' log-odds."""

    def __init__(
        self,
        model: AdditiveModel,
        features: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams,
    ):
        self._model = model
        self._labels = labels
        self._how = params
        self._bins = model.bins(features)
        self._odds = np.full(len(labels), model.intercept)

    def learn(self, terms: list[tuple[int, ...]]) -> None:
        for _ in range(self._how.cycles):
            for term in terms:
                cells, hist = self._histogram(term)
                tree = np.zeros(hist.shape[1:])
                for leaf in (
                    self._intervals(hist)
                    if len(term) == 1
                    else self._quadrants(hist)[1]
                ):
                    tree[leaf] = hist[0][leaf].sum() / (
                        hist[1][leaf].sum() + self._how.smoothing
                    )
                tree *= self._how.learning_rate
                self._model.tables[term] = self._model.tables.get(term, 0) + tree
                self._odds += tree.ravel()[cells]

    def interaction(self, pair: tuple[int, int]) -> float:
        """Score a feature pair by the gain of its best four-quadrant split on the residuals."""
        return self._quadrants(self._histogram(pair)[1])[0]

    def _histogram(self, term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's flat cell index and the per-cell sums of residuals and Hessians."""
        shape = tuple(len(self._model.edges[index]) + 1 for index in term)
        cells = np.ravel_multi_index([self._bins[index] for index in term], shape)
        probs = _sigmoid(self._odds)
        weights = self._labels - probs, probs * (1 - probs)
        sums = [
            np.bincount(cells, weight, np.prod(shape)).reshape(shape)
            for weight in weights
        ]
        return cells, np.stack(sums)

    def _gain(self, *leaves: np.ndarray) -> np.ndarray:
        return sum(
            residual**2 / (hessian + self._how.smoothing)
            for residual, hessian in leaves
        )

    def _intervals(self, hist: np.ndarray) -> list[slice]:
        """Return the bin ranges of the highest-gain tree with up to three leaves."""
        cumulative = hist.cumsum(axis=1)
        first, second = np.triu_indices(hist.shape[1] - 1)
        low = cumulative[:, first]
        high = cumulative[:, second]
        best = self._gain(low, high - low, cumulative[:, -1:] - high).argmax()
        return [
            slice(*bounds)
            for bounds in pairwise([0, first[best] + 1, second[best] + 1, None])
        ]

    def _quadrants(self, hist: np.ndarray) -> tuple[float, list[tuple[slice, slice]]]:
        """Return the gain and leaves of the best tree that splits each of two features once."""
        cumulative = hist.cumsum(axis=1).cumsum(axis=2)
        corner = cumulative[:, :-1, :-1]
        top = cumulative[:, :-1, -1:]
        left = cumulative[:, -1:, :-1]
        opposite = cumulative[:, -1:, -1:] - top - left + corner
        gains = self._gain(corner, top - corner, left - corner, opposite)
        splits = np.unravel_index(gains.argmax(), gains.shape)
        rows, columns = ([slice(split + 1), slice(split + 1, None)] for split in splits)
        return gains.max(), [(row, column) for row in rows for column in columns]


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place half the edges at quantiles and space the rest evenly, so sparse tails get bins too."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    uniform_edges = values.min() + fractions * np.ptp(values)
    edges = np.unique(np.concatenate([np.quantile(values, fractions), uniform_edges]))
    return edges[edges < values.max()]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
