"""A second-order factorization machine over binary features (Rendle, ICDM 2010).

Every feature has a linear weight and a latent vector. A row's logit sums the bias, its feature weights
and the pairwise dot products of their latent vectors, which capture feature interactions.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Approximate number of nonzero entries read per training step.
_CELLS_PER_STEP = 250_000


@dataclass(frozen=True)
class Features:
    """A sparse binary COO matrix with ``count`` rows. Each ``(rows[i], columns[i])`` entry is unique."""

    rows: np.ndarray
    columns: np.ndarray
    count: int

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-feature values for each row (``X @ values``)."""
        return np.bincount(self.rows, values[self.columns], self.count)

    def thinned(self, dropout_rate: float, rng: np.random.Generator) -> "Features":
        """Return a copy with feature dropout applied to a random half of the rows."""
        keep_mask = (rng.random(len(self.rows)) >= dropout_rate) | (
            rng.random(self.count) < 0.5
        )[self.rows]
        return Features(self.rows[keep_mask], self.columns[keep_mask], self.count)

    def spread(self, values: np.ndarray, num_features: int) -> np.ndarray:
        """Sum the per-row values for each feature (``X.T @ values``)."""
        return np.bincount(self.columns, values[self.rows], num_features)


class TrainingDataset:
    """Labelled feature rows, spilled to a file and loaded one mini-batch at a time.

    Each input row has a sort key, a label and its distinct bucket ids, all less than ``buckets``.
    ``terms`` lists the buckets that occur, and a feature is an index into that list.
    ``hands`` is the number of mini-batches.
    """

    def __init__(
        self,
        rows: Iterable[tuple[object, int, Sequence[int]]],
        buckets: int,
        spill_file: BinaryIO,
    ):
        is_used, index = np.zeros(buckets, bool), []
        for key, label, terms in rows:
            terms = np.array(terms, np.int32)
            is_used[terms] = True
            index.append((key, label, spill_file.tell(), len(terms)))
            spill_file.write(terms.tobytes())
        self.labels, self._offsets, self._sizes = (
            np.array([row[1:] for row in sorted(index)], int).reshape(-1, 3).T
        )
        self.terms = np.flatnonzero(is_used)
        self.hands = max(1, min(len(index), int(self._sizes.sum()) // _CELLS_PER_STEP))
        self._file = spill_file
        self._features = np.zeros(buckets, np.int32)
        self._features[self.terms] = np.arange(len(self.terms))

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, Features]]:
        return map(self.hand, range(self.hands))

    def hand(self, batch_index: int) -> tuple[np.ndarray, np.ndarray, Features]:
        """Load one round-robin mini-batch: its labels, active feature indices and a matrix over those features."""
        rows = slice(batch_index % self.hands, None, self.hands)
        sizes, data = self._sizes[rows], bytearray()
        for offset, size in zip(self._offsets[rows].tolist(), sizes.tolist()):
            self._file.seek(offset)
            data += self._file.read(4 * size)
        features = self._features[np.frombuffer(data, np.int32)]
        is_active = np.zeros(len(self.terms), bool)
        local_indices = np.empty(len(self.terms), int)
        is_active[features] = True
        active = np.flatnonzero(is_active)
        local_indices[active] = np.arange(len(active))
        return (
            self.labels[rows],
            active,
            Features(
                np.repeat(np.arange(len(sizes)), sizes),
                local_indices[features],
                len(sizes),
            ),
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The penalties act as priors, so their influence shrinks as the dataset grows.

    Each step drops a ``dropout`` fraction of the features in half of the rows, so the model also recognises
    rows with few features. The other half is left intact; otherwise rows with many features would score too high.
    """

    rank: int = 8
    steps: int = 400
    learning_rate: float = 0.1
    weight_penalty: float = 0.1
    factor_penalty: float = 1.0
    dropout: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. ``factors`` has one row per latent dimension and one column per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: Features) -> np.ndarray:
        """Predict the probability of label 1 for each row, in time linear in its number of features."""
        linear_terms = features.sums(self.weights - (self.factors**2).sum(axis=0) / 2)
        interactions = (
            sum(features.sums(dimension) ** 2 for dimension in self.factors) / 2
        )
        return (1 + np.tanh((self.bias + linear_terms + interactions) / 2)) / 2

    @classmethod
    def fit(
        cls,
        dataset: TrainingDataset,
        settings: TrainingSettings,
        penalty_scales: np.ndarray | float = 1.0,
    ) -> "FactorizationMachine":
        """Minimise the log loss using Adam, with an L1 penalty on weights and an L2 penalty on latent vectors.

        Each feature's parameters are multiplied by ``penalty_scales`` in the penalties. Steps cycle through the
        mini-batches. The bias is capped at the base-rate log odds, so a row is never flagged for absent features.
        """

        def unpack(params: np.ndarray, size: int) -> "FactorizationMachine":
            return cls(
                float(params[0]),
                params[1 : size + 1],
                params[size + 1 :].reshape(settings.rank, size),
            )

        labels = dataset.labels
        num_features = len(dataset.terms)
        base_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
        rng = np.random.default_rng(settings.seed)
        penalty_scales = np.broadcast_to(penalty_scales, num_features)
        params = np.zeros(1 + (settings.rank + 1) * num_features)
        params[0] = np.log(base_odds)
        for dimension in unpack(params, num_features).factors:
            dimension[:] = rng.normal(0, 0.01 / penalty_scales)
        moment1, moment2, update_counts = *np.zeros(
            (2, len(params)), np.float32
        ), np.zeros(num_features)
        feature_counts = np.zeros(num_features, int)
        for _, active, batch in dataset:
            feature_counts[active] += np.bincount(batch.columns)
        for step in range(1, settings.steps + 1):
            labels, active, batch = dataset.hand(step - 1)
            param_indices = np.append(
                0, 1 + num_features * np.arange(settings.rank + 1)[:, None] + active
            )
            batch_fractions = np.bincount(batch.columns) / feature_counts[active]
            gradient = unpack(params[param_indices], len(active))._gradient(
                batch.thinned(settings.dropout, rng),
                labels,
                settings,
                penalty_scales[active],
                batch_fractions,
            )
            moment1[param_indices] = active_moment1 = (
                0.9 * moment1[param_indices] + 0.1 * gradient
            )
            moment2[param_indices] = active_moment2 = (
                0.99 * moment2[param_indices] + 0.01 * gradient**2
            )
            update_counts[active] += 1
            timesteps = np.append(step, update_counts[active])
            rates = (
                settings.learning_rate
                * (1 - step / settings.steps)
                * np.sqrt(1 - 0.99**timesteps)
                / (1 - 0.9**timesteps)
            )
            rates = np.append(
                rates[0], np.tile(rates[1:] / penalty_scales[active], settings.rank + 1)
            )
            params[param_indices] -= (
                rates * active_moment1 / (np.sqrt(active_moment2) + 1e-8)
            )
            params[0] = min(params[0], np.log(base_odds))
        return unpack(params, num_features)

    def _gradient(
        self,
        features: Features,
        labels: np.ndarray,
        settings: TrainingSettings,
        penalty_scales: np.ndarray,
        batch_fractions: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the regularised loss for one mini-batch.

        Each feature's penalties are weighted by ``batch_fractions``, the fraction of its occurrences in this batch.
        """
        num_features = len(self.weights)
        errors = self.probabilities(features) - labels
        feature_errors = features.spread(errors, num_features)
        gradients = [
            [errors.sum()],
            feature_errors
            + settings.weight_penalty
            * batch_fractions
            * penalty_scales
            * np.sign(self.weights),
        ]
        shrinkage = (
            settings.factor_penalty * batch_fractions * penalty_scales**2
            - feature_errors
        )
        for dimension in self.factors:
            interaction_gradient = features.spread(
                errors * features.sums(dimension), num_features
            )
            gradients.append(interaction_gradient + shrinkage * dimension)
        return np.concatenate(gradients, dtype=np.float32)
