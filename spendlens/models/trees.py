"""Fitted trees stored as NumPy arrays, so that an ensemble can be truncated, serialised and explained."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """An ensemble of complete binary trees, one per array row.

    Node ``i`` routes a profile to node ``2i + 2`` if above its threshold, otherwise to ``2i + 1``. Short branches are
    padded with infinite thresholds. Each leaf has a ``value`` in log odds and a ``cover``, its training weight.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def __len__(self) -> int:
        return len(self.value)

    def __getitem__(self, rounds: slice) -> Trees:
        return Trees(**{name: array[rounds] for name, array in vars(self).items()})

    @classmethod
    def joined(cls, ensembles: Sequence[Trees]) -> Trees:
        """Concatenate ensembles of the same depth."""
        return cls(
            *map(
                np.concatenate,
                zip(*(vars(ensemble).values() for ensemble in ensembles)),
            )
        )

    @property
    def depth(self) -> int:
        """The number of splits on the path from the root to a leaf."""
        return self.feature.shape[1].bit_length()

    def leaves(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf index of each row of ``features``."""
        flat_features = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        for feature, threshold in zip(self.feature, self.threshold):
            node = np.zeros(len(features), dtype=int)
            for _ in range(self.depth):
                goes_right = flat_features.take(
                    row_offsets + feature.take(node)
                ) > threshold.take(node)
                node += node + 1
                node += goes_right
            yield node - len(feature)

    def steps(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the log odds of each row of ``features``."""
        return map(np.take, self.value, self.leaves(features))

    def split_effects(self, num_features: int) -> np.ndarray:
        """Return the cover-weighted variance of the tree outputs explained by each feature's splits."""
        effects = np.zeros(num_features)
        cover, mean = self.cover, self.value
        for level in reversed(range(self.depth)):
            left = cover[:, ::2]
            right = cover[:, 1::2]
            delta = mean[:, 1::2] - mean[:, ::2]
            cover = left + right
            right_share = np.divide(
                right, cover, out=np.zeros_like(cover), where=cover > 0
            )
            mean = mean[:, ::2] + right_share * delta
            np.add.at(
                effects,
                self.feature[:, 2**level - 1 : 2 ** (level + 1) - 1],
                left * right_share * delta**2,
            )
        return effects
