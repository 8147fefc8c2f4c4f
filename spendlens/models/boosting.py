"""Gradient-boosted trees with log loss, trained on histograms that Spark aggregates over all rows.

MLlib's booster cannot be resumed, truncated or early-stopped on AUC, and it scans the data once for every level of
every tree. Here several trees share the same passes and are grown on the current residuals, with each node choosing
from a seeded random subset of the features. One more pass collects the statistics needed to fit their leaves
sequentially: each tree takes a Newton step, scaled by the learning rate, on the residuals of the preceding trees. With
``trees_per_pass=1`` this is standard Newton boosting. The model is deterministic given the data and the seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.arithmetic import sigmoid
from spendlens.functions.features import arrow_to_matrix, feature_array
from spendlens.models.bins import NUM_BINS
from spendlens.models.histograms import BinnedRows, LeafSums
from spendlens.models.settings import BoostingSettings, ModelSettings
from spendlens.models.trees import Trees
from spendlens.runtime import create_small_dataframe
from spendlens.sources.schemas import require_columns

NUM_TOP_FEATURES = 15

_MISSING_SENTINEL = float(np.finfo(np.float32).min)
_EPSILON = 1e-12


@dataclass(frozen=True)
class BoostedModel:
    """Boosted trees over raw features. Missing values are treated as lower than any other value."""

    features: Sequence[str]
    trees: Trees

    def score(self, profiles: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1."""
        require_columns(profiles, self.features, "The table to score")
        trees = self.trees
        num_features = len(self.features)

        @F.arrow_udf("double")
        def log_odds(values: pa.Array) -> pa.Array:
            return pa.array(sum(trees.steps(arrow_to_matrix(values, num_features))))

        return profiles.withColumn(
            "score", sigmoid(log_odds(tree_inputs(self.features)))
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Rank the features by their percentage of the splits' total effect on the model output."""
        effects = self.trees.split_effects(len(self.features))
        importances = 100 * effects / (effects.sum() or 1.0)
        order = np.lexsort((self.features, -importances))
        ranked = create_small_dataframe(
            spark,
            "feature string, importance double, rank int",
            feature=[self.features[index] for index in order],
            importance=importances[order],
            rank=range(1, len(order) + 1),
        )
        return ranked.withColumn(
            f"in_top_{NUM_TOP_FEATURES}", F.col("rank") <= NUM_TOP_FEATURES
        )


def tree_inputs(features: Sequence[str]) -> Column:
    """Return the features as a float32 array, so that rounding noise cannot change a profile's decision path."""
    return feature_array(features, _MISSING_SENTINEL).cast("array<float>")


class Booster:
    """Incrementally trains a class-balanced ensemble. Use it as a context manager to release its cached rows."""

    def __init__(self, train: DataFrame, settings: ModelSettings):
        self._settings = settings.boosting
        self._features = settings.features
        self._random = np.random.default_rng(settings.seed)
        self._rows = BinnedRows(
            train, tree_inputs(settings.features), len(settings.features), settings.seed
        )
        self._passes: list[Trees] = []

    def __enter__(self) -> Booster:
        return self

    def __exit__(self, *_) -> None:
        self._rows.release()

    def grow_to(self, rounds: int) -> Trees:
        """Train in whole passes until there are at least ``rounds`` trees, and return the full ensemble."""
        while len(self._passes) * self._settings.trees_per_pass < rounds:
            self._add_pass()
        return Trees.joined(self._passes)

    def model(self, rounds: int) -> BoostedModel:
        """Return a model with exactly the first ``rounds`` trees."""
        return BoostedModel(self._features, self.grow_to(rounds)[:rounds])

    def _add_pass(self) -> None:
        empty = np.zeros((self._settings.trees_per_pass, 0), dtype=int)
        trees = Trees(empty, empty, empty, empty)
        for _ in range(self._settings.depth):
            trees = self._one_level_deeper(trees)
        trees = self._with_fitted_leaves(trees)
        self._rows.advance(trees)
        self._passes.append(
            replace(trees, threshold=self._rows.edges[trees.feature, trees.threshold])
        )

    def _one_level_deeper(self, trees: Trees) -> Trees:
        """Apply the highest-gain split to each leaf. If no split reduces the loss, all rows go to the left child."""
        num_features = len(self._features)
        random_keys = self._random.random((len(trees), 2**trees.depth, num_features))
        candidates = random_keys.argsort(axis=2)[
            :, :, : math.ceil(math.sqrt(num_features))
        ]
        best_splits = self._rows.from_histograms(
            trees, candidates, partial(_find_best_splits, settings=self._settings)
        )
        candidate_idx, split_bin = map(np.array, zip(*best_splits))
        feature = np.take_along_axis(candidates, candidate_idx[:, :, None], axis=2)[
            :, :, 0
        ]
        return replace(
            trees,
            feature=np.hstack([trees.feature, feature]),
            threshold=np.hstack([trees.threshold, split_bin]),
        )

    def _with_fitted_leaves(self, trees: Trees) -> Trees:
        value, cover = self._rows.from_leaf_sums(
            trees, partial(_compute_newton_steps, settings=self._settings)
        )
        return replace(trees, value=value, cover=cover)


def _find_best_splits(
    histograms: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """For each leaf of one tree, return the index of the best candidate feature and the last bin of the left child."""
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / np.maximum(sums[1] + settings.leaf_penalty, _EPSILON)

    has_min_rows = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = (
        (leaf_score(left) + leaf_score(right) - leaf_score(parent)) * has_min_rows
    ).reshape(len(has_min_rows), -1)
    candidate_idx, split_bin = np.divmod(gains.argmax(axis=1), NUM_BINS)
    return candidate_idx, np.where(gains.max(axis=1) > 0, split_bin, NUM_BINS - 1)


def _compute_newton_steps(
    leaf_sums: Sequence[LeafSums], settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Compute leaf values and covers, adjusting each Newton step for the mean margin shift from earlier trees."""
    cover = np.array([sums.cover for sums in leaf_sums])
    value = np.zeros(cover.shape)
    for tree_idx, sums in enumerate(leaf_sums):
        base_hessian = np.maximum(sums.curvature, _EPSILON)
        margin_shift = (value[:tree_idx].reshape(-1, 1) * sums.shared_curvature).sum(
            axis=0
        ) / base_hessian
        hessian = base_hessian * np.exp(margin_shift * sums.bend / base_hessian)
        gradient = sums.gradient - margin_shift * (base_hessian + hessian) / 2
        value[tree_idx] = (
            settings.learning_rate * gradient / (hessian + settings.leaf_penalty)
        )
    return value, cover


def fit_boosted_model(
    train: DataFrame, rounds: int, settings: ModelSettings = ModelSettings()
) -> BoostedModel:
    """Fit a model with a fixed number of boosting rounds."""
    with Booster(train, settings) as booster:
        return booster.model(rounds)
