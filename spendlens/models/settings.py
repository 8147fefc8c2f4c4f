"""Model hyperparameters, with the defaults used by all jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from spendlens.columns import FEATURES, SEED


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters. The objective is total log loss plus ``penalty`` / 2 * squared L2 norm."""

    penalty: float = 1.0
    max_iterations: int = 1000
    balanced: bool = True


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    trees: int = 100
    depth: int = 16
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. A refit uses ``fallback_rounds`` when no round improves on the first."""

    max_rounds: int = 250
    depth: int = 7
    learning_rate: float = 0.07
    patience: int = 40
    fallback_rounds: int = 300
    leaf_penalty: float = 3.0
    min_leaf_rows: int = 20
    trees_per_pass: int = 10


@dataclass(frozen=True)
class ModelSettings:
    """Settings for all three model families, plus their shared features and seed."""

    logistic: LogisticSettings = LogisticSettings()
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    features: Sequence[str] = FEATURES
    seed: int = SEED
