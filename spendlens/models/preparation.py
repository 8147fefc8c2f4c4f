"""Preprocessing fitted on the training data: imputation, scaling and class weights."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.columns import BUSINESS, CARD_KEYS, CONSUMER, FEATURES
from spendlens.functions.features import unpivot_features, feature_value_sql
from spendlens.operators import distribution
from spendlens.runtime import checkpoint, create_small_dataframe

BALANCED_WEIGHT_COL = "balanced_weight"
BOOSTING_WEIGHT_COL = "boosting_weight"

# Training scans the data hundreds of times, so each task needs enough rows to justify its scheduling overhead. Tree
# training costs far more per row than fitting a linear model or cluster centres.
TREE_TASK_ROWS = 3_000
LINEAR_TASK_ROWS = 50_000
MAX_TASK_ROWS = 250_000
# Up to this many tasks use the minimum task size. It is a constant because partitioning must not depend on the cluster.
SMALL_TASKS = 16

# Weights are rounded to multiples of this, so that their sums are exact in any order.
_WEIGHT_UNIT = 2.0**-20


@dataclass(frozen=True)
class Preparation:
    """Holds each feature's imputation value, and the centre and scale used to standardise it after imputation."""

    features: Sequence[str]
    fill_value: Sequence[float]
    center: Sequence[float]
    scale: Sequence[float]

    @classmethod
    def learn(cls, train: DataFrame, features: Sequence[str] = FEATURES) -> Preparation:
        """Fit exact medians (0 if all missing), then means and population standard deviations (1 if constant)."""
        dist_df = distribution.build_bucketed_distribution(
            train.select(unpivot_features(features)), ["feature"], [0.5]
        )
        return cls._of(features, _compute_imputed_statistics(dist_df, ["feature"]))

    @classmethod
    def learn_out_of_fold(
        cls, df: DataFrame, num_folds: int, features: Sequence[str] = FEATURES
    ) -> list[Preparation]:
        """Fit one preprocessor per ``fold`` on the other folds, as `learn` would. All folds share the same passes."""
        keys = ["fold", "feature"]
        other_folds = F.expr(f"array_remove(sequence(0, {num_folds - 1}), fold)")
        values = df.select("fold", unpivot_features(features))
        statistics = _compute_imputed_statistics(
            distribution.build_bucketed_distribution(
                values, keys, [0.5], {"fold": other_folds}
            ),
            keys,
        )
        return [
            cls._of(features, [row for row in statistics if row.fold == fold])
            for fold in range(num_folds)
        ]

    @classmethod
    def _of(cls, features: Sequence[str], statistics: Sequence[Row]) -> Preparation:
        params = {
            row.feature: (row.median, row.center, row.deviation or 1.0)
            for row in statistics
        }
        return cls(
            tuple(features),
            *zip(*(params.get(feature, (0.0, 0.0, 1.0)) for feature in features)),
        )

    def without(self, excluded: Sequence[str]) -> Preparation:
        """Return a copy without the ``excluded`` features."""
        rows = zip(self.features, self.fill_value, self.center, self.scale)
        return Preparation(*zip(*(row for row in rows if row[0] not in excluded)))

    def fill_only(self) -> Preparation:
        """Return a copy that imputes missing values but does not centre or scale."""
        return replace(
            self, center=(0.0,) * len(self.features), scale=(1.0,) * len(self.features)
        )

    def values(self) -> Column:
        """Return an array column of the imputed and scaled features."""
        exprs = (
            f"(coalesce({feature_value_sql(feature)}, {fill!r}D) - {center!r}D) / {scale!r}D"
            for feature, fill, center, scale in zip(
                self.features, self.fill_value, self.center, self.scale
            )
        )
        return F.expr(f"array({', '.join(exprs)})")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, with one row per feature."""
        return create_small_dataframe(
            spark,
            "feature string, fill_value double, center double, scale double",
            feature=self.features,
            fill_value=self.fill_value,
            center=self.center,
            scale=self.scale,
        )

    def trace(self, profiles: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per profile and feature, with its ``raw_value``, imputed ``value`` and z-score ``z``."""
        raw = profiles.select(*keep, unpivot_features(self.features)).withColumnRenamed(
            "value", "raw_value"
        )
        imputed = raw.join(
            F.broadcast(self.table(profiles.sparkSession)), "feature"
        ).withColumn("value", F.coalesce("raw_value", "fill_value"))
        return imputed.withColumn(
            "z", (F.col("value") - F.col("center")) / F.col("scale")
        )


def _compute_imputed_statistics(dist_df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Compute each group's ``median``, and its ``center`` and ``deviation`` after median imputation."""
    observed = (
        dist_df.groupBy(*keys)
        .agg(
            F.sum("copies").alias("profiles"),
            (1 - distribution.size() / F.sum("copies")).alias("gaps"),
            distribution.median().alias("median"),
            distribution.mean().alias("mean"),
            distribution.sum_squared_deviations().alias("squares"),
        )
        .fillna(0.0)
    )
    # The imputed data is a mixture of the observed values and a missing fraction (``gaps``) set to the median.
    return observed.selectExpr(
        *keys,
        "median",
        "mean + gaps * (median - mean) AS center",
        "sqrt(squares / profiles + gaps * (1 - gaps) * pow(median - mean, 2)) AS deviation",
    ).collect()


def with_class_weights(class_counts: DataFrame, count_col: str) -> DataFrame:
    """Add two class weight columns to the per-label counts. Each gives both classes the same total weight."""
    count = F.col(count_col)
    all_labels = Window.partitionBy()
    return class_counts.withColumns(
        {
            BALANCED_WEIGHT_COL: F.sum(count).over(all_labels) / (2 * count),
            BOOSTING_WEIGHT_COL: F.max(count).over(all_labels) / count,
        }
    )


def compute_class_weights(
    train: DataFrame, weighting: str | None
) -> tuple[int, np.ndarray]:
    """Return the number of training rows and the per-row weight of each class."""
    classes = {
        row.label: row
        for row in with_class_weights(train.groupBy("label").count(), "count").collect()
    }
    if not classes:
        raise ValueError("There are no rows to train on")
    weights = [
        classes[label][weighting] if weighting and label in classes else 1.0
        for label in (CONSUMER, BUSINESS)
    ]
    return sum(row["count"] for row in classes.values()), np.array(weights)


def prepare_training_data(
    train: DataFrame,
    values: Column,
    weighting: str | None,
    task_rows: int = LINEAR_TASK_ROWS,
    keys: Sequence[str] = CARD_KEYS,
) -> DataFrame:
    """Checkpoint a training set with ``features`` (``values`` as a vector), ``label`` and ``weight`` columns.

    MLlib's sampling depends on partitioning and row order. The partition count is therefore derived from the row count
    alone, and rows are hash-partitioned and sorted by key, so a seed gives the same model on any cluster.
    """
    num_rows, weights = compute_class_weights(train, weighting)
    weights = (np.rint(weights / _WEIGHT_UNIT) * _WEIGHT_UNIT).tolist()
    weight = F.when(F.col("label") == CONSUMER, weights[CONSUMER]).otherwise(
        weights[BUSINESS]
    )
    partitioned = repartition_deterministically(
        train.withColumn("features", array_to_vector(values)), num_rows, task_rows, keys
    )
    return checkpoint(partitioned.select("features", "label", weight.alias("weight")))


def repartition_deterministically(
    train: DataFrame, num_rows: int, task_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition and sort ``train`` by ``keys``, with a partition count based on row count rather than the cluster."""
    num_partitions = max(
        math.ceil(num_rows / MAX_TASK_ROWS),
        min(math.ceil(num_rows / task_rows), SMALL_TASKS),
    )
    return train.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
