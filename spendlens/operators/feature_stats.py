"""Descriptive statistics for profile features, independent of model fitting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.columns import BUSINESS, CARD_COL, CONSUMER, FEATURES
from spendlens.functions.features import (
    arrow_to_matrix,
    feature_array,
    unpivot_features,
    feature_value_sql,
)
from spendlens.operators import distribution
from spendlens.operators.ranking import get_top_k
from spendlens.runtime import create_small_dataframe

_PAIR_SUMS = ("sum_a", "sum_b", "squares_a", "squares_b", "products")
_PAIR_RANGES = ("low_a", "low_b", "high_a", "high_b")


def compare_cohort_features(profiles: DataFrame) -> DataFrame:
    """Compute each feature's mean and median per cohort, and the mean difference in pooled standard deviations."""
    cohorts = {"consumer": CONSUMER, "business": BUSINESS}
    cohort_stats = (
        distribution.build_bucketed_distribution(
            profiles.select("label", unpivot_features()), ["feature", "label"], [0.5]
        )
        .groupBy("feature", "label")
        .agg(
            distribution.size().alias("values"),
            distribution.mean().alias("mean"),
            distribution.median().alias("median"),
            F.try_divide(
                distribution.sum_squared_deviations(), distribution.size()
            ).alias("variance"),
        )
    )
    # Ensure every feature has an output row, even when the input is empty.
    all_features = create_small_dataframe(
        profiles.sparkSession, "feature string", feature=FEATURES
    )
    padded_stats = cohort_stats.unionByName(all_features, allowMissingColumns=True)
    pivoted = padded_stats.groupBy("feature").agg(
        *(
            F.max(F.when(F.col("label") == label, F.col(statistic))).alias(
                f"{cohort}_{statistic}"
            )
            for statistic in ("values", "mean", "median")
            for cohort, label in cohorts.items()
        ),
        F.sqrt(F.avg("variance")).alias("deviation"),
    )
    effect_size = F.try_divide(
        F.col("business_mean") - F.col("consumer_mean"), F.col("deviation")
    )
    filled = pivoted.fillna(0, [f"{cohort}_values" for cohort in cohorts])
    return filled.withColumn("effect_size", effect_size).drop("deviation")


def compute_feature_correlations(
    profiles: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the profiles where both values are present.

    Each Arrow batch is reduced to partial sums using matrix products, which Spark then aggregates.
    """
    feature_names = np.array(sorted(features))
    # Centre on the global means to avoid catastrophic cancellation with large values.
    means = profiles.selectExpr(
        *(f"coalesce(avg({feature_value_sql(name)}), 0)" for name in feature_names)
    ).first()
    mean_vector = np.array(means, dtype=float)

    def compute_batch_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _compute_pairwise_sums(
                arrow_to_matrix(batch.column(0), len(feature_names)),
                mean_vector,
                feature_names,
            )

    stats_schema = ", ".join(f"{name} double" for name in (*_PAIR_SUMS, *_PAIR_RANGES))
    partial_sums = profiles.select(
        feature_array(feature_names, float("nan")).alias("values")
    ).mapInArrow(
        compute_batch_sums,
        f"feature_a string, feature_b string, profiles long, {stats_schema}",
    )
    # Append the sums of an empty batch so every pair has an output row, even when the input is empty.
    empty_sums = pa.Table.from_batches(
        [
            _compute_pairwise_sums(
                np.empty((0, len(feature_names))), mean_vector, feature_names
            )
        ]
    )
    partial_sums = partial_sums.union(
        profiles.sparkSession.createDataFrame(empty_sums, partial_sums.schema)
    )
    count = F.sum("profiles")

    def comoment(product_col: str, left_col: str, right_col: str) -> Column:
        return F.sum(product_col) - F.try_divide(
            F.sum(left_col) * F.sum(right_col), count
        )

    denominator = F.sqrt(
        comoment("squares_a", "sum_a", "sum_a")
        * comoment("squares_b", "sum_b", "sum_b")
    )
    pearson = F.try_divide(comoment("products", "sum_a", "sum_b"), denominator)
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    correlation = F.when(
        both_vary, F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    )
    return partial_sums.groupBy("feature_a", "feature_b").agg(
        count.alias("profiles"), correlation.alias("correlation")
    )


def _compute_pairwise_sums(
    values: np.ndarray, means: np.ndarray, feature_names: np.ndarray
) -> pa.RecordBatch:
    """Compute one batch's sums per feature pair. Matrix entry ``[a, b]`` covers feature a where b is also present."""
    present = ~np.isnan(values)
    weights = present.astype(float)
    centred = np.where(present, values - means, 0.0)
    counts, sums, squares = (
        terms.T @ weights for terms in (weights, centred, centred**2)
    )
    products = centred.T @ centred
    mins = np.column_stack(
        [np.fmin.reduce(values[mask], initial=np.inf) for mask in present.T]
    )
    maxs = np.column_stack(
        [np.fmax.reduce(values[mask], initial=-np.inf) for mask in present.T]
    )
    a, b = np.triu_indices(len(feature_names), 1)
    columns = [feature_names[a], feature_names[b], counts[a, b].astype(np.int64)]
    columns += [sums[a, b], sums[b, a], squares[a, b], squares[b, a], products[a, b]]
    columns += [mins[a, b], mins[b, a], maxs[a, b], maxs[b, a]]
    return pa.record_batch(
        columns,
        names=["feature_a", "feature_b", "profiles", *_PAIR_SUMS, *_PAIR_RANGES],
    )


def find_top_deviating_features(
    scores: DataFrame, consumers: DataFrame, num_cards: int = 3, num_features: int = 3
) -> DataFrame:
    """For the top-scoring cards with a profile, find the features with the largest absolute z-score among consumers."""
    consumer_stats = (
        consumers.select(unpivot_features())
        .groupBy("feature")
        .agg(
            F.avg("value").alias("consumer_mean"),
            F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).alias(
                "deviation"
            ),
        )
    )
    top_cards = get_top_k(
        scores.select(CARD_COL, "score").join(
            consumers.select(CARD_COL), CARD_COL, "left_semi"
        ),
        num_cards,
    )
    # Both broadcast tables are bounded in size: ``num_cards`` rows, and one row per feature.
    z_scores = (
        consumers.join(F.broadcast(top_cards), CARD_COL)
        .select(
            F.col("rank").alias("candidate_rank"), CARD_COL, "score", unpivot_features()
        )
        .join(F.broadcast(consumer_stats), "feature")
        .withColumn(
            "z",
            F.try_divide(F.col("value") - F.col("consumer_mean"), F.col("deviation")),
        )
        .filter(F.col("z").isNotNull())
    )
    rank_window = Window.partitionBy("candidate_rank").orderBy(
        F.round(F.abs("z"), 6).desc(), "feature"
    )
    return (
        z_scores.withColumn("feature_rank", F.row_number().over(rank_window))
        .filter(F.col("feature_rank") <= num_features)
        .select(
            "candidate_rank",
            CARD_COL,
            "score",
            "feature_rank",
            "feature",
            "value",
            "consumer_mean",
            "z",
        )
    )
