"""Jobs that analyse card profile features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.columns import CONSUMER
from spendlens.models.segments import segment_cards
from spendlens.operators import feature_stats
from spendlens.operators.drift import period_drift
from spendlens.operators.lookalikes import find_nearest_businesses
from spendlens.operators.periods import build_early_and_late_profiles
from spendlens.operators.profiles import compute_ratio_features
from spendlens.operators.ranking import get_latest_run_scores
from spendlens.plans.inputs import LATE_PERIOD_START, load_enriched, load_profiles
from spendlens.runtime import checkpoint
from spendlens.sources.tables import Tables


def cohort_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature separates known businesses from consumers, without fitting a model."""
    return feature_stats.compare_cohort_features(load_profiles(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations; redundant features split importance and make explanations less clear."""
    return feature_stats.compute_feature_correlations(load_profiles(spark, data_dir))


def feature_drift(
    spark: SparkSession, data_dir: str, late_from: date = LATE_PERIOD_START
) -> DataFrame:
    """Measure each feature's drift per cohort between the period before ``late_from`` and the one starting on it."""
    return period_drift(
        checkpoint(
            build_early_and_late_profiles(load_enriched(spark, data_dir), late_from)
        )
    )


def candidate_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the latest run's top three cards, find the three features that deviate most from other consumers."""
    consumer_profiles = load_profiles(spark, data_dir, [CONSUMER])
    return feature_stats.find_top_deviating_features(
        get_latest_run_scores(Tables(spark, data_dir).scores()), consumer_profiles
    )


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster consumers into eight behavioural segments, so that offers can be tailored to each."""
    return segment_cards(
        checkpoint(compute_ratio_features(load_enriched(spark, data_dir, [CONSUMER])))
    )


def business_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each consumer's nearest neighbour among known businesses, to give bankers a concrete example."""
    return find_nearest_businesses(
        checkpoint(compute_ratio_features(load_enriched(spark, data_dir)))
    )
