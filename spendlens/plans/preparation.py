"""Jobs that expose the preprocessing steps applied to profiles before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.columns import CARD_KEYS, SEED
from spendlens.models.preparation import Preparation, with_class_weights
from spendlens.models.splits import (
    get_train_test,
    compute_split_sizes,
    stratified_split,
)
from spendlens.plans.inputs import load_split
from spendlens.runtime import checkpoint
from spendlens.sources.tables import Tables


def _load_profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct profile keys from raw payments, since enrichment never adds or removes a card."""
    return Tables(spark, data_dir).payments().select(*CARD_KEYS).distinct()


def _trace_preparation(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    split = load_split(spark, data_dir, seed)
    train, _ = get_train_test(split)
    return Preparation.learn(train).trace(split, keep=[*CARD_KEYS, "split"])


def stratified_card_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign profiles to an 80/20 train/test split, stratified by cohort."""
    cards = checkpoint(_load_profile_keys(spark, data_dir))
    split = stratified_split(cards, seed=seed).join(
        F.broadcast(compute_split_sizes(cards)), "label"
    )
    return split.select(*CARD_KEYS, "split", "class_size", "test_size")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that give both cohorts equal total weight in training."""
    class_sizes = compute_split_sizes(_load_profile_keys(spark, data_dir)).selectExpr(
        "label", "class_size AS profiles", "class_size - test_size AS train_profiles"
    )
    return with_class_weights(class_sizes, "train_profiles")


def median_imputation(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return one row per profile and feature, with missing values imputed using the training median."""
    return _trace_preparation(spark, data_dir, seed).select(
        *CARD_KEYS, "feature", "split", "raw_value", "fill_value", "value"
    )


def feature_standardization(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the logistic model's inputs per profile and feature, imputed and standardized with training statistics."""
    return _trace_preparation(spark, data_dir, seed).select(
        *CARD_KEYS, "feature", "split", "raw_value", "center", "scale", "z"
    )
