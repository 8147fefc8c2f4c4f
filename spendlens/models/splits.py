"""Deterministic splits of profiles. Rows are assigned by key hash, independently of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.columns import CARD_COL, CARD_KEYS, SEED
from spendlens.functions.arithmetic import round_fraction, integer_divide
from spendlens.operators.ordering import with_rank

TRAIN = "train"
TEST = "test"
TEST_FRACTION = 0.2


def stratified_split(
    profiles: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``test_fraction`` of each label (rounded to nearest), otherwise ``train``."""
    split_index = _stratified_assignment(
        profiles, [round_fraction(F.col("rank_total"), test_fraction)], seed
    )
    return profiles.withColumn("split", F.when(split_index == 0, TEST).otherwise(TRAIN))


def get_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test rows of a split."""
    return split_df.filter(F.col("split") == TRAIN), split_df.filter(
        F.col("split") == TEST
    )


def compute_split_sizes(
    profiles: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return one row per label with its ``class_size`` and its ``test_size`` in a stratified split."""
    sizes = profiles.groupBy("label").agg(F.count("*").alias("class_size"))
    return sizes.withColumn(
        "test_size", round_fraction(F.col("class_size"), test_fraction)
    )


def assign_stratified_folds(
    profiles: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, distributing each label evenly. Any remainder goes to the lowest-numbered folds."""
    sizes = [
        integer_divide(F.col("rank_total") + (num_folds - 1 - fold), num_folds)
        for fold in range(num_folds - 1)
    ]
    return profiles.withColumn("fold", _stratified_assignment(profiles, sizes, seed))


def assign_card_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold`` by hashing the card, so that no card leaks between training and test data."""
    return df.withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), CARD_COL), F.lit(num_folds)).cast("int")
    )


def _stratified_assignment(
    profiles: DataFrame, sizes: Sequence[Column], seed: int
) -> Column:
    """Return each row's split index, dividing each label by key hash into splits of ``sizes`` plus one for the rest.

    Only the hashes are sorted. Each split's maximum hash is collected as a literal, so profiles are never shuffled.
    """
    key_hash = F.xxhash64(F.lit(seed), *CARD_KEYS)
    ranked = with_rank(
        profiles.select("label", key_hash.alias("lot")), ["label"], ["lot"]
    )
    max_hashes = [
        F.max(F.when(F.col("rank") <= end, F.col("lot"))) for end in accumulate(sizes)
    ]
    split_index = F.lit(0)
    for label, bounds in ranked.groupBy("label").agg(F.array(*max_hashes)).collect():
        bounds_exceeded = sum(
            F.lit(1) if bound is None else (key_hash > bound).cast("int")
            for bound in bounds
        )
        split_index = F.when(F.col("label") == label, bounds_exceeded).otherwise(
            split_index
        )
    return split_index
