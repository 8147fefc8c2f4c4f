"""Feature binning for histogram-based tree training."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.columns import CARD_KEYS
from spendlens.functions.features import arrow_to_matrix

NUM_BINS = 32
# Bin edges are quantiles of at most this many rows, sampled by a hash of key and seed. All rows are then binned.
EDGE_SAMPLE_ROWS = 100_000
MIN_TASK_ROWS = 8_000


def with_sampling_key(train: DataFrame, values: Column, seed: int) -> DataFrame:
    """Select ``values`` and ``label``, plus ``draw``, a seeded hash of the card keys for deterministic sampling."""
    return train.select(
        F.xxhash64(*CARD_KEYS, F.lit(seed)).alias("draw"),
        values.alias("values"),
        "label",
    )


def fit_bin_edges(df: DataFrame, num_rows: int, num_features: int) -> np.ndarray:
    """Compute each feature's upper bin edges from the output of `with_sampling_key`.

    The lowest value may represent missing data, so it gets its own bin.
    """
    sample, _ = _collect_edge_sample(df, num_rows, num_features)
    return np.array([_compute_bin_edges(column) for column in sample.T])


def fit_weighted_bin_edges(
    df: DataFrame, num_rows: int, num_features: int, class_weights: np.ndarray
) -> np.ndarray:
    """Like `fit_bin_edges` for imputed features, using MLlib's rule: bins have roughly equal total class weight."""
    sample, labels = _collect_edge_sample(df, num_rows, num_features)
    return np.array(
        [
            _compute_weighted_bin_edges(column, class_weights[labels])
            for column in sample.T
        ]
    )


def choose_block_count(df: DataFrame, num_rows: int, max_block_rows: int) -> int:
    """Choose a block count that keeps the cores busy, with at most ``max_block_rows`` rows per block."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(num_rows / max_block_rows),
        min(math.ceil(num_rows / MIN_TASK_ROWS), cores),
    )


def _collect_edge_sample(
    df: DataFrame, num_rows: int, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    candidates = df.filter(
        F.col("draw") / 2.0**64 + 0.5 <= 2 * EDGE_SAMPLE_ROWS / num_rows
    )
    sample = candidates.orderBy("draw", "values").limit(EDGE_SAMPLE_ROWS).toArrow()
    return arrow_to_matrix(sample["values"], num_features), sample["label"].to_numpy()


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    values, counts = np.unique(sample.astype(float), return_counts=True)
    # Cap the counts so that a very frequent value, such as a zero ratio, does not use up the bins.
    cum_counts = np.minimum(counts, math.ceil(len(sample) / NUM_BINS)).cumsum()
    return _midpoint_edges(
        values,
        np.searchsorted(
            cum_counts, cum_counts[-1] * np.arange(NUM_BINS - 1) / (NUM_BINS - 1)
        ),
    )


def _compute_weighted_bin_edges(sample: np.ndarray, weights: np.ndarray) -> np.ndarray:
    values, inverse = np.unique(sample.astype(float), return_inverse=True)
    cum_weights = np.bincount(inverse, weights).cumsum()
    steps = np.arange(1, NUM_BINS)
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        cum_weights[-1] * steps / NUM_BINS,
        side="right",
    )
    # Shift cut points that fall on the same frequent value to the following values.
    return _midpoint_edges(values, np.maximum.accumulate(nearest - steps) + steps)


def _midpoint_edges(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return upper bin edges midway from each cut to the next value. Low-cardinality features get one bin per value."""
    cuts = (
        np.arange(len(values) - 1)
        if len(values) <= NUM_BINS
        else np.unique(cuts[cuts < len(values) - 1])
    )
    return np.pad(
        (values[cuts] + values[cuts + 1]) / 2,
        (0, NUM_BINS - len(cuts)),
        constant_values=np.inf,
    )
