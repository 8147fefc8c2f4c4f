"""Bootstrap confidence intervals for the model selection metrics.

Uses the Poisson bootstrap: each row has a Poisson(1) weight in a resample, so n rows with the same score have a
combined Poisson(n) weight. Resampling therefore runs on the threshold table, in blocks of adjacent thresholds, and
predictions are never replicated per resample.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spendlens.columns import DECISION_THRESHOLD, SEED
from spendlens.functions.arithmetic import integer_divide
from spendlens.operators.evaluation import (
    class_metric_columns,
    compute_classification_metrics,
    build_threshold_table,
)
from spendlens.operators.ordering import with_running_totals
from spendlens.runtime import checkpoint

METRICS = ("roc_auc", "pr_auc", "f1")
NUM_RESAMPLES = 300
THRESHOLDS_PER_BLOCK = 4096


def bootstrap_confidence_intervals(
    predictions: DataFrame,
    num_resamples: int = NUM_RESAMPLES,
    confidence: float = 0.95,
    seed: int = SEED,
    block_thresholds: int = THRESHOLDS_PER_BLOCK,
) -> DataFrame:
    """Return the exact ``estimate`` and the percentile interval (``lower``, ``upper``) per model and metric."""
    thresholds = checkpoint(
        build_threshold_table(predictions).withColumn(
            "block", integer_divide(F.col("point") - 1, block_thresholds)
        )
    )
    estimates = compute_classification_metrics(thresholds).unpivot(
        "model", list(METRICS), "metric", "estimate"
    )
    tail_prob = (1 - confidence) / 2
    intervals = (
        _compute_resampled_metrics(thresholds, num_resamples, seed)
        .unpivot("model", list(METRICS), "metric", "value")
        .groupBy("model", "metric")
        .agg(
            F.percentile("value", tail_prob).alias("lower"),
            F.percentile("value", 1 - tail_prob).alias("upper"),
        )
    )
    return estimates.join(intervals, ["model", "metric"])


def _compute_resampled_metrics(
    thresholds: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Compute metrics per resample. Each block is sampled twice with the same seed: for totals, then for AUC terms."""

    def compute_block_totals(key, block):
        positives, negatives, _ = _resample_block(block, num_resamples)
        counts = {
            "positives": positives.sum(axis=1),
            "negatives": negatives.sum(axis=1),
        }
        return pd.DataFrame(
            {
                "model": key[0],
                "block": key[1],
                "resample": np.arange(num_resamples),
                **counts,
            }
        )

    def group_by_block(df: DataFrame) -> GroupedData:
        # Blocks are small but compute-heavy. An explicit partition count stops AQE from coalescing them by size.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(num_partitions, "model", "block").groupBy(
            "model", "block"
        )

    block_seed = F.xxhash64(F.lit(seed), "model", "block").alias("seed")
    blocks = group_by_block(
        thresholds.select(
            "model", "block", "threshold", "positives", "negatives", block_seed
        )
    )
    schema = "model string, block long, resample int, positives long, negatives long"
    class_counts = {"tp": F.col("positives"), "fp": F.col("negatives")}
    totals = with_running_totals(
        blocks.applyInPandas(compute_block_totals, schema),
        ["model", "resample"],
        ["block"],
        class_counts,
    )
    areas = blocks.cogroup(group_by_block(totals)).applyInPandas(
        _compute_block_areas,
        f"{schema}, hits long, false_alarms long, ordered_pairs double, precisions double",
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    true_positives = F.sum("hits")
    f1 = class_metric_columns(
        true_positives, F.sum("false_alarms"), positives - true_positives
    )["f1"]
    return areas.groupBy("model", "resample").agg(
        F.try_divide(
            F.sum("ordered_pairs"), positives.cast("double") * negatives
        ).alias("roc_auc"),
        F.try_divide(F.sum("precisions"), positives).alias("pr_auc"),
        F.when(positives + negatives > 0, f1).alias("f1"),
    )


def _resample_block(
    block: pd.DataFrame, num_resamples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample positive and negative counts per resample and threshold group, in descending threshold order.

    Also returns a mask of the groups that are predicted positive.
    """
    block = block.sort_values("threshold", ascending=False)
    positives = block["positives"].to_numpy()
    negatives = block["negatives"].to_numpy()
    predicted_positive = block["threshold"].to_numpy() > DECISION_THRESHOLD
    # Adjacent thresholds with only negatives and the same prediction are sampled as one group; no metric is affected.
    is_boundary = (positives[1:] + positives[:-1] > 0) | (
        predicted_positive[1:] != predicted_positive[:-1]
    )
    starts = np.flatnonzero(np.r_[True, is_boundary])
    rng = np.random.default_rng(int(block["seed"].iloc[0]) % 2**64)
    samples = (
        rng.poisson(np.add.reduceat(counts, starts), (num_resamples, len(starts)))
        for counts in (positives, negatives)
    )
    return *samples, predicted_positive[starts]


def _compute_block_areas(block: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """Compute a block's partial AUC and F1 sums per resample, given the running totals at the end of the block."""
    totals = totals.sort_values("resample")
    positives, negatives, predicted_positive = _resample_block(block, len(totals))
    tp = (totals["tp"] - totals["positives"]).to_numpy()[:, None] + positives.cumsum(
        axis=1
    )
    fp = (totals["fp"] - totals["negatives"]).to_numpy()[:, None] + negatives.cumsum(
        axis=1
    )
    return totals[["model", "block", "resample", "positives", "negatives"]].assign(
        hits=positives[:, predicted_positive].sum(axis=1),
        false_alarms=negatives[:, predicted_positive].sum(axis=1),
        ordered_pairs=(negatives * (tp - positives / 2)).sum(axis=1),
        precisions=(positives * (tp / np.maximum(tp + fp, 1))).sum(axis=1),
    )
