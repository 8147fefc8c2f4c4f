"""Approximate aggregations using mergeable sketches, which need fixed memory per group regardless of row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.columns import (
    AMOUNT_COL,
    BUSINESS,
    CARD_COL,
    CARD_KEYS,
    DISTINCT_FEATURES,
)
from spendlens.functions.arithmetic import double_array_literal
from spendlens.functions.payments import (
    DEFAULT_RULES,
    PaymentRules,
    digital_usage_flags,
    format_year_month,
    month_start,
)
from spendlens.operators.cohorts import segment_name
from spendlens.operators.evaluation import model_metrics
from spendlens.operators.ranking import SUMMARY_PERCENTILES
from spendlens.operators.skew import join_lookup
from spendlens.runtime import checkpoint

# Scores are binned using 2**13 - 1 bin edges per model, which take 64 KB per model.
_EDGE_BITS = 13


def _build_hll_sketch(column: str, lg_config_k: int = 13) -> Column:
    """Build a HyperLogLog sketch that counts null as a value. Its standard error is 1.04 / sqrt(2 ** lg_config_k)."""
    return F.hll_sketch_agg(F.xxhash64(column), lg_config_k)


def estimate_card_profiles(enriched_df: DataFrame) -> DataFrame:
    """Estimate each card's median and p90 amount (0.2% rank error) and three distinct counts (about 1% error)."""
    distinct_features = ("active_days", "unique_merchants", "unique_mcc")
    quantiles = F.percentile_approx(F.col(AMOUNT_COL).cast("double"), [0.5, 0.9], 500)
    return enriched_df.groupBy(*CARD_KEYS).agg(
        F.count("*").alias("tx_count"),
        quantiles[0].alias("median_amount"),
        quantiles[1].alias("p90_amount"),
        *(
            F.hll_sketch_estimate(_build_hll_sketch(DISTINCT_FEATURES[name])).alias(
                name
            )
            for name in distinct_features
        ),
    )


def estimate_cohort_snapshot(
    payments_df: DataFrame, rules: PaymentRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the cohort snapshot in one pass, shuffling one row per task and cohort.

    Only ``cards`` and the median are approximate.
    """
    card_sketch = F.hll_sketch_agg(
        F.when(F.col(CARD_COL).isNotNull(), F.xxhash64(CARD_COL)), 16
    )
    cohorts_df = payments_df.groupBy("label").agg(
        F.hll_sketch_estimate(card_sketch).alias("cards"),
        F.count("*").alias("transactions"),
        F.avg(F.col(AMOUNT_COL).cast("double")).alias("mean_amount_kzt"),
        F.percentile_approx(F.col(AMOUNT_COL).cast("double"), 0.5, 5000).alias(
            "median_amount_kzt"
        ),
        *(F.avg(flag).alias(name) for name, flag in digital_usage_flags(rules).items()),
    )
    return cohorts_df.select(segment_name(), "*").drop("label")


def estimate_merchant_reach(payments_df: DataFrame) -> DataFrame:
    """Estimate distinct cards per merchant, cohort and month. The ``all`` period merges the monthly sketches."""
    monthly_sketches_df = (
        payments_df.dropna(subset=[CARD_COL, "merchant_id", "transaction_date"])
        .groupBy("merchant_id", "label", month_start("transaction_date").alias("month"))
        .agg(F.count("*").alias("payments"), _build_hll_sketch(CARD_COL).alias("cards"))
    )
    return (
        monthly_sketches_df.withColumn(
            "period", F.explode(F.array(format_year_month("month"), F.lit("all")))
        )
        .groupBy("merchant_id", "label", "period")
        .agg(
            F.sum("payments").alias("payments"),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards"),
        )
    )


def estimate_score_summary(scores_df: DataFrame) -> DataFrame:
    """Compute each run's exact count, min and max, and its approximate percentiles (0.002% rank error)."""
    percentiles = F.percentile_approx(
        "score", list(SUMMARY_PERCENTILES.values()), 50_000
    )
    return scores_df.groupBy("run_date").agg(
        F.count("*").cast("double").alias("count"),
        F.min("score").alias("min"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(SUMMARY_PERCENTILES)
        ),
        F.max("score").alias("max"),
    )


def sketched_areas(predictions: DataFrame) -> DataFrame:
    """Estimate ROC-AUC and average precision to within 0.002, without sorting the predictions.

    Scores are binned at quantiles of each model's positives, and a score equal to a bin edge gets its own bin.
    Regardless of skew or ties, a bin with more than one distinct score then holds under 0.02% of the positives.
    That fraction bounds the ROC-AUC error, and eight times that fraction bounds the average precision error.
    """
    predictions = checkpoint(predictions.select("model", "label", "score"))
    fractions = double_array_literal(
        index / 2**_EDGE_BITS for index in range(1, 2**_EDGE_BITS)
    )
    bin_edges_df = checkpoint(
        predictions.filter(F.col("label") == BUSINESS)
        .groupBy("model")
        .agg(F.percentile_approx("score", fractions, 50_000).alias("edges"))
    )
    joined_df = join_lookup(predictions, bin_edges_df, ["model"], "left")
    # Binary search for the number of edges below the score, unrolled so that it stays in whole-stage codegen.
    joined_df = joined_df.withColumn("below", F.lit(0))
    for step in (2**bit for bit in reversed(range(_EDGE_BITS))):
        joined_df = joined_df.withColumn(
            "below",
            F.expr(f"below + if(get(edges, below + {step - 1}) < score, {step}, 0)"),
        )
    binned_df = joined_df.selectExpr(
        "model", "label", "2 * below + int(get(edges, below) <=> score) AS score"
    )
    metrics_df = model_metrics(binned_df)
    return metrics_df.selectExpr(
        "model", "tp + fn AS positives", "tn + fp AS negatives", "roc_auc", "pr_auc"
    )
