"""Rankings and distributions of consumer scores. Ties are broken by card number, with nulls last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.columns import CARD_COL, PROPENSITY_COL
from spendlens.functions.arithmetic import ceil_fraction
from spendlens.operators import distribution
from spendlens.operators.ordering import with_running_totals
from spendlens.runtime import checkpoint

DEFAULT_CANDIDATE_COUNT = 1000
CUTOFF_FRACTIONS = (0.005, 0.01, 0.05)
# Scores are concentrated near zero, so the summary focuses on the upper tail.
SUMMARY_PERCENTILES = {
    "p50": 0.5,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "p99_5": 0.995,
    "p99_9": 0.999,
}


def ranking_order() -> list[Column]:
    """Return the sort order used by all rankings: score descending, then card number with nulls last."""
    return [F.desc("score"), F.asc_nulls_last(CARD_COL)]


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Drop scores that are null, NaN or an error code outside [0, 1]."""
    return scores_df.filter(F.col("score").between(0, 1))


def clean_scores(scores_df: DataFrame) -> DataFrame:
    """Drop invalid scores and exact duplicates, leaving one row per run and card."""
    return filter_valid_scores(scores_df).distinct()


def get_latest_run_scores(scores_df: DataFrame) -> DataFrame:
    """Return the cleaned scores of the latest run that has any. Its date is collected first to prune the scan."""
    latest_run_date = filter_valid_scores(scores_df).agg(F.max("run_date")).first()[0]
    return clean_scores(scores_df.filter(F.col("run_date") == F.lit(latest_run_date)))


def get_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task keeps only its local top ``k``, avoiding a full sort."""
    top_df = scores_df.orderBy(*ranking_order()).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*ranking_order())).alias("rank"), "*"
    )


def get_top_candidates(
    scores_df: DataFrame, k: int = DEFAULT_CANDIDATE_COUNT
) -> DataFrame:
    """Return the ``k`` highest-scoring cards as candidates for follow-up."""
    return get_top_k(scores_df.select(CARD_COL, "score"), k).withColumnRenamed(
        "score", PROPENSITY_COL
    )


def summarise_scores(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact percentiles of the scores as doubles."""
    values_df = checkpoint(scores_df.select(*group_cols, F.col("score").alias("value")))
    return (
        distribution.build_bucketed_distribution(
            values_df, group_cols, [0.0, *SUMMARY_PERCENTILES.values(), 1.0]
        )
        .groupBy(*group_cols)
        .agg(
            distribution.size().cast("double").alias("count"),
            distribution.mean().alias("mean"),
            distribution.sample_stddev().alias("std"),
            F.min("value").alias("min"),
            *(
                distribution.quantile(fraction).alias(name)
                for name, fraction in SUMMARY_PERCENTILES.items()
            ),
            F.max("value").alias("max"),
        )
    )


def compute_score_cutoffs(
    scores_df: DataFrame, fractions: Sequence[float] = CUTOFF_FRACTIONS
) -> DataFrame:
    """Compute the card count, min and mean score, and number of excluded ties for each run and top fraction."""
    score_counts_df = scores_df.groupBy("run_date", "score").agg(
        F.count("*").alias("tied")
    )
    cumulative_df = with_running_totals(
        score_counts_df, ["run_date"], [F.desc("score")], {"reached": F.col("tied")}
    )
    cutoff_structs = [
        F.struct(
            F.lit(fraction).alias("fraction"),
            ceil_fraction(F.col("reached_total"), fraction).alias("cards"),
        )
        for fraction in fractions
    ]
    excluded_count = F.greatest(F.col("reached") - F.col("cards"), F.lit(0))
    return (
        cumulative_df.select("*", F.inline(F.array(*cutoff_structs)))
        .filter(excluded_count < F.col("tied"))
        .groupBy("run_date", "fraction", "cards")
        .agg(
            F.min("score").alias("min_score"),
            (
                F.sum(F.col("score") * (F.col("tied") - excluded_count))
                / F.col("cards")
            ).alias("mean_score"),
            F.max(excluded_count).alias("tied_left_out"),
        )
    )


def get_current_and_previous_scores(scores_df: DataFrame) -> DataFrame:
    """Return one row per card with the dates and scores of its two latest runs. Expects cleaned scores."""
    latest_first_window = Window.partitionBy(CARD_COL).orderBy(F.desc("run_date"))
    runs_df = scores_df.select(
        CARD_COL,
        "run_date",
        "score",
        F.lead("run_date").over(latest_first_window).alias("previous_run_date"),
        F.lead("score").over(latest_first_window).alias("previous_score"),
        F.row_number().over(latest_first_window).alias("age"),
    )
    return runs_df.filter("age = 1").drop("age")
