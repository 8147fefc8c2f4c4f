"""Activation tier assignment, transitions and history. Assumes at most one row per card and scoring run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.columns import CARD_COL
from spendlens.functions.arithmetic import ceil_fraction
from spendlens.operators.ordering import with_rank
from spendlens.operators.ranking import ranking_order

REVIEW = "review"
CAMPAIGN = "campaign"
NO_ACTION = "none"
UNSCORED = "unscored"

REVIEW_SHARE = 0.005
CAMPAIGN_SHARE = 0.02


def assign_tiers(
    scores_df: DataFrame,
    review_share: float = REVIEW_SHARE,
    campaign_share: float = CAMPAIGN_SHARE,
) -> DataFrame:
    """Assign each run's top ``review_share`` to banker review, and the rest of its top ``campaign_share`` to campaign."""
    rank = F.col("rank")
    card_count = F.col("rank_total")
    tier = (
        F.when(rank <= ceil_fraction(card_count, review_share), REVIEW)
        .when(rank <= ceil_fraction(card_count, campaign_share), CAMPAIGN)
        .otherwise(NO_ACTION)
    )
    ranked_df = with_rank(scores_df, ["run_date"], ranking_order())
    return ranked_df.select(
        "run_date", *scores_df.drop("run_date").columns, rank, tier.alias("tier")
    )


def count_tier_transitions(tiers_df: DataFrame) -> DataFrame:
    """Count cards per tier transition between consecutive runs. A card missing from a run is ``unscored`` in it."""
    # The run calendar has at most one row per day, so the unpartitioned window and the broadcast stay small.
    date_window = Window.orderBy("run_date")
    calendar_df = (
        tiers_df.select("run_date")
        .distinct()
        .withColumns(
            {
                "before": F.lag("run_date").over(date_window),
                "after": F.lead("run_date").over(date_window),
            }
        )
    )
    card_window = Window.partitionBy(CARD_COL).orderBy("run_date")
    in_previous_run = F.lag("run_date").over(card_window) == F.col("before")
    in_next_run = F.lead("run_date").over(card_window).eqNullSafe(F.col("after"))
    adjacent_runs_df = tiers_df.join(F.broadcast(calendar_df), "run_date").withColumns(
        {
            "from_tier": F.when(
                in_previous_run, F.lag("tier").over(card_window)
            ).otherwise(UNSCORED),
            "missed_run": F.when(~in_next_run, F.col("after")),
        }
    )
    incoming_sql = "run_date, before, from_tier, tier"
    dropout_sql = f"missed_run, run_date, tier, '{UNSCORED}'"
    transition_cols = ["run_date", "previous_run_date", "from_tier", "to_tier"]
    transitions_df = adjacent_runs_df.select(
        F.expr(f"stack(2, {incoming_sql}, {dropout_sql})").alias(*transition_cols)
    ).dropna()
    counts_df = transitions_df.groupBy(*transition_cols).agg(
        F.count("*").alias("cards")
    )
    from_tier_window = Window.partitionBy("run_date", "from_tier")
    return counts_df.withColumn(
        "share", F.col("cards") / F.sum("cards").over(from_tier_window)
    )


def create_tier_intervals(tiers_df: DataFrame) -> DataFrame:
    """Create an open, single-run validity interval for each row of ``tiers_df``."""
    return tiers_df.selectExpr(
        CARD_COL,
        "run_date AS valid_from",
        "date(NULL) AS valid_to",
        "tier",
        "1L AS runs",
        "score AS best_score",
    )


def get_changed_tier_intervals(
    history_df: DataFrame, tiers_df: DataFrame, run_date: date
) -> DataFrame:
    """Return the SCD Type 2 intervals that one run extends, closes or opens. ``history_df`` must hold all open ones."""
    columns = history_df.columns
    current_df = history_df.filter(F.col("valid_to").isNull()).select(
        CARD_COL, F.struct(*columns).alias("held")
    )
    incoming_df = create_tier_intervals(tiers_df).select(
        CARD_COL, F.struct(*columns).alias("fresh")
    )
    old, new = F.col("held"), F.col("fresh")
    extended = old.withField("runs", old["runs"] + 1).withField(
        "best_score", F.greatest(old["best_score"], new["best_score"])
    )
    closed = old.withField("valid_to", F.lit(run_date))
    intervals = F.when(old["tier"] == new["tier"], F.array(extended)).otherwise(
        F.array_compact(F.array(closed, new))
    )
    return current_df.join(incoming_df, CARD_COL, "full").select(F.inline(intervals))
