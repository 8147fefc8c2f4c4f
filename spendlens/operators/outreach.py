"""Build contact lists from tiers, and join contact outcomes to point-in-time scores and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.columns import CARD_COL, FEATURES
from spendlens.operators.history import CUTOFF_COL, build_profiles_as_of
from spendlens.operators.skew import join_lookup
from spendlens.operators.tiers import NO_ACTION, UNSCORED
from spendlens.runtime import checkpoint

STATUS_TO_CONTACT = "contact"


def build_worklist(
    tiers: DataFrame, outcomes: DataFrame, business_payments: DataFrame
) -> DataFrame:
    """Return one run's review and campaign cards, with the ``status`` from `with_contact_status`."""
    worklist = with_contact_status(
        tiers.filter(F.col("tier") != NO_ACTION), outcomes, business_payments
    )
    return worklist.select(
        CARD_COL, "rank", "score", "tier", "contacts", "last_contacted_at", "status"
    )


def with_contact_status(
    cards: DataFrame, outcomes: DataFrame, business_payments: DataFrame
) -> DataFrame:
    """Add each card's ``contacts``, ``last_contacted_at`` and a ``status`` used to suppress unnecessary offers."""
    contact_history = outcomes.groupBy(CARD_COL).agg(
        F.count_distinct("contact_id").alias("contacts"),
        F.max("contacted_at").alias("last_contacted_at"),
        F.bool_or("converted").alias("has_converted"),
        F.bool_or(F.col("converted").isNull()).alias("has_open_offer"),
    )
    businesses = (
        business_payments.select(CARD_COL)
        .distinct()
        .withColumn("is_business", F.lit(True))
    )
    status = (
        F.when(F.col("is_business"), "known_business")
        .when(F.col("has_converted"), "converted")
        .when(F.col("has_open_offer"), "pending")
        .otherwise(STATUS_TO_CONTACT)
    )
    return (
        cards.join(contact_history, CARD_COL, "left")
        .join(businesses, CARD_COL, "left")
        .select(*cards.columns, "contacts", "last_contacted_at", status.alias("status"))
        .fillna(0, ["contacts"])
    )


def count_contacts_with_prior_run(
    outcomes: DataFrame, runs: DataFrame, value_col: str
) -> DataFrame:
    """Count contacts per card, day and route, and add ``value_col`` from the card's latest run before that day.

    Aggregating first reduces even a card with millions of contacts to a few rows per day. The as-of join is a union
    and forward fill in date order, which avoids pairing every contact with every run.
    """
    daily_contacts = (
        outcomes.distinct()
        .groupBy(CARD_COL, F.to_date("contacted_at").alias("day"), "route")
        .agg(
            F.count("*").alias("contacts"),
            F.count("converted").alias("decided"),
            F.count_if("converted").alias("conversions"),
            F.lit(False).alias("is_run"),
        )
    )
    run_values = runs.select(
        CARD_COL, F.col("run_date").alias("day"), value_col, F.lit(True).alias("is_run")
    )
    as_of_window = (
        Window.partitionBy(CARD_COL)
        .orderBy("day", "is_run")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = daily_contacts.unionByName(run_values, allowMissingColumns=True)
    return (
        timeline.withColumn(
            value_col, F.last(value_col, ignorenulls=True).over(as_of_window)
        )
        .filter("NOT is_run")
        .drop("is_run")
    )


def conversion_by_tier(outcomes: DataFrame, tiers: DataFrame) -> DataFrame:
    """Compute conversion rates by route and by the card's tier at contact time."""
    contacts = count_contacts_with_prior_run(outcomes, tiers, "tier").fillna(
        UNSCORED, ["tier"]
    )
    totals = contacts.groupBy("tier", "route").agg(
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("contacts", "decided", "conversions")
        )
    )
    return totals.withColumn("conversion_rate", F.try_divide("conversions", "decided"))


def conversion_by_score(outcomes: DataFrame, scores: DataFrame) -> DataFrame:
    """Count contacts with a known outcome, and their conversions, by the card's score at contact time."""
    contacts = count_contacts_with_prior_run(
        outcomes.dropna(subset=[CARD_COL, "converted"]), scores, "score"
    )
    return (
        contacts.filter(F.col("score").isNotNull())
        .groupBy("score")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.sum("conversions").alias("conversions"),
        )
    )


def get_scores_at_contact(outcomes: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each ``contact_id`` with the ``score`` from its card's latest run before the contact date, if any."""
    contacts = outcomes.dropna(subset=[CARD_COL])
    prior_scores = (
        count_contacts_with_prior_run(contacts, scores, "score")
        .select(CARD_COL, "day", "score")
        .dropna()
        .distinct()
    )
    contact_days = contacts.select(
        "contact_id", CARD_COL, F.to_date("contacted_at").alias("day")
    ).distinct()
    return join_lookup(
        contact_days, checkpoint(prior_scores), [CARD_COL, "day"]
    ).select("contact_id", "score")


def join_outcomes_with_profiles(outcomes: DataFrame, enriched: DataFrame) -> DataFrame:
    """Join each contact with a known outcome to the card's profile as of the contact time, to avoid data leakage."""
    contacts = (
        outcomes.dropna(subset=[CARD_COL, "converted"])
        .select(
            "contact_id", CARD_COL, "converted", F.col("contacted_at").alias(CUTOFF_COL)
        )
        .distinct()
    )
    profiles = checkpoint(build_profiles_as_of(enriched, contacts))
    return join_lookup(contacts, profiles, [CARD_COL, CUTOFF_COL]).select(
        "contact_id", CARD_COL, "converted", *FEATURES
    )
