"""Jobs that aggregate payments directly to describe spending behaviour per cohort and per card."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from spendlens.columns import CONSUMER
from spendlens.operators import cohorts, habits, sketches
from spendlens.plans.inputs import load_enriched
from spendlens.runtime import checkpoint, resolve_output_folder
from spendlens.sources import sinks
from spendlens.sources.tables import Tables


def cohort_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare consumers with known businesses by volume, payment size and digital usage, and write a CSV report."""
    snapshot = checkpoint(cohorts.summarise_cohorts(Tables(spark, data_dir).payments()))
    folder = resolve_output_folder(spark, output_dir, "cohort_snapshot")
    sinks.write_csv_report(
        snapshot, posixpath.join(folder, "cohort_snapshot.csv"), order="segment"
    )
    return snapshot


def approx_cohort_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort snapshot in a single scan, with an approximate card count and median."""
    return sketches.estimate_cohort_snapshot(Tables(spark, data_dir).payments())


def cohort_bank_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the cohort snapshot by issuing bank and month, with exact subtotals."""
    return cohorts.rollup_by_bank_and_month(
        Tables(spark, data_dir).payments(context=["bank_name"])
    )


def category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business lift per MCC to find codes that are missing from, or wrongly in, the commercial MCC list."""
    return cohorts.compute_mcc_lift(Tables(spark, data_dir).payments())


def weekly_timing_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's payments by weekday and hour; this distribution motivates the timing features."""
    return cohorts.count_by_hour_of_week(Tables(spark, data_dir).payments())


def cross_border_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each cohort's total and commercial cross-border spend by transaction and merchant country."""
    return cohorts.summarise_foreign_corridors(load_enriched(spark, data_dir))


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct card count per merchant and cohort, monthly and overall."""
    return sketches.estimate_merchant_reach(Tables(spark, data_dir).payments())


def recurring_payment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions from payment dates alone and report the share that the issuer flagged as recurring."""
    return habits.find_recurring_series(Tables(spark, data_dir).payments())


def commercial_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each consumer's months with commercial spend and find their longest consecutive streak."""
    return habits.find_commercial_streaks(Tables(spark, data_dir).payments([CONSUMER]))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each card's spend is across merchants."""
    return habits.compute_merchant_concentration(Tables(spark, data_dir).payments())
