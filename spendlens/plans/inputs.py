"""Loaders for the derived tables that most jobs use as input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.models.splits import stratified_split
from spendlens.operators.enrichment import enrich_payments
from spendlens.operators.profiles import build_card_profiles
from spendlens.runtime import checkpoint
from spendlens.sources.tables import BOTH_COHORTS, Tables

# Default start date of the later period for jobs that compare two periods.
LATE_PERIOD_START = date(2024, 1, 1)


def load_enriched(
    spark: SparkSession,
    data_dir: str,
    cohorts: Sequence[int] = BOTH_COHORTS,
    context: Sequence[str] = (),
) -> DataFrame:
    """Load the given cohorts' payments, enriched with merchant attributes and flags."""
    tables = Tables(spark, data_dir)
    return enrich_payments(tables.payments(cohorts, context), tables.merchants())


def load_profiles(
    spark: SparkSession, data_dir: str, cohorts: Sequence[int] = BOTH_COHORTS
) -> DataFrame:
    """Build the given cohorts' card profiles and checkpoint them so that jobs can reuse them without recomputation."""
    return checkpoint(build_card_profiles(load_enriched(spark, data_dir, cohorts)))


def load_split(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Load both cohorts' profiles with a stratified train/test assignment in the ``split`` column."""
    return stratified_split(load_profiles(spark, data_dir), seed=seed)
