"""Data quality jobs that validate the payment and merchant tables that profiles are built from."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import audits
from spendlens.runtime import resolve_output_folder, run_concurrently
from spendlens.sources import schemas, sinks
from spendlens.sources.tables import Tables


def transaction_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid payments to ``clean`` and invalid ones, with their status, to ``quarantine``.

    Return a summary of the written rows by validation status.
    """
    folder = resolve_output_folder(spark, output_dir, "transaction_validation")
    tables = Tables(spark, data_dir)
    payments = tables.payments(context=schemas.PAYMENT_CONTEXT.names, strict=True)
    validated = audits.with_validation_status(payments, tables.merchants())
    is_valid = F.col("status") == audits.STATUS_OK
    clean, quarantine = run_concurrently(
        spark,
        lambda: sinks.write_table(
            validated.filter(is_valid).drop("status"), posixpath.join(folder, "clean")
        ),
        lambda: sinks.write_table(
            validated.filter(~is_valid), posixpath.join(folder, "quarantine")
        ),
    )
    return audits.summarise_by_status(
        clean.withColumn("status", F.lit(audits.STATUS_OK)).unionByName(quarantine)
    )


def merchant_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit merchant ids for unmatched, unused and duplicate join keys; duplicates fan out payment rows."""
    tables = Tables(spark, data_dir)
    return audits.audit_merchant_join_keys(tables.payments(), tables.merchants())


def cohort_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards that appear in both cohorts and therefore have conflicting training labels."""
    return audits.find_cards_in_both_cohorts(Tables(spark, data_dir).payments())


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well card tier or bank name alone predicts the label; this leakage is why neither is a feature."""
    return audits.audit_label_leakage(
        Tables(spark, data_dir).payments(context=audits.LEAKY_ATTRIBUTES)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per month, the payments that arrive after month end and the number of cards they restate."""
    return audits.summarise_late_arrivals(
        Tables(spark, data_dir).payments(context=["received_at"])
    )
