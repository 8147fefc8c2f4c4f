"""Jobs that aggregate raw payments into card profiles."""

from __future__ import annotations

import logging
import posixpath
import time
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendlens.columns import BUSINESS, CARD_COL, CARD_KEYS, CONSUMER
from spendlens.functions.payments import DEFAULT_RULES, PaymentRules, month_start
from spendlens.operators.enrichment import enrich_payments, aggregate_monthly_activity
from spendlens.operators.periods import (
    get_next_month,
    get_distinct_months,
    build_trailing_profiles,
)
from spendlens.operators.profiles import build_card_profiles, get_profile_schema
from spendlens.operators.restatement import build_deduplicated_profiles, diff_features
from spendlens.operators.sketches import estimate_card_profiles
from spendlens.operators.skew import join_null_safe
from spendlens.plans.inputs import load_enriched
from spendlens.plans.ledger import ProfileStateStore
from spendlens.runtime import checkpoint, create_empty_dataframe, resolve_output_folder
from spendlens.sources import sinks
from spendlens.sources.batches import BATCH, AppendTable, UpsertTable
from spendlens.sources.deliveries import DeliveryLog, compute_fingerprints
from spendlens.sources.tables import Tables, read_merchants, read_payments

PROFILE_TABLE = "card_features.parquet"

logger = logging.getLogger(__name__)


def build_feature_table(
    spark: SparkSession,
    consumer_path: str,
    business_path: str,
    merchants_path: str,
    output_dir: str,
    rules: PaymentRules = DEFAULT_RULES,
) -> DataFrame:
    """Write both cohorts' profiles as `PROFILE_TABLE` in ``output_dir``, ordered by label and card, and return it."""
    payments = read_payments(spark, {CONSUMER: consumer_path, BUSINESS: business_path})
    enriched = enrich_payments(payments, read_merchants(spark, merchants_path), rules)
    path = posixpath.join(output_dir, PROFILE_TABLE)
    # Sorting samples its input first; without the checkpoint the payments would be aggregated twice.
    profiles = sinks.write_table(
        checkpoint(build_card_profiles(enriched)).orderBy("label", CARD_COL), path
    )
    logger.info(
        "Wrote %d profiles with %d columns to %s",
        profiles.count(),
        len(profiles.columns),
        path,
    )
    return profiles


def transaction_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich both cohorts' payments with merchant attributes and calendar, channel and category flags."""
    return load_enriched(spark, data_dir)


def card_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the 35 behavioural features per card and cohort that all models use as input."""
    folder = resolve_output_folder(spark, output_dir, "card_feature_table")
    return build_feature_table(spark, *Tables(spark, data_dir).profile_inputs(), folder)


def monthly_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count and total per card and month, to distinguish steady activity from one-off spikes."""
    return aggregate_monthly_activity(load_enriched(spark, data_dir))


def approx_card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's quantiles and distinct counts in a single pass with fixed memory per card."""
    return estimate_card_profiles(load_enriched(spark, data_dir))


def rolling_card_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill monthly profile snapshots over a trailing three-month window and return all snapshots.

    If ``months`` (month start dates) is given, only those partitions are overwritten.
    """
    tables = Tables(spark, data_dir)
    payments = tables.payments()
    months = (
        get_distinct_months(payments, "transaction_date") if months is None else months
    )
    snapshots = build_trailing_profiles(
        enrich_payments(payments, tables.merchants()), months
    )
    path = posixpath.join(
        resolve_output_folder(spark, output_dir, "rolling_card_profiles"),
        "rolling_profiles",
    )
    return sinks.overwrite_partitions(snapshots, path, ["as_of_month"])


def incremental_profile_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each monthly delivery to the stored profiles, upserting only the affected cards.

    A delivery is a calendar month of ``received_at`` in both tables. A rerun resumes from the first delivery that was
    not fully applied or whose rows have changed since, for example because one table's file arrived late.
    """
    folder = resolve_output_folder(spark, output_dir, "incremental_profile_refresh")
    tables = Tables(spark, data_dir)
    enriched = enrich_payments(
        tables.payments(context=["received_at"]), tables.merchants()
    )
    fingerprints = compute_fingerprints(
        enriched.select("received_at", *ProfileStateStore.columns),
        month_start("received_at"),
    )
    batch_ids = DeliveryLog(spark, folder).number(list(fingerprints.values()))
    state_store = ProfileStateStore(
        posixpath.join(folder, "ledger"),
        enriched,
        batch_ids,
        expected_payments=enriched.count(),
    )
    schema = StructType(
        [*get_profile_schema(enriched), StructField("last_delivery", StringType())]
    )
    profiles = UpsertTable(
        spark, posixpath.join(folder, "profiles"), schema, CARD_KEYS, batch_ids
    )

    applied_batch_ids = profiles.batches()
    for batch_id, month in zip(batch_ids, fingerprints):
        if batch_id not in applied_batch_ids:
            start_time = time.perf_counter()
            month_label = month and f"{month:%Y-%m}"
            updated_profiles = state_store.record(
                batch_id, enriched.filter(_received_in_month(month))
            )
            profiles.upsert(
                batch_id,
                updated_profiles.withColumn(
                    "last_delivery", F.lit(month_label).cast("string")
                ),
            )
            logger.info(
                "Applied the delivery of %s in %.1f s",
                month_label,
                time.perf_counter() - start_time,
            )
    return profiles.read()


def profile_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct the stored profiles for double-counted payments and return the change log.

    Redelivered payments and duplicate merchant rows both inflate a profile. The ``profiles`` table is first built as
    in `card_feature_table`; the correction then upserts the affected cards and logs the changed values to
    ``changes``. The job is idempotent: a rerun on the same input skips both steps and writes nothing.
    """
    folder = resolve_output_folder(spark, output_dir, "profile_restatement")
    tables = Tables(spark, data_dir)
    payments = tables.payments().drop("received_at")
    merchants = tables.merchants()
    enriched = enrich_payments(payments, merchants)
    fingerprints = {
        **compute_fingerprints(payments, F.lit("payments")),
        **compute_fingerprints(merchants, F.lit("merchants")),
    }
    initial_batch_id, correction_batch_id = batch_ids = DeliveryLog(
        spark, folder
    ).number(["_".join(fingerprints.values()), "correction"])
    empty_profiles = create_empty_dataframe(spark, get_profile_schema(enriched))
    profiles = UpsertTable(
        spark,
        posixpath.join(folder, "profiles"),
        empty_profiles.schema,
        CARD_KEYS,
        batch_ids,
    )
    change_log = AppendTable(
        spark,
        posixpath.join(folder, "changes"),
        diff_features(empty_profiles, empty_profiles).schema,
        batch_ids,
    )

    if initial_batch_id not in profiles.batches():
        profiles.upsert(initial_batch_id, build_card_profiles(enriched))
    if correction_batch_id not in profiles.batches():
        restated = checkpoint(build_deduplicated_profiles(payments, merchants))
        change_log.append(correction_batch_id, diff_features(profiles.read(), restated))
        profiles.upsert(
            correction_batch_id,
            join_null_safe(restated, change_log.read(), CARD_KEYS, "left_semi"),
        )
    return change_log.read().drop(BATCH)


def _received_in_month(month: date | None) -> Column:
    """Build a range predicate on ``received_at``, so that the scan can skip files from other months."""
    received_at = F.col("received_at").cast("timestamp_ntz")
    if month is None:
        return received_at.isNull()
    start, end = (
        F.lit(day.isoformat()).cast("timestamp_ntz")
        for day in (month, get_next_month(month))
    )
    return (received_at >= start) & (received_at < end)
