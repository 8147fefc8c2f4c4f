"""Jobs that produce dated scoring runs with the boosted model, written as a feed for the tier and outreach jobs."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.columns import BUSINESS, CARD_COL, CONSUMER
from spendlens.models.settings import ModelSettings
from spendlens.models.stopping import fit_propensity
from spendlens.models.storage import load_model, save_model
from spendlens.operators.enrichment import enrich_payments
from spendlens.operators.outreach import STATUS_TO_CONTACT, with_contact_status
from spendlens.operators.periods import get_distinct_months, build_trailing_profiles
from spendlens.operators.profiles import build_card_profiles
from spendlens.operators.ranking import compute_score_cutoffs
from spendlens.operators.tiers import assign_tiers
from spendlens.plans.inputs import LATE_PERIOD_START, load_enriched
from spendlens.plans.outreach import export_contact_lists
from spendlens.plans.propensity import MODEL_FOLDER
from spendlens.runtime import checkpoint, resolve_output_folder, run_concurrently
from spendlens.sources import sinks
from spendlens.sources.tables import PAYMENT_TABLES, Tables, read_payments

SCORE_FEED = "scoring_runs.parquet"
CUTOFF_TABLE = "score_cutoffs.parquet"
# Default training month for the monthly runs. The model is fitted on data as of the end of this month.
TRAINING_MONTH = date(2023, 12, 1)


def score_and_activate(
    tables: Tables,
    model_path: str,
    output_dir: str,
    payments_path: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Score consumers with a saved model, without retraining, and return each card's rank, tier and ``hold_reason``.

    Reads payments from ``payments_path`` (by default the consumer payments table), optionally filtered to those on or
    after ``since``. The run date is the latest transaction date. The run is written to `SCORE_FEED` and `CUTOFF_TABLE`,
    overwriting only that date's partition. Review and campaign cards with no hold reason are exported to
    ``contact_lists``.
    """
    spark = tables.spark
    model = load_model(spark, model_path)
    payments_df = read_payments(
        spark, {CONSUMER: payments_path or tables.path(PAYMENT_TABLES[CONSUMER])}
    )
    if since is not None:
        payments_df = payments_df.filter(F.col("transaction_date") >= since)
    run_date = F.lit(payments_df.agg(F.max("transaction_date")).first()[0]).cast("date")
    profiles_df = build_card_profiles(
        enrich_payments(payments_df.dropna(subset=[CARD_COL]), tables.merchants())
    )
    scores_df = checkpoint(
        model.score(profiles_df).select(
            run_date.alias("run_date"), CARD_COL, "tx_count", "score"
        )
    )
    run_df = checkpoint(
        with_contact_status(
            assign_tiers(scores_df), tables.outcomes(), tables.payments([BUSINESS])
        )
    )

    def write_run_partition(df: DataFrame, table_name: str) -> None:
        sinks.overwrite_partitions(
            df, posixpath.join(output_dir, table_name), ["run_date"]
        )

    run_concurrently(
        spark,
        lambda: write_run_partition(scores_df.drop("tx_count"), SCORE_FEED),
        lambda: write_run_partition(compute_score_cutoffs(scores_df), CUTOFF_TABLE),
        lambda: export_contact_lists(run_df, output_dir),
    )
    return run_df.select(
        *scores_df.columns,
        "rank",
        "tier",
        F.nullif("status", F.lit(STATUS_TO_CONTACT)).alias("hold_reason"),
    )


def propensity_activation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
    late_from: date = LATE_PERIOD_START,
) -> DataFrame:
    """Fit and save a boosted model on payments before ``late_from``, then score the rest for tiers and contact lists."""
    output_path = resolve_output_folder(spark, output_dir, "propensity_activation")
    early_profiles_df = build_card_profiles(
        load_enriched(spark, data_dir).filter(F.col("transaction_date") < late_from)
    )
    model_path = posixpath.join(output_path, MODEL_FOLDER)
    save_model(
        spark, fit_propensity(checkpoint(early_profiles_df), settings), model_path
    )
    return score_and_activate(
        Tables(spark, data_dir), model_path, output_path, since=late_from
    )


def monthly_propensity_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
    training_month: date = TRAINING_MONTH,
) -> DataFrame:
    """Backfill month-end scoring, writing one run of consumer scores per month to `SCORE_FEED`.

    Each run's profiles cover the trailing three months, using only payments received by the run date. The boosted
    model is fitted once, on the ``training_month`` profiles, and scores that month and every later one.
    """
    first_month = training_month.replace(day=1)
    later_months = [
        month
        for month in get_distinct_months(
            Tables(spark, data_dir).payments(), "transaction_date"
        )
        if month > first_month
    ]
    enriched_df = load_enriched(spark, data_dir, context=["received_at"])
    profiles_df = checkpoint(
        build_trailing_profiles(
            enriched_df, [first_month, *later_months], as_received=True
        )
    )
    model = fit_propensity(
        profiles_df.filter(F.col("as_of_month") == f"{first_month:%Y-%m}"), settings
    )

    consumers_df = profiles_df.filter(
        (F.col("label") == CONSUMER) & F.col(CARD_COL).isNotNull()
    )
    runs_df = model.score(consumers_df).select(
        CARD_COL, F.last_day(F.to_date("as_of_month")).alias("run_date"), "score"
    )
    output_path = resolve_output_folder(spark, output_dir, "monthly_propensity_runs")
    return sinks.write_table(
        runs_df, posixpath.join(output_path, SCORE_FEED), ["run_date"]
    )
