"""Jobs that rank, tier and monitor consumer scores across scoring runs.

They read ``legacy_scores`` from the data folder, or the feed at ``scores_path``, such as a scoring job's output.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.columns import CARD_COL, PROPENSITY_COL
from spendlens.operators import drift, ranking, sketches, tiers
from spendlens.runtime import checkpoint, resolve_output_folder
from spendlens.sources import files, sinks
from spendlens.sources.batches import UpsertTable
from spendlens.sources.deliveries import DeliveryLog, compute_fingerprints
from spendlens.sources.tables import Tables

CANDIDATES_FILE = f"top_{ranking.DEFAULT_CANDIDATE_COUNT}_consumer_candidates.csv"
SUMMARY_FILE = "consumer_score_summary.json"


def _load_scores(
    spark: SparkSession, data_dir: str, scores_path: str | None
) -> DataFrame:
    return ranking.clean_scores(Tables(spark, data_dir).scores(scores_path))


def export_candidates(scores: DataFrame, folder: str) -> DataFrame:
    """Write the top-scoring cards as CSV, highest first, and return them with their rank."""
    candidates = checkpoint(ranking.get_top_candidates(scores))
    sinks.write_csv_report(
        candidates,
        posixpath.join(folder, CANDIDATES_FILE),
        "rank",
        [CARD_COL, PROPENSITY_COL],
    )
    return candidates


def top_consumer_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_path: str | None = None,
) -> DataFrame:
    """Export the 1,000 top-scoring cards of the latest run for follow-up."""
    latest_scores = ranking.get_latest_run_scores(
        Tables(spark, data_dir).scores(scores_path)
    )
    return export_candidates(
        latest_scores,
        resolve_output_folder(spark, output_dir, "top_consumer_candidates"),
    )


def consumer_score_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_path: str | None = None,
) -> DataFrame:
    """Summarise each run's score distribution up to the 99.9th percentile for threshold planning; also write JSON."""
    summary = checkpoint(
        ranking.summarise_scores(
            _load_scores(spark, data_dir, scores_path), ["run_date"]
        )
    )
    folder = resolve_output_folder(spark, output_dir, "consumer_score_summary")
    sinks.write_summary_json(
        summary, posixpath.join(folder, SUMMARY_FILE), ["run_date"]
    )
    return summary


def approx_score_summary(
    spark: SparkSession, data_dir: str, scores_path: str | None = None
) -> DataFrame:
    """Estimate each run's score percentiles with a quantile sketch accurate enough for the extreme tail."""
    return sketches.estimate_score_summary(_load_scores(spark, data_dir, scores_path))


def score_cutoffs(
    spark: SparkSession, data_dir: str, scores_path: str | None = None
) -> DataFrame:
    """Compute the score cutoffs for each run's top 0.5%, 1% and 5%."""
    return ranking.compute_score_cutoffs(_load_scores(spark, data_dir, scores_path))


def score_drift(
    spark: SparkSession, data_dir: str, scores_path: str | None = None
) -> DataFrame:
    """Measure each run's score drift from the first run, which indicates when thresholds need review."""
    return drift.run_drift(_load_scores(spark, data_dir, scores_path))


def activation_tiers(
    spark: SparkSession, data_dir: str, scores_path: str | None = None
) -> DataFrame:
    """Assign a tier per card and run: banker review for the top 0.5%, campaign for the rest of the top 2%."""
    return tiers.assign_tiers(_load_scores(spark, data_dir, scores_path))


def tier_migration(
    spark: SparkSession, data_dir: str, scores_path: str | None = None
) -> DataFrame:
    """Count card transitions between tiers across consecutive runs."""
    return tiers.count_tier_transitions(activation_tiers(spark, data_dir, scores_path))


def tier_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date = date.max,
    scores_path: str | None = None,
) -> DataFrame:
    """Merge each new run into the tier history, an SCD Type 2 table of tier validity intervals per card.

    A rerun resumes from the first run that is partially merged, new, or has late-arriving scores, and replays all
    later runs. Pass the date of the last complete run as ``through`` to exclude runs that are still being delivered.
    """
    folder = resolve_output_folder(spark, output_dir, "tier_history_merge")
    valid_scores = ranking.filter_valid_scores(
        Tables(spark, data_dir).scores(scores_path)
    ).filter(F.col("run_date") <= through)
    fingerprints = compute_fingerprints(valid_scores, F.col("run_date"))
    batch_ids = DeliveryLog(spark, folder).number(list(fingerprints.values()))
    interval_schema = tiers.create_tier_intervals(
        valid_scores.withColumn("tier", F.lit(tiers.NO_ACTION))
    ).schema
    history = UpsertTable(
        spark,
        posixpath.join(folder, "tier_history"),
        interval_schema,
        [CARD_COL, "valid_from"],
        batch_ids,
    )

    merged_batch_ids = history.batches()
    pending_runs = {
        batch_id: run_date
        for batch_id, run_date in zip(batch_ids, fingerprints)
        if batch_id not in merged_batch_ids
    }
    if pending_runs:
        with files.scratch_folder(spark) as scratch_dir:
            # Rank all pending runs together and partition by run date, so each merge reads only its own partition.
            ranked = tiers.assign_tiers(
                ranking.clean_scores(
                    valid_scores.filter(F.col("run_date").isin(*pending_runs.values()))
                )
            )
            ranked = sinks.write_table(
                ranked, posixpath.join(scratch_dir, "tiers"), ["run_date"]
            )
            for batch_id, run_date in pending_runs.items():
                # Every run extends or closes all open intervals, so the previous batch contains every one still open.
                changes = tiers.get_changed_tier_intervals(
                    history.last_written(),
                    ranked.filter(F.col("run_date") == run_date),
                    run_date,
                )
                history.upsert(batch_id, changes)
    return history.read()
