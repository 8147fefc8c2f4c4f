"""Jobs that build outreach lists from scores and use outreach outcomes to evaluate and retrain models."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.columns import BUSINESS, CARD_COL, CONSUMER
from spendlens.models.calibration import with_isotonic_probability
from spendlens.models.classifiers import PreparedModel, fit_logistic
from spendlens.models.preparation import Preparation
from spendlens.models.refitting import score_out_of_fold
from spendlens.models.settings import LogisticSettings, ModelSettings
from spendlens.models.stopping import fit_propensity
from spendlens.models.storage import save_model
from spendlens.operators import outreach
from spendlens.operators.evaluation import model_metrics
from spendlens.operators.profiles import build_card_profiles
from spendlens.operators.ranking import get_latest_run_scores, clean_scores
from spendlens.operators.tiers import NO_ACTION, assign_tiers
from spendlens.plans.inputs import LATE_PERIOD_START, load_enriched
from spendlens.runtime import checkpoint, resolve_output_folder, run_concurrently
from spendlens.sources import sinks
from spendlens.sources.tables import Tables

# Outcomes are scarcer and noisier than the proxy labels, so use stronger regularization. Class balancing is disabled
# so that the score is a conversion probability.
OUTCOME_SETTINGS = ModelSettings(
    logistic=LogisticSettings(penalty=30.0, balanced=False)
)


def export_contact_lists(worklist: DataFrame, folder: str) -> None:
    """Write the cards to contact as one CSV list per tier, ordered by rank."""
    to_contact = worklist.filter(
        (F.col("status") == outreach.STATUS_TO_CONTACT) & (F.col("tier") != NO_ACTION)
    )
    sinks.write_csv_lists(
        to_contact,
        posixpath.join(folder, "contact_lists"),
        list_by="tier",
        order="rank",
    )


def outreach_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_path: str | None = None,
) -> DataFrame:
    """Build the outreach worklist from the latest run's tiers and write one CSV contact list per tier.

    Known businesses and cards with an accepted or pending offer are returned with that status but not exported.
    """
    tables = Tables(spark, data_dir)
    tiers = assign_tiers(get_latest_run_scores(tables.scores(scores_path)))
    worklist = checkpoint(
        outreach.build_worklist(tiers, tables.outcomes(), tables.payments([BUSINESS]))
    )
    export_contact_lists(
        worklist, resolve_output_folder(spark, output_dir, "outreach_worklist")
    )
    return worklist


def campaign_conversion(
    spark: SparkSession, data_dir: str, scores_path: str | None = None
) -> DataFrame:
    """Compute offer conversion rates by route and by the card's tier at contact time."""
    tables = Tables(spark, data_dir)
    return outreach.conversion_by_tier(
        tables.outcomes(), assign_tiers(clean_scores(tables.scores(scores_path)))
    )


def score_recalibration(
    spark: SparkSession, data_dir: str, scores_path: str | None = None
) -> DataFrame:
    """Calibrate ranking scores to conversion probabilities using isotonic regression on outreach outcomes."""
    tables = Tables(spark, data_dir)
    scores = clean_scores(tables.scores(scores_path))
    return with_isotonic_probability(
        outreach.conversion_by_score(tables.outcomes(), scores)
    )


def outcome_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each offer that has a known outcome to the card's point-in-time profile as of the contact."""
    enriched = load_enriched(spark, data_dir, [CONSUMER], context=["received_at"])
    return outreach.join_outcomes_with_profiles(
        Tables(spark, data_dir).outcomes(), enriched
    )


def outcome_model_retrain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on actual conversions instead of the proxy label and save the model as ``conversion_model``.

    The returned scores are out-of-fold, so they estimate the saved model's performance on unseen cards.
    """
    contacts = checkpoint(outcome_training_set(spark, data_dir)).withColumn(
        "label", F.col("converted").cast("int")
    )
    path = posixpath.join(
        resolve_output_folder(spark, output_dir, "outcome_model_retrain"),
        "conversion_model",
    )

    def fit(train: DataFrame, preprocessor: Preparation | None = None) -> PreparedModel:
        return fit_logistic(train, OUTCOME_SETTINGS, preprocessor, keys=["contact_id"])

    scored, _ = run_concurrently(
        spark,
        lambda: score_out_of_fold(contacts, fit, prepare=OUTCOME_SETTINGS.features),
        lambda: save_model(spark, fit(contacts), path),
    )
    return scored.select("contact_id", CARD_COL, "converted", "fold", "score")


def proxy_score_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    start: date = LATE_PERIOD_START,
) -> DataFrame:
    """Backtest the proxy-label model against actual conversions and compare it with the legacy score.

    The model is trained only on payments received before ``start``. Offers from that day on with a known outcome are
    scored on the card's point-in-time profile. Both scores are evaluated on the offers that have both.
    """
    tables = Tables(spark, data_dir)
    cutoff = F.lit(start.isoformat()).cast("timestamp_ntz")
    enriched = load_enriched(spark, data_dir, context=["received_at"])
    offers = tables.outcomes().filter(F.col("contacted_at") >= cutoff)

    def build_evaluation_set() -> DataFrame:
        legacy_scores = outreach.get_scores_at_contact(
            offers, clean_scores(tables.scores())
        )
        offer_profiles = outreach.join_outcomes_with_profiles(
            offers, enriched.filter(F.col("label") == CONSUMER)
        )
        return offer_profiles.join(
            legacy_scores.withColumnRenamed("score", "legacy_score"), "contact_id"
        )

    train_payments = enriched.filter(F.col("received_at") < cutoff)
    model, contacts = run_concurrently(
        spark,
        lambda: fit_propensity(
            checkpoint(build_card_profiles(train_payments)), settings
        ),
        build_evaluation_set,
    )
    scored = checkpoint(
        model.score(contacts).select(
            "contact_id", CARD_COL, "converted", "score", "legacy_score"
        )
    )
    unpivot_expr = "stack(2, '', score, 'legacy_', legacy_score) AS (prefix, score)"
    metrics = model_metrics(
        scored.selectExpr("int(converted) AS label", unpivot_expr), ["prefix"]
    )
    metrics_by_prefix = {row.prefix: row for row in metrics.collect()}
    return scored.withColumns(
        {
            prefix
            + metric: F.lit(
                metrics_by_prefix[prefix][metric] if metrics_by_prefix else None
            ).cast("double")
            for prefix in ("", "legacy_")
            for metric in ("roc_auc", "pr_auc")
        }
    )
