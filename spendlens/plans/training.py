"""Jobs that train a single model and return its scores or diagnostics."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.columns import CARD_KEYS
from spendlens.models.boosting import BoostedModel
from spendlens.models.classifiers import (
    Classifier,
    fit_forest,
    fit_logistic,
    scorecard,
    with_prediction,
)
from spendlens.models.settings import ModelSettings
from spendlens.models.splits import get_train_test
from spendlens.models.stopping import fit_early_stopped
from spendlens.models.storage import load_model, save_model
from spendlens.operators.periods import (
    EARLY_PERIOD,
    LATE_PERIOD,
    build_early_and_late_profiles,
)
from spendlens.operators.skew import join_null_safe
from spendlens.plans.inputs import (
    LATE_PERIOD_START,
    load_enriched,
    load_profiles,
    load_split,
)
from spendlens.runtime import checkpoint, resolve_output_folder, create_small_dataframe
from spendlens.sources import sinks

IMPORTANCE_FILE = "feature_importance.csv"


def _score_cards(model: Classifier, split: DataFrame) -> DataFrame:
    return with_prediction(model.score(split).select(*CARD_KEYS, "split", "score"))


def export_importance(
    spark: SparkSession, model: BoostedModel, folder: str
) -> DataFrame:
    """Write a boosted model's feature importance as CSV, highest first, and return it with ranks."""
    importance = model.importance(spark)
    sinks.write_csv_report(
        importance,
        posixpath.join(folder, IMPORTANCE_FILE),
        "rank",
        ["feature", "importance"],
    )
    return importance


def logistic_model_scores(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train the logistic regression, the interpretable baseline, and score every card."""
    split = load_split(spark, data_dir, settings.seed)
    train, _ = get_train_test(split)
    return _score_cards(fit_logistic(train, settings), split)


def forest_model_scores(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train the random forest, the nonlinear baseline, and score every card."""
    split = load_split(spark, data_dir, settings.seed)
    train, _ = get_train_test(split)
    return _score_cards(fit_forest(train, settings), split)


def boosted_model_scores(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train the boosted model, truncate it at its best iteration, and score every card."""
    split = load_split(spark, data_dir, settings.seed)
    return _score_cards(
        fit_early_stopped(*get_train_test(split), settings).model, split
    )


def boosting_early_stopping(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the boosted model's held-out ROC-AUC per iteration and the number of rounds chosen by early stopping."""
    result = fit_early_stopped(
        *get_train_test(load_split(spark, data_dir, settings.seed)), settings
    )
    curve = create_small_dataframe(
        spark,
        "iteration int, test_auc double",
        iteration=range(len(result.curve)),
        test_auc=result.curve,
    )
    return curve.withColumns(
        {
            "is_best": F.col("iteration") == result.best_iteration,
            "refit_rounds": F.lit(result.refit_rounds),
        }
    )


def boosted_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Rank the features by importance in the boosted model and write the ranking as CSV."""
    model = fit_early_stopped(
        *get_train_test(load_split(spark, data_dir, settings.seed)), settings
    ).model
    return export_importance(
        spark,
        model,
        resolve_output_folder(spark, output_dir, "boosted_feature_importance"),
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression on all cards and return its coefficients as a scorecard."""
    return scorecard(spark, fit_logistic(load_profiles(spark, data_dir)))


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_from: date = LATE_PERIOD_START,
) -> DataFrame:
    """Train and save a logistic model on the period before ``late_from``, then reload it to score the later period."""
    folder = resolve_output_folder(spark, output_dir, "saved_model_scoring")
    profiles = checkpoint(
        build_early_and_late_profiles(load_enriched(spark, data_dir), late_from)
    )
    early_profiles, late_profiles = (
        profiles.filter(F.col("period") == period)
        for period in (EARLY_PERIOD, LATE_PERIOD)
    )
    model_path = posixpath.join(folder, "model")
    save_model(spark, fit_logistic(early_profiles), model_path)

    scores = (
        load_model(spark, model_path)
        .score(late_profiles)
        .select(*CARD_KEYS, "tx_count", "score")
    )
    scores = join_null_safe(
        scores, early_profiles.select(*CARD_KEYS, "period"), CARD_KEYS, "left"
    )
    scores = scores.select(
        *CARD_KEYS,
        "tx_count",
        F.col("period").isNotNull().alias("seen_before"),
        "score",
    )
    return sinks.write_table(with_prediction(scores), posixpath.join(folder, "scores"))
