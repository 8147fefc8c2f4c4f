"""Jobs that evaluate models from a table of labelled predictions, regardless of where the models were trained."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import bootstrap, diagnostics, evaluation, sketches
from spendlens.runtime import checkpoint, resolve_output_folder
from spendlens.sources import sinks
from spendlens.sources.tables import Tables

METRICS_FILE = "model_metrics.csv"
REPORT_FILE = "classification_report.txt"


@dataclass(frozen=True)
class LeaderboardResult:
    """A model leaderboard, with the best model's leaderboard row and threshold table."""

    leaderboard: DataFrame
    winner: DataFrame
    winner_scores: DataFrame

    @classmethod
    def of(cls, predictions: DataFrame) -> LeaderboardResult:
        """Build the result from predictions, sorting them once for all reports."""
        threshold_table = evaluation.build_threshold_table(predictions)
        leaderboard = checkpoint(
            evaluation.leaderboard(
                evaluation.compute_classification_metrics(threshold_table)
            )
        )
        best_model = leaderboard.filter("rank = 1")
        return cls(
            leaderboard,
            best_model,
            threshold_table.join(
                F.broadcast(best_model.select("model")), "model", "left_semi"
            ),
        )


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_predictions(Tables(spark, data_dir).predictions())


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every model, rank them by average precision and then F1, and write the ranking as CSV."""
    leaderboard = LeaderboardResult.of(_load_predictions(spark, data_dir)).leaderboard
    folder = resolve_output_folder(spark, output_dir, "model_leaderboard")
    sinks.write_csv_report(
        leaderboard, posixpath.join(folder, METRICS_FILE), order="rank"
    )
    return leaderboard


def best_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the best model's per-class and average precision, recall and F1, and write them as a text report."""
    report = evaluation.build_classification_report(
        LeaderboardResult.of(_load_predictions(spark, data_dir)).winner
    )
    folder = resolve_output_folder(spark, output_dir, "best_model_report")
    sinks.write_class_report(report, posixpath.join(folder, REPORT_FILE))
    return report


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards by actual and predicted class for the best model."""
    return evaluation.build_confusion_matrix(
        LeaderboardResult.of(_load_predictions(spark, data_dir)).winner
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best model's true and false positive rates at every score threshold."""
    return evaluation.compute_roc_curve(
        LeaderboardResult.of(_load_predictions(spark, data_dir)).winner_scores
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best model's precision and recall at every score threshold."""
    return evaluation.compute_precision_recall_curve(
        LeaderboardResult.of(_load_predictions(spark, data_dir)).winner_scores
    )


def threshold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's thresholds for 80, 90 and 95% precision or recall, with the number of cards selected."""
    return evaluation.find_thresholds_for_targets(
        evaluation.build_threshold_table(_load_predictions(spark, data_dir))
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses captured in each score decile per model, to help match outreach to capacity."""
    return diagnostics.compute_decile_gains(_load_predictions(spark, data_dir))


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's calibration by comparing the mean score with the positive rate in each score bin."""
    return diagnostics.compute_reliability_bins(_load_predictions(spark, data_dir))


def metrics_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per issuing bank, to detect models that only work for some issuers."""
    payments = Tables(spark, data_dir).payments(context=["bank_name"])
    return diagnostics.compute_bank_metrics(
        _load_predictions(spark, data_dir), payments
    )


def model_candidate_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the top 5% of consumers for each pair of models."""
    return diagnostics.compute_shortlist_overlap(_load_predictions(spark, data_dir))


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC and average precision to within 0.002, for inputs too large to sort."""
    return sketches.sketched_areas(_load_predictions(spark, data_dir))


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for ROC-AUC, average precision and F1 to check whether close models differ."""
    return bootstrap.bootstrap_confidence_intervals(_load_predictions(spark, data_dir))
