"""Tests for the end-to-end propensity pipeline and the jobs that use the final model."""

import io
import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from spendlens import cli
from spendlens.columns import CARD_COL, FEATURES, PROPENSITY_COL
from spendlens.models.storage import load_model
from spendlens.operators.evaluation import METRIC_COLUMNS
from spendlens.operators.ranking import get_top_candidates
from spendlens.plans import cohorts_sql
from spendlens.sources.tables import Tables
from tests.support import assert_same_rows, run_sql, table, to_pandas, read_output_text


def read_csv(path):
    return pd.read_csv(io.StringIO(read_output_text(path)), dtype={CARD_COL: "Int64"})


@pytest.fixture(scope="module")
def outputs(spark, medium_dir, tmp_path_factory):
    """Run the CLI with default settings into a directory containing a stale part file from an interrupted run."""
    output_dir = tmp_path_factory.mktemp("outputs")
    (output_dir / "model_metrics.csv").mkdir()
    (output_dir / "model_metrics.csv" / "part-99999.csv").write_text("left over\n")
    consumer, business, merchants = Tables(spark, medium_dir).profile_inputs()
    cli.main(
        [
            "--consumer",
            consumer,
            "--business",
            business,
            "--merchants",
            merchants,
            "--output-dir",
            str(output_dir),
        ]
    )
    return output_dir


def test_all_models_are_evaluated_on_stratified_20_percent_holdout(outputs):
    metrics = read_csv(outputs / "model_metrics.csv")
    profiles = pd.read_parquet(outputs / "card_features.parquet")
    num_consumers, num_businesses = (
        profiles["label"].value_counts().sort_index() / 5
    ).round()
    assert list(metrics.columns) == ["model", *METRIC_COLUMNS]
    assert set(metrics["model"]) == {
        "Logistic Regression",
        "Random Forest",
        "Gradient Boosting",
    }
    assert metrics["pr_auc"].is_monotonic_decreasing
    assert metrics.eval(
        f"roc_auc > 0.9 and tn + fp == {num_consumers} and fn + tp == {num_businesses}"
    ).all()


def test_report_confusion_matrix_and_curves_match_best_model(outputs):
    best_metrics = read_csv(outputs / "model_metrics.csv").iloc[0]
    assert read_output_text(outputs / "classification_report.txt").startswith(
        f"Best model: {best_metrics['model']}\n"
    )
    confusion_matrix = pd.read_parquet(
        outputs / "confusion_matrix.parquet"
    ).sort_values(["actual", "predicted"])
    assert list(confusion_matrix["cards"]) == list(
        best_metrics[["tp", "fn", "fp", "tn"]]
    )
    roc_curve = pd.read_parquet(outputs / "roc_curve.parquet").sort_values("point")
    assert (
        roc_curve["fpr"].diff() * roc_curve["tpr"].rolling(2).mean()
    ).sum() == pytest.approx(best_metrics["roc_auc"])
    pr_curve = pd.read_parquet(outputs / "precision_recall_curve.parquet").sort_values(
        "point"
    )
    assert (pr_curve["recall"].diff() * pr_curve["precision"]).sum() == pytest.approx(
        best_metrics["pr_auc"]
    )
    assert sorted(read_csv(outputs / "feature_importance.csv")["feature"]) == sorted(
        FEATURES
    )


def test_candidates_and_summary_match_saved_model_scores(spark, outputs, profiles):
    consumers = to_pandas(
        load_model(spark, str(outputs / "propensity_model")).score(
            profiles.where("label = 0")
        )
    )
    ranked = consumers.sort_values(["score", CARD_COL], ascending=[False, True])
    candidates = read_csv(outputs / "top_1000_consumer_candidates.csv")
    assert list(candidates[CARD_COL].fillna(-1)) == list(ranked[CARD_COL][:1000])
    np.testing.assert_allclose(candidates[PROPENSITY_COL], ranked["score"][:1000])
    assert (
        ranked["business_mcc_ratio"][:50].mean()
        > 2 * consumers["business_mcc_ratio"].mean()
    )

    summary = json.loads(read_output_text(outputs / "consumer_score_summary.json"))
    expected = consumers["score"].describe([0.5, 0.9, 0.95, 0.99, 0.995, 0.999])
    assert list(summary) == list(expected.index)
    assert summary == pytest.approx(expected.to_dict())
    assert all(isinstance(value, float) for value in summary.values())


def test_top_candidates_break_ties_by_card_nulls_last_and_respect_limit(spark):
    scores = table(
        spark,
        "card_number long, score double",
        [(None, 0.9), (2, 0.9), (1, 0.9), (4, 0.5), (3, 0.5)],
    )
    assert [
        row[CARD_COL] for row in get_top_candidates(scores, 4).orderBy("rank").collect()
    ] == [1, 2, None, 3]


def test_cli_requires_all_three_inputs():
    with pytest.raises(SystemExit):
        cli.main(["--consumer", "a", "--business", "b"])


@pytest.mark.usefixtures("spark")
def test_cli_runs_single_job(small_dir, tmp_path):
    cli.run_job(
        ["cohort_snapshot", "--data-dir", small_dir, "--output-dir", str(tmp_path)]
    )
    expected = run_sql(small_dir, cohorts_sql.COHORT_SNAPSHOT)
    assert_same_rows(
        pq.read_table(tmp_path / "cohort_snapshot" / "result.parquet"), expected
    )
    written = read_csv(tmp_path / "cohort_snapshot" / "cohort_snapshot.csv")
    pd.testing.assert_frame_equal(written, expected.sort_by("segment").to_pandas())
