"""Test metrics, reports and confidence intervals against hand-computed or brute-force values."""

import csv
import io

import numpy as np
import pytest

from spendlens.operators import evaluation
from spendlens.operators.bootstrap import bootstrap_confidence_intervals
from spendlens.plans import evaluation as jobs
from spendlens.plans import evaluation_sql
from tests.odd_tables import write_tables
from tests.support import (
    average_precision,
    roc_auc,
    run_sql,
    table,
    to_pandas,
    read_output_text,
)

# Includes ties and one score exactly at the decision threshold.
SAMPLE_SCORES = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.7, 0),
    (0.6, 1),
    (0.5, 0),
    (0.4, 1),
    (0.2, 0),
    (0.1, 0),
    (0.1, 0),
]

EXPECTED_REPORT = """\
Best model: Модель

                precision    recall  f1-score   support

      Consumer       0.80      0.67      0.73         6
Business proxy       0.60      0.75      0.67         4

      accuracy                           0.70        10
     macro avg       0.70      0.71      0.70        10
  weighted avg       0.72      0.70      0.70        10
"""


def predictions(spark, **models):
    rows = [
        (name, float(score), int(label))
        for name, pairs in models.items()
        for score, label in pairs
    ]
    return table(spark, "model string, score double, label int", rows)


def test_metrics_match_hand_computed_values(spark):
    actual = (
        evaluation.model_metrics(predictions(spark, only=SAMPLE_SCORES))
        .drop("model")
        .first()
        .asDict()
    )
    expected_ratios = {
        "accuracy": 0.7,
        "precision": 0.6,
        "recall": 0.75,
        "f1": 2 / 3,
        "roc_auc": 18.5 / 24,
        "pr_auc": 0.709524,
    }
    assert actual == pytest.approx(
        {**expected_ratios, "tn": 4, "fp": 2, "fn": 1, "tp": 3}, abs=1e-6
    )


def test_leaderboard_breaks_ties_by_f1_then_name(spark):
    halved = [(score / 2, label) for score, label in SAMPLE_SCORES]
    predictions_df = predictions(
        spark,
        a_halved=halved,
        b=SAMPLE_SCORES,
        B=SAMPLE_SCORES,
        A_without_positives=[(0.2, 0)],
    )
    ranks = evaluation.leaderboard(evaluation.model_metrics(predictions_df)).select(
        "model", "rank"
    )
    assert dict(ranks.collect()) == {
        "B": 1,
        "b": 2,
        "a_halved": 3,
        "A_without_positives": 4,
    }


def test_classification_report_matches_expected_text(spark, tmp_path):
    rows = [
        (card, "Модель", label, score)
        for card, (score, label) in enumerate(SAMPLE_SCORES)
    ]
    jobs.best_model_report(
        spark,
        write_tables(tmp_path, challenger_predictions=rows),
        str(tmp_path / "out"),
    )
    assert read_output_text(tmp_path / "out" / jobs.REPORT_FILE) == EXPECTED_REPORT


def test_leaderboard_csv_preserves_rank_order_and_model_names(spark, odd_dir, tmp_path):
    ranked = (
        jobs.model_leaderboard(spark, odd_dir, str(tmp_path)).orderBy("rank").collect()
    )
    csv_rows = csv.DictReader(
        io.StringIO(read_output_text(tmp_path / jobs.METRICS_FILE))
    )
    assert [row["model"] for row in csv_rows] == [row.model for row in ranked]


@pytest.mark.usefixtures("many_partitions")
def test_intervals_match_row_level_bootstrap(spark):
    rng = np.random.default_rng(5)
    labels = np.arange(450) < 130
    scores = np.clip(rng.normal(0.35 + 0.25 * labels, 0.18), 0, 1).round(3)
    metrics = {
        "roc_auc": roc_auc,
        "pr_auc": average_precision,
        "f1": lambda y_true, y_score: 2
        * (y_true & (y_score > 0.5)).sum()
        / (y_true.sum() + (y_score > 0.5).sum()),
    }
    intervals = bootstrap_confidence_intervals(
        predictions(spark, only=zip(scores, labels)), block_thresholds=40
    ).collect()

    assert {row.metric for row in intervals} == set(metrics)
    for row in intervals:
        metric = metrics[row.metric]
        resampled = [
            metric(labels[indices], scores[indices])
            for indices in rng.choice(len(labels), (2000, len(labels)))
        ]
        lower, upper = np.quantile(resampled, [0.025, 0.975])
        assert row.estimate == pytest.approx(metric(labels, scores))
        assert (row.lower, row.upper) == pytest.approx(
            (lower, upper), abs=(upper - lower) / 6
        )


def test_intervals_are_deterministic_and_null_only_for_undefined_metrics(
    spark, odd_dir
):
    first, second = (
        to_pandas(jobs.bootstrap_metric_intervals(spark, odd_dir))
        .set_index(["model", "metric"])
        .sort_index()
        for _ in range(2)
    )
    expected = to_pandas(run_sql(odd_dir, evaluation_sql.MODEL_LEADERBOARD)).set_index(
        "model"
    )
    np.testing.assert_allclose(first, second)
    np.testing.assert_allclose(
        first["estimate"], [expected.loc[key] for key in first.index]
    )
    assert first["lower"].isna().equals(first["estimate"].isna())
    assert first.dropna().eval("0 <= lower <= upper <= 1").all()
