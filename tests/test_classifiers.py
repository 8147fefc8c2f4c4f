"""Test logistic regression, random forest and model persistence."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendlens.columns import CARD_KEYS, FEATURES
from spendlens.models.storage import load_model
from spendlens.plans import features_sql, training
from tests.support import roc_auc, run_sql, to_pandas


@pytest.mark.parametrize(
    "job", [training.logistic_model_scores, training.forest_model_scores]
)
def test_baselines_separate_cohorts_on_test_set(spark, medium_dir, split, job):
    scores = to_pandas(job(spark, medium_dir))
    assert (
        len(scores.merge(to_pandas(split.select(*CARD_KEYS, "split"))))
        == len(scores)
        == split.count()
    )
    assert scores["score"].between(0, 1).all()
    assert (scores["prediction"] == (scores["score"] > 0.5)).all()
    test = scores[scores["split"] == "test"]
    assert roc_auc(test["label"], test["score"]) > 0.9


def test_logistic_coefficients_minimise_regularised_loss(spark, medium_dir, profiles):
    scorecard = to_pandas(training.logistic_coefficients(spark, medium_dir)).set_index(
        "term"
    )
    rows = to_pandas(profiles)
    terms = scorecard.loc[list(FEATURES)]
    imputed = rows[list(FEATURES)].fillna(rows[list(FEATURES)].median())
    np.testing.assert_allclose(
        terms[["center", "scale"]].T, [imputed.mean(), imputed.std(ddof=0)], rtol=1e-9
    )

    design = np.column_stack(
        [(imputed - terms["center"]) / terms["scale"], np.ones(len(rows))]
    )
    labels = rows["label"].to_numpy()
    penalty_mask = np.r_[np.ones(len(FEATURES)), 0]
    weights = (len(rows) / (2 * np.bincount(labels)))[labels]

    def objective(beta):
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ beta))
            + penalty_mask @ beta**2 / 2
        )

    expected_beta = np.zeros(design.shape[1])
    for _ in range(40):
        p = np.exp(-np.logaddexp(0, -design @ expected_beta))
        hessian = design.T * (weights * p * (1 - p)) @ design + np.diag(penalty_mask)
        expected_beta -= np.linalg.solve(
            hessian, design.T @ (weights * (p - labels)) + penalty_mask * expected_beta
        )
    actual_beta = scorecard.loc[[*FEATURES, "intercept"], "coefficient"].to_numpy()
    assert objective(actual_beta) == pytest.approx(objective(expected_beta), rel=1e-4)


def test_saved_model_generalises_to_out_of_time_data(spark, medium_dir, tmp_path):
    keys = list(CARD_KEYS)
    scores = (
        to_pandas(training.saved_model_scoring(spark, medium_dir, str(tmp_path)))
        .set_index(keys)
        .sort_index()
    )
    periods = (
        to_pandas(run_sql(medium_dir, features_sql.PERIOD_PROFILES))
        .set_index(keys)
        .sort_index()
    )
    early = periods[~periods["is_late"]]
    late = periods[periods["is_late"]]

    assert scores["tx_count"].equals(late["tx_count"])
    assert (scores["seen_before"] == scores.index.isin(early.index)).all()
    assert roc_auc(scores.index.get_level_values("label"), scores["score"]) > 0.9
    assert pq.read_table(tmp_path / "scores").num_rows == len(late)
    preprocessor = load_model(spark, str(tmp_path / "model")).preparation
    np.testing.assert_allclose(preprocessor.fill_value, early[list(FEATURES)].median())
