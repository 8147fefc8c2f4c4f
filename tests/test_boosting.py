"""Test the boosted model's leaf values, early stopping and feature importance against reference calculations."""

import itertools
import math
import pickle

import numpy as np
import pytest
from pyspark import RDD

from spendlens.columns import FEATURES
from spendlens.functions.features import arrow_to_matrix
from spendlens.models.boosting import (
    BoostedModel,
    Booster,
    fit_boosted_model,
    tree_inputs,
)
from spendlens.models.settings import BoostingSettings, ModelSettings
from spendlens.models.splits import get_train_test
from spendlens.models.trees import Trees
from spendlens.plans import training
from tests.support import (
    FAST_MODEL_SETTINGS,
    make_synthetic_profiles,
    with_fast_settings,
    roc_auc,
    run_jobs,
    table,
    to_pandas,
    read_output_text,
)


def to_matrix_and_labels(profiles, features=FEATURES):
    arrow_table = profiles.select(
        tree_inputs(features).alias("values"), "label"
    ).toArrow()
    return (
        arrow_to_matrix(arrow_table["values"], len(features)),
        arrow_table["label"].to_numpy(),
    )


def get_leaf_indices(trees, feature_matrix):
    leaf_indices = np.broadcast_to(np.arange(trees.value.shape[1]), trees.value.shape)
    return list(
        Trees(trees.feature, trees.threshold, leaf_indices, trees.cover).steps(
            feature_matrix
        )
    )


@pytest.mark.parametrize(
    "trees_per_pass, rounds, tolerance", [(1, 6, 1e-6), (10, 30, 0.1)]
)
def test_leaf_values_match_sequential_newton_steps(
    profiles, trees_per_pass, rounds, tolerance
):
    settings = BoostingSettings(trees_per_pass=trees_per_pass)
    trees = fit_boosted_model(profiles, rounds, ModelSettings(boosting=settings)).trees
    feature_matrix, labels = to_matrix_and_labels(profiles)
    weights = (np.bincount(labels).max() / np.bincount(labels))[labels]

    log_odds = np.zeros(len(labels))
    for leaf, cover in zip(
        get_leaf_indices(trees, feature_matrix), trees.cover, strict=True
    ):
        p = 1 / (1 + np.exp(-log_odds))
        gradient = np.bincount(leaf, weights * (labels - p))
        hessian = np.bincount(leaf, weights * p * (1 - p))
        log_odds += (
            settings.learning_rate
            * (gradient / (hessian + settings.leaf_penalty))[leaf]
        )
        np.testing.assert_allclose(cover, np.bincount(leaf, weights, len(cover)))
    assert len(trees) == rounds
    assert (
        np.abs(sum(trees.steps(feature_matrix)) - log_odds).mean()
        < tolerance * np.abs(log_odds).mean()
    )


def test_only_splits_and_leaves_are_collected_to_driver(spark, monkeypatch):
    original_collect, result_sizes = RDD.collect, []

    def collect_and_record_size(rdd):
        collected = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(collected)))
        return collected

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    trees = fit_boosted_model(
        make_synthetic_profiles(spark, 20_000),
        10,
        ModelSettings(features=["a", "b", "c"]),
    ).trees
    assert 0 < sum(result_sizes) < 2 * len(pickle.dumps(trees))


def test_cache_eviction_between_passes_does_not_change_trees(spark, split):
    train, _ = get_train_test(split)
    with Booster(train, ModelSettings()) as booster:
        for rounds in (10, 20, 30):
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
            trees = booster.grow_to(rounds)
    np.testing.assert_array_equal(trees.value, fit_boosted_model(train, 30).trees.value)


def test_feature_importance_matches_hand_computed_values(spark):
    tree = Trees(
        feature=np.array([[1, 2, 0]]),
        threshold=np.array([[0.5, 0.5, np.inf]]),
        value=np.array([[0.0, 2.0, 3.0, 0.0]]),
        cover=np.array([[1.0, 1.0, 2.0, 0.0]]),
    )
    importance = (
        BoostedModel(["unused", "root", "below"], tree)
        .importance(spark)
        .select("feature", "importance")
    )
    assert dict(importance.collect()) == pytest.approx(
        {"root": 200 / 3, "below": 100 / 3, "unused": 0}
    )


def test_boosting_job_outputs_are_consistent(spark, medium_dir, tmp_path):
    curve, scores, importance = run_jobs(
        spark,
        medium_dir,
        with_fast_settings(training.boosting_early_stopping),
        with_fast_settings(training.boosted_model_scores),
        with_fast_settings(
            training.boosted_feature_importance, output_dir=str(tmp_path)
        ),
    )
    test = scores[scores["split"] == "test"]
    assert list(curve["iteration"]) == list(
        range(FAST_MODEL_SETTINGS.boosting.max_rounds)
    )
    assert curve.loc[curve["is_best"], "test_auc"].item() == pytest.approx(
        roc_auc(test["label"], test["score"])
    )
    lines = read_output_text(tmp_path / training.IMPORTANCE_FILE).splitlines()
    assert [line.split(",")[0] for line in lines] == [
        "feature",
        *importance.sort_values("rank")["feature"],
    ]
