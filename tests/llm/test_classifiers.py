"""Tests for the quality and language classifiers: numerical correctness, training and edge cases."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens.llm import byte_network
from spendlens.llm.corpus import read_corpus_table
from spendlens.llm.language import LanguageTrainingSettings, fit_language_model
from spendlens.llm.quality import (
    QualityTrainingSettings,
    fit_quality_model,
    compute_fm_gradients,
    compute_fm_margins,
)
from spendlens.llm.quality_features import NUM_FEATURES, featurise
from tests.llm.support import (
    assert_per_row,
    make_corpus,
    sort_distinct_documents,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import table

LABELS_SCHEMA = "doc_id long, quality int"


def assert_gradients(loss_fn, weights, gradients):
    """Check each analytic gradient against a central finite difference of the loss along its direction."""
    for name, gradient in gradients.items():
        step = 1e-6 * gradient / np.linalg.norm(gradient)
        loss_delta = loss_fn({**weights, name: weights[name] + step}) - loss_fn(
            {**weights, name: weights[name] - step}
        )
        assert loss_delta / 2e-6 == pytest.approx(
            np.linalg.norm(gradient), rel=1e-4
        ), name


def assert_same_weights(model_a, model_b):
    assert all(
        np.array_equal(model_a.weights[name], model_b.weights[name])
        for name in model_a.weights
    )


@pytest.fixture
def machine():
    rng = np.random.default_rng(0)
    shapes = {"bias": 1, "linear": NUM_FEATURES, "factors": (4, NUM_FEATURES)}
    rows = featurise(
        pa.array(["Some words, some more words.", "", "BUY!! BUY!!"]),
        np.array([[1], [-2], [3]]),
    )
    weights = {name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()}
    return weights, rows._replace(values=rows.values.astype(float))


def test_fm_margins_match_explicit_pairwise_interactions(machine):
    weights, rows = machine
    for row_idx, margin in enumerate(compute_fm_margins(weights, rows)[0]):
        _, features, values = rows.take(np.array([row_idx]))
        interactions = sum(
            left @ right
            for left, right in combinations(
                (weights["factors"][:, features] * values).T, 2
            )
        )
        assert margin == pytest.approx(
            weights["bias"][0] + weights["linear"][features] @ values + interactions
        )


def test_fm_gradients_match_finite_differences(machine):
    weights, rows = machine
    targets = np.array([1.0, 0.5, 0.0])

    def compute_loss(weights):
        margins = compute_fm_margins(weights, rows)[0]
        squared_norm = (weights["linear"] ** 2).sum() + (weights["factors"] ** 2).sum()
        return (
            np.logaddexp(0, margins) - targets * margins
        ).mean() + 0.01 * squared_norm / 2

    assert_gradients(
        compute_loss, weights, compute_fm_gradients(weights, rows, targets, 0.01)
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: value.astype(float)
        for name, value in byte_network.init_weights(3, rng).items()
    }
    windows, _, _ = next(
        byte_network.iter_byte_windows(
            pa.array([make_random_text(random.Random(1), 90)])
        )
    )
    classes = rng.integers(3, size=len(windows))

    def compute_loss(weights):
        return -np.log(
            byte_network.predict_window_probabilities(weights, windows)[
                np.arange(len(windows)), classes
            ]
        ).mean()

    assert_gradients(
        compute_loss,
        weights,
        byte_network.compute_network_gradients(weights, windows, classes),
    )


def test_fm_learns_interaction_between_word_and_metadata(spark):
    rows = [
        (i, ["apple", "melon"][i % 2], ["blog", None][i // 2 % 2]) for i in range(80)
    ]
    documents = table(spark, "doc_id long, text string, site string", rows)
    labels = [(i, (i + i // 2) % 2) for i in range(80)]
    model = fit_quality_model(
        documents,
        table(spark, LABELS_SCHEMA, labels),
        ["site"],
        QualityTrainingSettings(steps=150),
    )
    assert (
        sorted(
            map(tuple, model.score(documents).select("doc_id", "predicted").collect())
        )
        == labels
    )


def test_bounded_sampling_is_independent_of_partitioning_and_duplicates(
    spark, small_dir
):
    documents = read_corpus_table(spark, small_dir)
    labels = read_corpus_table(spark, small_dir, "labels")
    input_dfs = documents, documents.union(documents).repartition(7)
    assert_same_weights(
        *(
            fit_quality_model(df, labels, (), QualityTrainingSettings(40, steps=10))
            for df in input_dfs
        )
    )
    assert_same_weights(
        *(
            fit_language_model(df, LanguageTrainingSettings(40, steps=10))
            for df in input_dfs
        )
    )


def test_quality_model_handles_edge_cases_and_noisy_or_missing_labels(spark):
    rows = make_edge_case_rows(random.Random(2))
    documents = make_corpus(spark, rows).withColumn("score", F.lit("old"))
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(9000, 0), (9005, 1), (9010, 1), (9010, 0), (9011, None), (None, 1), (7, 1)],
    )
    model = fit_quality_model(
        documents, labels, ["a.b"], QualityTrainingSettings(steps=50)
    )
    scores = {
        (row.doc_id, row.text or ""): row.score
        for row in model.score(documents.coalesce(1)).collect()
    }
    assert (
        0 <= scores[9000, ""] == scores[9001, ""] < 0.5 < scores[9005, rows[5][1]] <= 1
    )
    assert_per_row(
        model.score(documents),
        rows,
        {row: (score,) for row, score in scores.items()},
        "score",
    )
    assert model.score(documents.limit(0)).collect() == []
    untrained_result = fit_quality_model(documents, labels.limit(0)).score(documents)
    assert_per_row(
        untrained_result, rows, dict.fromkeys(scores, (0.5, 1)), "score", "predicted"
    )


def test_language_model_handles_edge_cases_and_foreign_language_prefix(spark):
    rng = random.Random(3)
    to_greek = str.maketrans("abcdefghijklmnopqrstuvwx", "αβγδεζηθικλμνξοπρστυφχψω")
    examples = [(make_random_text(rng, 60), "la") for _ in range(30)] + [
        (make_random_text(rng, 60).translate(to_greek), "el")
    ]
    train_df = table(
        spark,
        "text string, lang string",
        [*examples, (None, "xx"), ("123", "yy"), ("words", None)],
    )
    model = fit_language_model(train_df, LanguageTrainingSettings(steps=60))
    assert model.languages == ("el", "la")
    mostly_greek = make_random_text(rng, 500) + make_random_text(rng, 5000).translate(
        to_greek
    )
    rows = [(1, mostly_greek), (2, "12 34 ?!"), *make_edge_case_rows(rng)]
    documents = make_corpus(spark, rows).withColumn("score", F.lit("old"))
    predictions = {
        (row.doc_id, row.text or ""): (row.lang_pred, row.score)
        for row in model.predict(documents).collect()
    }
    assert predictions[1, mostly_greek][0] == "el" and predictions[rows[7]][0] == "la"
    assert (
        predictions[rows[1]]
        == predictions[9000, ""]
        == predictions[9001, ""]
        == predictions[None, ""]
        == ("und", 0)
    )
    assert all(0 <= score <= 1 for _, score in predictions.values())
    assert model.predict(documents.limit(0)).collect() == []
    untrained_result = fit_language_model(train_df.limit(0)).predict(documents)
    assert_per_row(
        untrained_result,
        rows,
        dict.fromkeys(sort_distinct_documents(rows), ("und", 0.0)),
        "lang_pred",
        "score",
    )
