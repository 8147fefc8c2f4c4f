"""Language identification with a byte-level convolutional network that is trained on the corpus's own labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import byte_network
from spendlens.llm.corpus import sanitised_text, with_result_columns
from spendlens.llm.training import Weights, minimise_with_adam
from spendlens.runtime import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Sampling and training hyperparameters for the language classifier.

    The training sample has at most ``max_rows`` distinct texts, with an equal quota per language. Each text contributes
    an excerpt of at most ``excerpt_chars`` characters, taken from a random offset.
    """

    max_rows: int = 8000
    excerpt_chars: int = 1024
    steps: int = 800
    rate: float = 0.02
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: a few thousand network weights and the language label of each output."""

    weights: Weights
    languages: tuple[str, ...]

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add or overwrite the ``lang_pred`` and ``score`` columns. Predictions depend only on the text.

        Class probabilities are averaged over all windows of the full text, weighted by byte length, and ties go to the
        language that sorts first. Texts that are null or contain no letters get ``und`` with score 0, as do all texts if
        the model has no languages. Duplicate rows get the same result.
        """

        @F.arrow_udf("language string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            votes = np.zeros((len(texts), 1 + len(self.languages)))
            for windows, row_indices, lengths in (
                byte_network.iter_byte_windows(texts) if self.languages else ()
            ):
                probabilities = byte_network.predict_window_probabilities(
                    self.weights, windows
                )
                np.add.at(votes[:, 1:], row_indices, probabilities * lengths[:, None])
            predicted_languages = pa.array([UNDETERMINED, *self.languages]).take(
                votes.argmax(axis=1)
            )
            scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1)
            return pa.StructArray.from_arrays(
                [predicted_languages, scores], ["language", "score"]
            )

        prediction = predict_language(
            F.when(_has_letter(), sanitised_text()).otherwise("")
        )
        return with_result_columns(
            documents,
            prediction,
            lambda result: {"lang_pred": result.language, "score": result.score},
        )


def fit_language_model(
    documents: DataFrame,
    settings: LanguageTrainingSettings = LanguageTrainingSettings(),
) -> LanguageModel:
    """Train the classifier on a sample of the ``text`` and ``lang`` columns, with the sample size capped by ``settings``.

    Rows with a null language or no letters are ignored, and duplicate texts count once. The model does not depend on
    row order or partitioning.
    """
    sample = _collect_training_sample(documents, settings)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if len(languages) == 0:
        return LanguageModel({}, ())
    windows, row_indices, _ = map(
        np.concatenate, zip(*byte_network.iter_byte_windows(sample["excerpt"]))
    )
    window_labels = labels[row_indices]
    sorted_indices = np.argsort(window_labels, kind="stable")
    class_offsets = np.searchsorted(
        window_labels[sorted_indices], np.arange(len(languages) + 1)
    )
    rng = np.random.default_rng(settings.seed)

    def compute_gradients(weights: Weights) -> Weights:
        batch_labels = rng.integers(len(languages), size=byte_network.WINDOWS_PER_BATCH)
        batch = windows[
            sorted_indices[
                rng.integers(
                    class_offsets[batch_labels], class_offsets[batch_labels + 1]
                )
            ]
        ]
        return byte_network.compute_network_gradients(
            weights, byte_network.randomly_truncate(batch, rng), batch_labels
        )

    weights = minimise_with_adam(
        byte_network.init_weights(len(languages), rng),
        compute_gradients,
        settings.steps,
        settings.rate,
    )
    return LanguageModel(weights, tuple(languages))


def _collect_training_sample(
    documents: DataFrame, settings: LanguageTrainingSettings
) -> pa.Table:
    """Collect a stratified sample of ``lang`` and ``excerpt``, taking the texts with the lowest hashes per language."""
    labelled = documents.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        sanitised_text().alias("text"),
        F.shiftrightunsigned(
            F.xxhash64(sanitised_text(), F.lit(settings.seed)), 1
        ).alias("draw"),
    )
    language_stats = labelled.groupBy("lang").agg(
        F.count_distinct("draw").alias("texts"), F.min("draw").alias("lowest")
    )
    language_stats = checkpoint(language_stats)
    n_languages = language_stats.count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"Found {n_languages} values of lang; the network tells at most {MAX_LANGUAGES} apart"
        )
    # Approximate each text's rank within its language, so that rare languages keep all their examples.
    approx_rank = (
        (F.col("draw") - F.col("lowest")) / 2.0**63 * F.col("texts")
    ).alias("turn")
    start = (
        F.col("draw")
        % F.greatest(F.length("text") - settings.excerpt_chars + 1, F.lit(1))
        + 1
    )
    return (
        labelled.join(F.broadcast(language_stats), "lang")
        .filter(approx_rank < settings.max_rows / max(n_languages, 1))
        .select(
            approx_rank,
            "lang",
            F.substring("text", start.cast("int"), settings.excerpt_chars).alias(
                "excerpt"
            ),
        )
        .distinct()
        .orderBy("turn", "lang", "excerpt")
        .limit(settings.max_rows)
        .toArrow()
    )


def _has_letter() -> Column:
    return sanitised_text().rlike(r"\p{L}")
