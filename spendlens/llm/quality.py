"""Document quality classifier: a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a linear weight and a latent factor vector, and pairwise interactions are dot products of those
vectors. The identity (square of sums - sum of squares) / 2 computes all interactions in one pass over the features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spendlens.llm import arrays
from spendlens.llm.corpus import document_key, sanitised_text, with_result_columns
from spendlens.llm.quality_features import (
    NUM_FEATURES,
    NUM_STATISTICS,
    WORD_BUCKETS,
    SparseRows,
    featurise,
)
from spendlens.llm.training import Weights, minimise_with_adam
from spendlens.operators.skew import salted_join
from spendlens.runtime import checkpoint

QUALITY_THRESHOLD = 0.5
# Clip standardised statistics to this bound so that outliers cannot dominate the score through interaction terms.
_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class QualityTrainingSettings:
    """Hyperparameters and sample limits for training the quality model.

    The training sample is taken in hash order and capped at both ``max_rows`` labelled documents and ``max_entries``
    word features in total. Each feature entry takes eight bytes.
    """

    max_rows: int = 10_000
    max_entries: int = 20_000_000
    factors: int = 8
    steps: int = 400
    batch_rows: int = 64
    rate: float = 0.02
    penalty: float = 1e-3
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine. Its size is fixed at about 1 MB, regardless of the training data."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted``, replacing existing columns with those names.

        Each row is scored independently from its full text and metadata columns, so duplicate rows get the same score.
        Null text is treated as empty, and null metadata as a separate category. A score of exactly 0.5 predicts 1.
        """
        return with_result_columns(
            documents,
            self._probability(documents),
            lambda score: {
                "score": score,
                "predicted": (score >= QUALITY_THRESHOLD).cast("int"),
            },
        )

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows for which ``score`` predicts 1, without adding any columns."""
        return documents.filter(self._probability(documents) >= QUALITY_THRESHOLD)

    def _probability(self, documents: DataFrame) -> Column:
        @F.arrow_udf("double")
        def predict_quality(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, metadata_hashes in batches:
                for vectors in _iter_feature_batches(texts, metadata_hashes):
                    margins, _ = compute_fm_margins(
                        self.weights, _standardise(vectors, self.centre, self.spread)
                    )
                    yield pa.array(_sigmoid(margins.astype(np.float64)))

        return predict_quality(
            sanitised_text(), _hash_metadata(documents, self.metadata)
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    settings: QualityTrainingSettings = QualityTrainingSettings(),
) -> QualityModel:
    """Train on ``documents`` and their ``labels`` (doc_id, quality 0 or 1), using a sample capped by ``settings``.

    ``metadata_cols`` lists extra feature columns: numeric ones are bucketed by order of magnitude, and the rest are
    categorical. Labels with a null id or quality are ignored, conflicting labels are averaged, and documents are
    deduplicated. With no labelled documents, the model always scores 0.5. The result does not depend on partitioning.
    """
    rows, targets = _collect_training_sample(documents, labels, metadata_cols, settings)
    shapes = {
        "bias": 1,
        "linear": NUM_FEATURES,
        "factors": (settings.factors, NUM_FEATURES),
    }
    weights = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
    if len(targets) == 0:
        return QualityModel(
            weights,
            np.zeros(NUM_STATISTICS),
            np.ones(NUM_STATISTICS),
            tuple(metadata_cols),
        )
    statistics = rows.values[rows.offsets[:-1, None] + np.arange(NUM_STATISTICS)]
    mean = statistics.mean(axis=0)
    std = np.maximum(statistics.std(axis=0), 0.05)
    rows = _standardise(rows, mean, std)
    rng = np.random.default_rng(settings.seed)
    weights["factors"] += rng.normal(0, 0.01, shapes["factors"])

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_indices = rng.integers(len(targets), size=settings.batch_rows)
        return compute_fm_gradients(
            weights, rows.take(batch_indices), targets[batch_indices], settings.penalty
        )

    return QualityModel(
        minimise_with_adam(
            weights, compute_batch_gradients, settings.steps, settings.rate
        ),
        mean,
        std,
        tuple(metadata_cols),
    )


def compute_fm_margins(
    weights: Weights, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log-odds and the sum of its latent factor vectors, weighted by feature value."""
    row_starts = rows.offsets[:-1]
    terms = weights["factors"].take(rows.features, axis=1) * rows.values
    factor_sums = np.add.reduceat(terms, row_starts, axis=1)
    interactions = (
        sum(
            factor_sums * factor_sums
            - np.add.reduceat(terms * terms, row_starts, axis=1)
        )
        / 2
    )
    return (
        weights["bias"]
        + np.add.reduceat(weights["linear"][rows.features] * rows.values, row_starts)
        + interactions,
        factor_sums,
    )


def compute_fm_gradients(
    weights: Weights, rows: SparseRows, targets: np.ndarray, l2_penalty: float
) -> Weights:
    """Return the gradients of the mean log loss plus the L2 term, ``l2_penalty / 2`` times the squared weights."""
    margins, factor_sums = compute_fm_margins(weights, rows)
    errors = (_sigmoid(margins) - targets) / len(targets)
    row_lengths = np.diff(rows.offsets)
    entry_grads = np.repeat(errors, row_lengths) * rows.values

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows.features, values, NUM_FEATURES).astype(margins.dtype)

    interaction_grads = np.stack(
        [
            sum_by_feature(entry_grads * np.repeat(row_sums, row_lengths))
            for row_sums in factor_sums
        ]
    )
    return {
        "bias": errors.sum(keepdims=True),
        "linear": sum_by_feature(entry_grads) + l2_penalty * weights["linear"],
        "factors": interaction_grads
        + (l2_penalty - sum_by_feature(entry_grads * rows.values)) * weights["factors"],
    }


def _collect_training_sample(
    documents: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str],
    settings: QualityTrainingSettings,
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's feature vectors and targets. Keys are sampled first to avoid shuffling unused text."""
    keyed_docs = documents.select(
        document_key().alias("doc"),
        sanitised_text().alias("text"),
        _hash_metadata(documents, metadata_cols).alias("metadata"),
    )
    entries_upper_bound = F.least(
        F.ceil(F.octet_length("text") / 2), F.lit(WORD_BUCKETS)
    ).alias("entries")
    doc_sizes = checkpoint(
        keyed_docs.select(
            "doc", F.col("doc.id").alias("doc_id"), entries_upper_bound
        ).distinct()
    )
    targets = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("target"))
        .dropna()
    )
    sample_order = [F.xxhash64("doc", F.lit(settings.seed)), F.col("doc")]
    sampled_keys = (
        salted_join(doc_sizes, targets, ["doc_id"])
        .orderBy(*sample_order)
        .limit(settings.max_rows)
        .withColumn(
            "so_far", F.sum(F.col("entries") + 1).over(Window.orderBy(*sample_order))
        )
        .filter(F.col("so_far") <= settings.max_entries)
    )

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, vectors in zip(
                arrays.iter_sub_batches(batch["text"]),
                _iter_feature_batches(batch["text"], batch["metadata"]),
            ):
                list_arrays = [
                    arrays.to_list_array(vectors.offsets, flat_array)
                    for flat_array in (vectors.features, vectors.values)
                ]
                columns = [
                    batch["so_far"][row_slice],
                    batch["target"][row_slice],
                    *list_arrays,
                ]
                yield pa.record_batch(
                    columns, ["so_far", "target", "features", "values"]
                )

    examples = keyed_docs.join(F.broadcast(checkpoint(sampled_keys)), "doc").select(
        "so_far", "target", "text", "metadata"
    )
    vectors_df = examples.mapInArrow(
        vectorise,
        "so_far long, target double, features array<int>, values array<float>",
    )
    sample = vectors_df.dropDuplicates(["so_far"]).toArrow().sort_by("so_far")
    offsets = arrays.counts_to_offsets(
        pc.list_value_length(sample["features"]).to_numpy()
    )
    rows = SparseRows(
        offsets,
        arrays.flatten_lists(sample["features"]),
        arrays.flatten_lists(sample["values"]),
    )
    return rows, sample["target"].to_numpy()


def _hash_metadata(documents: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Return an array with one hash per metadata column, computed from the column's name and value."""

    def hash_column(name: str) -> Column:
        value = F.col(f"`{name}`")
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.floor(F.signum(value) * F.log2(F.abs(value.cast("double")) + 1))
        return F.xxhash64(F.lit(name), value.cast("string"))

    return F.array(*map(hash_column, metadata_cols)).cast("array<long>")


def _iter_feature_batches(
    texts: pa.Array, metadata_hashes: pa.Array
) -> Iterator[SparseRows]:
    for row_slice in arrays.iter_sub_batches(texts):
        yield featurise(
            texts[row_slice],
            arrays.flatten_lists(metadata_hashes[row_slice]).reshape(
                row_slice.stop - row_slice.start, -1
            ),
        )


def _standardise(rows: SparseRows, mean: np.ndarray, std: np.ndarray) -> SparseRows:
    values = rows.values.copy()
    stat_indices = rows.offsets[:-1, None] + np.arange(NUM_STATISTICS)
    values[stat_indices] = np.clip(
        (values[stat_indices] - mean) / std, -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
    return rows._replace(values=values)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
