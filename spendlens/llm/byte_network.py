"""A small convolutional network over windows of bytes: embedding, filters of several widths, max pooling, softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from spendlens.llm import arrays
from spendlens.llm.training import Weights

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
WINDOWS_PER_BATCH = 64

_PADDING_ID = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters share one weight matrix, in which narrower filters are zero-padded to the maximum width.
_FILTER_MASK = np.less.outer(
    np.repeat(range(_MAX_FILTER_WIDTH), EMBEDDING_SIZE),
    np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH),
)


def iter_byte_windows(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of byte windows covering the texts, with each window's text index and length excluding overlap.

    Consecutive windows overlap by the maximum filter width minus one, so no byte n-gram is lost at a boundary.
    """
    data, offsets = arrays.to_utf8_buffer(texts)
    text_idx, window_idx = arrays.group_indices(-(-np.diff(offsets) // WINDOW_BYTES))
    starts = offsets[text_idx] + window_idx * WINDOW_BYTES
    ends = offsets[text_idx + 1]
    for batch_start in range(0, len(text_idx), WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
        positions = starts[batch, None] + np.arange(
            WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
        )
        windows = np.where(
            positions < ends[batch, None],
            data.take(positions, mode="clip"),
            np.int16(_PADDING_ID),
        )
        yield windows, text_idx[batch], np.minimum(
            ends[batch] - starts[batch], WINDOW_BYTES
        )


def init_weights(n_classes: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights for a network with ``n_classes`` outputs."""
    fan_in, n_filters = _FILTER_MASK.shape
    weights = {
        "embedding": rng.normal(0, 1, (_PADDING_ID + 1, EMBEDDING_SIZE)),
        "filters": rng.normal(0, fan_in**-0.5, (fan_in, n_filters)) * _FILTER_MASK,
        "filter_bias": np.zeros(n_filters),
        "output": rng.normal(0, 0.05, (n_filters, n_classes)),
        "output_bias": np.zeros(n_classes),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def randomly_truncate(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Truncate and pad about half of the training windows at random, to simulate the last window of a text."""
    lengths = rng.integers(8, 2 * WINDOW_BYTES, len(windows))
    return np.where(
        np.arange(windows.shape[1]) < lengths[:, None], windows, _PADDING_ID
    )


def predict_window_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return the class probabilities of each window."""
    _, activations = _convolve(weights, windows)
    return _classify(weights, activations.max(axis=0))[1]


def compute_network_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the mean cross-entropy gradients. Max pooling backpropagates only to each filter's argmax position."""
    patches, activations = _convolve(weights, windows)
    max_positions = activations.argmax(axis=0)
    rows = np.arange(len(windows))
    pooled, logit_grads = _classify(weights, activations.max(axis=0))
    logit_grads[rows, labels] -= 1
    logit_grads /= len(windows)
    conv_grads = (logit_grads @ weights["output"].T) * (pooled > 0)
    byte_ids = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
        rows[:, None], max_positions
    ].ravel()
    embedding_grads = (conv_grads[:, :, None] * weights["filters"].T).reshape(
        -1, EMBEDDING_SIZE
    )
    return {
        "embedding": np.column_stack(
            [np.bincount(byte_ids, grad, _PADDING_ID + 1) for grad in embedding_grads.T]
        ),
        "filters": np.einsum(
            "wfi,wf->if", patches[max_positions, rows[:, None]], conv_grads
        )
        * _FILTER_MASK,
        "filter_bias": conv_grads.sum(axis=0),
        "output": pooled.T @ logit_grads,
        "output_bias": logit_grads.sum(axis=0),
    }


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded input patches and the filter activations, both indexed by (position, window)."""
    byte_ids = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
    patches = (
        weights["embedding"]
        .take(byte_ids, axis=0)
        .reshape(WINDOW_BYTES, len(windows), -1)
    )
    return patches, patches @ weights["filters"]


def _classify(
    weights: Weights, max_activations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pooled = np.maximum(max_activations + weights["filter_bias"], 0)
    logits = pooled @ weights["output"] + weights["output_bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)
