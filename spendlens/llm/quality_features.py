"""Sparse feature extraction for documents: hashed words, text structure statistics and hashed metadata."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendlens.llm import arrays

WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10
# ASCII character classes. Each one yields a feature based on its fraction of the text's bytes.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~[]",
)
NUM_STATISTICS = len(CHARACTER_KINDS) + 6
METADATA_OFFSET = NUM_STATISTICS
WORD_OFFSET = METADATA_OFFSET + METADATA_BUCKETS
NUM_FEATURES = WORD_OFFSET + WORD_BUCKETS

_BYTE_TO_KIND = np.array(
    [
        next(
            (
                kind
                for kind, chars in enumerate(CHARACTER_KINDS, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


class SparseRows(NamedTuple):
    """Feature vectors in CSR format. Every row starts with ``NUM_STATISTICS`` text statistics, so no row is empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at ``row_indices``, in that order."""
        row_lengths = np.diff(self.offsets)[row_indices]
        row_ids, index_in_row = arrays.group_indices(row_lengths)
        entry_indices = self.offsets[row_indices][row_ids] + index_in_row
        return SparseRows(
            arrays.counts_to_offsets(row_lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )


def featurise(texts: pa.Array, metadata_hashes: np.ndarray) -> SparseRows:
    """Vectorise each full text with its row of ``metadata_hashes``. Word features are L2-normalised per text."""
    n_texts = len(texts)
    word_hashes, offsets = arrays.hash_words(texts)
    n_words = np.diff(offsets)
    word_rows = np.repeat(np.arange(n_texts), n_words)
    bucket_keys, term_counts = np.unique(
        word_rows * WORD_BUCKETS + (word_hashes % WORD_BUCKETS).view(np.int64),
        return_counts=True,
    )
    bucket_rows = bucket_keys // WORD_BUCKETS

    dense_values = np.hstack(
        [
            _compute_text_statistics(texts, word_hashes, word_rows),
            np.ones(metadata_hashes.shape),
        ]
    )
    dense_feature_ids = np.hstack(
        [
            np.tile(np.arange(NUM_STATISTICS), (n_texts, 1)),
            METADATA_OFFSET + metadata_hashes % METADATA_BUCKETS,
        ]
    )
    entry_rows = np.concatenate(
        [np.repeat(np.arange(n_texts), dense_values.shape[1]), bucket_rows]
    )
    order = np.argsort(entry_rows, kind="stable")
    return SparseRows(
        arrays.counts_to_offsets(np.bincount(entry_rows, minlength=n_texts)),
        np.concatenate(
            [dense_feature_ids.ravel(), WORD_OFFSET + bucket_keys % WORD_BUCKETS]
        )[order].astype(np.int32),
        np.concatenate(
            [dense_values.ravel(), np.sqrt(term_counts / n_words[bucket_rows])]
        )[order].astype(np.float32),
    )


def _compute_text_statistics(
    texts: pa.Array, word_hashes: np.ndarray, word_rows: np.ndarray
) -> np.ndarray:
    """Compute each text's sqrt character class ratios, log word count, log bytes per word and four repetition rates."""
    n_texts = len(texts)
    n_kinds = len(CHARACTER_KINDS) + 1
    data, offsets = arrays.to_utf8_buffer(texts)
    n_bytes = np.diff(offsets)
    n_words = np.bincount(word_rows, minlength=n_texts)
    bin_ids = np.repeat(np.arange(n_texts) * n_kinds, n_bytes) + _BYTE_TO_KIND.take(
        data
    )
    char_ratios = (
        np.bincount(bin_ids, minlength=n_texts * n_kinds).reshape(n_texts, n_kinds)[
            :, 1:
        ]
        / np.maximum(n_bytes, 1)[:, None]
    )

    def compute_rate_per_word(row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, minlength=n_texts) / np.maximum(n_words, 1)

    def compute_duplicate_ngram_rate(n: int) -> np.ndarray:
        ngram_hashes = arrays.hash_ngrams(word_hashes, range(n))
        ngram_rows = word_rows[: len(ngram_hashes)]
        keys = np.sort(
            ((ngram_rows << 40) | (ngram_hashes >> 24).view(np.int64))[
                ngram_rows == word_rows[n - 1 :]
            ]
        )
        return compute_rate_per_word(keys[1:][keys[1:] == keys[:-1]] >> 40)

    adjacent_repeat_rate = compute_rate_per_word(
        word_rows[1:][
            (word_hashes[1:] == word_hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
        ]
    )
    length_features = np.log1p(n_words), np.log1p(n_bytes / np.maximum(n_words, 1))
    return np.column_stack(
        [
            np.sqrt(char_ratios),
            *length_features,
            adjacent_repeat_rate,
            *map(compute_duplicate_ngram_rate, (1, 2, 5)),
        ]
    )
