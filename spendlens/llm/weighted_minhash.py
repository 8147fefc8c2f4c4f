"""Weighted MinHash over TF-IDF weighted shingles, using improved consistent weighted sampling (Ioffe, 2010)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spendlens.llm import arrays

_VARIATE_TABLE_ROWS = 4096
_SHINGLES_PER_STEP = 512


def count_shingles(
    texts: pa.ChunkedArray, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sorted distinct shingle hashes and their counts. A short text forms a single shingle."""
    hashes, offsets = arrays.hash_words(texts)
    words, starts = arrays.pad_sequences(hashes, offsets, shingle_words - 1)
    shingles = arrays.hash_ngrams(words, range(shingle_words))
    for start, n_words in zip(starts.tolist(), np.diff(offsets).tolist()):
        yield np.unique(
            shingles[start : start + max(n_words - shingle_words + 1, min(n_words, 1))],
            return_counts=True,
        )


def scaled_idf(doc_frequency: np.ndarray, n_texts: int) -> np.ndarray:
    """Return the log IDF, scaled to range from 1 for a shingle in every text to 2 for a shingle in only one.

    A cluster of near-duplicates lowers the IDF of the shingles its members share. Without scaling, a few edits would
    increasingly outweigh those shingles as the cluster grows, so the largest clusters would escape deduplication.
    """
    return 2 - np.log(doc_frequency) / math.log(max(n_texts, 2))


@dataclass(frozen=True)
class WeightedMinHashSampler:
    """Draws MinHash samples whose collision probability is the weighted Jaccard similarity of the two sets.

    Each shingle needs three random variates per sample. Separate bits of its hash index into three precomputed tables.
    """

    rates: np.ndarray
    phases: np.ndarray
    log_scales: np.ndarray

    @classmethod
    def create(cls, num_samples: int, seed: int) -> WeightedMinHashSampler:
        """Generate the variate tables, which take 48 KiB per sample."""
        rng = np.random.default_rng(seed)
        shape = (_VARIATE_TABLE_ROWS, num_samples)
        tables = (
            rng.gamma(2, size=shape),
            rng.random(shape),
            np.log(rng.gamma(2, size=shape)),
        )
        return cls(*(table.astype(np.float32) for table in tables))

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the minimum-cost shingle and its quantised weight."""
        columns = np.arange(self.rates.shape[1])
        min_cost = np.full(len(columns), np.inf, np.float32)
        signature = np.zeros(len(columns), np.uint64)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            batch = slice(start, start + _SHINGLES_PER_STEP)
            rate, phase, log_scale = (
                table.take(
                    ((shingles[batch] >> shift) % _VARIATE_TABLE_ROWS).view(np.int64),
                    axis=0,
                )
                for shift, table in zip(
                    (0, 16, 32), (self.rates, self.phases, self.log_scales)
                )
            )
            level = np.floor(log_weights[batch] / rate + phase)
            cost = log_scale - rate * (level - phase + 1)
            min_idx = cost.argmin(axis=0)
            hashes = (
                shingles[batch][min_idx]
                + level[min_idx, columns].astype(np.int64).view(np.uint64)
                * arrays.GOLDEN_RATIO_64
            )
            signature = np.where(cost[min_idx, columns] < min_cost, hashes, signature)
            min_cost = np.minimum(min_cost, cost[min_idx, columns])
        return signature


def hash_bands(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each of ``num_bands`` equal-sized LSH bands, salted by position so that different bands do not collide."""
    salted = arrays.mix64(signature + np.arange(len(signature), dtype=np.uint64))
    return salted.reshape(num_bands, -1).sum(axis=1)
