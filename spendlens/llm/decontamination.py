"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A seed is a hash of the words at the ``#`` positions of a mask; words at ``-`` positions are ignored. The benchmark and
the documents are joined on seed, and each candidate match is verified by comparing the surrounding words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.llm import arrays
from spendlens.llm.corpus import (
    document_key,
    join_result_columns,
    temp_column_name,
    sanitised_text,
)
from spendlens.llm.workspace import workspace
from spendlens.operators.skew import salted_join
from spendlens.runtime import checkpoint

# Bloom filter sizing: bits per benchmark seed, with the total size capped at 32 MiB.
BLOOM_BITS_PER_SEED = 512
MAX_BLOOM_BITS = 2**28

_SEED_SCHEMA = "seed long, position int, n_words int, around array<int>"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words, aligned without gaps, with at most ``substitutions`` mismatches.

    Words are case-insensitive runs of letters and digits. Positions past either end of a text count as mismatches. A
    benchmark item too short to meet this rule must match in full; items with fewer than ``min_words`` words are too
    generic and never match. The masks are validated to guarantee that every such overlap has a matching seed.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("#-#####", "###---##-#")

    def __post_init__(self) -> None:
        if not all(mask.startswith("#") and mask.endswith("#") for mask in self.masks):
            raise ValueError("A mask begins and ends with '#'")
        if min(map(len, self.masks)) > self.min_words:
            raise ValueError(f"No mask fits into an item of {self.min_words} words")
        seed_positions = [
            {start + offset for offset in offsets}
            for offsets in self.picks
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seed_positions):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {substituted}"
                )

    @property
    def picks(self) -> list[list[int]]:
        """The offsets of the ``#`` characters in each mask."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add or overwrite the ``contaminated`` and ``overlaps`` columns; ``benchmark`` must have item_id and text.

    ``overlaps`` lists every benchmark item found in the text, sorted by ``item_id``. ``first_word`` and ``last_word`` are
    the zero-based start positions of the first and last verified seeds, and ``matched_words`` is the highest number of
    matching words in any window.

    Null and empty texts never match, on either side. Null ids are allowed, and duplicate rows get the same result.
    An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    return join_result_columns(
        documents,
        _find_overlaps(documents, benchmark, rule),
        lambda result: {
            "contaminated": result.isNotNull(),
            "overlaps": F.coalesce(result.overlaps, F.array()),
        },
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving the input schema."""
    is_clean_col = temp_column_name()
    flagged = join_result_columns(
        documents,
        _find_overlaps(documents, benchmark, rule),
        lambda result: {is_clean_col: result.isNull()},
    )
    return flagged.filter(F.col(is_clean_col)).drop(is_clean_col)


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per contaminated ``doc``, with its ``overlaps``."""

    @F.arrow_udf("int")
    def max_window_matches(doc_words: pa.Array, item_words: pa.Array) -> pa.Array:
        doc_words, item_words = (
            arrays.flatten_lists(side).reshape(-1, 2 * rule.window - 1)
            for side in (doc_words, item_words)
        )
        windows = sliding_window_view(
            (doc_words == item_words) & (doc_words != 0), rule.window, axis=1
        )
        return pa.array(windows.sum(axis=2, dtype=np.int32).max(axis=1))

    with workspace(documents.sparkSession) as work:
        item_seeds = _extract_seeds(
            benchmark.select("item_id", sanitised_text().alias("text")), rule
        )
        min_matches = F.least("n_words", F.lit(rule.window - rule.substitutions)).alias(
            "needed"
        )
        item_seeds = work.stage(
            item_seeds.select(
                "seed", "item_id", min_matches, F.col("around").alias("item_around")
            ).distinct()
        )
        texts = documents.select(
            document_key().alias("doc"), sanitised_text().alias("text")
        )
        doc_seeds = work.stage(
            _extract_seeds(texts, rule, _build_seed_bloom_filter(item_seeds))
        )
        verified = (
            salted_join(doc_seeds, item_seeds, ["seed"])
            .withColumn(
                "matched",
                max_window_matches.asNondeterministic()("around", "item_around"),
            )
            .filter(F.col("matched") >= F.col("needed"))
        )
        span_aggs = F.min("position").alias("first_word"), F.max("position").alias(
            "last_word"
        )
        per_item = verified.groupBy("doc", "item_id").agg(
            *span_aggs, F.max("matched").alias("matched_words")
        )
        overlap = F.struct("item_id", "first_word", "last_word", "matched_words")
        return checkpoint(
            per_item.groupBy("doc").agg(
                F.sort_array(F.collect_list(overlap)).alias("overlaps")
            )
        )


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    seed_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Extract seeds from (id, text) rows. ``around`` holds the word hashes around each seed's start, padded with 0.

    ``seed_filter`` takes an array of seeds and returns the indices of those to keep.
    """
    radius = rule.window - 1
    schema = StructType([texts.schema[0], *StructType.fromDDL(_SEED_SCHEMA)])

    def extract_from_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, offsets = arrays.hash_words(batch["text"])
        words, starts = arrays.pad_sequences(hashes | 1, offsets, radius)
        for mask_offsets in rule.picks:
            seeds = arrays.hash_ngrams(words, mask_offsets)
            indices = seed_filter(seeds) if seed_filter else np.arange(len(seeds))
            indices = indices[
                (words[indices] != 0) & (words[indices + mask_offsets[-1]] != 0)
            ]
            row_indices = np.searchsorted(starts, indices, "right") - 1
            context = words[indices[:, None] + np.arange(-radius, radius + 1)].astype(
                np.int32
            )
            columns = [
                batch[0].take(row_indices),
                seeds[indices].view(np.int64),
                (indices - starts[row_indices]).astype(np.int32),
                np.diff(offsets)[row_indices].astype(np.int32),
                arrays.to_list_array(
                    np.arange(len(indices) + 1) * context.shape[1], context.ravel()
                ),
            ]
            yield pa.record_batch(columns, schema.names)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.iter_sub_batches(batch["text"]):
                yield from extract_from_batch(batch[rows])

    return texts.mapInArrow(process_partition, schema).filter(
        F.col("n_words") >= rule.min_words
    )


def _build_seed_bloom_filter(
    item_seeds: DataFrame,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of the benchmark seeds, used to drop nearly all corpus seeds before the join.

    There are no false negatives. A benchmark too large for the maximum filter size only raises the false positive rate.
    """
    n_bits = min(
        2 ** (BLOOM_BITS_PER_SEED * (item_seeds.count() + 1)).bit_length(),
        MAX_BLOOM_BITS,
    )
    shifts = (0, 32)
    bit_positions = F.explode(
        F.array(
            *(F.shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in shifts)
        )
    ).alias("place")
    bit_words = (
        item_seeds.select(bit_positions)
        .groupBy(F.expr("place div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))"))
    )
    index, value = bit_words.toArrow().columns
    bitset = np.zeros(n_bits // 64, np.uint64)
    bitset[index.to_numpy()] = value.to_numpy().view(np.uint64)
    broadcast_bitset = item_seeds.sparkSession.sparkContext.broadcast(bitset)

    def is_set(values: np.ndarray) -> np.ndarray:
        bit_word = broadcast_bitset.value.take(
            ((values & (n_bits - 1)) >> 6).view(np.int64)
        )
        return ((bit_word >> (values & 63)) & 1).astype(bool)

    def find_candidate_indices(seeds: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(is_set(seeds))
        return indices[is_set(seeds[indices] >> shifts[1])]

    return find_candidate_indices
