"""Partition a corpus's distinct texts into small blocks and compute exact corpus-wide counts of hashed features.

Each block's features are pre-aggregated and shuffled by hash range, and only repeated features are sent back. A feature
that occurs in every document therefore costs one entry per block, and the bucketed texts are not shuffled again.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import arrays
from spendlens.llm.corpus import document_key, sanitised_text
from spendlens.llm.workspace import Workspace
from spendlens.operators.skew import salted_join
from spendlens.sources.buckets import BucketSpec

BLOCK_BYTES = 2 * 2**20
BLOCKS_PER_BUCKET = 8

FeatureExtractor = Callable[[pa.ChunkedArray], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TextBlocks:
    """A deduplicated corpus, partitioned into blocks.

    ``texts`` holds (block, doc, text) for the first document with each distinct text. ``copies`` holds
    (doc, original, n_bytes) for the exact duplicates.
    """

    texts: DataFrame
    copies: DataFrame
    n_blocks: int
    n_texts: int

    @classmethod
    def of(
        cls, workspace: Workspace, documents: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> TextBlocks:
        """Deduplicate texts by SHA-256 digest and hash-partition them into blocks of about ``block_bytes``."""
        keyed_docs = documents.select(
            document_key().alias("doc"), sanitised_text().alias("text")
        )
        digests = workspace.stage(
            keyed_docs.select(
                "doc",
                F.unhex(F.sha2("text", 256)).alias("digest"),
                F.octet_length("text").alias("n_bytes"),
            )
        )
        groups = workspace.stage(
            digests.groupBy("digest", "n_bytes").agg(
                F.min("doc").alias("original"), F.count("*").alias("count")
            )
        )
        n_texts, total_bytes = groups.agg(
            F.count("*"), F.coalesce(F.sum(F.col("n_bytes") + 64), F.lit(1))
        ).first()
        dup_groups = groups.filter(F.col("count") > 1).select("digest", "original")
        duplicates = salted_join(digests, dup_groups, ["digest"], sizes=groups).filter(
            F.col("doc") != F.col("original")
        )
        duplicates = workspace.stage(
            duplicates.select("doc", "original", "n_bytes").distinct()
        )

        n_blocks = math.ceil(total_bytes / block_bytes)
        n_buckets = max(
            math.ceil(n_blocks / BLOCKS_PER_BUCKET),
            workspace.spark.sparkContext.defaultParallelism,
        )
        max_buckets = int(
            workspace.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        bucket_spec = BucketSpec("block", min(n_buckets, n_blocks, max_buckets))
        # Express the anti-join as an aggregation so that it reuses the shuffle into blocks.
        texts = (
            keyed_docs.unionByName(duplicates.select("doc"), allowMissingColumns=True)
            .withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(n_blocks)))
            .transform(bucket_spec.arrange)
            .groupBy("block", "doc")
            .agg(
                F.max("text").alias("text"),
                F.bool_and(F.col("text").isNotNull()).alias("is_first"),
            )
            .filter("is_first")
            .drop("is_first")
        )
        return cls(
            workspace.stage_bucketed(texts, bucket_spec), duplicates, n_blocks, n_texts
        )

    def map_with_counts(
        self,
        extract_features: FeatureExtractor,
        func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, passing it a lookup function for feature counts across all blocks.

        ``extract_features`` returns the unsigned 64-bit feature hashes of a block's texts, one per occurrence to count.
        """

        def process_block(block: pa.Table, repeated: pa.Table) -> pa.Table:
            keys = np.append(
                arrays.flatten_lists(repeated["hashes"]).view(np.uint64), ~np.uint64(0)
            )
            order = np.argsort(keys)
            keys, totals = (
                keys[order],
                np.append(arrays.flatten_lists(repeated["counts"]), 1)[order],
            )

            def lookup_counts(hashes: np.ndarray) -> np.ndarray:
                indices = np.searchsorted(keys, hashes)
                return np.where(keys[indices] == hashes, totals[indices], 1)

            return func(block, lookup_counts)

        repeated = self._repeated(extract_features).groupBy("to")
        return (
            self.texts.groupBy("block")
            .cogroup(repeated)
            .applyInArrow(process_block, schema)
        )

    def _repeated(self, extract_features: FeatureExtractor) -> DataFrame:
        """Return the features that occur more than once and their counts, keyed by each block that contains them."""
        range_size = np.uint64(2**63 // self.n_blocks + 1)

        def count_block(block: pa.Table) -> pa.Table:
            hashes, counts = np.unique(
                extract_features(block["text"]), return_counts=True
            )
            packed = _pack_by_destination(
                ((hashes >> 1) // range_size).view(np.int64),
                hashes,
                counts.astype(np.int32),
            )
            return packed.append_column(
                "sender", pa.repeat(block["block"][0], len(packed))
            )

        def merge_counts(packed: pa.Table) -> pa.Table:
            hashes = arrays.flatten_lists(packed["hashes"])
            source_blocks = np.repeat(
                packed["sender"].to_numpy(),
                pc.list_value_length(packed["hashes"]).to_numpy(),
            )
            feature_idx = pc.dictionary_encode(hashes).indices.to_numpy()
            totals = np.bincount(
                feature_idx, arrays.flatten_lists(packed["counts"])
            ).astype(np.int64)[feature_idx]
            is_repeated = totals > 1
            return _pack_by_destination(
                source_blocks[is_repeated], hashes[is_repeated], totals[is_repeated]
            )

        return (
            self.texts.select("block", "text")
            .groupBy("block")
            .applyInArrow(
                count_block,
                "to long, hashes array<long>, counts array<int>, sender long",
            )
            .groupBy("to")
            .applyInArrow(
                merge_counts, "to long, hashes array<long>, counts array<long>"
            )
        )


def _pack_by_destination(
    destinations: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Return one row per run of equal ``destinations``, with its hashes and counts as list columns."""
    starts = np.flatnonzero(np.diff(destinations, prepend=-1))
    offsets = np.append(starts, len(destinations))
    list_columns = {
        "hashes": arrays.to_list_array(offsets, hashes),
        "counts": arrays.to_list_array(offsets, counts),
    }
    return pa.table({"to": destinations[starts], **list_columns})
