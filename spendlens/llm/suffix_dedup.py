"""Exact substring deduplication, using prefix doubling over the suffixes that can be duplicates.

A window is the ``min_bytes`` bytes starting at a position. Ranking every position would shuffle about a hundred times
the corpus size, so the suffixes are first partitioned into buckets, without missing any duplicate:

1. Each window selects a long substring by content, its anchor (a minimizer). Equal windows have equal anchors at the
   same offset, so they share a bucket, and a window whose anchor occurs once in the corpus is known to be unique.
2. Adjacent windows usually share an anchor. They are shuffled as one fragment, which stores only their context, the
   bytes around the anchor. Identical fragments are deduplicated, keeping the earliest.
3. Spark ranks the positions in each bucket by their first bytes, then sorts rank pairs at doubling offsets and
   reranks. Positions are dropped once unique; those still tied at ``min_bytes`` are duplicates of the earliest.

Each step encodes sets of windows as deltas in a ``change`` column: +1 where a run of windows starts and -1 just past
its end. Summing the deltas per document gives the repeated windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm import arrays
from spendlens.llm.blocks import BLOCK_BYTES, CountLookup, TextBlocks
from spendlens.llm.corpus import DOCUMENT_KEY_TYPE, join_result_columns, sanitised_text
from spendlens.llm.workspace import Workspace, workspace
from spendlens.operators.skew import salted_join
from spendlens.runtime import checkpoint

MIN_BYTES = 100
CONTEXT_BYTES = 32
SEED_BYTES = 8
HOT_KEY_THRESHOLD = 1024
FRAGMENTS_PER_TASK = 20_000

_SCAN_BYTES = 2**16
_FRAGMENT_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, start int, windows int, bucket long, column int, context binary"


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowd: int = HOT_KEY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, replacing any existing columns with those names.

    Texts are processed in full, as UTF-8. A byte is removed if it lies in a substring of ``min_bytes`` bytes that also
    starts earlier in the input, in a previous document or in the same one, overlapping or not. ``removed_spans`` holds
    the maximal removed ranges as zero-based (start, end), and ``kept_bytes`` the rest, which may split a character.
    Anchors are compared by 64-bit hash and their contexts byte for byte. ``crowd`` (the bucket size above which a
    bucket is treated as skewed) and ``block_bytes`` only affect performance.

    Every input row is returned. Null text is treated as empty. Null ids sort last, different texts with the same id
    are ordered by hash, and duplicate rows count as one document and get the same result. Empty input returns no rows.
    """
    if min_bytes < CONTEXT_BYTES + 8:
        raise ValueError(f"min_bytes must be at least {CONTEXT_BYTES + 8}")
    with workspace(documents.sparkSession) as ws:
        blocks = TextBlocks.of(ws, documents, block_bytes)
        copies = blocks.copies.filter(F.col("n_bytes") >= min_bytes)
        copy_runs = copies.select(
            "doc",
            F.lit(0).alias("start"),
            (F.col("n_bytes") - min_bytes + 1).alias("windows"),
        )
        candidates = ws.stage(_find_candidate_windows(blocks, min_bytes))
        deltas = [
            _runs_to_deltas(copy_runs, +1),
            *_find_repeat_deltas(ws, candidates, crowd),
        ]
        spans = checkpoint(
            _deltas_to_spans(reduce(DataFrame.unionByName, deltas), min_bytes)
        )

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
        def strip(data: bytes, spans: list[dict[str, int]]) -> bytes:
            bounds = [
                0,
                *(bound for span in spans for bound in (span["start"], span["end"])),
                len(data),
            ]
            return b"".join(
                data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )

        return pa.array(
            (strip(data.as_py(), spans.as_py()) for data, spans in zip(texts, removed)),
            pa.binary(),
        )

    joined = join_result_columns(
        documents,
        spans,
        lambda match: {"removed_spans": F.coalesce(match.spans, F.array())},
    )
    return joined.withColumn(
        "kept_bytes", remove_spans(sanitised_text().cast("binary"), "removed_spans")
    )


def _find_repeat_deltas(
    ws: Workspace, candidates: DataFrame, crowd: int
) -> list[DataFrame]:
    """Return deltas that sum to the repeated windows: all candidates minus the first occurrences."""
    fragments = candidates.filter(F.col("bucket").isNotNull())
    distinct = ws.stage(_deduplicate_fragments(fragments))
    bucket_sizes = ws.stage(
        distinct.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    colliding = ws.stage(
        salted_join(distinct, bucket_sizes, ["bucket"], sizes=bucket_sizes)
    )
    # Explode buckets too large for one task into single windows, which can be deduplicated across any number of tasks.
    skewed = colliding.filter(F.col("count") > crowd)
    windows = _explode_positions(skewed, CONTEXT_BYTES).withColumn("windows", F.lit(1))
    return [
        _runs_to_deltas(candidates.filter(F.col("bucket").isNull()), +1),
        _runs_to_deltas(distinct, -1),
        _find_repeats_by_prefix_doubling(ws, colliding.filter(F.col("count") <= crowd)),
        _runs_to_deltas(skewed, +1),
        _runs_to_deltas(_deduplicate_fragments(windows), -1),
    ]


def _find_repeats_by_prefix_doubling(ws: Workspace, fragments: DataFrame) -> DataFrame:
    """Return deltas for the repeated windows within each bucket, found by prefix doubling.

    A position's rank is the earliest position with the same bucket, column and prefix. Every sort includes the bucket
    in its keys, so they all reuse one partitioning with no shuffle in between.
    """
    num_tasks = max(
        math.ceil(fragments.count() / FRAGMENTS_PER_TASK),
        ws.spark.sparkContext.defaultParallelism,
    )
    sorted_fragments = fragments.repartition("bucket").sortWithinPartitions(
        "bucket", "doc", "start"
    )
    indexed = ws.stage(
        sorted_fragments.withColumn("fragment", F.monotonically_increasing_id())
    )
    seeds = _explode_positions(
        indexed.drop("doc").repartition(num_tasks, "bucket"), SEED_BYTES
    )
    position = F.col("fragment") * (2 * CONTEXT_BYTES) + F.col("column")

    def rerank(positions: DataFrame, *keys: str) -> DataFrame:
        by_key = Window.partitionBy(*keys, "bucket")
        ranked = positions.withColumns(
            {"rank": F.min(position).over(by_key), "ties": F.count("*").over(by_key)}
        )
        return ranked.filter(F.col("ties") > 1).select(
            "bucket", "fragment", "column", "rank"
        )

    ranked, prefix_len = rerank(seeds, "context", "column"), SEED_BYTES
    while prefix_len < CONTEXT_BYTES:
        offset = min(prefix_len, CONTEXT_BYTES - prefix_len)
        lookahead = (
            Window.partitionBy("fragment", "bucket")
            .orderBy("column")
            .rangeBetween(offset, offset)
        )
        pairs = ranked.withColumn("next_rank", F.max("rank").over(lookahead)).filter(
            F.col("next_rank").isNotNull()
        )
        ranked, prefix_len = rerank(pairs, "rank", "next_rank"), prefix_len + offset

    repeats = ranked.filter(F.col("rank") < position).withColumns(
        {"start": F.col("column"), "windows": F.lit(1)}
    )
    deltas = _sum_deltas(_runs_to_deltas(repeats, +1, ("bucket", "fragment")))
    origins = indexed.select(
        "fragment", "doc", (F.col("start") - F.col("column")).alias("origin")
    )
    return deltas.join(origins, "fragment").select(
        "doc", (F.col("origin") + F.col("at")).alias("at"), "change"
    )


def _explode_positions(fragments: DataFrame, length: int) -> DataFrame:
    """Return one row per ``length``-byte substring of each context, with ``start`` and ``column`` shifted to match."""
    step = F.col("step")
    return fragments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.length("context") - length))
    ).withColumns(
        {
            "start": F.col("start") + step,
            "column": F.col("column") + step,
            "context": F.substring("context", step + 1, length),
        }
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Deduplicate identical fragments, keeping the first in corpus order."""
    keys = ["bucket", "column", "context", "windows"]
    return (
        fragments.groupBy(*keys)
        .agg(F.min(F.struct("doc", "start")).alias("first"))
        .select(*keys, "first.*")
    )


def _runs_to_deltas(
    runs: DataFrame, sign: int, keys: tuple[str, ...] = ("doc",)
) -> DataFrame:
    """Convert each run of ``windows`` windows from ``start`` into two deltas that add (+1) or subtract (-1) it."""
    endpoints = F.stack(
        F.lit(2),
        F.col("start"),
        F.lit(sign),
        F.col("start") + F.col("windows"),
        F.lit(-sign),
    )
    return runs.select(*keys, endpoints.alias("at", "change"))


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the deltas at each position and drop those that cancel out."""
    summed = deltas.groupBy(*deltas.drop("change").columns).agg(
        F.sum("change").alias("change")
    )
    return summed.filter(F.col("change") != 0)


def _deltas_to_spans(deltas: DataFrame, min_bytes: int) -> DataFrame:
    """Merge the repeated windows of each ``doc`` into maximal byte ranges."""
    by_doc = Window.partitionBy("doc").orderBy("at")
    runs = (
        _sum_deltas(deltas)
        .withColumn("end", F.lead("at").over(by_doc) + min_bytes - 1)
        .filter(F.col("change") > 0)
    )
    is_span_start = F.coalesce(F.col("at") > F.lag("end").over(by_doc), F.lit(True))
    numbered = runs.withColumn("opens", is_span_start).withColumn(
        "span", F.count_if("opens").over(by_doc)
    )
    spans = numbered.groupBy("doc", "span").agg(
        F.min("at").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _find_candidate_windows(blocks: TextBlocks, min_bytes: int) -> DataFrame:
    """Find the windows whose anchor occurs more than once.

    The result holds all such windows as runs with a null bucket, plus each block's distinct fragments. ``column``
    aligns a fragment's context with the others in its bucket.
    """

    def hash_anchors(texts: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate(
            [
                chunk[-1]
                for chunk in _scan_fragments(*arrays.to_utf8_buffer(texts), min_bytes)
            ]
        ).view(np.uint64)

    def extract_candidates(block: pa.Table, counts: CountLookup) -> pa.Table:
        keys = block.select(["doc"]).flatten()
        block = block.take(
            pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
        )
        data, offsets = arrays.to_utf8_buffer(block["text"])
        chunks = (
            chunk[:, counts(chunk[-1].view(np.uint64)) > 1]
            for chunk in _scan_fragments(data, offsets, min_bytes)
        )
        doc_idx, start, end, anchor, bucket = np.concatenate(list(chunks), axis=1)

        def build_table(
            first: np.ndarray, last: np.ndarray, **extra: np.ndarray | pa.Array
        ) -> pa.Table:
            offset = (start[first] - offsets[doc_idx[first]]).astype(np.int32)
            windows = (end[last] - start[first]).astype(np.int32)
            return pa.table(
                {
                    "doc": block["doc"].take(doc_idx[first]),
                    "start": offset,
                    "windows": windows,
                    **extra,
                }
            )

        lengths = end - start + CONTEXT_BYTES - 1
        fragment_idx, byte_offset = arrays.group_indices(lengths)
        source_idx = start[fragment_idx] + byte_offset
        source_idx[source_idx >= anchor[fragment_idx]] += min_bytes - CONTEXT_BYTES
        buffers = [
            None,
            pa.py_buffer(arrays.counts_to_offsets(lengths)),
            pa.py_buffer(data[source_idx]),
        ]
        context = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
            pa.binary()
        )
        column = (CONTEXT_BYTES + start - anchor).astype(np.int32)
        fragments = pa.table(
            {
                "bucket": bucket,
                "column": column,
                "context": context,
                "row": np.arange(len(start)),
            }
        )
        groups = fragments.group_by(["bucket", "column", "context"], use_threads=False)
        first = groups.aggregate([("row", "min")])["row_min"].to_numpy()
        distinct = build_table(
            first,
            first,
            bucket=bucket[first],
            column=column[first],
            context=context.take(first),
        )
        runs = build_table(
            np.flatnonzero(start != np.roll(end, 1)),
            np.flatnonzero(end != np.roll(start, -1)),
        )
        return pa.concat_tables([distinct, runs], promote_options="default")

    return blocks.map_with_counts(hash_anchors, extract_candidates, _FRAGMENT_SCHEMA)


def _scan_fragments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the fragments of a batch of texts in chunks, as rows of document index, start, end, anchor and anchor hash.

    A window's anchor starts at whichever of its first ``CONTEXT_BYTES + 1`` positions has the smallest 8-byte hash.
    """
    words = arrays.sliding_uint64(data)
    anchor_bytes = min_bytes - CONTEXT_BYTES
    yield np.empty((5, 0), np.int64)
    for chunk_start in range(0, len(data) - min_bytes + 1, _SCAN_BYTES):
        num_windows = min(_SCAN_BYTES, len(data) - min_bytes + 1 - chunk_start)
        minimizers = (
            (
                words[chunk_start : chunk_start + num_windows + CONTEXT_BYTES]
                * arrays.GOLDEN_RATIO_64
            )
            >> 32
            << 32
        )
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        width = 1
        while width <= CONTEXT_BYTES:
            step = min(width, CONTEXT_BYTES + 1 - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        bounds = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
        )
        anchor = chunk_start + (minimizers[bounds[:-1]] & 0xFFFFFFFF).view(np.int64)
        doc_idx = np.searchsorted(offsets, anchor, "right") - 1
        start = np.maximum(chunk_start + bounds[:-1], offsets[doc_idx])
        end = np.minimum(chunk_start + bounds[1:], offsets[doc_idx + 1] - min_bytes + 1)
        bucket = np.zeros(len(anchor), np.uint64)
        for word_offset in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
            bucket = arrays.mix64(
                bucket + words[anchor + word_offset] + arrays.GOLDEN_RATIO_64
            )
        yield np.stack([doc_idx, start, end, anchor, bucket.view(np.int64)]).compress(
            start < end, axis=1
        )
