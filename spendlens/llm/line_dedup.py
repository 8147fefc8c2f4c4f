"""Exact and near-duplicate line removal using a partition-based string similarity join.

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` edits contains one of them unchanged
and near its original position (Li, Deng, Wang and Feng, 2011). Lines are indexed by segment, each line probes the index
with the few substrings that could match a segment, and the candidates are verified by edit distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.corpus import (
    document_key,
    join_result_columns,
    let,
    temp_column_name,
    sanitised_text,
)
from spendlens.llm.edit_distance import (
    MAX_SUPPORTED_EDITS,
    parity_sketch,
    within_edit_distance,
)
from spendlens.llm.groups import tiled_join
from spendlens.llm.workspace import Workspace, workspace
from spendlens.operators.skew import salted_join
from spendlens.runtime import checkpoint

MAX_EDITS = 2
MIN_CHARS = 20
HOT_KEY_THRESHOLD = 8192

_NON_WHITESPACE = r"\S"


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Texts are split on line feeds. A line is removed if it equals an earlier input line, in the same or an earlier
    document, or if both have at least ``min_chars`` characters and are at most ``max_edits`` edits apart. Lines are
    compared in full, and blank lines are kept. ``hot_key_threshold`` affects only performance: see
    ``_find_near_duplicate_lines``.

    Every row is returned. Null texts stay null and, like empty texts, have zero lines. Null ids sort last, different
    texts with the same id are ordered by hash, and duplicate rows count as one document and get the same text. Other
    columns pass through unless they share a name with an output column. Empty input returns no rows.
    """
    if (
        not 0 <= max_edits <= MAX_SUPPORTED_EDITS
        or min_chars < _min_segmentable_length(max_edits)
    ):
        raise ValueError(
            f"Need 0 <= max_edits <= {MAX_SUPPORTED_EDITS} and min_chars >= {_min_segmentable_length(max_edits)}"
        )
    keyed = documents.select(
        document_key().alias("doc"), sanitised_text().alias("text")
    )
    occurrences = keyed.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    first_occurrences = occurrences.filter(
        F.col("line").rlike(_NON_WHITESPACE)
    ).groupBy("line")
    first_occurrences = first_occurrences.agg(
        F.min(F.struct("doc", "number")).alias("place")
    )
    with workspace(documents.sparkSession) as work:
        lines = work.stage(
            first_occurrences.withColumn("id", F.monotonically_increasing_id())
        )
        near_duplicates = _find_near_duplicate_lines(
            work,
            lines.filter(F.length("line") >= min_chars),
            max_edits,
            hot_key_threshold,
        )
        flagged = lines.select("place.*", F.lit(True).alias("first")).union(
            near_duplicates.select("place.*", F.lit(False))
        )
        line_numbers = [
            F.collect_list(F.when(F.col("first") == is_first, F.col("number")))
            for is_first in (True, False)
        ]
        retained_lines = checkpoint(
            flagged.groupBy("doc").agg(F.array_except(*line_numbers).alias("numbers"))
        )
    return _rebuild_texts(documents, retained_lines)


def _find_near_duplicate_lines(
    work: Workspace, lines: DataFrame, max_edits: int, hot_key_threshold: int
) -> DataFrame:
    """Return the ``place`` of each distinct line within ``max_edits`` of an earlier line. May contain duplicates.

    A segment shared by more than ``hot_key_threshold`` lines, as in templated text, is a hot key whose lines are not
    compared directly. Two lines can only match on that segment if their remainders are also within ``max_edits``, so the
    remainders are segmented recursively until the groups are small enough or the remainders are too short to split.
    """
    pending = lines.withColumns(
        {"rest": F.col("line"), "key": F.lit(0).cast("long"), "indexed": F.lit(True)}
    )
    matches = []
    while True:
        candidates = work.stage(_find_segment_candidates(work, pending, max_edits))
        needs_split = (F.col("left_rows") > hot_key_threshold) & F.col("divisible")
        matches.append(
            _semi_join_earlier_lines(candidates.filter(~needs_split), max_edits)
        )
        pending = candidates.filter(needs_split)
        if pending.isEmpty():
            return reduce(DataFrame.union, matches)


def _find_segment_candidates(
    work: Workspace, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return one row per line and index key shared with another line, with the matched substring removed from ``rest``.

    The index join uses only hashes; the text is joined back afterwards for the few lines that have hits.
    """
    probes = _generate_probe_keys(lines, max_edits)
    key_counts = probes.groupBy("key").agg(
        F.count("*").alias("count"), F.count_if("indexed").alias("right_rows")
    )
    shared_keys = work.stage(key_counts.filter("count > 1 AND right_rows > 0"))
    hits = salted_join(
        probes, shared_keys, ["key"], sizes=shared_keys
    ).withColumnRenamed("count", "left_rows")
    hits = hits.groupBy("id").agg(
        F.collect_list(F.struct(*hits.drop("id").columns)).alias("hits")
    )
    width = _segment_width(max_edits)
    return (
        lines.join(hits, "id")
        .withColumn("sketch", parity_sketch(F.col("line")))
        .select("place", "line", "sketch", "rest", F.inline("hits"))
        .withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "rest": F.overlay("rest", F.lit(""), "start", width),
                "divisible": F.col("length_class") - width - max_edits
                >= _min_segmentable_length(max_edits),
            }
        )
    )


def _generate_probe_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate the probe keys for each line's ``rest``; ``indexed`` marks the keys that are the line's own segments.

    Lengths are bucketed by rounding down to their three most significant bits, and all lines in a bucket use the same
    segment width. The last segment is aligned to the end of the line; the others are contiguous from its start. In any
    match, some segment ``i`` has at most ``i`` edits before it, or is the last segment and has none after it, so only a
    few shifts need probing in each candidate length bucket.
    """
    length = F.col("length")
    width = _segment_width(max_edits)
    candidate_buckets = F.array(
        *(_length_bucket(length + delta) for delta in range(-max_edits, max_edits + 1))
    )
    starts = [
        (segment, shift, segment * width + shift + 1)
        for segment in range(max_edits)
        for shift in range(-segment, segment + 1)
    ]
    starts.append((max_edits, 0, length - width + 1))
    probes = [
        column
        for segment, shift, start in starts
        for column in (
            F.xxhash64(
                "key", "length_class", F.lit(segment), F.substring("rest", start, width)
            ),
            F.col("own_class") & F.lit(shift == 0),
            start,
        )
    ]
    return (
        lines.withColumn("length", F.length("rest"))
        .withColumn("length_class", F.explode(F.array_distinct(candidate_buckets)))
        .withColumn(
            "own_class",
            F.col("indexed") & (F.col("length_class") == _length_bucket(length)),
        )
        .select(
            "id",
            "length_class",
            F.stack(F.lit(len(starts)), *probes).alias("key", "indexed", "start"),
        )
    )


def _semi_join_earlier_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Find candidates that match an earlier line. A semi-join stops at the first match and avoids materialising pairs."""
    passes_sketch_filter = (
        F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))) <= 2 * max_edits
    )
    is_earlier = F.col("b.place") < F.col("a.place")
    condition = (
        passes_sketch_filter
        & is_earlier
        & within_edit_distance(F.col("a.line"), F.col("b.line"), max_edits)
    )
    return tiled_join(
        candidates, candidates.filter("indexed"), "key", "place", condition, "left_semi"
    ).select("place")


def _rebuild_texts(documents: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in the ``numbers`` column of ``retained_lines``."""

    def select_lines(lines: Column, retained_numbers: Column) -> Column:
        blank_numbers = F.array_compact(
            F.transform(
                lines, lambda line, number: F.when(~line.rlike(_NON_WHITESPACE), number)
            )
        )
        output_lines = F.transform(
            F.sort_array(
                F.concat(blank_numbers, F.coalesce(retained_numbers, F.array()))
            ),
            lambda number: lines[number],
        )
        return F.struct(
            output_lines.alias("kept"), F.size(lines).cast("long").alias("n_lines")
        )

    temp_col = temp_column_name()
    split_lines = F.when(
        sanitised_text() != "", F.split(sanitised_text(), "\n")
    ).otherwise(F.array())
    joined = join_result_columns(
        documents,
        retained_lines,
        lambda row: {
            temp_col: let(split_lines, lambda lines: select_lines(lines, row.numbers))
        },
    )
    result = F.col(temp_col)
    output_columns = {
        "text": F.when(F.col("text").isNotNull(), F.array_join(result.kept, "\n")),
        "n_lines": result.n_lines,
        "n_removed_lines": result.n_lines - F.size(result.kept),
    }
    return joined.withColumns(output_columns).drop(temp_col)


def _length_bucket(length: Column) -> Column:
    dropped_bits = F.greatest(F.log2(length).cast("int") - 2, F.lit(0))
    return length - length % F.call_function("shiftleft", F.lit(1), dropped_bits)


def _segment_width(max_edits: int) -> Column:
    return (F.col("length_class") / (max_edits + 1)).cast("int")


def _min_segmentable_length(max_edits: int) -> int:
    """Return the minimum line length that guarantees non-empty segments in every candidate length bucket."""
    return 3 * max_edits + 1
