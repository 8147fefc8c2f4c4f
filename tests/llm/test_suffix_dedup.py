"""Test substring deduplication against a brute-force sliding-window implementation."""

import random
import re

import pytest
from pyspark.sql import functions as F

from spendlens.llm.corpus import read_corpus_table
from spendlens.llm.suffix_dedup import remove_repeated_spans
from tests.llm.support import (
    assert_per_row,
    make_corpus,
    sort_distinct_documents,
    make_edge_case_rows,
    make_random_text,
)


def brute_force_suffix_dedup(rows, min_bytes):
    seen, expected = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [list(match.span()) for match in re.finditer(b"\1+", removal_mask)]
        expected[doc_id, text] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return expected


def assert_matches_brute_force(spark, rows, min_bytes=100, **options):
    result = remove_repeated_spans(make_corpus(spark, rows), min_bytes, **options)
    result = result.withColumn(
        "pairs",
        F.transform("removed_spans", lambda span: F.array(span.start, span.end)),
    )
    assert_per_row(
        result, rows, brute_force_suffix_dedup(rows, min_bytes), "pairs", "kept_bytes"
    )


def make_overlapping_texts(rng, num_documents):
    """Build documents from overlapping slices of one text, so that duplicates start and end at every alignment."""
    source = make_random_text(rng, 500)

    def sample_fragment():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(30, 220)] + make_random_text(
            rng, rng.randint(0, 3)
        )

    return [
        (
            rng.randrange(10**6),
            "".join(sample_fragment() for _ in range(rng.randint(1, 6))),
        )
        for _ in range(num_documents)
    ]


@pytest.mark.parametrize("min_bytes, crowd", [(100, 1024), (57, 4)])
def test_removes_duplicates_at_every_alignment_with_edge_case_rows(
    spark, many_partitions, min_bytes, crowd
):
    rng = random.Random(min_bytes)
    periodic_rows = [
        (-1, "a" * 70_000),
        (-2, "ab" * 300),
        (-3, "a" * 100),
        (-4, "x" * 101),
        (-5, "short"),
        (-6, "short"),
    ]
    rows = make_overlapping_texts(rng, 150) + periodic_rows + make_edge_case_rows(rng)
    assert_matches_brute_force(spark, rows, min_bytes, crowd=crowd, block_bytes=20_000)


def test_length_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=400))
    rows = [
        (1, text[:200]),
        (2, text[200:]),
        (3, text[110:290]),
        (4, f"<{text[:99]}>"),
        (5, f"<{text[:100]}>"),
    ]
    spans = dict(
        remove_repeated_spans(make_corpus(spark, rows))
        .select("doc_id", "removed_spans")
        .collect()
    )
    assert spans == {1: [], 2: [], 3: [], 4: [], 5: [(0, 101)]}


def test_matches_brute_force_on_real_corpus(spark, medium_dir):
    assert_matches_brute_force(
        spark, read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    )


def test_handles_empty_input_and_overwrites_existing_output_columns(spark):
    result = remove_repeated_spans(
        make_corpus(spark, []).withColumn("kept_bytes", F.lit(1))
    )
    assert result.collect() == [] and result.dtypes.count(("kept_bytes", "binary")) == 1
