"""Test the corpus reports on real tables: output columns, hashes and held-out accuracy."""

import random
import zlib
from hashlib import sha256

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from spendlens.llm import queries
from spendlens.llm.bpe import SPLIT_PATTERN, BytePairTokenizer
from spendlens.llm.corpus import fold, read_corpus_table
from tests.llm.support import make_edge_case_rows
from tests.llm.test_secret_scan import find_expected_spans
from tests.llm.test_suffix_dedup import (
    brute_force_suffix_dedup as repeated_spans_by_scan,
)
from tests.support import run_jobs, table

REPORTS = (
    queries.deduplicated_lines,
    queries.benchmark_overlaps,
    queries.shard_assignment,
    queries.repeated_spans,
    queries.token_round_trip,
    queries.secret_spans,
    queries.quality_scores,
    queries.language_predictions,
    queries.exact_duplicates,
    queries.near_duplicates,
)


def run_report_with_documents(spark, report, data_dir):
    documents = pd.read_parquet(f"{data_dir}/documents.parquet")
    return (
        report(spark, data_dir)
        .toPandas()
        .merge(documents, "outer", "doc_id", validate="1:1")
    )


def digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_shards_are_balanced_by_byte_size(spark, medium_dir):
    rows = run_report_with_documents(spark, queries.shard_assignment, medium_dir)
    sizes = rows.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(40)) and sizes.max() < 1.01 * sizes.min()
    assert set(rows.law) == {"bytes"} and rows.grown_shard.isna().all()


def test_span_report_hashes_retained_bytes(spark, small_dir):
    rows = run_report_with_documents(spark, queries.repeated_spans, small_dir)
    expected = repeated_spans_by_scan(list(zip(rows.doc_id, rows.text)), 100)
    for row in rows.itertuples():
        spans, kept_bytes = expected[row.doc_id, row.text]
        assert (row.n_bytes, row.n_bytes - row.n_removed) == (
            len(row.text.encode()),
            len(kept_bytes),
        )
        assert (row.n_spans, row.kept_sha256) == (len(spans), digest(kept_bytes))


def test_token_report_hashes_token_ids_and_decoded_bytes(spark, small_dir):
    ranks = BytePairTokenizer.load(spark).ranks.value
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row in run_report_with_documents(
        spark, queries.token_round_trip, small_dir
    ).itertuples():
        token_ids = encoding.encode_ordinary(row.text)
        assert (row.n_tokens, row.ids_sha256) == (
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
        )
        assert row.decoded_sha256 == digest(row.text)


def test_secret_report_includes_pattern_matches_and_random_tokens(spark, medium_dir):
    rows = run_report_with_documents(spark, queries.secret_spans, medium_dir)
    for row in rows.itertuples():
        expected = find_expected_spans(row.text)
        assert row.base_sha256 == digest(
            ",".join(expected)
        ) and row.n_assign + row.n_access + row.n_hex == len(expected)
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected
    assert rows.n_random.sum() > 0


def test_quality_predictions_are_accurate_on_held_out_labels(spark, medium_dir):
    rows = run_report_with_documents(spark, queries.quality_scores, medium_dir)
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    rows = run_report_with_documents(spark, queries.language_predictions, medium_dir)
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.97


@pytest.mark.parametrize(
    "report", [queries.quality_scores, queries.language_predictions]
)
def test_no_leakage_from_held_out_labels_or_source_column(
    spark, small_dir, tmp_path, report
):
    masked_columns = {
        "lang": F.when(fold(5) == 0, "xx").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    read_corpus_table(spark, small_dir).withColumns(masked_columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_quality = F.when(fold(3) == 1, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = read_corpus_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(report(spark, str(tmp_path)).collect()) == sorted(
        report(spark, small_dir).collect()
    )


def test_all_reports_preserve_edge_case_rows(spark, small_dir, tmp_path):
    rows = [
        (*row, "en" if i % 2 else None, None, None)
        for i, row in enumerate(make_edge_case_rows(random.Random(1), 0))
    ]
    documents = table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        read_corpus_table(spark, small_dir, name).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    for result in run_jobs(spark, str(tmp_path), *REPORTS):
        assert sorted(result.doc_id.fillna(-1)) == sorted(
            -1 if row[0] is None else row[0] for row in rows
        )
