"""Per-stage and end-to-end tests for the corpus cleaning pipeline."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendlens.llm.workspace import SHUFFLE_CLEANUP_SETTING, workspace
from spendlens.runtime import run_concurrently
from spendlens.sources.buckets import BucketSpec
from tests.llm.support import CONFLICTING_COLUMN_NAMES, make_corpus, make_edge_case_rows


def test_each_stage_removes_its_target_defect(spark, medium_dir, tmp_path):
    tables = {
        name: pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    documents = tables["documents"]
    high_quality_docs = documents[documents.lang == "en"].merge(
        tables["labels"].query("quality == 1")
    )
    words = " ".join(high_quality_docs.text).split()
    rng = random.Random(1)

    def make_lines(count):
        return [" ".join(rng.choices(words, k=60)) for _ in range(count)]

    # Synthetic documents: a clean baseline, then documents with one defect each.
    clean_lines = make_lines(5)
    unique_line = make_lines(1)
    injected_docs = {
        5001: clean_lines,
        5002: [" ".join(f"{word}$$$" for word in rng.choices(words, k=200))],
        5003: [*unique_line, clean_lines[0][:-1] + "#"],
        5004: clean_lines,
        5005: [" ".join(clean_lines)],
        5006: [*make_lines(3), f"{make_lines(1)[0]} {tables['benchmark'].text[2]}"],
    }
    texts = {doc_id: "\n".join(lines) for doc_id, lines in injected_docs.items()}
    injected_rows = [
        (doc_id, text, "en", "test", len(text)) for doc_id, text in texts.items()
    ]
    tables["documents"] = pd.concat(
        [documents, pd.DataFrame(injected_rows, columns=documents.columns)]
    )
    for name, pdf in tables.items():
        pdf.to_parquet(tmp_path / f"{name}.parquet", index=False)

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).toPandas()
    stage_outputs = [
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    dropped_ids = [
        injected_docs.keys() - set(output.doc_id) for output in stage_outputs
    ]
    assert dropped_ids == [
        {5002},
        {5002, 5004},
        {5002, 5004, 5005},
        {5002, 5004, 5005, 5006},
    ]
    for output in stage_outputs:
        assert (
            list(output.columns) == list(documents.columns)
            and (output.n_chars == output.text.str.len()).all()
        )
    assert list(stage_outputs[-1].query("doc_id == 5003").text) == unique_line
    assert sorted(result.doc_id) == sorted(stage_outputs[-1].doc_id) and len(
        result
    ) > 0.7 * len(documents)
    assert (
        result.round_trip.all() and (result.n_tokens == result.token_ids.map(len)).all()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, small_dir, name, stage
):
    rows = make_edge_case_rows(random.Random(2))
    passthrough_cols = [
        *CONFLICTING_COLUMN_NAMES,
        "score",
        "n_lines",
        "n_removed_lines",
        "kept",
        "contaminated",
    ]
    docs = make_corpus(spark, rows).withColumns(
        {column: F.lit(f"own {column}") for column in passthrough_cols}
    )
    docs = docs.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long")}
    )
    result, empty_result = run_concurrently(
        spark,
        lambda: stage(spark, docs, small_dir),
        lambda: stage(spark, docs.limit(0), small_dir),
    )
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.tokenize
    result_rows = result.collect()
    assert all(
        row[column] == f"own {column}"
        for row in result_rows
        for column in passthrough_cols
    )
    expected_drop_counts = {
        "line_dedup": 1,
        "minhash_near_dedup": 4,
        "benchmark_decontamination": 0,
        "byte_level_bpe": 0,
    }
    assert (
        name not in expected_drop_counts
        or len(result_rows) == len(rows) - expected_drop_counts[name]
    )


def test_workspace_cleans_up_after_failure(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with pytest.raises(ZeroDivisionError), workspace(spark) as ws:
        assert (
            ws.stage_bucketed(
                spark.range(10).repartition(2, "id"), BucketSpec("id", 2)
            ).count()
            / 0
        )
    assert (
        not Path(urlparse(ws.folder).path).exists() and spark.catalog.listTables() == []
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
