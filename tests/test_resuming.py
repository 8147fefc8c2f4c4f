"""Tests that streaming and incremental jobs match the batch result, regardless of input batching or interruptions."""

import random
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendlens.columns import CARD_COL, CARD_KEYS
from spendlens.plans import (
    inputs_sql,
    profiles,
    profiles_sql,
    ranking,
    ranking_sql,
    training,
)
from spendlens.sources.deliveries import DeliveryLog
from spendlens.streaming import cards
from tests.odd_tables import (
    make_edge_case_tables,
    make_payment,
    write_rows,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    roc_auc,
    run_jobs,
    run_sql,
    stopping_before,
    to_pandas,
    read_output_text,
)

NUM_PARTS = 3


def write_input_parts(data_dir, parts):
    """Write the given parts of the edge-case tables. Rows are shuffled so duplicates and months arrive out of order."""
    tables = make_edge_case_tables()
    write_rows(data_dir / "merchants.parquet", "merchants", tables["merchants"])
    for name in ("consumer_transactions", "business_transactions", "legacy_scores"):
        rows = random.Random(1).sample(tables[name], len(tables[name]))
        for part in parts:
            write_rows(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::NUM_PARTS],
            )
    return str(data_dir)


def test_streaming_profiles_recover_from_failure_between_ledger_and_table_commits(
    spark, tmp_path
):
    data_dir = write_input_parts(tmp_path / "input", [0, 1])
    output_dir = str(tmp_path / "output")
    with stopping_before("profiles/_finished/1"):
        cards.stream_card_profiles(spark, data_dir, output_dir, files_per_batch=1)
    assert_same_rows(
        cards.stream_card_profiles(spark, data_dir, output_dir),
        run_sql(data_dir, inputs_sql.CARD_PROFILES),
    )


def test_rescoring_reuses_model_and_reflects_updated_profiles(spark, tmp_path):
    output_dir = tmp_path / "output"
    cards.stream_card_rescoring(
        spark, write_input_parts(tmp_path / "input", [0]), str(output_dir)
    )
    model_description = read_output_text(output_dir / "model" / "description")

    data_dir = write_input_parts(tmp_path / "input", [1, 2])
    keys = list(CARD_KEYS)
    scores = (
        to_pandas(cards.stream_card_rescoring(spark, data_dir, str(output_dir)))
        .set_index(keys)
        .sort_index()
    )
    expected = (
        to_pandas(run_sql(data_dir, inputs_sql.CARD_PROFILES))
        .set_index(keys)
        .sort_index()
    )
    assert read_output_text(output_dir / "model" / "description") == model_description
    assert scores["tx_count"].equals(expected["tx_count"])
    np.testing.assert_allclose(
        scores["score"], scores["batch_score"], atol=1e-9, equal_nan=False
    )


def test_streaming_scores_match_batch_logistic_scores(spark, medium_dir):
    streamed, batch = run_jobs(
        spark, medium_dir, cards.stream_card_rescoring, training.logistic_model_scores
    )
    joined = streamed.merge(batch, "outer", list(CARD_KEYS), suffixes=("", "_of_job"))
    np.testing.assert_allclose(
        joined["score"], joined["score_of_job"], atol=1e-6, equal_nan=False
    )
    assert roc_auc(streamed["label"], streamed["score"]) > 0.9


def test_incremental_refresh_rewrites_only_affected_cards_and_is_idempotent(
    spark, tmp_path
):
    initial_payments = [make_payment(1), make_payment(2), make_payment(None)]
    partial_january = [*initial_payments, make_payment(2, "2024-01-31 12:00:00")]
    late_payment = make_payment(
        1, "2024-01-20 12:00:00", 700, received_at=datetime(2024, 3, 10, 2, 30)
    )
    all_payments = [
        *partial_january,
        make_payment(3, "2024-01-31 18:00:00"),
        make_payment(None, "2024-02-05 12:00:00"),
        late_payment,
    ]
    output_dir = tmp_path / "output"

    def write_input(rows):
        return write_tables(tmp_path / f"first {len(rows)}", consumer_transactions=rows)

    initial_profiles = profiles.incremental_profile_refresh(
        spark, write_input(initial_payments), str(output_dir)
    )
    assert [row.tx_count for row in initial_profiles.collect()] == [1, 1, 1]
    initial_mtimes = get_file_mtimes(output_dir)
    with stopping_before("profiles/_finished/"):
        profiles.incremental_profile_refresh(
            spark, write_input(partial_january), str(output_dir)
        )
    data_dir = write_input(all_payments)
    refreshed = profiles.incremental_profile_refresh(spark, data_dir, str(output_dir))

    assert_same_rows(
        refreshed, run_sql(data_dir, profiles_sql.INCREMENTAL_PROFILE_REFRESH)
    )
    assert pq.read_table(max((output_dir / "profiles").glob("batch=*")))[
        CARD_COL
    ].to_pylist() == [1]
    final_mtimes = get_file_mtimes(output_dir)
    assert initial_mtimes.items() <= final_mtimes.items()
    profiles.incremental_profile_refresh(spark, data_dir, str(output_dir))
    assert get_file_mtimes(output_dir) == final_mtimes


def test_tier_history_merge_resumes_from_uncommitted_run_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    first_run = ranking.tier_history_merge(
        spark, odd_dir, str(tmp_path), through=date(2023, 11, 30)
    )
    assert first_run.select("valid_from", "valid_to", "runs").distinct().collect() == [
        (date(2023, 11, 30), None, 1)
    ]
    with stopping_before("_finished/2"):
        ranking.tier_history_merge(spark, odd_dir, str(tmp_path))
    history = ranking.tier_history_merge(spark, odd_dir, str(tmp_path))

    assert_same_rows(history, run_sql(odd_dir, ranking_sql.TIER_HISTORY_MERGE))
    final_mtimes = get_file_mtimes(tmp_path)
    ranking.tier_history_merge(spark, odd_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_incremental_refresh_includes_late_arriving_business_file(spark, tmp_path):
    consumer_payments = [
        make_payment(1, "2023-12-05"),
        make_payment(1, "2024-01-31"),
        make_payment(2, "2024-02-03"),
    ]
    data_dir = write_tables(tmp_path / "a", consumer_transactions=consumer_payments)
    output_dir = tmp_path / "output"
    profiles.incremental_profile_refresh(spark, data_dir, str(output_dir))
    december_mtimes = get_file_mtimes(output_dir / "profiles" / "batch=0")

    late_payments = [make_payment(9, "2024-01-10 12:00:00")]
    data_dir = write_tables(
        tmp_path / "b",
        consumer_transactions=consumer_payments,
        business_transactions=late_payments,
    )
    resumed = profiles.incremental_profile_refresh(spark, data_dir, str(output_dir))
    assert_same_rows(
        resumed, run_sql(data_dir, profiles_sql.INCREMENTAL_PROFILE_REFRESH)
    )
    assert DeliveryLog(spark, str(output_dir)).batches() == [0, 3, 4]
    assert get_file_mtimes(output_dir / "profiles" / "batch=0") == december_mtimes


def test_tier_history_merge_handles_late_arriving_scores_and_runs(spark, tmp_path):
    december = date(2023, 12, 31)
    january = date(2024, 1, 31)
    february = date(2024, 2, 29)
    on_time = [
        (card, run_date, card / 10)
        for card in (1, 2)
        for run_date in (january, february)
    ]
    late_score = [(3, january, 0.9)]
    late_run = [(1, december, 0.8), (2, december, 0.1)]
    for step, scores in enumerate(
        [on_time, on_time + late_score, on_time + late_score + late_run]
    ):
        data_dir = write_tables(tmp_path / f"input {step}", legacy_scores=scores)
        history = ranking.tier_history_merge(spark, data_dir, str(tmp_path / "output"))
        assert_same_rows(history, run_sql(data_dir, ranking_sql.TIER_HISTORY_MERGE))
