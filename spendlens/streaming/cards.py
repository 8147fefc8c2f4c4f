"""Streaming jobs that maintain one row per card: its profile, its model score, or its score from the feed."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.columns import CARD_COL, CARD_KEYS
from spendlens.models.classifiers import fit_logistic
from spendlens.models.splits import get_train_test, stratified_split
from spendlens.models.storage import model_exists, load_model, save_model
from spendlens.operators.profiles import get_profile_schema
from spendlens.operators.ranking import (
    get_current_and_previous_scores,
    clean_scores,
    filter_valid_scores,
)
from spendlens.operators.skew import join_null_safe
from spendlens.plans.inputs import load_profiles
from spendlens.plans.ledger import ProfileStateStore
from spendlens.runtime import checkpoint, create_empty_dataframe, resolve_output_folder
from spendlens.sources.batches import UpsertTable
from spendlens.sources.tables import FILES_PER_BATCH, Tables
from spendlens.streaming.payments import enriched_stream
from spendlens.streaming.runner import run_available_now


def _upsert_from_profiles(
    enriched_df: DataFrame,
    folder: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """For each micro-batch, update the affected cards' profiles, apply ``transform`` and upsert the result."""
    spark = enriched_df.sparkSession
    state_store = ProfileStateStore(posixpath.join(folder, "ledger"), enriched_df)
    schema = transform(
        create_empty_dataframe(spark, get_profile_schema(enriched_df))
    ).schema
    table = UpsertTable(spark, posixpath.join(folder, table_name), schema, CARD_KEYS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, transform(state_store.record(batch_id, batch_df)))

    run_available_now(
        spark,
        enriched_df.select(*state_store.columns).writeStream.foreachBatch(upsert_batch),
        folder,
    )
    return table.read()


def stream_card_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each card's exact 35-feature profile as payments arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream_card_profiles")
    enriched_df = enriched_stream(Tables(spark, data_dir), files_per_batch)
    return _upsert_from_profiles(
        enriched_df, folder, "profiles", lambda profiles: profiles
    )


def rescore_cards(enriched_df: DataFrame, model_path: str, folder: str) -> DataFrame:
    """Rescore cards with a saved model whenever the stream updates their profiles, and return the scores table."""
    model = load_model(enriched_df.sparkSession, model_path)
    return _upsert_from_profiles(
        enriched_df,
        folder,
        "scores",
        lambda profiles: model.score(profiles).select(*CARD_KEYS, "tx_count", "score"),
    )


def stream_card_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run `rescore_cards` and reconcile each streamed ``score`` with the ``batch_score`` from the same model.

    The first run fits the ``logistic_model_scores`` model on the training split and saves it as ``model``; later
    runs reuse it. Reconciliation recomputes all profiles, so routine runs should call `rescore_cards` directly.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_card_rescoring")
    profiles = load_profiles(spark, data_dir)
    model_path = posixpath.join(folder, "model")
    if not model_exists(spark, model_path):
        train_df, _ = get_train_test(stratified_split(profiles))
        save_model(spark, fit_logistic(train_df), model_path)
    streamed_scores = rescore_cards(
        enriched_stream(Tables(spark, data_dir), files_per_batch), model_path, folder
    )
    batch_scores = (
        load_model(spark, model_path)
        .score(profiles)
        .select(*CARD_KEYS, F.col("score").alias("batch_score"))
    )
    return join_null_safe(streamed_scores, batch_scores, CARD_KEYS, "left")


def stream_current_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each card's latest and previous feed score. Late or duplicate runs never overwrite newer ones."""
    folder = resolve_output_folder(spark, output_dir, "stream_current_scores")
    feed_df = filter_valid_scores(Tables(spark, data_dir).score_stream(files_per_batch))
    table = UpsertTable(
        spark,
        posixpath.join(folder, "current_scores"),
        get_current_and_previous_scores(feed_df).schema,
        [CARD_COL],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(clean_scores(batch_df))
        existing_df = table.read(before=batch_id).join(
            incoming_df, CARD_COL, "left_semi"
        )
        unpivot_expr = F.expr(
            "stack(2, run_date, score, previous_run_date, previous_score)"
        ).alias("run_date", "score")
        history_df = existing_df.select(CARD_COL, unpivot_expr)
        table.upsert(
            batch_id,
            get_current_and_previous_scores(
                clean_scores(history_df.unionByName(incoming_df))
            ),
        )

    run_available_now(spark, feed_df.writeStream.foreachBatch(upsert_batch), folder)
    return table.read()
