"""Incremental computation of exact card profiles from batches of payments."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.columns import CARD_COL, CARD_KEYS
from spendlens.operators.profiles import (
    PROFILE_INPUT_COLUMNS,
    build_profiles_from_summaries,
    aggregate_payments_by_facet,
)
from spendlens.operators.skew import BUSY_ROWS, split_by_keys
from spendlens.operators.summaries import (
    VALUE_LIST_COLUMNS,
    explode_to_value_counts,
    merge_summaries,
    summarise_cards,
    summarise_hot_cards,
)
from spendlens.runtime import checkpoint
from spendlens.sources.batches import AppendTable, MergeTable
from spendlens.sources.buckets import BucketSpec

# Each bucket is merged by a single task; the summaries of this many payments fit in that task's memory.
PAYMENTS_PER_BUCKET = 2_000_000


class ProfileStateStore:
    """Mergeable state for card profiles. Each payment is read and shuffled once, when its batch arrives.

    An exact median needs all of a card's amounts, which is too large for a streaming state entry. The state is
    therefore stored in two tables: card summaries, bucketed by card so that they merge without a shuffle, and value
    counts for the amounts and distinct values of hot cards, which can be spread across any number of tasks.
    """

    columns = (*CARD_KEYS, *PROFILE_INPUT_COLUMNS)

    def __init__(
        self,
        path: str,
        enriched: DataFrame,
        only: Collection[int] | None = None,
        busy_rows: int = BUSY_ROWS,
        expected_payments: int = 0,
    ):
        """Open the store at ``path`` for batches with the schema of ``enriched``; see `AppendTable` for ``only``.

        A new store gets enough buckets for ``expected_payments``, and at least one per shuffle partition.
        """
        spark = enriched.sparkSession
        self._busy_rows = busy_rows
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(
            math.ceil(expected_payments / PAYMENTS_PER_BUCKET), num_partitions
        )
        self._layout = BucketSpec.of_folder(spark, path, CARD_COL, num_buckets)
        summaries = _merge_card_summaries(
            _with_last_batch(summarise_cards(enriched, CARD_KEYS), 0)
        )
        value_counts = _merge_value_counts(
            aggregate_payments_by_facet(
                enriched, CARD_KEYS, VALUE_LIST_COLUMNS.values()
            )
        )
        summary_log = AppendTable(
            spark,
            posixpath.join(path, "summaries"),
            summaries.schema,
            only,
            self._layout,
        )
        self._summaries = MergeTable(summary_log, _merge_card_summaries)
        self._tallies = MergeTable(
            AppendTable(
                spark, posixpath.join(path, "tallies"), value_counts.schema, only
            ),
            _merge_value_counts,
        )

    def record(self, batch_id: int, enriched: DataFrame) -> DataFrame:
        """Add a batch, unless it is a replay, and return the updated profiles of the cards in it."""
        if self._summaries.batches()[-1:] != [batch_id]:
            self._add(batch_id, enriched.select(*self.columns))
        stored_summaries = self._summaries.read()
        in_batch = F.col("last_batch") == batch_id
        updated_summaries = _merge_card_summaries(stored_summaries).filter(in_batch)
        if batch_id not in self._tallies.batches():
            return build_profiles_from_summaries(updated_summaries, CARD_KEYS)
        # Filter to the hot cards before merging to avoid merging all other cards a second time.
        _, hot_summaries = split_by_keys(
            stored_summaries,
            stored_summaries.filter(in_batch & F.col("tallied")).select(*CARD_KEYS),
        )
        merged_hot_summaries = checkpoint(_merge_card_summaries(hot_summaries))
        _, value_counts = split_by_keys(
            self._tallies.read(), merged_hot_summaries.select(*CARD_KEYS)
        )
        hot_profiles = build_profiles_from_summaries(
            merged_hot_summaries,
            CARD_KEYS,
            checkpoint(_merge_value_counts(value_counts)),
        )
        return build_profiles_from_summaries(
            updated_summaries.filter("NOT tallied"), CARD_KEYS
        ).unionByName(hot_profiles)

    def _add(self, batch_id: int, payments: DataFrame) -> None:
        """Write the batch's value counts and then its summaries, whose commit marker signals a complete batch."""
        stored_summaries = self._summaries.read()
        bucket_by_card = self._layout.arrange
        batch_counts = bucket_by_card(
            payments.groupBy(*CARD_KEYS).agg(F.count("*").alias("arrived"))
        )
        card_counts = batch_counts.unionByName(
            stored_summaries.select(*CARD_KEYS, "tx_count", "tallied"),
            allowMissingColumns=True,
        )
        exceeds_threshold = F.sum(F.coalesce("arrived", "tx_count")) > self._busy_rows
        is_hot = (F.count("arrived") > 0) & (F.bool_or("tallied") | exceeds_threshold)
        hot_keys = checkpoint(
            card_counts.groupBy(*CARD_KEYS)
            .agg(is_hot.alias("is_busy"))
            .filter("is_busy")
            .drop("is_busy")
        )
        if hot_keys.isEmpty():
            new_summaries = summarise_cards(bucket_by_card(payments), CARD_KEYS)
        else:
            regular_payments, hot_payments = split_by_keys(payments, hot_keys)
            _, hot_summaries = split_by_keys(
                _merge_card_summaries(stored_summaries), hot_keys
            )
            value_counts = aggregate_payments_by_facet(
                hot_payments, CARD_KEYS, VALUE_LIST_COLUMNS.values()
            )
            self._tallies.add(
                batch_id,
                value_counts.drop("total").unionByName(
                    explode_to_value_counts(hot_summaries, CARD_KEYS)
                ),
            )
            new_summaries = summarise_cards(
                bucket_by_card(regular_payments), CARD_KEYS
            ).unionByName(bucket_by_card(summarise_hot_cards(hot_payments, CARD_KEYS)))
        self._summaries.add(batch_id, _with_last_batch(new_summaries, batch_id))


def _with_last_batch(summaries: DataFrame, batch_id: int) -> DataFrame:
    return summaries.withColumn("last_batch", F.lit(batch_id).cast("long"))


def _merge_card_summaries(summaries: DataFrame) -> DataFrame:
    return merge_summaries(
        summaries, CARD_KEYS, F.max("last_batch").alias("last_batch")
    )


def _merge_value_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*CARD_KEYS, "facet", *VALUE_LIST_COLUMNS.values()).agg(
        F.sum("copies").alias("copies")
    )
