"""Track the deliveries an incremental job has processed, so that a rerun detects late-arriving rows in them."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources import files


def compute_fingerprints(df: DataFrame, delivery_key: Column) -> dict[Any, str]:
    """Return a content fingerprint per ``delivery_key`` value, in key order. Only partial aggregates are shuffled."""
    columns = [F.col(f"`{name}`") for name in df.columns]
    # xxhash64 skips nulls, so also hash each column's null flag.
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns)).cast(
        "decimal(20, 0)"
    )
    totals = df.groupBy(delivery_key).agg(F.count("*"), F.sum(row_hash)).collect()
    totals.sort(key=lambda row: (row[0] is not None, row[0]))
    return {
        key: f"{key}_{row_count}_{int(hash_sum) % 2**64:016x}"
        for key, row_count, hash_sum in totals
    }


class DeliveryLog:
    """Assigns batch IDs to a job's deliveries and records each one as an empty marker file.

    A delivery keeps its ID as long as it and all earlier deliveries are unchanged. Otherwise it gets a new ID that is
    missing from the job's tables, so it is reprocessed on top of the last delivery that is still valid.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = posixpath.join(folder, "_deliveries")

    def batches(self) -> list[int]:
        """Return the active batch IDs, oldest first. All other batches are superseded and never read again."""
        return [batch_id for batch_id, _ in self._standing()]

    def number(self, fingerprints: Sequence[str]) -> list[int]:
        """Assign a batch ID to each delivery, given all their fingerprints in order (see `compute_fingerprints`)."""
        active_batches = self._standing()
        latest_batch_id = active_batches[-1][0] if active_batches else -1
        for position, fingerprint in enumerate(fingerprints):
            if (
                position == len(active_batches)
                or active_batches[position][1] != fingerprint
            ):
                latest_batch_id += 1
                active_batches[position:] = [(latest_batch_id, fingerprint)]
                files.touch(
                    self._spark,
                    posixpath.join(
                        self._path, f"{latest_batch_id}_{position}_{fingerprint}"
                    ),
                )
        return [batch_id for batch_id, _ in active_batches[: len(fingerprints)]]

    def _standing(self) -> list[tuple[int, str]]:
        markers = (
            marker.split("_", 2) for marker in files.list_names(self._spark, self._path)
        )
        active_batches: list[tuple[int, str]] = []
        for batch_id, position, fingerprint in sorted(
            markers, key=lambda marker: int(marker[0])
        ):
            active_batches[int(position) :] = [(int(batch_id), fingerprint)]
        return active_batches
