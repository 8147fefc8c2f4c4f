"""Helpers for running a streaming query over the available files, resuming from its checkpoint."""

from __future__ import annotations

import math
import posixpath
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spendlens.sources.batches import UpsertTable

# An aggregation that retains every row holds one copy of its rows in a scan task and three copies in a stateful task.
ROWS_PER_SCAN_TASK = 500_000
ROWS_PER_STATE_TASK = 1_000_000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_settings_lock = threading.Lock()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Process all new files, checkpointing progress under ``folder``.

    State is never evicted, because payments must be counted however late they arrive. Unless the session
    configures a state store provider, the query therefore uses RocksDB to keep state on disk rather than on the heap.
    """
    writer = writer.option(
        "checkpointLocation", posixpath.join(folder, "progress")
    ).trigger(availableNow=True)
    with _settings_lock:
        configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER
        )
        try:
            query = writer.start()
        finally:
            if configured_provider is None:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily increase the scan and state partition counts as needed for a stream to retain ``rows`` rows.

    A stream resumed from a checkpoint keeps its original number of state partitions.
    """
    scan_key = "spark.sql.files.minPartitionNum"
    state_key = "spark.sql.shuffle.partitions"
    required = {
        scan_key: math.ceil(rows / ROWS_PER_SCAN_TASK),
        state_key: math.ceil(rows / ROWS_PER_STATE_TASK),
    }
    with _settings_lock:
        current = {
            scan_key: spark.conf.get(scan_key, None)
            or spark.sparkContext.defaultParallelism,
            state_key: spark.conf.get(state_key),
        }
        original_conf = {
            key: spark.conf.get(key, None)
            for key in required
            if required[key] > int(current[key])
        }
        for key in original_conf:
            spark.conf.set(key, required[key])
    try:
        yield
    finally:
        for key, original_value in original_conf.items():
            if original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def upsert_streaming_aggregate(
    agg_df: DataFrame, keys: list[str], folder: str, table_name: str
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table and return that table."""
    spark = agg_df.sparkSession
    table = UpsertTable(spark, posixpath.join(folder, table_name), agg_df.schema, keys)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_id, batch_df)
    )
    run_available_now(spark, writer, folder)
    return table.read()
