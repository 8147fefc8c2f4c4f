"""Staging for the intermediate tables of a multi-step operator, in storage that survives executor loss."""

from __future__ import annotations

import posixpath
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources import files
from spendlens.sources.buckets import BucketSpec

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_WRITE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Per-session stack of the setting's previous values, with one entry for each open workspace.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Workspace:
    """Stages intermediate tables as Parquet. They are deleted on close, so final results must be checkpointed."""

    spark: SparkSession
    folder: str

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` and read it back, truncating its lineage."""
        path = posixpath.join(self.folder, uuid.uuid4().hex)
        df.write.options(**_WRITE_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_bucketed(self, df: DataFrame, bucket_spec: BucketSpec) -> DataFrame:
        """Stage rows already partitioned by ``bucket_spec``, so later steps group by its column without a shuffle."""
        path = posixpath.join(self.folder, uuid.uuid4().hex)
        bucket_spec.write(df, path, **_WRITE_OPTIONS)
        return bucket_spec.read(self.spark, path, df.schema)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Open a workspace in the shared scratch folder.

    While it is open, Spark deletes a step's shuffle files as soon as its table is written, so only one step's shuffle
    data is on disk at a time.
    """
    with _shuffle_cleanup(spark), files.scratch_folder(spark) as folder:
        yield Workspace(spark, folder)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. If workspaces overlap, the last one to close restores the original setting."""
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, _saved_settings[spark].pop())
