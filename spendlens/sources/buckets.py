"""Parquet folders bucketed by a column, so that Spark can group and join on it without a shuffle.

Spark only supports bucketing through its catalog. A folder is registered as an external table just long enough to
write it or plan its scan; the files do not depend on the catalog entry.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendlens.sources import files

_BUCKET_MARKER_PREFIX = "_buckets-"


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` hash buckets on ``column``, with each file sorted by that column."""

    column: str
    count: int

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        folder: str,
        column: str,
        num_buckets: int | None = None,
    ) -> BucketSpec:
        """Load the spec of ``folder``, or initialize it with ``num_buckets`` (default: one per shuffle partition)."""
        for name in files.list_names(spark, folder):
            if name.startswith(_BUCKET_MARKER_PREFIX):
                return cls(column, int(name.removeprefix(_BUCKET_MARKER_PREFIX)))
        num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = min(
            num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        files.touch(
            spark, posixpath.join(folder, f"{_BUCKET_MARKER_PREFIX}{num_buckets}")
        )
        return cls(column, num_buckets)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, self.column)

    def write(
        self, partitioned_df: DataFrame, path: str, mode: str = "append", **options: str
    ) -> None:
        """Write a DataFrame that already has one partition per bucket, producing one new file per bucket."""
        # Use insertInto because saveAsTable would replace the folder's files regardless of the save mode.
        with self._registered(
            partitioned_df.sparkSession, path, partitioned_df.schema, options
        ) as table_name:
            partitioned_df.write.mode(mode).insertInto(table_name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the files currently under ``path``, which is a folder or a glob pattern of folders."""
        with self._registered(spark, path, schema, {}) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _registered(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        options: dict[str, str],
    ) -> Iterator[str]:
        table_name, options = f"spendlens_{uuid.uuid4().hex}", {
            **options,
            "path": files.qualify_path(spark, path),
        }
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"OPTIONS ({', '.join(f'{_quote_sql_string(key)} = {_quote_sql_string(value)}' for key, value in options.items())}) "
            f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.count} BUCKETS"
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
