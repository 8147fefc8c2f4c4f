"""Readers for the input tables. Each table is a Parquet file or a directory of Parquet files."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.columns import BUSINESS, CONSUMER
from spendlens.sources import files, schemas

PAYMENT_TABLES = {CONSUMER: "consumer_transactions", BUSINESS: "business_transactions"}
BOTH_COHORTS = (CONSUMER, BUSINESS)
FILES_PER_BATCH = 10_000


def read_table(
    spark: SparkSession, path: str, schema: StructType, strict: bool = False
) -> DataFrame:
    """Read a table and validate it against ``schema``, keeping any extra columns."""
    df = spark.read.parquet(path)
    schemas.require_schema(df, schema, path, strict)
    return df


def union_cohorts(cohorts: Mapping[int, DataFrame]) -> DataFrame:
    """Union the cohorts' payments without deduplicating, adding the cohort as a ``label`` column."""
    labelled_dfs = [
        payments.withColumn("label", F.lit(label))
        for label, payments in cohorts.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def read_payments(
    spark: SparkSession,
    paths: Mapping[int, str],
    context: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Read and union one payment table per label. ``context`` lists the optional columns the caller requires."""
    schema = StructType(
        [*schemas.PAYMENT_FACTS, *(schemas.PAYMENT_CONTEXT[name] for name in context)]
    )
    return union_cohorts(
        {
            label: read_table(spark, path, schema, strict)
            for label, path in paths.items()
        }
    )


def read_merchants(spark: SparkSession, path: str) -> DataFrame:
    """Read merchant IDs and the two attributes used to enrich payments."""
    return read_table(spark, path, schemas.MERCHANTS).select(*schemas.MERCHANTS.names)


def stream_table(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream after validating the schema of any existing files.

    Without validation, the stream would silently read a missing column as nulls.
    """
    try:
        read_table(spark, path, schema, strict=True)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in ``data_dir``, each stored as ``NAME.parquet``."""

    spark: SparkSession
    data_dir: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return posixpath.join(self.data_dir, f"{table_name}.parquet")

    def profile_inputs(self) -> tuple[str, str, str]:
        """Return the paths of the consumer payments, business payments and merchants tables."""
        return (
            self.path(PAYMENT_TABLES[CONSUMER]),
            self.path(PAYMENT_TABLES[BUSINESS]),
            self.path("merchants"),
        )

    def payments(
        self,
        cohorts: Sequence[int] = BOTH_COHORTS,
        context: Sequence[str] = (),
        strict: bool = False,
    ) -> DataFrame:
        """Read the payments of the given cohorts, adding a ``label`` column."""
        paths = {label: self.path(PAYMENT_TABLES[label]) for label in cohorts}
        return read_payments(self.spark, paths, context, strict)

    def merchants(self) -> DataFrame:
        """Read the merchants table, which may contain duplicate IDs."""
        return read_merchants(self.spark, self.path("merchants"))

    def predictions(self) -> DataFrame:
        """Read the labelled scores submitted by challenger models for evaluation."""
        return self._declared("challenger_predictions", schemas.PREDICTIONS)

    def scores(self, path: str | None = None) -> DataFrame:
        """Read consumer scores per run from ``path``, defaulting to the ``legacy_scores`` table."""
        return read_table(
            self.spark, path or self.path("legacy_scores"), schemas.SCORES
        ).select(*schemas.SCORES.names)

    def outcomes(self) -> DataFrame:
        """Read the offers made to cardholders and their conversion outcomes."""
        return self._declared("outreach_outcomes", schemas.OUTCOMES)

    def payment_stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read both cohorts' payments as a single stream."""
        return union_cohorts(
            {
                label: stream_table(
                    self.spark, self.path(table_name), schemas.PAYMENTS, files_per_batch
                )
                for label, table_name in PAYMENT_TABLES.items()
            }
        )

    def landed_payments(self) -> int:
        """Count both cohorts' payments landed so far. Reads only Parquet footers and allows empty directories."""
        return (
            self.spark.read.schema(schemas.PAYMENTS)
            .parquet(*map(self.path, PAYMENT_TABLES.values()))
            .count()
        )

    def score_stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read consumer scores as a stream."""
        return stream_table(
            self.spark, self.path("legacy_scores"), schemas.SCORES, files_per_batch
        )

    def _declared(self, table_name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(table_name), schema).select(
            *schema.names
        )
