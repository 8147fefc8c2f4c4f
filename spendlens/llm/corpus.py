"""Shared helpers for corpus operators: text sanitisation, document keys and result columns.

Unless an operator documents otherwise:

* a null text is treated as an empty string;
* documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text;
* rows with the same ``doc_id`` and ``text`` are duplicates of one document and get the same result;
* other columns pass through unchanged, except that a result column replaces an input column with the same name;
* an empty input gives an empty result with the usual schema.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY_TYPE = "struct<anonymous: boolean, id: long, hash: long>"

ResultColumnsBuilder = Callable[[Column], Mapping[str, Column]]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from a data folder."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string and malformed UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a key that identifies a document and sorts in corpus order, even if ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("id"),
        F.xxhash64(sanitised_text()).alias("hash"),
    )


def fold(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` as a string. Folds match across tables; a null id gives null."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def temp_column_name() -> str:
    """Generate a unique temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), body)[0]


def with_result_columns(
    documents: DataFrame, result: Column, build_columns: ResultColumnsBuilder
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from ``result``, which is computed once per row."""
    temp_col = temp_column_name()
    return (
        documents.withColumn(temp_col, result)
        .withColumns(dict(build_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def join_result_columns(
    documents: DataFrame, results: DataFrame, build_columns: ResultColumnsBuilder
) -> DataFrame:
    """Left-join ``results`` on the document key and add the columns that ``build_columns`` derives from each match.

    ``results`` must have at most one row per document key, stored in ``doc``. The matching row is passed as a struct,
    or null if there is no match.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    result_col = temp_column_name()
    packed = results.select(
        F.col("doc").alias(right_key), F.struct("*").alias(result_col)
    )
    joined = documents.withColumn(left_key, document_key()).join(
        packed, F.col(left_key) == F.col(right_key), "left"
    )
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        left_key, right_key, result_col
    )
