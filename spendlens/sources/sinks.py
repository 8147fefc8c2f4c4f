"""Table and report writers. Each writes a Spark output directory that is overwritten on rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.columns import CLASS_NAMES, CONSUMER

# Escape quotes by doubling them and preserve whitespace, so that text round-trips through any CSV reader.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps the percentile columns of a score summary to their JSON output keys.
SUMMARY_KEYS = {
    "p50": "50%",
    "p90": "90%",
    "p95": "95%",
    "p99": "99%",
    "p99_5": "99.5%",
    "p99_9": "99.9%",
}

_REPORT_ROW_LABELS = (*CLASS_NAMES.values(), "accuracy", "macro avg", "weighted avg")
_REPORT_ROW_FORMAT = "%14s %10s%10s%10s%10s"


def read_written_table(df: DataFrame, path: str) -> DataFrame:
    """Read back the Parquet table written from ``df``, preserving the types and positions of partition columns."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads from it."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return read_written_table(df, path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by)
    )
    return read_written_table(df, path)


def write_csv_report(
    report: DataFrame, path: str, order: str, columns: Sequence[str] = ("*",)
) -> None:
    """Write a small report, such as a leaderboard or a top-k list, as a single sorted CSV file."""
    sorted_df = report.repartition(1).sortWithinPartitions(order).select(*columns)
    sorted_df.write.options(**CSV_OPTIONS).csv(path, "overwrite")


def write_csv_lists(df: DataFrame, path: str, list_by: str, order: str) -> None:
    """Write sorted CSV files partitioned by ``list_by``. Partitions may be of any size."""
    writer = df.orderBy(list_by, order).write.options(
        partitionOverwriteMode="static", **CSV_OPTIONS
    )
    writer.partitionBy(list_by).csv(path, "overwrite")


def write_summary_json(
    summary: DataFrame, path: str, group_cols: Sequence[str] = ()
) -> None:
    """Write each row of a score summary as a JSON object of floats, partitioned by ``group_cols``."""
    writer = summary.withColumnsRenamed(SUMMARY_KEYS).write.partitionBy(*group_cols)
    writer.options(partitionOverwriteMode="static", ignoreNullFields=False).json(
        path, "overwrite"
    )


def write_class_report(report: DataFrame, path: str) -> None:
    """Write the best model's five-row classification report as aligned UTF-8 text."""

    def format_metric(metric: str) -> Column:
        return F.when(F.col(metric).isNull(), "").otherwise(
            F.format_string("%.2f", F.bround(metric, 2))
        )

    row_label = F.col("line")
    header = _REPORT_ROW_FORMAT % ("", "precision", "recall", "f1-score", "support")
    prefix = (
        F.when(
            row_label == CLASS_NAMES[CONSUMER],
            F.format_string(f"Best model: %s\n\n{header}\n\n", "model"),
        )
        .when(row_label == "accuracy", "\n")
        .otherwise("")
    )
    row_text = F.format_string(
        _REPORT_ROW_FORMAT,
        row_label,
        *map(format_metric, ("precision", "recall", "f1")),
        "support",
    )
    sorted_df = report.repartition(1).sortWithinPartitions(
        F.array_position(F.lit(list(_REPORT_ROW_LABELS)), row_label)
    )
    sorted_df.select(F.concat(prefix, row_text)).write.mode("overwrite").text(path)
