"""Running totals and ranks within groups that are too large for one task.

A plain window sends a whole group, such as all scores of one model, to a single task. Here the rows are
range-partitioned by group and sort order, the window runs within each partition, and the totals of preceding
partitions are added as offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.skew import join_null_safe
from spendlens.runtime import checkpoint

_PARTITION_ID_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running total within the group as ``NAME`` and its group total as ``NAME_total``.

    Nulls count as 0. Rows that tie on ``order_cols`` share a partition, so aggregate or break large ties first.
    """
    # Range boundaries are resampled on every evaluation; checkpoint so both branches below see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _PARTITION_ID_COLUMN, F.spark_partition_id()
        )
    )
    increments = partitioned.withColumns(
        {
            f"_step_{name}": F.coalesce(measure, F.lit(0))
            for name, measure in measures.items()
        }
    )

    local_window = Window.partitionBy(_PARTITION_ID_COLUMN, *group_cols).orderBy(
        *order_cols
    )
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {
        name: F.sum(f"_step_{name}").over(running_window) for name in measures
    }
    local_sums |= {
        f"{name}_total": F.sum(f"_step_{name}").over(full_window) for name in measures
    }
    result = increments.withColumns(local_sums)

    if partitioned.rdd.getNumPartitions() > 1:
        offsets = F.broadcast(
            _compute_partition_offsets(increments, group_cols, list(measures))
        )
        global_sums = {
            name: F.expr(f"`{name}` + coalesce(`_earlier_{name}`, 0)")
            for name in measures
        }
        global_sums |= {
            f"{name}_total": F.coalesce(f"_whole_{name}", f"{name}_total")
            for name in measures
        }
        result = join_null_safe(
            result, offsets, [_PARTITION_ID_COLUMN, *group_cols], "left"
        ).withColumns(global_sums)
    return result.select(
        *(column for column in df.columns if column not in local_sums), *local_sums
    )


def _compute_partition_offsets(
    increments: DataFrame, group_cols: Sequence[str], measure_names: Sequence[str]
) -> DataFrame:
    """For groups that span partitions, compute each partition's sum over preceding partitions and the group total.

    Only the first and last group in a partition can cross its boundaries, so there are at most two rows per partition.
    """
    partition_sums = increments.groupBy(_PARTITION_ID_COLUMN, *group_cols).agg(
        *(F.sum(f"_step_{name}").alias(name) for name in measure_names)
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_PARTITION_ID_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_sums.select(
        _PARTITION_ID_COLUMN,
        *group_cols,
        F.count("*").over(full_window).alias("_pieces"),
        *(
            F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in measure_names
        ),
        *(
            F.sum(name).over(full_window).alias(f"_whole_{name}")
            for name in measure_names
        ),
    )
    return offsets.filter("_pieces > 1").drop("_pieces")


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add the 1-based row number within each group as ``rank`` and the group size as ``rank_total``."""
    return with_running_totals(df, group_cols, order_cols, {"rank": F.lit(1)})
