"""Card summaries: mergeable partial aggregates of a card's payments, from which its profile can be built.

A summary holds sums, monthly counts and totals, the sorted amounts and the distinct values. A hot card's amounts and
distinct values would not fit in one row, so its summary is flagged ``tallied`` and they are stored as value counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.columns import AMOUNT_COL, DISTINCT_FEATURES, RATIO_FEATURES
from spendlens.functions.arithmetic import array_sum, sum_or_zero
from spendlens.functions.payments import month_start

# Maps each value list column of a summary to the value count facet that replaces it for hot cards.
VALUE_LIST_COLUMNS = {
    "amounts": "value",
    **{f"{column}_values": column for column in DISTINCT_FEATURES.values()},
}
SUM_COLUMNS = (
    "tx_count",
    "total_amount",
    *(f"{name}_{suffix}" for name in RATIO_FEATURES for suffix in ("present", "known")),
)

_NULL_MONTH_SENTINEL = -(2**31)


def summarise_cards(payments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one summary per key. Each card's payments are collected into an array, so hot cards must be excluded."""
    payment_struct = F.struct(
        _month_key_expr(), AMOUNT_COL, *DISTINCT_FEATURES.values()
    )
    cards_df = payments_df.groupBy(*keys).agg(
        *_sum_exprs(),
        F.count(AMOUNT_COL).cast("int").alias("amount_count"),
        F.collect_list(payment_struct).alias("payments"),
    )
    payment_count = F.size("payments")
    amounts = F.col(f"payments.{AMOUNT_COL}")
    entry_arrays = F.array_repeat(F.lit(1.0), payment_count).alias(
        "copies"
    ), amounts.cast("array<double>").alias("total")
    summaries_df = cards_df.select(
        *keys,
        *SUM_COLUMNS,
        F.arrays_zip(F.col("payments.month").alias("month"), *entry_arrays).alias(
            "months"
        ),
        F.slice(
            F.sort_array(amounts),
            payment_count - F.col("amount_count") + 1,
            payment_count,
        ).alias("amounts"),
        *(
            F.array_distinct(f"payments.{column}").alias(f"{column}_values")
            for column in DISTINCT_FEATURES.values()
        ),
        F.lit(False).alias("tallied"),
    )
    return _merge_monthly_entries(summaries_df)


def summarise_hot_cards(payments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one summary per key and month with empty value lists. Map-side aggregation handles cards of any size."""
    monthly_df = payments_df.groupBy(*keys, _month_key_expr()).agg(*_sum_exprs())
    month_entry = F.expr(
        "struct(month, double(tx_count) AS copies, double(total_amount) AS total)"
    )
    empty_lists = (F.array().alias(name) for name in VALUE_LIST_COLUMNS)
    return monthly_df.select(
        *keys,
        *SUM_COLUMNS,
        F.array(month_entry).alias("months"),
        *empty_lists,
        F.lit(True).alias("tallied"),
    )


def merge_summaries(
    summaries_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial summaries into one per key, also computing any ``extra_aggs``."""
    merged_df = summaries_df.groupBy(*keys).agg(
        *(
            F.sum(name).cast(summaries_df.schema[name].dataType).alias(name)
            for name in SUM_COLUMNS
        ),
        *(
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("months", *VALUE_LIST_COLUMNS)
        ),
        F.bool_or("tallied").alias("tallied"),
        *extra_aggs,
    )
    merged_lists = {
        name: F.sort_array(name) if name == "amounts" else F.array_distinct(name)
        for name in VALUE_LIST_COLUMNS
    }
    output_lists = {
        name: F.when(F.col("tallied"), F.array()).otherwise(values)
        for name, values in merged_lists.items()
    }
    return _merge_monthly_entries(merged_df.withColumns(output_lists))


def explode_to_value_counts(summaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the value lists into value count rows with ``copies`` = 1, for cards that have just become hot."""
    facet_dfs = (
        summaries_df.select(
            *keys,
            F.explode(name).alias(facet),
            F.lit(facet).alias("facet"),
            F.lit(1).alias("copies"),
        )
        for name, facet in VALUE_LIST_COLUMNS.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), facet_dfs
    )


def _sum_exprs() -> list[Column]:
    flag_exprs = (
        F.expr(formula)
        for name, flag in RATIO_FEATURES.items()
        for formula in (
            f"sum(int({flag})) AS {name}_present",
            f"count({flag}) AS {name}_known",
        )
    )
    return [
        F.count("*").alias("tx_count"),
        sum_or_zero(AMOUNT_COL).alias("total_amount"),
        *flag_exprs,
    ]


def _month_key_expr() -> Column:
    return F.coalesce(
        F.unix_date(month_start("transaction_date")), F.lit(_NULL_MONTH_SENTINEL)
    ).alias("month")


def _merge_monthly_entries(summaries_df: DataFrame) -> DataFrame:
    """Reduce ``months`` to one entry per month by sorting it once and summing each month's contiguous slice."""
    sorted_df = summaries_df.withColumn("months", F.sort_array("months"))
    start_positions = F.transform(
        F.array_distinct("months.month"),
        lambda month: F.array_position("months.month", month),
    )
    with_boundaries_df = sorted_df.withColumn(
        "borders",
        F.array_append(start_positions.cast("array<int>"), F.size("months") + 1),
    )
    boundaries = F.col("borders")

    def slice_month(end: Column, index: Column) -> Column:
        return F.slice("months", boundaries[index], end - boundaries[index])

    def sum_entries(entries: Column) -> Column:
        sums = (array_sum(entries[name]).alias(name) for name in ("copies", "total"))
        return F.struct(entries[0]["month"].alias("month"), *sums)

    merged_months = F.transform(
        F.transform(F.slice(boundaries, 2, F.size(boundaries)), slice_month),
        sum_entries,
    )
    return with_boundaries_df.withColumn("months", merged_months).drop("borders")
