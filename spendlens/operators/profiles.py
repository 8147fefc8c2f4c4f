"""Card profiles: 35 behavioural features computed from each card's enriched payments.

Medians, percentiles and distinct counts are exact, so they depend on all of a card's values. Regular cards have few
payments and are aggregated in a single shuffle. A hot card, such as a pooled wallet, may account for a third of the
table, so its payments are pre-aggregated map-side into value counts that stay distributed across the cluster. Both
paths produce the same statistics, from which `derive_features` computes the remaining features.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.columns import (
    AMOUNT_COL,
    CARD_COL,
    CARD_KEYS,
    DISTINCT_FEATURES,
    FEATURES,
    RATIO_FEATURES,
    STABILITY_FEATURES,
)
from spendlens.functions.arithmetic import (
    array_stddev,
    round_fraction,
    sum_or_zero,
    integer_divide,
)
from spendlens.functions.payments import month_start
from spendlens.operators import distribution
from spendlens.operators.skew import (
    BUSY_ROWS,
    find_hot_keys,
    join_lookup,
    join_null_safe,
    split_by_keys,
    repartition_by_row_count,
)
from spendlens.operators.summaries import VALUE_LIST_COLUMNS, summarise_cards
from spendlens.runtime import checkpoint

PROFILE_INPUT_COLUMNS = (
    AMOUNT_COL,
    *DISTINCT_FEATURES.values(),
    *RATIO_FEATURES.values(),
)


@dataclass(frozen=True)
class CardPayments:
    """Payments laid out for profiling: ordinary cards' shuffled by card, busy cards' left where they were read.

    A step that repeats payments, for periods or cut-offs, belongs after this layout, where it adds to no shuffle.
    """

    ordinary: DataFrame
    busy: DataFrame | None = None
    busy_cards: DataFrame | None = None

    @classmethod
    def of(cls, enriched_df: DataFrame, busy_rows: int = BUSY_ROWS) -> CardPayments:
        """Split payments between regular cards and hot cards, which have more than ``busy_rows`` payments."""
        hot_cards_df = find_hot_keys(enriched_df, [CARD_COL], busy_rows)
        regular_df, hot_df = (
            (enriched_df, None)
            if hot_cards_df is None
            else split_by_keys(enriched_df, hot_cards_df)
        )
        # A regular card's few payments are spread across files, so map-side aggregation would not shrink the shuffle.
        return cls(
            repartition_by_row_count(regular_df, CARD_COL, enriched_df.count()),
            hot_df,
            hot_cards_df,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> CardPayments:
        """Apply a row-wise transformation to both the regular and the hot card payments."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            busy=None if self.busy is None else func(self.busy),
        )

    def join(self, lookup_df: DataFrame) -> CardPayments:
        """Inner join the payments on card to ``lookup_df``, which must have few rows per card."""
        joined = replace(self, ordinary=self.ordinary.join(lookup_df, CARD_COL))
        if self.busy is None:
            return joined
        _, hot_lookup_df = split_by_keys(lookup_df, self.busy_cards)
        return replace(joined, busy=join_lookup(self.busy, hot_lookup_df, [CARD_COL]))

    def profiles(self, keys: Sequence[str]) -> DataFrame:
        """Build profiles grouped by ``keys``, which must include the card and may add a label, period or cutoff."""
        profiles_df = build_profiles_from_summaries(
            summarise_cards(self.ordinary, keys), keys
        )
        if self.busy is None:
            return profiles_df
        return profiles_df.unionByName(
            derive_features(_compute_hot_card_stats(self.busy, keys), keys)
        )


def build_card_profiles(
    enriched_df: DataFrame, keys: Sequence[str] = CARD_KEYS, busy_rows: int = BUSY_ROWS
) -> DataFrame:
    """Compute the 35 features per card and label, or per custom ``keys`` that include the card.

    Amount statistics and ratios ignore nulls, while distinct counts treat null as a value. Payments with a null card
    form their own profile, whose monthly stability features are null.
    """
    return CardPayments.of(
        enriched_df.select(*keys, *PROFILE_INPUT_COLUMNS), busy_rows
    ).profiles(keys)


def compute_ratio_features(enriched_df: DataFrame) -> DataFrame:
    """Compute only the 14 ratio features. Averages are combined map-side, so hot cards need no skew handling."""
    ratio_exprs = (
        F.expr(f"avg(int({flag})) AS {name}") for name, flag in RATIO_FEATURES.items()
    )
    return enriched_df.groupBy(*CARD_KEYS).agg(*ratio_exprs)


def get_profile_schema(enriched_df: DataFrame) -> StructType:
    """Return the schema of the profiles for ``enriched_df`` without computing them."""
    return build_profiles_from_summaries(
        summarise_cards(enriched_df, CARD_KEYS), CARD_KEYS
    ).schema


def build_profiles_from_summaries(
    summaries_df: DataFrame,
    keys: Sequence[str],
    value_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Build profiles from one summary per key. ``value_counts_df`` supplies hot cards' amounts and distinct values."""
    ratio_exprs = (
        F.try_divide(f"{name}_present", f"{name}_known").alias(name)
        for name in RATIO_FEATURES
    )
    cards_df = summaries_df.select("*", *ratio_exprs, *_monthly_variation_exprs())
    if value_counts_df is not None:
        distinct_counts_df = value_counts_df.groupBy(*keys).agg(
            *_distinct_count_exprs()
        )
        return derive_features(
            _join_all(
                keys,
                cards_df,
                distinct_counts_df,
                _compute_amount_stats(value_counts_df, keys),
            ),
            keys,
        )
    amount_count = F.size("amounts").cast("long")
    indices = {
        **get_amount_quantile_indices(amount_count),
        "max_amount": amount_count - 1,
    }
    stats_df = cards_df.select(
        "*",
        amount_count.alias("amount_count"),
        array_stddev(
            F.col("amounts"),
            F.try_divide(F.col("total_amount").cast("double"), amount_count),
        ).alias("std_amount"),
        *(
            F.get("amounts", index.cast("int")).alias(name)
            for name, index in indices.items()
        ),
        *(
            F.size(f"{column}_values").cast("long").alias(name)
            for name, column in DISTINCT_FEATURES.items()
        ),
    )
    return derive_features(stats_df, keys)


def get_amount_quantile_indices(amount_count: Column) -> dict[str, Column]:
    """Return the zero-based indices of the two middle values and the 90th percentile in a card's sorted amounts."""
    return {
        "lower_middle": integer_divide(amount_count - 1, 2),
        "upper_middle": integer_divide(amount_count, 2),
        "p90_amount": round_fraction(amount_count - 1, 0.9),
    }


def derive_features(stats_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the derived features from per-card statistics, and select the keys and all 35 features in order.

    Each coefficient of variation divides by the mean plus one, which keeps it finite for a mean of zero.
    """
    base_formulas = {
        "mean_amount": "try_divide(double(total_amount), amount_count)",
        "median_amount": "(double(lower_middle) + double(upper_middle)) / 2",
        "p90_amount": "double(p90_amount)",
        "std_amount": "coalesce(std_amount, 0)",
        "tx_per_active_day": "tx_count / active_days",
        "avg_monthly_amount": "double(total_amount) / active_months",
        "avg_monthly_tx": "tx_count / active_months",
    }
    cv_formulas = {
        "amount_cv": "try_divide(std_amount, mean_amount + 1)",
        "monthly_amount_cv": "try_divide(std_monthly_amount, avg_monthly_amount + 1)",
        "monthly_tx_cv": "std_monthly_tx / (avg_monthly_tx + 1)",
    }
    for formulas in (base_formulas, cv_formulas):
        stats_df = stats_df.withColumns(
            {name: F.expr(formula) for name, formula in formulas.items()}
        )
    return stats_df.selectExpr(
        *keys,
        *(
            (
                f"if({CARD_COL} IS NULL, NULL, {name}) AS {name}"
                if name in STABILITY_FEATURES
                else name
            )
            for name in FEATURES
        ),
    )


def aggregate_payments_by_facet(
    payments_df: DataFrame, keys: Sequence[str], facets: Collection[str]
) -> DataFrame:
    """Count and sum payments per key and facet in one pass. A facet is ``value`` (amount), ``flags`` or a column."""
    faceted_df = payments_df.withColumns(
        {"value": F.col(AMOUNT_COL), "flags": F.struct(*RATIO_FEATURES.values())}
    )
    return faceted_df.groupingSets(
        [[*keys, facet] for facet in facets], *keys, *facets
    ).agg(
        F.coalesce(*(F.when(F.grouping(facet) == 0, facet) for facet in facets)).alias(
            "facet"
        ),
        F.count("*").alias("copies"),
        F.sum(AMOUNT_COL).alias("total"),
    )


def _compute_hot_card_stats(payments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute statistics from value counts. Only monthly aggregates are collected, so cards can be of any size."""
    value_counts_df = checkpoint(
        aggregate_payments_by_facet(
            payments_df, keys, ["flags", *VALUE_LIST_COLUMNS.values()]
        )
    )
    counts_and_ratios_df = value_counts_df.groupBy(*keys).agg(
        *_distinct_count_exprs(),
        *(
            F.expr(
                f"sum(int(flags.{flag}) * copies) / sum(copies) FILTER (WHERE flags.{flag} IS NOT NULL) AS {name}"
            )
            for name, flag in RATIO_FEATURES.items()
        ),
    )
    monthly_stats_df = (
        value_counts_df.filter("facet = 'transaction_date'")
        .groupBy(*keys, month_start("transaction_date"))
        .agg(F.sum("copies").alias("copies"), sum_or_zero("total").alias("total"))
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("tx_count"),
            F.sum("total").alias("total_amount"),
            F.sort_array(F.collect_list(F.struct("copies", "total"))).alias("months"),
        )
        .select("*", *_monthly_variation_exprs())
    )
    return _join_all(
        keys,
        counts_and_ratios_df,
        monthly_stats_df,
        _compute_amount_stats(value_counts_df, keys),
    )


def _distinct_count_exprs() -> list[Column]:
    return [
        F.expr(f"count_if(facet = '{column}') AS {name}")
        for name, column in DISTINCT_FEATURES.items()
    ]


def _compute_amount_stats(value_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    amounts_df = distribution.build_distribution(
        value_counts_df.filter(F.col("facet") == "value").select(
            *keys, "value", "copies"
        ),
        keys,
    )
    indices = get_amount_quantile_indices(F.col("reached_total"))
    return amounts_df.groupBy(*keys).agg(
        distribution.size().alias("amount_count"),
        distribution.sample_stddev().alias("std_amount"),
        F.max("value").alias("max_amount"),
        *(distribution.value_at(index).alias(name) for name, index in indices.items()),
    )


def _join_all(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left_df, right_df: join_null_safe(left_df, right_df, keys), dfs
    )


def _monthly_variation_exprs() -> list[Column]:
    """Return expressions for the active month count and the standard deviations of monthly totals and counts."""
    active_months = F.size("months").cast("bigint")
    return [
        active_months.alias("active_months"),
        array_stddev(
            F.col("months.total"), F.col("total_amount").cast("double") / active_months
        ).alias("std_monthly_amount"),
        array_stddev(F.col("months.copies"), F.col("tx_count") / active_months).alias(
            "std_monthly_tx"
        ),
    ]
