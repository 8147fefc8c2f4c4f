"""Rebuild profiles from deduplicated inputs and diff them against the stored profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spendlens.columns import CARD_KEYS, FEATURES
from spendlens.operators.enrichment import MERCHANT_ATTRIBUTES, enrich_payments
from spendlens.operators.profiles import CardPayments
from spendlens.operators.skew import BUSY_ROWS, join_null_safe

# A non-integer feature counts as changed if abs(new - old) exceeds TOLERANCE * max(abs(old), 1).
TOLERANCE = 1e-6


def deduplicate_merchants(merchants_df: DataFrame) -> DataFrame:
    """Return one row per merchant ID. Each attribute keeps its non-null value, or is null if the values conflict."""
    attribute_exprs = (
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in MERCHANT_ATTRIBUTES
    )
    return merchants_df.groupBy("merchant_id").agg(*attribute_exprs)


def build_deduplicated_profiles(
    payments_df: DataFrame, merchants_df: DataFrame, busy_rows: int = BUSY_ROWS
) -> DataFrame:
    """Build profiles from deduplicated payments and merchants. Payment deduplication reuses the shuffle by card."""
    deduplicated_merchants_df = deduplicate_merchants(merchants_df)
    card_payments = CardPayments.of(payments_df, busy_rows)
    return card_payments.transform(
        lambda df: enrich_payments(df.distinct(), deduplicated_merchants_df)
    ).profiles(CARD_KEYS)


def diff_features(stored_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Return one row per card, label and ``feature`` whose ``new_value`` differs from its ``old_value``."""

    def build_diff_expr(feature: str) -> Column:
        old = F.col("old")[feature]
        new = F.col("new")[feature]
        is_integral = isinstance(stored_df.schema[feature].dataType, IntegralType)
        has_changed = (
            old != new
            if is_integral
            else F.abs(new - old) > TOLERANCE * F.greatest(F.abs(old), F.lit(1))
        )
        value_cols = old.cast("double").alias("old_value"), new.cast("double").alias(
            "new_value"
        )
        return F.when(
            F.coalesce(has_changed, ~old.eqNullSafe(new)),
            F.struct(F.lit(feature).alias("feature"), *value_cols),
        )

    comparison_df = stored_df.select(*CARD_KEYS, F.struct(*FEATURES).alias("old"))
    comparison_df = join_null_safe(
        comparison_df,
        restated_df.select(*CARD_KEYS, F.struct(*FEATURES).alias("new")),
        CARD_KEYS,
    )
    return comparison_df.select(
        *CARD_KEYS, F.inline(F.array_compact(F.array(*map(build_diff_expr, FEATURES))))
    )
