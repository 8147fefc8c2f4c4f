"""Payment-level comparisons of the consumer and known-business cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.columns import AMOUNT_COL, BUSINESS, CARD_COL, CONSUMER, SEGMENT_NAMES
from spendlens.functions.arithmetic import sum_or_zero
from spendlens.functions.payments import (
    DEFAULT_RULES,
    PaymentRules,
    calendar_columns,
    digital_usage_ratios,
    digital_usage_counts,
    format_year_month,
    month_start,
)
from spendlens.operators import distribution
from spendlens.operators.skew import join_null_safe
from spendlens.runtime import checkpoint

ROLLUP_LEVELS = {
    "cohort": ("label",),
    "bank": ("label", "bank_name"),
    "month": ("label", "month"),
    "bank_month": ("label", "bank_name", "month"),
}


def segment_name() -> Column:
    """Return the cohort's display name for reports."""
    name = F.when(F.col("label") == CONSUMER, SEGMENT_NAMES[CONSUMER]).otherwise(
        SEGMENT_NAMES[BUSINESS]
    )
    return name.alias("segment")


def summarise_cohorts(
    payments: DataFrame, rules: PaymentRules = DEFAULT_RULES
) -> DataFrame:
    """Return each cohort's card and payment counts, mean and median amount, and digital usage ratios."""
    amounts = distribution.build_bucketed_distribution(
        checkpoint(_count_by_amount(payments, ["label"], rules)), ["label"], [0.5]
    )
    metrics = _compute_cohort_metrics(
        payments.select("label", CARD_COL), amounts, ["label"]
    )
    return metrics.select(segment_name(), "*").drop("label")


def rollup_by_bank_and_month(
    payments: DataFrame, rules: PaymentRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the `summarise_cohorts` metrics by bank, by month, by both and overall.

    ``level`` distinguishes a subtotal from a null bank or month. Payments are pre-aggregated at the finest grain, and
    only the aggregated rows are replicated for the other levels.
    """
    grain = ROLLUP_LEVELS["bank_month"]
    group_cols = ["level", *grain]
    grouping_sets = [
        F.struct(
            F.lit(level).alias("level"),
            *(F.when(F.lit(key in level_keys), F.col(key)).alias(key) for key in grain),
        )
        for level, level_keys in ROLLUP_LEVELS.items()
    ]

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        return df.select(F.inline(F.array(*grouping_sets)), *df.drop(*grain).columns)

    payments = payments.withColumn("month", month_start("transaction_date"))
    amount_counts = checkpoint(_count_by_amount(payments, grain, rules))
    amounts = distribution.build_bucketed_distribution(
        expand_grouping_sets(amount_counts), group_cols, [0.5]
    )
    # Repartition by card so that cards can be deduplicated at every level without another shuffle.
    cards = expand_grouping_sets(
        payments.select(*grain, CARD_COL).distinct().repartition(CARD_COL)
    )
    return _compute_cohort_metrics(cards, amounts, group_cols).withColumn(
        "month", format_year_month("month")
    )


def _count_by_amount(
    payments: DataFrame, group_cols: Sequence[str], rules: PaymentRules
) -> DataFrame:
    by_amount = payments.groupBy(*group_cols, F.col(AMOUNT_COL).alias("value"))
    return by_amount.agg(F.count("*").alias("copies"), *digital_usage_counts(rules))


def _compute_cohort_metrics(
    cards: DataFrame, amounts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    card_counts = cards.groupBy(*group_cols).agg(
        F.count_distinct(CARD_COL).alias("cards")
    )
    payment_stats = amounts.groupBy(*group_cols).agg(
        F.sum("copies").alias("transactions"),
        distribution.mean().alias("mean_amount_kzt"),
        distribution.median().alias("median_amount_kzt"),
        *digital_usage_ratios(),
    )
    return join_null_safe(card_counts, payment_stats, group_cols)


def compute_mcc_lift(
    payments: DataFrame, rules: PaymentRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each merchant category's lift: its share of business payments over its share of consumer payments."""
    cohorts = {"consumer": CONSUMER, "business": BUSINESS}
    mcc_counts = checkpoint(
        payments.filter(F.col("mcc").isNotNull())
        .groupBy("mcc")
        .agg(
            *(
                F.count_if(F.col("label") == label).alias(f"{name}_payments")
                for name, label in cohorts.items()
            )
        )
    )
    totals = mcc_counts.agg(
        *(sum_or_zero(f"{name}_payments").alias(name) for name in cohorts)
    ).first()
    shares = {
        f"{name}_share": F.try_divide(f"{name}_payments", F.lit(totals[name]))
        for name in cohorts
    }
    return mcc_counts.withColumns(shares).withColumns(
        {
            "lift": F.try_divide("business_share", "consumer_share"),
            "is_business_mcc": F.col("mcc").isin(*rules.business_mccs).cast("int"),
        }
    )


def count_by_hour_of_week(payments: DataFrame) -> DataFrame:
    """Count each cohort's payments in each of the week's 168 hours, including hours with no payments."""
    keys = ["label", "weekday", "hour"]
    payment_hours = (
        payments.withColumns(calendar_columns())
        .dropna(subset=keys)
        .select(*keys, AMOUNT_COL, F.lit(1).alias("paid"))
    )
    hour_spine = payments.sparkSession.range(2 * 7 * 24, numPartitions=1).selectExpr(
        "int(id div 168) AS label",
        "int(id div 24 % 7 + 1) AS weekday",
        "int(id % 24) AS hour",
    )
    hourly_stats = (
        payment_hours.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("paid").alias("payments"),
            sum_or_zero(AMOUNT_COL).alias("total_amount"),
        )
    )
    return hourly_stats.withColumn(
        "share",
        F.try_divide("payments", F.sum("payments").over(Window.partitionBy("label"))),
    )


def summarise_foreign_corridors(
    enriched: DataFrame, rules: PaymentRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise payments made abroad or to a foreign merchant, by cohort, payment country and merchant country."""
    is_foreign = (F.col("country") != rules.home_country) | (
        F.col("merchant_country") != rules.home_country
    )
    return (
        enriched.filter(is_foreign)
        .groupBy("label", "country", "merchant_country")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct(CARD_COL).alias("cards"),
            sum_or_zero(AMOUNT_COL).alias("total_amount"),
            sum_or_zero(F.when(F.col("is_business_mcc") == 1, F.col(AMOUNT_COL))).alias(
                "commercial_amount"
            ),
            F.avg("is_online").alias("online_ratio"),
        )
    )
