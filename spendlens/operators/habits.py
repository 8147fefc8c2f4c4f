"""Per-card payment patterns: recurring charges, commercial streaks and merchant concentration.

Each operator aggregates payments by day, month or merchant before applying a window function, so window partition
size is bounded by the number of those keys rather than by the card's payment volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.columns import AMOUNT_COL, CARD_COL, CARD_KEYS
from spendlens.functions.payments import (
    DEFAULT_RULES,
    PaymentRules,
    format_year_month,
    month_start,
)
from spendlens.operators.profiles import CardPayments
from spendlens.operators.skew import BUSY_ROWS

MONTHLY_GAP_DAYS = (25, 35)
MIN_CHARGES = 3


def find_recurring_series(
    payments: DataFrame,
    gap_days: tuple[int, int] = MONTHLY_GAP_DAYS,
    min_charges: int = MIN_CHARGES,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Find runs of consecutive charge dates, about a month apart, for each card and merchant."""
    key_cols = ["label", CARD_COL, "merchant_id"]
    charges = payments.filter(F.col(AMOUNT_COL) > 0).dropna(
        subset=[*key_cols, "transaction_date"]
    )
    # Only hot cards have many charges per merchant and day, so only their rows are aggregated before the shuffle.
    card_payments = CardPayments.of(
        charges.select(*key_cols, "transaction_date", AMOUNT_COL, "is_recurring"),
        busy_rows,
    )
    subsets = (
        subset
        for subset in (card_payments.ordinary, card_payments.busy)
        if subset is not None
    )
    series = reduce(
        DataFrame.unionByName,
        (_find_date_runs(subset, key_cols, gap_days) for subset in subsets),
    )
    return series.filter(F.col("charge_days") >= min_charges)


def _find_date_runs(
    charges: DataFrame, key_cols: Sequence[str], gap_days: tuple[int, int]
) -> DataFrame:
    daily_charges = charges.groupBy(
        *key_cols, F.col("transaction_date").alias("day")
    ).agg(
        F.sum(AMOUNT_COL).alias("amount"),
        F.sum(F.col("is_recurring").cast("int")).alias("flagged"),
        F.count("is_recurring").alias("known"),
    )
    date_window = Window.partitionBy(*key_cols).orderBy("day")
    continues_run = F.datediff("day", F.lag("day").over(date_window)).between(*gap_days)
    return (
        daily_charges.withColumn(
            "opening", F.when(continues_run, None).otherwise(F.col("day"))
        )
        .withColumn("first_date", F.max("opening").over(date_window))
        .groupBy(*key_cols, "first_date")
        .agg(
            F.max("day").alias("last_date"),
            F.count("*").alias("charge_days"),
            F.sum("amount").alias("total_amount"),
            F.try_divide(F.sum("flagged"), F.sum("known")).alias("flagged_ratio"),
        )
    )


def find_commercial_streaks(
    payments: DataFrame, rules: PaymentRules = DEFAULT_RULES
) -> DataFrame:
    """Count each card's months with commercial spending and find its longest streak. Ties go to the earliest."""
    is_commercial = (F.col(AMOUNT_COL) > 0) & F.col("mcc").isin(*rules.business_mccs)
    monthly_activity = (
        payments.dropna(subset=[CARD_COL, "transaction_date"])
        .groupBy(CARD_COL, month_start("transaction_date").alias("month"))
        .agg((F.count_if(is_commercial) > 0).alias("commercial"))
    )
    # Gaps and islands: subtracting the running count of commercial months gives every month in a streak the same key.
    running_count = F.count_if("commercial").over(
        Window.partitionBy(CARD_COL).orderBy("month")
    )
    streaks = (
        monthly_activity.withColumn(
            "streak", F.add_months("month", -running_count.cast("int"))
        )
        .groupBy(CARD_COL, "streak")
        .agg(
            F.count("*").alias("months"),
            F.count_if("commercial").alias("length"),
            F.min(F.when(F.col("commercial"), F.col("month"))).alias("start"),
        )
    )
    return streaks.groupBy(CARD_COL).agg(
        F.sum("months").alias("active_months"),
        F.sum("length").alias("commercial_months"),
        F.max("length").alias("longest_streak"),
        format_year_month(F.min_by("start", F.struct(-F.col("length"), "start"))).alias(
            "streak_start"
        ),
    )


def compute_merchant_concentration(payments: DataFrame) -> DataFrame:
    """Compute each card's share of spend at its top merchants. ``concentration`` is the Herfindahl index."""
    paid = F.col("paid")
    merchant_spend = (
        payments.filter(
            (F.col(AMOUNT_COL) > 0)
            & F.col(CARD_COL).isNotNull()
            & F.col("merchant_id").isNotNull()
        )
        .groupBy(*CARD_KEYS, "merchant_id")
        .agg(F.sum(AMOUNT_COL).alias("paid"))
    )
    card_totals = merchant_spend.groupBy(*CARD_KEYS).agg(
        F.sum(paid).alias("spend"),
        F.count("*").alias("merchants"),
        F.sum(F.pow(paid, 2)).alias("squares"),
    )
    # Spark also applies the rank filter before the shuffle, so each task emits at most three merchants per card.
    merchant_rank = F.row_number().over(
        Window.partitionBy(*CARD_KEYS).orderBy(paid.desc(), "merchant_id")
    )
    top_merchants = (
        merchant_spend.withColumn("place", merchant_rank)
        .filter("place <= 3")
        .groupBy(*CARD_KEYS)
        .agg(
            F.min_by("merchant_id", "place").alias("top_merchant_id"),
            F.max(paid).alias("top"),
            F.sum(paid).alias("top3"),
        )
    )
    return card_totals.join(top_merchants, list(CARD_KEYS)).selectExpr(
        *CARD_KEYS,
        "spend",
        "merchants",
        "top_merchant_id",
        "top / spend AS top_share",
        "top3 / spend AS top3_share",
        "squares / pow(spend, 2) AS concentration",
    )
