"""Data quality checks for input problems that would silently distort profiles or labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.columns import AMOUNT_COL, BUSINESS, CARD_COL, CARD_KEYS, CONSUMER
from spendlens.functions.arithmetic import sum_or_zero
from spendlens.functions.payments import (
    DEFAULT_RULES,
    PaymentRules,
    format_year_month,
    month_start,
)
from spendlens.operators.enrichment import MERCHANT_ATTRIBUTES
from spendlens.operators.skew import join_lookup
from spendlens.runtime import checkpoint

STATUS_OK = "ok"
LEAKY_ATTRIBUTES = ("card_tier", "bank_name")


def with_validation_status(
    payments: DataFrame, merchants: DataFrame, rules: PaymentRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``status``: each payment's first failed check, or ``ok``. Refunds and zero amounts are valid."""
    merchant_ids = (
        merchants.select("merchant_id").distinct().withColumn("is_listed", F.lit(True))
    )
    mcc, channel = F.col("mcc"), F.col("channel")
    valid_channels = rules.online_channel, rules.pos_channel, rules.cash_channel
    status = (
        F.when(F.col(CARD_COL).isNull(), "missing_card")
        .when(
            F.col("transaction_timestamp").isNull()
            | F.col("transaction_date").isNull(),
            "missing_time",
        )
        .when(F.col(AMOUNT_COL).isNull(), "missing_amount")
        .when(mcc.isNull() | ~mcc.rlike(r"\A[0-9]{4}\z"), "bad_mcc")
        .when(channel.isNull() | ~channel.isin(*valid_channels), "bad_channel")
        .when(F.col("is_listed").isNull(), "unknown_merchant")
        .otherwise(STATUS_OK)
    )
    return join_lookup(payments, merchant_ids, ["merchant_id"], "left").select(
        *payments.columns, status.alias("status")
    )


def summarise_by_status(validated_payments: DataFrame) -> DataFrame:
    """Count payments and sum their amounts by cohort and validation status."""
    return validated_payments.groupBy("label", "status").agg(
        F.count("*").alias("payments"), sum_or_zero(AMOUNT_COL).alias("total_amount")
    )


def audit_merchant_join_keys(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Report, per merchant id, whether the enrichment join would leave its payments unmatched or duplicate them."""
    payment_counts = payments.groupBy("merchant_id").agg(F.count("*").alias("payments"))
    lookup_counts = merchants.groupBy("merchant_id", *MERCHANT_ATTRIBUTES).agg(
        F.count("merchant_id").alias("listed_rows")
    )
    key_stats = (
        payment_counts.unionByName(lookup_counts, allowMissingColumns=True)
        .groupBy("merchant_id")
        .agg(
            sum_or_zero("payments").alias("payments"),
            sum_or_zero("listed_rows").alias("listed_rows"),
            F.count("listed_rows").alias("variants"),
        )
    )
    listed_rows = F.col("listed_rows")
    status = (
        F.when(listed_rows == 0, "unmatched")
        .when(F.col("variants") > 1, "conflicting")
        .when(listed_rows > 1, "repeated")
        .when(F.col("payments") == 0, "unused")
        .otherwise(STATUS_OK)
    )
    extra_rows = F.col("payments") * F.greatest(listed_rows - 1, F.lit(0))
    return key_stats.select(
        "merchant_id",
        "payments",
        listed_rows,
        extra_rows.alias("extra_rows"),
        status.alias("status"),
    )


def find_cards_in_both_cohorts(payments: DataFrame) -> DataFrame:
    """Return cards with both consumer and business payments, with dates that show whether they switched or overlap."""
    daily_counts = (
        payments.filter(F.col(CARD_COL).isNotNull())
        .groupBy(CARD_COL, F.col("transaction_date").alias("day"))
        .agg(
            F.count_if(F.col("label") == CONSUMER).alias("consumer"),
            F.count_if(F.col("label") == BUSINESS).alias("business"),
        )
    )
    day = F.col("day")
    has_consumer = F.col("consumer") > 0
    has_business = F.col("business") > 0
    card_stats = daily_counts.groupBy(CARD_COL).agg(
        F.sum("consumer").alias("consumer_payments"),
        F.sum("business").alias("business_payments"),
        F.max(F.when(has_consumer, day)).alias("last_consumer_date"),
        F.min(F.when(has_business, day)).alias("first_business_date"),
        F.count(F.when(has_consumer & has_business, day)).alias("shared_days"),
    )
    return card_stats.filter("consumer_payments > 0 AND business_payments > 0")


def audit_label_leakage(
    payments: DataFrame, attributes: Sequence[str] = LEAKY_ATTRIBUTES
) -> DataFrame:
    """Count cards per cohort for each attribute value, and measure how well each attribute alone predicts the label."""
    card_attributes = (
        payments.filter(F.col(CARD_COL).isNotNull())
        .select(*CARD_KEYS, *attributes)
        .distinct()
    )
    value_counts = checkpoint(
        card_attributes.unpivot(list(CARD_KEYS), list(attributes), "attribute", "value")
        .distinct()
        .groupBy("attribute", "value")
        .agg(
            F.count_if(F.col("label") == CONSUMER).alias("consumer_cards"),
            F.count_if(F.col("label") == BUSINESS).alias("business_cards"),
        )
    )
    total_cards = F.col("consumer_cards") + F.col("business_cards")
    attribute_accuracy = value_counts.groupBy("attribute").agg(
        (
            F.sum(F.greatest("consumer_cards", "business_cards")) / F.sum(total_cards)
        ).alias("majority_accuracy")
    )
    shares = value_counts.withColumn(
        "business_share", F.col("business_cards") / total_cards
    )
    return shares.join(F.broadcast(attribute_accuracy), "attribute")


def summarise_late_arrivals(payments: DataFrame) -> DataFrame:
    """Summarise payments received after their booking month, by cohort and booking month."""
    booking_month = month_start("transaction_date")
    is_late = month_start("received_at") > booking_month
    delay_days = F.datediff(F.to_date("received_at"), "transaction_date")
    monthly_stats = (
        payments.filter(F.col("transaction_date").isNotNull())
        .groupBy("label", booking_month.alias("month"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(is_late).alias("late_payments"),
            sum_or_zero(F.when(is_late, F.col(AMOUNT_COL))).alias("late_amount"),
            F.count_distinct(F.when(is_late, F.col(CARD_COL))).alias("restated_cards"),
            F.max(F.when(is_late, delay_days)).alias("max_delay_days"),
        )
    )
    return monthly_stats.withColumn("month", format_year_month("month"))
