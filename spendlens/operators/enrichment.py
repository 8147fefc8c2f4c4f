"""Enrich raw payments for building profiles. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.columns import AMOUNT_COL, CARD_KEYS
from spendlens.functions.arithmetic import sum_or_zero
from spendlens.functions.payments import (
    DEFAULT_RULES,
    PaymentRules,
    calendar_columns,
    flag_columns,
    format_year_month,
    month_start,
)
from spendlens.operators.skew import join_lookup

MERCHANT_ATTRIBUTES = ("merchant_country", "recurring_capable")


def join_merchants(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Left join merchant attributes onto labelled payments, leaving nulls for unmatched merchants.

    Duplicate merchant rows duplicate the matching payments. An attribute whose name collides with a payment column
    gets the suffix ``_merchant``.
    """
    aliases = {
        name: f"{name}_merchant" if name in payments.columns else name
        for name in MERCHANT_ATTRIBUTES
    }
    attributes = merchants.select("merchant_id", *aliases).withColumnsRenamed(aliases)
    payment_cols = [column for column in payments.columns if column != "label"]
    return join_lookup(payments, attributes, ["merchant_id"], "left").select(
        *payment_cols, *aliases.values(), "label"
    )


def enrich_payments(
    payments: DataFrame, merchants: DataFrame, rules: PaymentRules = DEFAULT_RULES
) -> DataFrame:
    """Add merchant attributes, calendar columns, and the channel, country, category and timing flags."""
    return (
        join_merchants(payments, merchants)
        .withColumns(calendar_columns())
        .withColumns(flag_columns(rules))
    )


def aggregate_monthly_activity(enriched: DataFrame) -> DataFrame:
    """Count payments and sum their amounts per card and booking month. Months with no payments have no row."""
    monthly_totals = enriched.groupBy(
        *CARD_KEYS, month_start("transaction_date").alias("month")
    ).agg(
        F.count("*").alias("monthly_tx_count"),
        sum_or_zero(AMOUNT_COL).alias("monthly_total_amount"),
    )
    return monthly_totals.withColumn("month", format_year_month("month"))
