"""Card profiles over calendar periods. Payments with a null transaction date are excluded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.columns import CARD_KEYS
from spendlens.functions.payments import format_year_month, month_start
from spendlens.operators.profiles import CardPayments, build_card_profiles

EARLY_PERIOD = "early"
LATE_PERIOD = "late"
TRAILING_MONTHS = 3


def get_distinct_months(df: DataFrame, column: str) -> list[date]:
    """Return the distinct months in ``column`` as month start dates, in ascending order."""
    months_df = df.select(month_start(column).alias("month")).dropna().distinct()
    return sorted(row.month for row in months_df.collect())


def get_next_month(month: date) -> date:
    """Return the first day of the next month."""
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


def build_trailing_profiles(
    enriched_df: DataFrame,
    months: Sequence[date],
    window_months: int = TRAILING_MONTHS,
    as_received: bool = False,
) -> DataFrame:
    """Build card profiles over a trailing window of ``window_months`` ending in each of ``months`` (month start dates).

    With ``as_received``, each profile includes only the payments received by the end of its month.
    """
    tx_date = F.col("transaction_date")
    if months:
        start_date = F.add_months(F.lit(min(months)), 1 - window_months)
        enriched_df = enriched_df.filter(
            (tx_date >= start_date) & (tx_date < get_next_month(max(months)))
        )

    def explode_by_as_of_month(payments_df: DataFrame) -> DataFrame:
        as_of_months = F.array(
            *(
                F.add_months(month_start(tx_date), offset)
                for offset in range(window_months)
            )
        )
        is_available = (
            month_start("received_at") <= F.col("as_of_month")
            if as_received
            else F.lit(True)
        )
        exploded_df = payments_df.withColumn("as_of_month", F.explode(as_of_months))
        return exploded_df.filter(F.col("as_of_month").isin(*months) & is_available)

    profiles_df = (
        CardPayments.of(enriched_df)
        .transform(explode_by_as_of_month)
        .profiles(["as_of_month", *CARD_KEYS])
    )
    return profiles_df.withColumn("as_of_month", format_year_month("as_of_month"))


def build_early_and_late_profiles(
    enriched_df: DataFrame, split_date: date
) -> DataFrame:
    """Build card profiles per ``period``: early (before ``split_date``) and late (on or after it)."""
    tx_date = F.col("transaction_date")
    period_df = enriched_df.filter(tx_date.isNotNull()).withColumn(
        "period", F.when(tx_date < split_date, EARLY_PERIOD).otherwise(LATE_PERIOD)
    )
    return build_card_profiles(period_df, ["period", *CARD_KEYS])
