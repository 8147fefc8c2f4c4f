"""Column expressions for a payment's time, channel, location and merchant category."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PaymentRules:
    """Issuer-specific values used to classify payments. Strings must match exactly, and hour ranges are inclusive."""

    home_country: str = "Kazakhstan"
    online_channel: str = "online"
    pos_channel: str = "POS"
    cash_channel: str = "ATM"
    # Merchant category codes that indicate commercial spending; the first four also have their own flags.
    business_mccs: tuple[str, ...] = (
        "7311",
        "7372",
        "5968",
        "4816",
        "7399",
        "5045",
        "7392",
    )
    advertising_mcc: str = "7311"
    software_mcc: str = "7372"
    subscription_tools_mcc: str = "5968"
    cloud_digital_mcc: str = "4816"
    weekend_days: tuple[int, ...] = (6, 7)
    work_hours: tuple[int, int] = (9, 17)
    day_hours: tuple[int, int] = (6, 21)


DEFAULT_RULES = PaymentRules()


def month_start(date_col: Column | str) -> Column:
    """Truncate to the first day of the month, which is a cheaper grouping key than a formatted string."""
    return F.trunc(F.to_date(date_col), "month")


def format_year_month(date_col: Column | str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.date_format(month_start(date_col), "yyyy-MM")


def calendar_columns() -> dict[str, Column]:
    """Return the payment's hour as recorded, and the weekday (Monday is 1) and month of its booking date."""
    return {
        "hour": F.hour("transaction_timestamp"),
        "weekday": F.weekday("transaction_date") + 1,
        "month": format_year_month("transaction_date"),
    }


def flag_columns(rules: PaymentRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return 0/1 flags derived from a payment and its calendar columns. A flag is null if its input is null."""
    channel = F.col("channel")
    mcc = F.col("mcc")
    hour = F.col("hour")
    conditions = {
        "is_online": channel == rules.online_channel,
        "is_pos": channel == rules.pos_channel,
        "is_foreign": F.col("country") != rules.home_country,
        "is_business_mcc": mcc.isin(*rules.business_mccs),
        "is_advertising": mcc == rules.advertising_mcc,
        "is_software": mcc == rules.software_mcc,
        "is_subscription_tools": mcc == rules.subscription_tools_mcc,
        "is_cloud_digital": mcc == rules.cloud_digital_mcc,
        "is_weekend": F.col("weekday").isin(*rules.weekend_days),
        "is_workhour": hour.between(*rules.work_hours),
        "is_night": ~hour.between(*rules.day_hours),
    }
    return {name: condition.cast("int") for name, condition in conditions.items()}


def digital_usage_flags(rules: PaymentRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the three flags used to compare cohorts, keyed by the name of the corresponding ratio feature."""
    return {
        "online_ratio": (F.col("channel") == rules.online_channel).cast("int"),
        "recurring_ratio": F.col("is_recurring").cast("int"),
        "tokenized_ratio": F.col("tokenized").cast("int"),
    }


def digital_usage_counts(rules: PaymentRules = DEFAULT_RULES) -> list[Column]:
    """Return aggregates counting each digital usage flag's true and non-null values. Unlike ratios, these can be summed."""
    return [
        count_expr
        for name, flag in digital_usage_flags(rules).items()
        for count_expr in (
            F.sum(flag).alias(f"{name}_present"),
            F.count(flag).alias(f"{name}_known"),
        )
    ]


def digital_usage_ratios() -> list[Column]:
    """Return aggregates that compute each digital usage ratio from the output of `digital_usage_counts`."""
    return [
        F.try_divide(F.sum(f"{name}_present"), F.sum(f"{name}_known")).alias(name)
        for name in digital_usage_flags()
    ]
