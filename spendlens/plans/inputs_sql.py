"""DuckDB reference queries for the derived tables that the other ``*_sql`` modules build on."""

from __future__ import annotations

from collections.abc import Sequence

from spendlens.columns import CARD_KEYS, FEATURES

# Merchant category codes (MCCs) classified as commercial.
BUSINESS_MCCS = "('7311', '7372', '5968', '4816', '7399', '5045', '7392')"

PAYMENTS = """
    SELECT *, 0 AS label FROM consumer_transactions
    UNION ALL BY NAME
    SELECT *, 1 AS label FROM business_transactions
"""

ENRICHED_PAYMENTS = f"""
    SELECT p.* EXCLUDE (label), m.merchant_country, m.recurring_capable, p.label,
           hour(transaction_timestamp)::INT AS hour,
           isodow(transaction_date)::INT AS weekday,
           strftime(transaction_date, '%Y-%m') AS month,
           (channel = 'online')::INT AS is_online,
           (channel = 'POS')::INT AS is_pos,
           (country <> 'Kazakhstan')::INT AS is_foreign,
           (p.mcc IN {BUSINESS_MCCS})::INT AS is_business_mcc,
           (p.mcc = '7311')::INT AS is_advertising,
           (p.mcc = '7372')::INT AS is_software,
           (p.mcc = '5968')::INT AS is_subscription_tools,
           (p.mcc = '4816')::INT AS is_cloud_digital,
           (isodow(transaction_date) IN (6, 7))::INT AS is_weekend,
           (hour(transaction_timestamp) BETWEEN 9 AND 17)::INT AS is_workhour,
           (hour(transaction_timestamp) NOT BETWEEN 6 AND 21)::INT AS is_night
    FROM ({PAYMENTS}) p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id
"""

CLEAN_PREDICTIONS = """
    SELECT DISTINCT card_number, model, label, score FROM challenger_predictions
    WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
"""

CLEAN_SCORES = """
    SELECT DISTINCT card_number, run_date, score FROM legacy_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
"""


def build_profiles_sql(payments_sql: str, keys: Sequence[str] = CARD_KEYS) -> str:
    """Build a query that computes the 35 profile features per ``keys`` from a query of enriched payments."""
    key_list = ", ".join(keys)
    join_condition = " AND ".join(
        f"whole.{key} IS NOT DISTINCT FROM by_month.{key}" for key in keys
    )
    return f"""
    WITH paid AS (SELECT *, transaction_amount_kzt AS amount FROM ({payments_sql})),
    whole AS (
        SELECT {key_list},
               count(*) AS tx_count,
               coalesce(sum(amount), 0)::BIGINT AS total_amount,
               avg(amount) AS mean_amount,
               quantile_cont(amount::DOUBLE, 0.5) AS median_amount,
               coalesce(stddev_samp(amount), 0) AS std_amount,
               (list(amount ORDER BY amount NULLS LAST))[(9 * count(amount) - 4) // 10 + 1]::DOUBLE AS p90_amount,
               max(amount) AS max_amount,
               count(DISTINCT [transaction_date]) AS active_days,
               count(DISTINCT [merchant_id]) AS unique_merchants,
               count(DISTINCT [mcc]) AS unique_mcc,
               count(DISTINCT [country]) AS unique_tx_countries,
               count(DISTINCT [merchant_country]) AS unique_merchant_countries,
               avg(is_online) AS online_ratio,
               avg(is_pos) AS pos_ratio,
               avg(tokenized::INT) AS tokenized_ratio,
               avg(is_recurring::INT) AS recurring_ratio,
               avg(recurring_capable::INT) AS recurring_capable_ratio,
               avg(is_foreign) AS foreign_ratio,
               avg(is_business_mcc) AS business_mcc_ratio,
               avg(is_advertising) AS advertising_ratio,
               avg(is_software) AS software_ratio,
               avg(is_subscription_tools) AS subscription_tools_ratio,
               avg(is_cloud_digital) AS cloud_digital_ratio,
               avg(is_weekend) AS weekend_ratio,
               avg(is_workhour) AS workhour_ratio,
               avg(is_night) AS night_ratio,
               tx_count / active_days AS tx_per_active_day,
               std_amount / nullif(mean_amount + 1, 0) AS amount_cv
        FROM paid GROUP BY {key_list}
    ),
    by_month AS (
        SELECT {key_list},
               count(*) AS active_months,
               avg(spent) AS avg_monthly_amount,
               coalesce(stddev_samp(spent), 0) AS std_monthly_amount,
               coalesce(stddev_samp(made), 0) AS std_monthly_tx,
               avg(made) AS avg_monthly_tx,
               std_monthly_amount / nullif(avg_monthly_amount + 1, 0) AS monthly_amount_cv,
               std_monthly_tx / (avg_monthly_tx + 1) AS monthly_tx_cv
        FROM (
            SELECT {key_list}, count(*) AS made, coalesce(sum(amount), 0) AS spent
            FROM paid WHERE card_number IS NOT NULL GROUP BY {key_list}, month
        )
        GROUP BY {key_list}
    )
    SELECT whole.*, by_month.* EXCLUDE ({key_list}) FROM whole LEFT JOIN by_month ON {join_condition}
    """


def unpivot_features_sql(profiles_sql: str, keep: str) -> str:
    """Build a query with one row per profile and feature, holding the ``keep`` columns, ``feature`` and ``value``."""
    value_exprs = ", ".join(f"{feature}::DOUBLE" for feature in FEATURES)
    return f"SELECT {keep}, unnest({list(FEATURES)}) AS feature, unnest([{value_exprs}]) AS value FROM ({profiles_sql})"


CARD_PROFILES = build_profiles_sql(ENRICHED_PAYMENTS)
