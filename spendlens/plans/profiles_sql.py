"""DuckDB reference queries for the profile jobs."""

from spendlens.plans.inputs_sql import (
    CARD_PROFILES,
    ENRICHED_PAYMENTS,
    PAYMENTS,
    build_profiles_sql,
)

TRANSACTION_ENRICHMENT = ENRICHED_PAYMENTS

CARD_FEATURE_TABLE = CARD_PROFILES

MONTHLY_CARD_ACTIVITY = f"""
    SELECT card_number, label, month, count(*) AS monthly_tx_count,
           coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS monthly_total_amount
    FROM ({ENRICHED_PAYMENTS}) GROUP BY ALL
"""

ROLLING_CARD_PROFILES = build_profiles_sql(
    f"""
    SELECT strftime(as_of, '%Y-%m') AS as_of_month, e.*
    FROM (SELECT DISTINCT date_trunc('month', transaction_date) AS as_of FROM ({PAYMENTS}))
    JOIN ({ENRICHED_PAYMENTS}) e ON date_diff('month', e.transaction_date, as_of) BETWEEN 0 AND 2
    """,
    keys=("as_of_month", "card_number", "label"),
)

INCREMENTAL_PROFILE_REFRESH = f"""
    SELECT p.*, d.last_delivery
    FROM ({CARD_PROFILES}) p
    JOIN (
        SELECT card_number, label, strftime(max(received_at), '%Y-%m') AS last_delivery FROM ({PAYMENTS}) GROUP BY ALL
    ) d ON p.card_number IS NOT DISTINCT FROM d.card_number AND p.label = d.label
"""
