"""DuckDB reference queries for the expected output of the payment streams after all files are processed."""

from spendlens.plans.inputs_sql import ENRICHED_PAYMENTS, PAYMENTS
from spendlens.plans.profiles_sql import MONTHLY_CARD_ACTIVITY

STREAM_TRANSACTION_ENRICHMENT = ENRICHED_PAYMENTS

STREAM_MONTHLY_ACTIVITY = MONTHLY_CARD_ACTIVITY

STREAM_COHORT_MONITOR = f"""
    SELECT label, transaction_timestamp::DATE - back::INT AS window_start, count(*) AS payments,
           coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS total_amount,
           avg((channel = 'online')::INT) AS online_ratio,
           avg(is_recurring::INT) AS recurring_ratio,
           avg(tokenized::INT) AS tokenized_ratio
    FROM (SELECT *, unnest(range(7)) AS back FROM ({PAYMENTS}) WHERE transaction_timestamp IS NOT NULL)
    GROUP BY ALL
"""

STREAM_PAYMENT_DEDUP = f"SELECT DISTINCT * EXCLUDE (received_at) FROM ({PAYMENTS})"
