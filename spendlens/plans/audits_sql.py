"""DuckDB reference queries for the audit jobs."""

from spendlens.plans.inputs_sql import PAYMENTS

TRANSACTION_VALIDATION = f"""
    SELECT label, status, count(*) AS payments, coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS total_amount
    FROM (
        SELECT *, CASE
            WHEN card_number IS NULL THEN 'missing_card'
            WHEN transaction_timestamp IS NULL OR transaction_date IS NULL THEN 'missing_time'
            WHEN transaction_amount_kzt IS NULL THEN 'missing_amount'
            WHEN regexp_full_match(mcc, '[0-9]{{4}}') IS NOT TRUE THEN 'bad_mcc'
            WHEN (channel IN ('online', 'POS', 'ATM')) IS NOT TRUE THEN 'bad_channel'
            WHEN (merchant_id IN (SELECT merchant_id FROM merchants)) IS NOT TRUE THEN 'unknown_merchant'
            ELSE 'ok'
        END AS status
        FROM ({PAYMENTS})
    )
    GROUP BY ALL
"""

MERCHANT_JOIN_AUDIT = f"""
    WITH used AS (SELECT merchant_id, count(*) AS n FROM ({PAYMENTS}) GROUP BY ALL),
    listed AS (
        SELECT merchant_id, count(merchant_id) AS n, count(DISTINCT (merchant_country, recurring_capable)) AS variants
        FROM merchants GROUP BY ALL
    )
    SELECT coalesce(used.merchant_id, listed.merchant_id) AS merchant_id,
           coalesce(used.n, 0) AS payments,
           coalesce(listed.n, 0) AS listed_rows,
           if(listed_rows = 0, 0, payments * (listed_rows - 1)) AS extra_rows,
           CASE WHEN listed_rows = 0 THEN 'unmatched' WHEN variants > 1 THEN 'conflicting'
                WHEN listed_rows > 1 THEN 'repeated' WHEN payments = 0 THEN 'unused' ELSE 'ok' END AS status
    FROM used FULL JOIN listed ON used.merchant_id IS NOT DISTINCT FROM listed.merchant_id
"""

COHORT_OVERLAP_AUDIT = f"""
    WITH cards AS (
        SELECT card_number, label, count(*) AS n, list(DISTINCT transaction_date) AS dates
        FROM ({PAYMENTS}) GROUP BY ALL
    )
    SELECT card_number, c.n AS consumer_payments, b.n AS business_payments,
           list_max(c.dates) AS last_consumer_date, list_min(b.dates) AS first_business_date,
           list_count(list_intersect(c.dates, b.dates)) AS shared_days
    FROM cards c JOIN cards b USING (card_number)
    WHERE c.label = 0 AND b.label = 1
"""

LABEL_LEAKAGE_AUDIT = f"""
    SELECT *,
           business_cards / (consumer_cards + business_cards) AS business_share,
           sum(greatest(consumer_cards, business_cards)) OVER (PARTITION BY attribute)
               / sum(consumer_cards + business_cards) OVER (PARTITION BY attribute) AS majority_accuracy
    FROM (
        SELECT attribute, value,
               count(DISTINCT card_number) FILTER (label = 0) AS consumer_cards,
               count(DISTINCT card_number) FILTER (label = 1) AS business_cards
        FROM (
            SELECT card_number, label,
                   unnest(['card_tier', 'bank_name']) AS attribute, unnest([card_tier, bank_name]) AS value
            FROM ({PAYMENTS}) WHERE card_number IS NOT NULL
        )
        GROUP BY ALL
    )
"""

LATE_ARRIVAL_REPORT = f"""
    SELECT label, strftime(transaction_date, '%Y-%m') AS month, count(*) AS payments,
           count(*) FILTER (late) AS late_payments,
           coalesce(sum(transaction_amount_kzt) FILTER (late), 0)::BIGINT AS late_amount,
           count(DISTINCT card_number) FILTER (late) AS restated_cards,
           (max(received_at::DATE - transaction_date) FILTER (late))::INT AS max_delay_days
    FROM (SELECT *, received_at::DATE > last_day(transaction_date) AS late FROM ({PAYMENTS}))
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
"""
