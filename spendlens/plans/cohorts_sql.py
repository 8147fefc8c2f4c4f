"""DuckDB reference queries for the cohort jobs."""

from spendlens.plans.inputs_sql import BUSINESS_MCCS, ENRICHED_PAYMENTS, PAYMENTS

_COHORT_METRICS = """
    count(DISTINCT card_number) AS cards,
    count(*) AS transactions,
    avg(transaction_amount_kzt) AS mean_amount_kzt,
    quantile_cont(transaction_amount_kzt::DOUBLE, 0.5) AS median_amount_kzt,
    avg((channel = 'online')::INT) AS online_ratio,
    avg(is_recurring::INT) AS recurring_ratio,
    avg(tokenized::INT) AS tokenized_ratio
"""

COHORT_SNAPSHOT = f"""
    SELECT if(label = 0, 'Consumer', 'Known business') AS segment, {_COHORT_METRICS} FROM ({PAYMENTS}) GROUP BY label
"""

COHORT_BANK_MONTH_ROLLUP = f"""
    SELECT ['bank_month', 'bank', 'month', 'cohort'][grouping(bank_name, month) + 1] AS level,
           label, bank_name, month, {_COHORT_METRICS}
    FROM (SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM ({PAYMENTS}))
    GROUP BY label, CUBE (bank_name, month)
"""

CATEGORY_LIFT = f"""
    SELECT *,
           consumer_payments / nullif(sum(consumer_payments) OVER (), 0) AS consumer_share,
           business_payments / nullif(sum(business_payments) OVER (), 0) AS business_share,
           business_share / nullif(consumer_share, 0) AS lift,
           (mcc IN {BUSINESS_MCCS})::INT AS is_business_mcc
    FROM (
        SELECT mcc, count(*) FILTER (label = 0) AS consumer_payments, count(*) FILTER (label = 1) AS business_payments
        FROM ({PAYMENTS}) WHERE mcc IS NOT NULL GROUP BY mcc
    )
"""

WEEKLY_TIMING_PATTERN = f"""
    SELECT *, payments / nullif(sum(payments) OVER (PARTITION BY label), 0) AS share
    FROM (
        SELECT cell.label, cell.weekday, cell.hour, count(p.label) AS payments,
               coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS total_amount
        FROM (
            SELECT (n // 168)::INT AS label, (n // 24 % 7 + 1)::INT AS weekday, (n % 24)::INT AS hour
            FROM range(336) cells(n)
        ) cell
        LEFT JOIN ({PAYMENTS}) p
            ON p.label = cell.label
            AND isodow(transaction_date) = cell.weekday
            AND hour(transaction_timestamp) = cell.hour
        GROUP BY ALL
    )
"""

CROSS_BORDER_SPEND = f"""
    SELECT label, country, merchant_country, count(*) AS payments, count(DISTINCT card_number) AS cards,
           coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS total_amount,
           coalesce(sum(transaction_amount_kzt) FILTER (is_business_mcc = 1), 0)::BIGINT AS commercial_amount,
           avg(is_online) AS online_ratio
    FROM ({ENRICHED_PAYMENTS})
    WHERE country <> 'Kazakhstan' OR merchant_country <> 'Kazakhstan'
    GROUP BY ALL
"""

RECURRING_PAYMENT_SERIES = f"""
    WITH charges AS (
        SELECT * FROM ({PAYMENTS})
        WHERE transaction_amount_kzt > 0
          AND card_number IS NOT NULL AND merchant_id IS NOT NULL AND transaction_date IS NOT NULL
    ),
    gaps AS (
        SELECT *, transaction_date - lag(transaction_date) OVER pair AS gap
        FROM (SELECT DISTINCT label, card_number, merchant_id, transaction_date FROM charges)
        WINDOW pair AS (PARTITION BY label, card_number, merchant_id ORDER BY transaction_date)
    ),
    numbered AS (
        SELECT *, sum(if(gap BETWEEN 25 AND 35, 0, 1)) OVER pair AS series
        FROM gaps
        WINDOW pair AS (PARTITION BY label, card_number, merchant_id ORDER BY transaction_date)
    )
    SELECT label, card_number, merchant_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
           count(DISTINCT transaction_date) AS charge_days, sum(transaction_amount_kzt)::BIGINT AS total_amount,
           avg(is_recurring::INT) AS flagged_ratio
    FROM charges JOIN numbered USING (label, card_number, merchant_id, transaction_date)
    GROUP BY label, card_number, merchant_id, series
    HAVING charge_days >= 3
"""

COMMERCIAL_PERSISTENCE = f"""
    WITH months AS (
        SELECT card_number, strftime(transaction_date, '%Y-%m') AS name,
               12 * year(transaction_date) + month(transaction_date) AS number,
               bool_or(transaction_amount_kzt > 0 AND mcc IN {BUSINESS_MCCS}) AS commercial
        FROM consumer_transactions WHERE card_number IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
    ),
    longest AS (
        SELECT card_number, count(*) AS length, min(name) AS streak_start
        FROM (
            SELECT *, number - row_number() OVER (PARTITION BY card_number ORDER BY number) AS streak
            FROM months WHERE commercial
        )
        GROUP BY card_number, streak
        QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY length DESC, streak_start) = 1
    )
    SELECT card_number, count(*) AS active_months, count(*) FILTER (commercial) AS commercial_months,
           coalesce(length, 0) AS longest_streak, streak_start
    FROM months LEFT JOIN longest USING (card_number) GROUP BY ALL
"""

SPEND_CONCENTRATION = f"""
    WITH paid AS (
        SELECT card_number, label, merchant_id, sum(transaction_amount_kzt) AS amount
        FROM ({PAYMENTS})
        WHERE transaction_amount_kzt > 0 AND card_number IS NOT NULL AND merchant_id IS NOT NULL
        GROUP BY ALL
    ),
    shares AS (
        SELECT *, amount / sum(amount) OVER (PARTITION BY card_number, label) AS part,
               row_number() OVER (PARTITION BY card_number, label ORDER BY amount DESC, merchant_id) AS place
        FROM paid
    )
    SELECT card_number, label, sum(amount)::BIGINT AS spend, count(*) AS merchants,
           arg_min(merchant_id, place) AS top_merchant_id, max(part) AS top_share,
           sum(part) FILTER (place <= 3) AS top3_share, sum(part * part) AS concentration
    FROM shares GROUP BY ALL
"""
