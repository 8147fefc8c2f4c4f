"""DuckDB reference queries for the feature analysis jobs that have exact results."""

from spendlens.columns import FEATURES
from spendlens.plans.inputs_sql import (
    CARD_PROFILES,
    ENRICHED_PAYMENTS,
    unpivot_features_sql,
    build_profiles_sql,
)
from spendlens.plans.ranking_sql import LATEST_RUN

_FEATURE_VALUES = unpivot_features_sql(CARD_PROFILES, keep="card_number, label")
# Add an all-null placeholder profile in neither cohort so that every feature gets a row, even if the tables are empty.
_PADDED_FEATURE_VALUES = f"({_FEATURE_VALUES}) UNION ALL BY NAME SELECT -1 AS label, unnest({list(FEATURES)}) AS feature"

PERIOD_PROFILES = build_profiles_sql(
    f"""
    SELECT *, transaction_date >= DATE '2024-01-01' AS is_late
    FROM ({ENRICHED_PAYMENTS}) WHERE transaction_date IS NOT NULL
    """,
    keys=("is_late", "card_number", "label"),
)

COHORT_FEATURE_CONTRAST = f"""
    SELECT feature,
           count(consumer) AS consumer_values, count(business) AS business_values,
           avg(consumer) AS consumer_mean, avg(business) AS business_mean,
           median(consumer) AS consumer_median, median(business) AS business_median,
           (business_mean - consumer_mean) / nullif(sqrt((var_pop(consumer) + var_pop(business)) / 2), 0) AS effect_size
    FROM (
        SELECT feature, if(label = 0, value, NULL) AS consumer, if(label = 1, value, NULL) AS business
        FROM ({_PADDED_FEATURE_VALUES})
    )
    GROUP BY feature
"""

FEATURE_CORRELATION = f"""
    WITH cells AS ({_PADDED_FEATURE_VALUES})
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS profiles,
           nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM cells a JOIN cells b ON a.card_number IS NOT DISTINCT FROM b.card_number AND a.label = b.label
    WHERE a.feature < b.feature
    GROUP BY ALL
"""

FEATURE_DRIFT = f"""
    WITH cells AS (SELECT *, round(value, 6) AS rounded FROM ({unpivot_features_sql(PERIOD_PROFILES, "is_late, label")})),
    features AS (
        SELECT label, feature,
               avg(value) FILTER (NOT is_late) AS early_mean, avg(value) FILTER (is_late) AS late_mean,
               count(*) FILTER (NOT is_late) AS earlies, count(*) FILTER (is_late) AS lates,
               coalesce(list(rounded ORDER BY rounded) FILTER (NOT is_late AND value IS NOT NULL), []) AS sorted
        FROM cells GROUP BY ALL HAVING earlies > 0 AND lates > 0
    ),
    edged AS (
        SELECT * EXCLUDE (sorted), [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM features
    ),
    bins AS (
        SELECT label, feature, early_mean, late_mean,
               if(value IS NULL, -1, len([edge FOR edge IN edges IF edge < rounded])) AS bin,
               greatest(count(*) FILTER (NOT is_late) / max(earlies), 1e-4) AS a,
               greatest(count(*) FILTER (is_late) / max(lates), 1e-4) AS b
        FROM cells JOIN edged USING (label, feature) GROUP BY ALL
    )
    SELECT label, feature, early_mean, late_mean, sum((b - a) * ln(b / a)) AS psi FROM bins GROUP BY ALL
"""

CANDIDATE_EXPLANATIONS = f"""
    WITH cells AS (
        SELECT *, avg(value) OVER feature_wide AS consumer_mean,
               (value - consumer_mean) / nullif(stddev_pop(value) OVER feature_wide, 0) AS z
        FROM ({_FEATURE_VALUES}) WHERE label = 0
        WINDOW feature_wide AS (PARTITION BY feature)
    ),
    leaders AS (
        SELECT (row_number() OVER (ORDER BY score DESC, card_number))::INT AS candidate_rank, card_number, score
        FROM ({LATEST_RUN}) WHERE card_number IN (SELECT card_number FROM cells)
        QUALIFY candidate_rank <= 3
    )
    SELECT leaders.*,
           (row_number() OVER (PARTITION BY candidate_rank ORDER BY round(abs(z), 6) DESC, feature))::INT
               AS feature_rank,
           feature, value, consumer_mean, z
    FROM leaders JOIN cells USING (card_number) WHERE z IS NOT NULL
    QUALIFY feature_rank <= 3
"""
