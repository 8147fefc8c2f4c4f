"""DuckDB reference query for the class weights. The other preparation jobs depend on a random split."""

from spendlens.plans.inputs_sql import CARD_PROFILES

BALANCED_CLASS_WEIGHTS = f"""
    SELECT *,
           sum(train_profiles) OVER () / (2 * train_profiles) AS balanced_weight,
           max(train_profiles) OVER () / train_profiles AS boosting_weight
    FROM (
        SELECT label, count(*) AS profiles, round(count(*) * 4 / 5)::BIGINT AS train_profiles
        FROM ({CARD_PROFILES}) GROUP BY label
    )
"""
