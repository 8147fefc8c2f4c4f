"""DuckDB reference queries for the outreach jobs."""

from spendlens.plans.inputs_sql import ENRICHED_PAYMENTS, build_profiles_sql
from spendlens.plans.ranking_sql import ACTIVATION_TIERS

_CONTACTS = "SELECT DISTINCT contact_id, card_number, contacted_at, route, converted FROM outreach_outcomes"

CONTACTS_WITH_PRIOR_RUN = f"""
    SELECT c.*, t.tier, t.score
    FROM ({_CONTACTS}) c
    ASOF LEFT JOIN ({ACTIVATION_TIERS}) t ON c.card_number = t.card_number AND c.contacted_at::DATE > t.run_date
"""

OUTREACH_WORKLIST = f"""
    WITH listed AS (
        SELECT *, card_number IN (SELECT card_number FROM business_transactions) AS is_business
        FROM ({ACTIVATION_TIERS}) QUALIFY run_date = max(run_date) OVER () AND tier <> 'none'
    )
    SELECT card_number, rank, score, tier, count(contact_id) AS contacts, max(contacted_at) AS last_contacted_at,
           CASE WHEN bool_or(is_business) THEN 'known_business' WHEN bool_or(converted) THEN 'converted'
                WHEN count(contact_id) > count(converted) THEN 'pending' ELSE 'contact' END AS status
    FROM listed LEFT JOIN ({_CONTACTS}) USING (card_number)
    GROUP BY card_number, rank, score, tier
"""

CAMPAIGN_CONVERSION = f"""
    SELECT coalesce(tier, 'unscored') AS tier, route, count(*) AS contacts, count(converted) AS decided,
           count(*) FILTER (converted) AS conversions, avg(converted::INT) AS conversion_rate
    FROM ({CONTACTS_WITH_PRIOR_RUN}) GROUP BY ALL
"""

OUTCOME_TRAINING_SET = build_profiles_sql(
    f"""
    SELECT c.contact_id, c.converted, e.*
    FROM ({_CONTACTS}) c JOIN ({ENRICHED_PAYMENTS}) e ON e.card_number = c.card_number
    WHERE e.label = 0 AND e.received_at < c.contacted_at AND c.converted IS NOT NULL
    """,
    keys=("contact_id", "card_number", "converted"),
)
