"""DuckDB reference queries for the expected output of the per-card streams after all files are processed."""

from spendlens.plans.inputs_sql import CARD_PROFILES, CLEAN_SCORES

STREAM_CARD_PROFILES = CARD_PROFILES

STREAM_CURRENT_SCORES = f"""
    SELECT card_number, dates[1] AS run_date, scores[1] AS score, dates[2] AS previous_run_date,
           scores[2] AS previous_score
    FROM (
        SELECT card_number, list(run_date ORDER BY run_date DESC) AS dates, list(score ORDER BY run_date DESC) AS scores
        FROM ({CLEAN_SCORES}) GROUP BY card_number
    )
"""
