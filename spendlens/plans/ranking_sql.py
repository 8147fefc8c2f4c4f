"""DuckDB reference queries for the ranking jobs."""

from spendlens.plans.inputs_sql import CLEAN_SCORES

LATEST_RUN = f"SELECT * FROM ({CLEAN_SCORES}) QUALIFY run_date = max(run_date) OVER ()"

_RANKED = f"""
    SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY score DESC, card_number) AS rank,
           count(*) OVER (PARTITION BY run_date) AS n
    FROM ({CLEAN_SCORES})
"""

_RUNS = f"""
    SELECT run_date, row_number() OVER by_date AS number, lead(run_date) OVER by_date AS next_run
    FROM (SELECT DISTINCT run_date FROM ({CLEAN_SCORES}))
    WINDOW by_date AS (ORDER BY run_date)
"""

TOP_CONSUMER_CANDIDATES = f"""
    SELECT (row_number() OVER (ORDER BY score DESC, card_number))::INT AS rank, card_number,
           score AS business_propensity_score
    FROM ({LATEST_RUN}) QUALIFY rank <= 1000
"""

CONSUMER_SCORE_SUMMARY = f"""
    SELECT run_date, count(*)::DOUBLE AS count, avg(score) AS mean, stddev_samp(score) AS std, min(score) AS min,
           quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.9) AS p90, quantile_cont(score, 0.95) AS p95,
           quantile_cont(score, 0.99) AS p99, quantile_cont(score, 0.995) AS p99_5,
           quantile_cont(score, 0.999) AS p99_9, max(score) AS max
    FROM ({CLEAN_SCORES}) GROUP BY run_date
"""

SCORE_CUTOFFS = f"""
    WITH sized AS (
        SELECT *, (n * per_mille + 999) // 1000 AS cards
        FROM (SELECT *, unnest([5, 10, 50]) AS per_mille FROM ({_RANKED}))
    )
    SELECT run_date, per_mille / 1000 AS fraction, cards, min_score, avg(score) FILTER (rank <= cards) AS mean_score,
           count(*) FILTER (rank > cards AND score = min_score) AS tied_left_out
    FROM (SELECT *, min(score) FILTER (rank <= cards) OVER (PARTITION BY run_date, per_mille) AS min_score FROM sized)
    GROUP BY run_date, per_mille, cards, min_score
"""

SCORE_DRIFT = f"""
    WITH scores AS ({CLEAN_SCORES}),
    baseline AS (SELECT list(score ORDER BY score) AS sorted FROM scores GROUP BY run_date ORDER BY run_date LIMIT 1),
    edges AS (SELECT [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM baseline),
    runs AS (SELECT run_date, count(*) AS cards, avg(score) AS mean_score FROM scores GROUP BY run_date),
    both_sides AS (
        SELECT run_date, score, 0 AS old, 1 AS new FROM scores
        UNION ALL
        SELECT run_date, unnest((SELECT sorted FROM baseline)), 1, 0 FROM runs
    ),
    placed AS (
        SELECT *, sum(old) OVER run AS olds, sum(new) OVER run AS news, (SELECT edges FROM edges) AS edges,
               abs(sum(old) OVER (run ORDER BY score) / olds - sum(new) OVER (run ORDER BY score) / news) AS gap
        FROM both_sides
        WINDOW run AS (PARTITION BY run_date)
    ),
    bins AS (
        SELECT run_date, len([edge FOR edge IN edges IF edge < score]) AS bin, max(gap) AS gap,
               greatest(sum(old) / max(olds), 1e-4) AS a, greatest(sum(new) / max(news), 1e-4) AS b
        FROM placed GROUP BY ALL
    )
    SELECT run_date, cards, mean_score, sum((b - a) * ln(b / a)) AS psi, max(gap) AS ks
    FROM runs JOIN bins USING (run_date) GROUP BY ALL
"""

ACTIVATION_TIERS = f"""
    SELECT run_date, card_number, score, rank,
           CASE WHEN rank <= ceil(n / 200) THEN 'review' WHEN rank <= ceil(n / 50) THEN 'campaign'
                ELSE 'none' END AS tier
    FROM ({_RANKED})
"""

TIER_MIGRATION = f"""
    WITH tiers AS ({ACTIVATION_TIERS}),
    runs AS ({_RUNS}),
    moves AS (
        SELECT run_date, coalesce(earlier.tier, 'unscored') AS from_tier, coalesce(tiers.tier, 'unscored') AS to_tier,
               count(*) AS cards
        FROM (SELECT next_run AS run_date, card_number, tier FROM tiers JOIN runs USING (run_date)) earlier
        FULL JOIN tiers USING (run_date, card_number)
        GROUP BY ALL
    )
    SELECT moves.run_date, runs.run_date AS previous_run_date, from_tier, to_tier, cards,
           cards / sum(cards) OVER (PARTITION BY moves.run_date, from_tier) AS share
    FROM moves JOIN runs ON runs.next_run = moves.run_date
"""

TIER_HISTORY_MERGE = f"""
    SELECT card_number, min(run_date) AS valid_from, last(next_run ORDER BY run_date) AS valid_to, tier,
           count(*) AS runs, max(score) AS best_score
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY card_number, tier ORDER BY run_date) AS spell
        FROM ({ACTIVATION_TIERS}) JOIN ({_RUNS}) USING (run_date)
    )
    GROUP BY card_number, tier, spell
"""
