"""DuckDB reference queries for the evaluation jobs."""

from spendlens.plans.inputs_sql import PAYMENTS, CLEAN_PREDICTIONS


def _build_metrics_sql(predictions_sql: str, groups: str) -> str:
    """Build a query that computes the ten classification metrics per group from row-level predictions.

    ROC-AUC is derived from the rank sum, and average precision is computed directly from its definition.
    """
    return f"""
    SELECT {groups},
           (tp + tn) / (tp + tn + fp + fn) AS accuracy,
           if(tp = 0, 0, tp / (tp + fp)) AS precision,
           if(tp = 0, 0, tp / (tp + fn)) AS recall,
           if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
           (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
           pr_auc, tn, fp, fn, tp
    FROM (
        SELECT {groups},
               count(*) FILTER (label = 0 AND score <= 0.5) AS tn, count(*) FILTER (label = 0 AND score > 0.5) AS fp,
               count(*) FILTER (label = 1 AND score <= 0.5) AS fn, count(*) FILTER (label = 1 AND score > 0.5) AS tp,
               sum(mid_rank) FILTER (label = 1) AS rank_sum, avg(precision_here) FILTER (label = 1) AS pr_auc
        FROM (
            SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
                   avg(label) OVER (PARTITION BY {groups} ORDER BY score DESC) AS precision_here
            FROM ({predictions_sql})
            WINDOW upwards AS (PARTITION BY {groups} ORDER BY score)
        )
        GROUP BY {groups}
    )
    """


MODEL_LEADERBOARD = f"""
    SELECT model, (row_number() OVER (ORDER BY round(pr_auc, 10) DESC NULLS LAST, f1 DESC, model))::INT AS rank,
           * EXCLUDE (model)
    FROM ({_build_metrics_sql(CLEAN_PREDICTIONS, "model")})
"""

_BEST_MODEL = f"SELECT * FROM ({MODEL_LEADERBOARD}) WHERE rank = 1"

_THRESHOLDS = f"""
    SELECT DISTINCT model, dense_rank() OVER downwards AS point, score AS threshold,
           (sum(label) OVER downwards)::BIGINT AS tp, (sum(1 - label) OVER downwards)::BIGINT AS fp,
           sum(label) OVER (PARTITION BY model) AS positives, sum(1 - label) OVER (PARTITION BY model) AS negatives
    FROM ({CLEAN_PREDICTIONS})
    WINDOW downwards AS (PARTITION BY model ORDER BY score DESC)
"""

BEST_MODEL_REPORT = f"""
    WITH winner AS ({_BEST_MODEL}),
    classes AS (
        SELECT model, 'Business proxy' AS line, precision, recall, f1, tp + fn AS support FROM winner
        UNION ALL
        SELECT model, 'Consumer', if(tn = 0, 0, tn / (tn + fn)), if(tn = 0, 0, tn / (tn + fp)),
               if(tn = 0, 0, 2 * tn / (2 * tn + fp + fn)), tn + fp
        FROM winner
    )
    SELECT * FROM classes
    UNION ALL
    SELECT model, 'accuracy', NULL, NULL, accuracy, tn + fp + fn + tp FROM winner
    UNION ALL
    SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model
    UNION ALL
    SELECT model, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
           weighted_avg(f1, support), sum(support)::BIGINT
    FROM classes GROUP BY model
"""

CONFUSION_MATRIX = f"""
    SELECT model,
           unnest(['Consumer', 'Consumer', 'Business proxy', 'Business proxy']) AS actual,
           unnest(['Consumer', 'Business proxy', 'Consumer', 'Business proxy']) AS predicted,
           unnest([tn, fp, fn, tp]) AS cards
    FROM ({_BEST_MODEL})
"""

ROC_CURVE = f"""
    WITH winner AS ({_BEST_MODEL})
    SELECT model, point, threshold, tp, fp, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
    FROM ({_THRESHOLDS}) WHERE model IN (SELECT model FROM winner)
    UNION ALL
    SELECT model, 0, NULL, 0, 0, 0, 0 FROM winner
"""

PRECISION_RECALL_CURVE = f"""
    WITH winner AS ({_BEST_MODEL})
    SELECT model, point, threshold, tp + fp AS selected, tp / (tp + fp) AS precision,
           tp / nullif(positives, 0) AS recall
    FROM ({_THRESHOLDS}) WHERE model IN (SELECT model FROM winner)
    UNION ALL
    SELECT model, 0, NULL, 0, 1, 0 FROM winner
"""

THRESHOLD_SELECTION = f"""
    WITH targets AS (
        SELECT model, goal, unnest([80, 90, 95]) AS target_percent
        FROM (SELECT DISTINCT model, unnest(['precision', 'recall']) AS goal FROM ({CLEAN_PREDICTIONS}))
    )
    SELECT targets.*, threshold, tp + fp AS selected, tp / (tp + fp) AS precision, tp / positives AS recall
    FROM targets
    LEFT JOIN ({_THRESHOLDS}) t
        ON t.model = targets.model AND positives > 0
        AND 100 * tp >= target_percent * if(goal = 'precision', tp + fp, positives)
    QUALIFY row_number() OVER (
        PARTITION BY targets.model, goal, target_percent ORDER BY if(goal = 'precision', threshold, -threshold)
    ) = 1
"""

GAINS_BY_DECILE = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, card_number, label) - 1 AS place,
               count(*) OVER (PARTITION BY model) AS n, nullif(sum(label) OVER (PARTITION BY model), 0) AS businesses
        FROM ({CLEAN_PREDICTIONS})
    )
    SELECT model, decile, cards, positives, min_score,
           sum(positives) OVER (PARTITION BY model ORDER BY decile) / businesses AS cumulative_recall,
           (positives / cards) / (businesses / n) AS lift
    FROM (
        SELECT model, n, businesses, (10 * place // n + 1)::INT AS decile,
               count(*) AS cards, sum(label)::BIGINT AS positives, min(score) AS min_score
        FROM placed GROUP BY ALL
    )
"""

SCORE_RELIABILITY = f"""
    SELECT model, bin, count(*) AS cards, avg(score) AS mean_score, avg(label) AS positive_rate,
           avg((score - label) ** 2) AS brier
    FROM (SELECT *, len([k FOR k IN range(1, 10) IF score >= k / 10])::INT AS bin FROM ({CLEAN_PREDICTIONS}))
    GROUP BY ALL
"""

METRICS_BY_BANK = _build_metrics_sql(
    f"""
    SELECT *
    FROM ({CLEAN_PREDICTIONS})
    LEFT JOIN (
        SELECT card_number, label, bank_name FROM ({PAYMENTS}) WHERE bank_name IS NOT NULL
        GROUP BY card_number, label, bank_name
        QUALIFY row_number() OVER (PARTITION BY card_number, label ORDER BY count(*) DESC, bank_name) = 1
    ) USING (card_number, label)
    """,
    groups="model, bank_name",
)

MODEL_CANDIDATE_OVERLAP = f"""
    WITH shortlists AS (
        SELECT model, list(card_number ORDER BY score DESC, card_number)[1 : (count(*) + 19) // 20] AS cards
        FROM ({CLEAN_PREDICTIONS}) WHERE label = 0 GROUP BY model
    )
    SELECT a.model AS model_a, b.model AS model_b, len(a.cards) AS cards_a, len(b.cards) AS cards_b,
           len(list_intersect(a.cards, b.cards)) AS shared_cards,
           shared_cards / len(list_distinct(a.cards || b.cards)) AS jaccard
    FROM shortlists a JOIN shortlists b ON a.model < b.model
"""
