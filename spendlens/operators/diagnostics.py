"""Model diagnostics on valid predictions: decile gains, calibration, per-issuer metrics and model agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.columns import CARD_COL, CARD_KEYS, CONSUMER
from spendlens.functions.arithmetic import ceil_fraction, integer_divide
from spendlens.operators.evaluation import model_metrics
from spendlens.operators.ordering import with_rank
from spendlens.runtime import checkpoint

SHORTLIST_FRACTION = 0.05


def compute_decile_gains(predictions: DataFrame) -> DataFrame:
    """Compute the business count, cumulative recall and lift per model and score decile, highest scores first."""
    ranked = with_rank(predictions, ["model"], [F.desc("score"), CARD_COL, "label"])
    decile = (integer_divide(10 * (F.col("rank") - 1), F.col("rank_total")) + 1).cast(
        "int"
    )
    deciles = ranked.groupBy("model", decile.alias("decile")).agg(
        F.count("*").alias("cards"),
        F.sum("label").alias("positives"),
        F.min("score").alias("min_score"),
    )
    window = Window.partitionBy("model")
    total_positives = F.sum("positives").over(window)
    return deciles.withColumns(
        {
            "cumulative_recall": F.try_divide(
                F.sum("positives").over(window.orderBy("decile")), total_positives
            ),
            "lift": F.try_divide(
                F.col("positives") / F.col("cards"),
                total_positives / F.sum("cards").over(window),
            ),
        }
    )


def compute_reliability_bins(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean score with the observed positive rate in equal-width score bins."""
    score = F.col("score")
    # Comparing with the bin edges is exact, whereas multiplying can round a score just below an edge into the next bin.
    bin_index = sum(
        (score >= edge / num_bins).cast("int") for edge in range(1, num_bins)
    )
    return predictions.groupBy("model", bin_index.alias("bin")).agg(
        F.count("*").alias("cards"),
        F.avg(score).alias("mean_score"),
        F.avg("label").alias("positive_rate"),
        F.avg(F.pow(score - F.col("label"), 2)).alias("brier"),
    )


def infer_issuing_banks(payments: DataFrame) -> DataFrame:
    """Return the most frequent bank in each card's payments, breaking ties by ascending name."""
    bank_counts = (
        payments.dropna(subset=[CARD_COL, "bank_name"])
        .groupBy(*CARD_KEYS, "bank_name")
        .count()
    )
    most_frequent = F.min(F.struct((-F.col("count")).alias("rarity"), "bank_name"))
    return bank_counts.groupBy(*CARD_KEYS).agg(
        most_frequent["bank_name"].alias("bank_name")
    )


def compute_bank_metrics(predictions: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each model's metrics per issuing bank. Cards with no known bank are grouped under null."""
    with_bank = predictions.join(infer_issuing_banks(payments), list(CARD_KEYS), "left")
    return model_metrics(with_bank, ["model", "bank_name"])


def compute_shortlist_overlap(
    predictions: DataFrame, fraction: float = SHORTLIST_FRACTION
) -> DataFrame:
    """Compute the overlap and Jaccard similarity of the top ``fraction`` of consumers for each pair of models.

    Cards are first counted by the set of models that shortlist them, so pairs are generated per set, not per card.
    """
    ranked = with_rank(
        predictions.filter(F.col("label") == CONSUMER),
        ["model"],
        [F.desc("score"), CARD_COL],
    )
    shortlist_size = ceil_fraction(F.col("rank_total"), fraction)
    shortlist = F.struct("model", shortlist_size.alias("cards")).alias("list")
    shortlisted = checkpoint(
        ranked.filter(F.col("rank") <= shortlist_size).select(CARD_COL, shortlist)
    )
    model_set = F.sort_array(F.collect_set("list")).alias("lists")
    model_set_counts = (
        shortlisted.groupBy(CARD_COL).agg(model_set).groupBy("lists").count()
    )
    all_models = shortlisted.agg(model_set, F.lit(0).alias("count"))
    pairs = (
        model_set_counts.unionByName(all_models)
        .select("count", "lists", F.posexplode("lists").alias("place", "b"))
        .select("count", "b", F.explode(F.slice("lists", 1, F.col("place"))).alias("a"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared_cards"))
    )
    return pairs.selectExpr(
        "a.model AS model_a",
        "b.model AS model_b",
        "a.cards AS cards_a",
        "b.cards AS cards_b",
        "shared_cards",
        "shared_cards / (a.cards + b.cards - shared_cards) AS jaccard",
    )
