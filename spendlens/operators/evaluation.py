"""Exact binary classification metrics and curves for any DataFrame with ``label`` and ``score`` columns.

All reports derive from the output of `build_threshold_table`, so the predictions are shuffled only once regardless of
the number of reports. Business is the positive class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.columns import BUSINESS, CLASS_NAMES, CONSUMER, DECISION_THRESHOLD
from spendlens.functions.arithmetic import divide_or_zero, sum_or_zero
from spendlens.operators.ordering import with_running_totals

METRIC_COLUMNS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "pr_auc",
    "tn",
    "fp",
    "fn",
    "tp",
)
TARGET_PERCENTS = (80, 90, 95)


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Drop duplicates, unknown labels, and scores that are null, NaN or outside [0, 1], such as error codes."""
    return predictions.filter(
        F.col("label").isin(CONSUMER, BUSINESS) & F.col("score").between(0, 1)
    ).distinct()


def build_threshold_table(
    predictions: DataFrame, groups: Sequence[str] = ("model",)
) -> DataFrame:
    """Return one row per group and distinct score (``threshold``), numbered in descending order as ``point``.

    ``positives`` and ``negatives`` count the rows with exactly that score, ``tp`` and ``fp`` count the rows at or above
    it, and ``tp_total`` and ``fp_total`` are the group totals.
    """
    label_counts = predictions.groupBy(*groups, F.col("score").alias("threshold")).agg(
        F.count_if(F.col("label") == BUSINESS).alias("positives"),
        F.count_if(F.col("label") == CONSUMER).alias("negatives"),
    )
    measures = {"point": F.lit(1), "tp": F.col("positives"), "fp": F.col("negatives")}
    return with_running_totals(label_counts, groups, [F.desc("threshold")], measures)


def class_metric_columns(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 expressions for one class. Undefined metrics evaluate to 0."""
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def compute_classification_metrics(
    threshold_table: DataFrame, groups: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute the `METRIC_COLUMNS` for each group in a threshold table.

    ``roc_auc`` counts a tie as half a concordant pair. ``pr_auc`` is step-wise average precision, not the trapezoidal
    area that MLlib reports. Either AUC is null when a class it requires is absent.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    predicted_positive = F.col("threshold") > DECISION_THRESHOLD
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    aggregated = threshold_table.groupBy(*groups).agg(
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        F.try_divide(F.sum(positives * (tp / (tp + fp))), F.sum(positives)).alias(
            "pr_auc"
        ),
        sum_or_zero(F.when(~predicted_positive, negatives)).alias("tn"),
        sum_or_zero(F.when(predicted_positive, negatives)).alias("fp"),
        sum_or_zero(F.when(~predicted_positive, positives)).alias("fn"),
        sum_or_zero(F.when(predicted_positive, positives)).alias("tp"),
    )
    ratios = {
        "accuracy": divide_or_zero(tp + tn, tp + tn + fp + fn),
        **class_metric_columns(tp, fp, fn),
    }
    return aggregated.withColumns(ratios).select(*groups, *METRIC_COLUMNS)


def model_metrics(
    predictions: DataFrame, groups: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute the `METRIC_COLUMNS` for each group of predictions."""
    return compute_classification_metrics(
        build_threshold_table(predictions, groups), groups
    )


def leaderboard(metrics: DataFrame, name_cols: Sequence[str] = ("model",)) -> DataFrame:
    """Rank models, one row each, by average precision, then F1, then name.

    Average precision is rounded to ten decimals so that floating-point summation order cannot break ties.
    """
    rank_window = Window.orderBy(
        F.round("pr_auc", 10).desc_nulls_last(), F.desc("f1"), *name_cols
    )
    metric_cols = [column for column in metrics.columns if column not in name_cols]
    return metrics.select(
        *name_cols, F.row_number().over(rank_window).alias("rank"), *metric_cols
    )


def build_classification_report(metrics: DataFrame) -> DataFrame:
    """Return five rows per model: one per class, accuracy, macro average and support-weighted average."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    n_consumers, n_businesses = tn + fp, tp + fn
    n_total = n_consumers + n_businesses
    consumer = class_metric_columns(tn, fn, fp)
    business = class_metric_columns(tp, fp, fn)
    null_metric = F.lit(None).cast("double")
    report_lines = {
        CLASS_NAMES[CONSUMER]: (consumer, n_consumers),
        CLASS_NAMES[BUSINESS]: (business, n_businesses),
        "accuracy": (
            {"precision": null_metric, "recall": null_metric, "f1": F.col("accuracy")},
            n_total,
        ),
        "macro avg": (
            {name: (consumer[name] + business[name]) / 2 for name in consumer},
            n_total,
        ),
        "weighted avg": (
            {
                name: (consumer[name] * n_consumers + business[name] * n_businesses)
                / n_total
                for name in consumer
            },
            n_total,
        ),
    }
    rows = [
        F.struct(
            F.lit(line).alias("line"),
            *(value.alias(name) for name, value in values.items()),
            support.alias("support"),
        )
        for line, (values, support) in report_lines.items()
    ]
    return metrics.select("model", F.inline(F.array(*rows)))


def build_confusion_matrix(metrics: DataFrame) -> DataFrame:
    """Return each model's confusion matrix in long format, with one row per actual and predicted class."""
    cells = {
        "tn": (CONSUMER, CONSUMER),
        "fp": (CONSUMER, BUSINESS),
        "fn": (BUSINESS, CONSUMER),
        "tp": (BUSINESS, BUSINESS),
    }
    rows = [
        F.struct(
            F.lit(CLASS_NAMES[actual]).alias("actual"),
            F.lit(CLASS_NAMES[predicted]).alias("predicted"),
            F.col(count_col).alias("cards"),
        )
        for count_col, (actual, predicted) in cells.items()
    ]
    return metrics.select("model", F.inline(F.array(*rows)))


def compute_roc_curve(threshold_table: DataFrame) -> DataFrame:
    """Compute the full ROC curve for each model, starting at the origin."""
    return _with_origin(threshold_table).selectExpr(
        "model",
        "point",
        "threshold",
        "tp",
        "fp",
        "if(point = 0, 0, try_divide(fp, fp_total)) AS fpr",
        "if(point = 0, 0, try_divide(tp, tp_total)) AS tpr",
    )


def compute_precision_recall_curve(threshold_table: DataFrame) -> DataFrame:
    """Compute the full precision-recall curve for each model, starting at precision 1 and recall 0."""
    return _with_origin(threshold_table).selectExpr(
        "model",
        "point",
        "threshold",
        "tp + fp AS selected",
        "if(point = 0, 1, try_divide(tp, tp + fp)) AS precision",
        "if(point = 0, 0, try_divide(tp, tp_total)) AS recall",
    )


def _with_origin(threshold_table: DataFrame) -> DataFrame:
    """Prepend point 0, with a null threshold and no predicted positives, to each model's curve."""
    point = F.struct("point", "threshold", "tp", "fp")
    origin = F.expr(
        "struct(0L AS point, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    )
    points = F.when(F.col("point") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return threshold_table.select("model", "tp_total", "fp_total", F.inline(points))


def find_thresholds_for_targets(
    threshold_table: DataFrame, target_percents: Sequence[int] = TARGET_PERCENTS
) -> DataFrame:
    """Find each model's lowest threshold meeting each precision target and highest meeting each recall target."""
    tp, positives = F.col("tp"), F.col("tp_total")
    selected = tp + F.col("fp")
    point = F.struct(
        "threshold",
        selected.alias("selected"),
        (tp / selected).alias("precision"),
        F.try_divide(tp, positives).alias("recall"),
    )
    target_exprs = [
        F.struct(
            F.lit(metric).alias("goal"),
            F.lit(percent).alias("target_percent"),
            agg_func(
                F.when((positives > 0) & (tp * 100 >= denominator * percent), point)
            ).alias("point"),
        )
        for metric, denominator, agg_func in (
            ("precision", selected, F.min),
            ("recall", positives, F.max),
        )
        for percent in target_percents
    ]
    operating_points = threshold_table.groupBy("model").agg(
        F.array(*target_exprs).alias("choices")
    )
    return operating_points.select("model", F.inline("choices")).select(
        "model", "goal", "target_percent", "point.*"
    )
