"""Calibration of ranking scores to conversion probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.runtime import checkpoint


def with_isotonic_probability(conversions: DataFrame) -> DataFrame:
    """Add ``probability``, the non-decreasing fit of ``conversions`` / ``contacts`` against ``score``.

    MLlib pools adjacent scores in parallel within range partitions, then merges only the endpoints of each pool.
    """
    rates = checkpoint(conversions).withColumn(
        "rate", F.col("conversions") / F.col("contacts")
    )
    if rates.isEmpty():
        return rates.withColumnRenamed("rate", "probability")
    isotonic = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="contacts",
        predictionCol="probability",
    )
    return isotonic.fit(rates).transform(rates).drop("rate")
