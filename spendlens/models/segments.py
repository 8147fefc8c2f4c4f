"""Behavioural segmentation of cards."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.columns import CARD_COL, RATIO_FEATURES, SEED
from spendlens.functions.features import behaviour_vector
from spendlens.models.preparation import prepare_training_data

NUM_SEGMENTS = 8


def segment_cards(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Cluster cards by their behavioural ratio features with k-means. Segments are numbered from 0, largest first."""
    assignments = _assign_clusters(profiles, num_segments, seed)
    dims = range(len(RATIO_FEATURES))
    clusters = (
        assignments.groupBy("cluster")
        .agg(
            F.count("*").alias("segment_size"),
            F.array(*(F.expr(f"avg(values[{dim}])") for dim in dims)).alias("centre"),
        )
        .withColumn(
            "segment",
            F.row_number().over(Window.orderBy(F.desc("segment_size"), "cluster")) - 1,
        )
    )
    distance = F.sqrt(
        F.expr(" + ".join(f"pow(values[{dim}] - centre[{dim}], 2)" for dim in dims))
    )
    joined = assignments.join(F.broadcast(clusters), "cluster")
    return joined.select(
        CARD_COL, "segment", "segment_size", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, max_clusters: int, seed: int) -> DataFrame:
    """Return each card's feature vector and cluster. MLlib needs at least two clusters, each with a distinct point."""
    points = profiles.select(CARD_COL, behaviour_vector().alias("values"))
    num_clusters = min(
        max_clusters, points.select(F.xxhash64("values")).distinct().count()
    )
    if num_clusters < 2:
        return points.withColumn("cluster", F.lit(0))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
    )
    model = kmeans.fit(
        prepare_training_data(profiles, behaviour_vector(), weighting=None)
    )
    return model.transform(
        points.withColumn("features", array_to_vector(F.col("values")))
    )
