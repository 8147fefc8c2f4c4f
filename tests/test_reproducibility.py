"""Tests that models depend only on the data and seed, regardless of core count or partitioning."""

import pytest
from pyspark.sql import functions as F

from spendlens.columns import CARD_COL, RATIO_FEATURES
from spendlens.models.settings import ForestSettings, ModelSettings
from spendlens.operators.lookalikes import find_nearest_businesses
from spendlens.runtime import checkpoint
from tests.support import assert_same_rows

SETTINGS = ModelSettings(
    forest=ForestSettings(trees=5, depth=5), features=list(RATIO_FEATURES)[:4]
)


@pytest.fixture(scope="module")
def cards(spark):
    """Return enough synthetic profiles for every model fit to span multiple tasks."""
    ratio_exprs = {
        name: (
            F.pmod(F.xxhash64("id", F.lit(name)), F.lit(300))
            + F.getbit("id", F.lit(index % 3)) * F.lit(700)
        )
        / 1000
        for index, name in enumerate(RATIO_FEATURES)
    }
    df = spark.range(60_000).withColumns(ratio_exprs).withColumnRenamed("id", CARD_COL)
    return checkpoint(
        df.withColumn("label", F.expr("int(online_ratio * night_ratio > 0.2)"))
    )


@pytest.mark.usefixtures("many_partitions")
def test_lookalikes_are_independent_of_shuffle_partition_count(spark, cards):
    conf_key = "spark.sql.shuffle.partitions"
    results = []
    original_value = spark.conf.get(conf_key)
    try:
        for num_partitions in (2, 5):
            spark.conf.set(conf_key, num_partitions)
            matches = find_nearest_businesses(
                cards.filter(F.col(CARD_COL) < 3_000), tolerance=2.0, cell_points=100
            )
            results.append(matches.toArrow())
    finally:
        spark.conf.set(conf_key, original_value)
    assert_same_rows(*results)
