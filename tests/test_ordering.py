"""Tests that skew-aware operators return the same results as a plain window or join."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.functions.arithmetic import ceil_fraction, round_fraction
from spendlens.operators import distribution
from spendlens.operators.ordering import with_running_totals, with_rank
from spendlens.operators.skew import (
    find_hot_keys,
    join_lookup,
    join_null_safe,
    salted_join,
    split_by_keys,
)
from spendlens.streaming.runner import run_available_now
from tests.support import assert_same_rows, get_physical_plan, table

pytestmark = pytest.mark.usefixtures("many_partitions")

FRACTIONS = (0.0, 0.1, 0.5, 0.9, 0.999, 1.0)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split into thirds: one hot key, the null key, and many small groups."""
    return spark.range(3000, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 250 WHEN 1 THEN NULL ELSE id % 500 END AS key",
        "pmod(hash(id), 7) AS score",
        "nullif(pmod(hash(id, 1), 10), 0) AS amount",
    )


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_totals_match_plain_window(skewed, groups):
    order_by = [F.desc("score"), "id"]
    window = Window.partitionBy(*groups)
    amount = F.coalesce("amount", F.lit(0))
    expected = skewed.withColumns(
        {
            "sum": F.sum(amount).over(window.orderBy(*order_by)),
            "sum_total": F.sum(amount).over(window),
        }
    )
    assert_same_rows(
        with_running_totals(skewed, groups, order_by, {"sum": F.col("amount")}),
        expected,
    )


def test_single_group_with_tied_scores_is_ranked_across_partitions(spark):
    df = spark.range(8000).withColumns({"model": F.lit("only"), "score": F.lit(0.5)})
    ranked = (
        with_rank(df, ["model"], ["score", "id"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (ranked["rank"] == ranked["id"] + 1).all()
    assert ranked["task"].value_counts().max() < len(ranked) / 2


@pytest.mark.parametrize("whole_order", [True, False])
def test_quantiles_and_moments_match_numpy(spark, whole_order):
    rng = np.random.default_rng(3)
    samples = {
        "long tail": rng.lognormal(9, 3, 4001).round() - 500,
        "tiny": rng.random(2000) ** 20,
        "tied": rng.integers(0, 3, 1000).astype(float),
        "crowded": 1e9 + rng.random(500),
        "two far apart": np.array([-1e12, 1e12]),
        "constant": np.full(30, 0.1),
    }
    rows = [
        (name, value)
        for name, values in samples.items()
        for value in [*values.tolist(), None]
    ]
    df = table(spark, "name string, value double", [*rows, ("all null", None)])
    if whole_order:
        distribution_df = distribution.build_distribution(
            df.groupBy("name", "value").agg(F.count("*").alias("copies")), ["name"]
        )
    else:
        distribution_df = distribution.build_bucketed_distribution(
            df, ["name"], FRACTIONS
        )
    stats = [distribution.size(), distribution.mean(), distribution.sample_stddev()]
    quantiles = F.array(*map(distribution.quantile, FRACTIONS))
    actual = {
        name: rest
        for name, *rest in distribution_df.groupBy("name")
        .agg(*stats, quantiles)
        .collect()
    }

    assert actual["all null"] == [0, None, None, [None] * len(FRACTIONS)]
    assert actual["constant"][1:3] == [0.1, 0.0]
    for name, sample in samples.items():
        assert actual[name][:3] == pytest.approx(
            [len(sample), sample.mean(), sample.std(ddof=1)], rel=1e-9
        ), name
        np.testing.assert_allclose(
            actual[name][3], np.quantile(sample, FRACTIONS), rtol=1e-11, err_msg=name
        )


def test_bucketed_distribution_sorts_only_values_near_quantile(spark):
    df = spark.range(200_000).selectExpr("double(id) AS value")
    assert distribution.build_bucketed_distribution(df, [], [0.5]).count() < 3000


def test_ceil_and_round_fraction_are_exact(spark):
    counts = table(spark, "n long", [(n,) for n in (1, 5, 100, 700, 10**15 + 1)])
    actual = counts.select(
        ceil_fraction(F.col("n"), 0.07), round_fraction(F.col("n"), 0.9)
    ).collect()
    assert list(map(tuple, actual)) == [
        (1, 1),
        (1, 5),
        (7, 90),
        (49, 630),
        (7 * 10**13 + 1, 9 * 10**14 + 1),
    ]


def test_hot_keys_include_null_key(skewed):
    assert {row.key for row in find_hot_keys(skewed, ["key"], 100).collect()} == {
        250,
        None,
    }
    assert find_hot_keys(skewed, ["key"], 2000) is None


@pytest.mark.parametrize(
    "how, match_nulls", [("inner", False), ("left", False), ("left_semi", True)]
)
def test_lookup_above_broadcast_threshold_matches_plain_join(
    spark, skewed, how, match_nulls
):
    lookup = table(
        spark,
        "key long, name string",
        [*((key, "a") for key in range(0, 500, 2)), (250, "b"), (None, "c")],
    )
    expected = (
        join_null_safe(skewed, lookup, ["key"], how)
        if match_nulls
        else skewed.join(lookup, "key", how)
    )
    joined = join_lookup(
        skewed, lookup, ["key"], how, match_nulls, broadcast_bytes=1000, busy_rows=100
    )
    assert_same_rows(joined, expected)


@pytest.fixture
def only_chosen_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("only_chosen_broadcasts")
def test_broadcast_depends_on_byte_size_not_row_count(spark, skewed, capsys):
    def get_join_plan(content_expr):
        lookup = spark.range(50).selectExpr("id AS key", f"{content_expr} AS content")
        return get_physical_plan(
            join_lookup(skewed, lookup, ["key"], broadcast_bytes=10_000), capsys
        )

    short_plan = get_join_plan("'x'")
    long_text_plan = get_join_plan("repeat('x', 200)")
    long_array_plan = get_join_plan("sequence(1, 30)")
    assert "Broadcast" in short_plan
    assert "Broadcast" not in long_text_plan + long_array_plan


@pytest.mark.parametrize(
    "how, match_nulls", [("inner", True), ("left", False), ("left_anti", False)]
)
def test_salted_join_matches_plain_join(spark, skewed, how, match_nulls):
    lookup = table(
        spark,
        "key long, name string",
        [*((key, "a") for key in range(0, 500, 2)), (250, "b"), (None, "c")],
    )
    expected = (
        join_null_safe(skewed, lookup, ["key"], how)
        if match_nulls
        else skewed.join(lookup, "key", how)
    )
    assert_same_rows(
        join_lookup(
            skewed, lookup, ["key"], how, match_nulls, broadcast_bytes=0, busy_rows=100
        ),
        expected,
    )


@pytest.mark.usefixtures("many_partitions", "only_chosen_broadcasts")
def test_hot_key_is_spread_across_partitions_without_broadcast(spark):
    facts = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    keys_df = spark.range(-1, 100).toDF("key")
    for joined in (
        salted_join(facts, keys_df, ["key"]),
        split_by_keys(facts, keys_df, broadcast_bytes=0)[1],
    ):
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 18_010 and max(partition_sizes) < 6000


def test_salted_stream_static_join_matches_batch_join(spark, skewed, tmp_path):
    skewed.write.parquet(str(tmp_path / "facts"))
    lookup = spark.range(300).selectExpr("id AS key", "-id AS name")
    stream = spark.readStream.schema(skewed.schema).parquet(str(tmp_path / "facts"))
    joined = join_lookup(stream, lookup, ["key"], "left", broadcast_bytes=0)
    run_available_now(
        spark,
        joined.writeStream.format("parquet").option("path", str(tmp_path / "joined")),
        str(tmp_path),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "joined")), skewed.join(lookup, "key", "left")
    )
