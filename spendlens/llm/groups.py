"""Skew-tolerant operations on groups of any size: tiled pairwise joins and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.workspace import Workspace
from spendlens.operators.skew import salted_join

TILE_ROWS = 256


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hash_col: str,
    condition: Column,
    how: str,
) -> DataFrame:
    """Join on ``key`` and ``condition``, which refers to the two sides by the aliases ``a`` and ``b``.

    Both sides must include the group sizes ``left_rows`` and ``right_rows``. Each group is hash-partitioned on
    ``hash_col`` into tiles of about ``TILE_ROWS`` rows per side, which are distributed across tasks.
    """

    def count_strips(side: str) -> Column:
        return F.ceil(F.col(f"{side}_rows") / TILE_ROWS)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_strip = df.withColumn(
            f"{side}_strip", F.pmod(F.xxhash64(hash_col), count_strips(side))
        )
        return with_strip.withColumn(
            f"{other_side}_strip",
            F.explode(F.sequence(F.lit(0), count_strips(other_side) - 1)),
        )

    same_tile = [
        F.col(f"a.{name}") == F.col(f"b.{name}")
        for name in (key, "left_strip", "right_strip")
    ]
    left_tiles = assign_tiles(left, "left", "right").alias("a")
    right_tiles = assign_tiles(right, "right", "left").alias("b")
    return left_tiles.join(right_tiles, [*same_tile, condition], how)


def connected_components(work: Workspace, edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Alternates large-star and small-star steps (Kiveris et al., 2014), which converges in
    few iterations even on long chains and never increases the number of edges.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = work.stage(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = work.stage(_small_star(work.stage(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_child) = 1 AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return salted_join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = salted_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(child.alias("node"), F.col("lowest").alias("root")).distinct()
