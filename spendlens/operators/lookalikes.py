"""Approximate nearest-neighbour join from consumer cards to business cards.

Business points are partitioned into k-d tree cells. Each consumer first searches its own cell. It then searches, in
rounds and nearest first, the cells that could contain a business closer by more than the tolerance factor, and each
better match prunes the remaining cells. Each task repeats this search on a finer local k-d tree. The number of cells
and candidates is not capped, so the match distance is always within a factor of ``tolerance`` of the true nearest
distance, and exact at a tolerance of 1. The result is deterministic and independent of input partitioning.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.columns import BUSINESS, CARD_COL, CONSUMER, RATIO_FEATURES, SEED
from spendlens.functions.features import arrow_to_matrix, behaviour_vector
from spendlens.operators.cells import BoundingBoxes, KDTree
from spendlens.runtime import checkpoint

APPROXIMATION_FACTOR = 1.1
POINTS_PER_CELL = 8192
# Approximate maximum number of rows from each side (consumers and businesses) in one tile.
TILE_ROWS = 12_000

_MATCH_COLUMN = "business_card_number"
_NUM_DIMENSIONS = len(RATIO_FEATURES)
# These two limits cap the sample at about a million points. Cells still too large at the maximum depth are tiled.
_MAX_DEPTH = 16
_SAMPLES_PER_CELL = 16
_LEAF_SIZE = 32
# Search round boundaries within a consumer's candidate cells, nearest first. The last round covers all remaining cells.
_SEARCH_ROUND_BOUNDS = (0, 3, 2**_MAX_DEPTH)


def find_nearest_businesses(
    profiles: DataFrame,
    tolerance: float = APPROXIMATION_FACTOR,
    cell_points: int = POINTS_PER_CELL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Match each consumer card to its approximate nearest business card by ratio features, excluding self-matches."""
    return find_nearest_businesses_with_stats(
        profiles, tolerance, cell_points, tile_rows
    ).select(CARD_COL, _MATCH_COLUMN, "distance")


def find_nearest_businesses_with_stats(
    profiles: DataFrame,
    tolerance: float = APPROXIMATION_FACTOR,
    cell_points: int = POINTS_PER_CELL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Like `find_nearest_businesses`, but also count each consumer's tile ``visits`` and distance ``comparisons``."""
    points = profiles.filter(F.col(CARD_COL).isNotNull()).select(
        CARD_COL, "label", behaviour_vector().alias("point")
    )
    # Deduplicate businesses by point. Two cards per point suffice, since at most one can be the consumer's own card.
    businesses = checkpoint(
        points.filter(F.col("label") == BUSINESS)
        .groupBy("point")
        .agg(F.min(CARD_COL).alias("first_card"), F.max(CARD_COL).alias("last_card"))
    )
    tree = _build_cells(businesses, cell_points)
    cell_id = _assign_cell(tree)
    businesses = checkpoint(businesses.withColumn("cell", cell_id))
    consumers = checkpoint(
        points.filter(F.col("label") == CONSUMER).select(
            CARD_COL, "point", cell_id.alias("cell")
        )
    )

    def run_search_round(state: DataFrame, queries: DataFrame) -> DataFrame:
        matches = _search_cells(
            queries.select(CARD_COL, "point", "cell", "distance"),
            businesses,
            tile_rows,
            tolerance,
        )
        best_match = F.min(
            F.when(F.col("distance").isNotNull(), F.struct("distance", _MATCH_COLUMN))
        )
        grouped = state.unionByName(matches, allowMissingColumns=True).groupBy(CARD_COL)
        return checkpoint(
            grouped.agg(
                *(F.max(name).alias(name) for name in ("point", "cell")),
                *(best_match[name].alias(name) for name in (_MATCH_COLUMN, "distance")),
                *(F.sum(name).alias(name) for name in ("visits", "comparisons")),
            )
        )

    consumers = consumers.withColumn("distance", F.lit(None).cast("double"))
    state = run_search_round(consumers, consumers)
    if tree.depth:
        radius = F.coalesce(F.col("distance") / tolerance, F.lit(math.inf))
        candidate_cells = F.array_remove(
            _find_cells_within_radius(
                _compute_bounding_boxes(businesses, tree), radius
            ),
            F.col("cell"),
        )
        for start, end in pairwise(_SEARCH_ROUND_BOUNDS):
            round_queries = checkpoint(
                state.withColumn(
                    "cell", F.slice(candidate_cells, start + 1, end - start)
                )
            )
            state = run_search_round(
                state, round_queries.withColumn("cell", F.explode("cell"))
            )
    return state.drop("point", "cell")


def _build_cells(businesses: DataFrame, cell_points: int) -> KDTree:
    """Build the k-d tree from a bounded sample, selected and ordered deterministically by a hash of each point."""
    count = max(businesses.count(), 1)
    depth = min((math.ceil(count / cell_points) - 1).bit_length(), _MAX_DEPTH)
    fraction = min(1.0, _SAMPLES_PER_CELL * 2**depth / count)
    hashed = businesses.select(
        "point", (F.xxhash64("point", F.lit(SEED)) / 2.0**64 + 0.5).alias("draw")
    )
    sample = hashed.filter(F.col("draw") <= fraction).toArrow().sort_by("draw")
    return KDTree.around(arrow_to_matrix(sample["point"], _NUM_DIMENSIONS), depth)


def _compute_bounding_boxes(businesses: DataFrame, tree: KDTree) -> BoundingBoxes:
    def aggregate_axes(agg_name: str) -> Column:
        return F.expr(
            f"array({', '.join(f'{agg_name}(point[{axis}])' for axis in range(_NUM_DIMENSIONS))})"
        ).alias(agg_name)

    bounds = (
        businesses.groupBy("cell")
        .agg(aggregate_axes("min"), aggregate_axes("max"))
        .toArrow()
    )
    mins, maxs = (
        np.full((2**tree.depth, _NUM_DIMENSIONS), fill_value)
        for fill_value in (np.inf, -np.inf)
    )
    cell_ids = bounds["cell"].to_numpy()
    mins[cell_ids], maxs[cell_ids] = arrow_to_matrix(
        bounds["min"], _NUM_DIMENSIONS
    ), arrow_to_matrix(bounds["max"], _NUM_DIMENSIONS)
    return BoundingBoxes.of_cells(mins, maxs)


def _assign_cell(tree: KDTree) -> Column:
    @F.arrow_udf("long")
    def find_cell(points: pa.Array) -> pa.Array:
        return pa.array(tree.home(arrow_to_matrix(points, _NUM_DIMENSIONS)))

    return find_cell("point")


def _find_cells_within_radius(boxes: BoundingBoxes, radius: Column) -> Column:
    @F.arrow_udf("array<long>")
    def query_radius(points: pa.Array, radii: pa.Array) -> pa.Array:
        rows, cell_ids, _ = boxes.within(
            arrow_to_matrix(points, _NUM_DIMENSIONS), radii.to_numpy()
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(points) + 1)).astype(np.int32), cell_ids
        )

    return query_radius("point", radius)


def _search_cells(
    queries: DataFrame, businesses: DataFrame, tile_rows: int, tolerance: float
) -> DataFrame:
    """Search each query's cell for a closer business. Skewed cells are salted on both sides into evenly sized tiles."""

    def compute_salt_counts(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias(output_col)
        )

    def group_by_tile(df: DataFrame, card_col: str, salt_col: str, replica_col: str):
        salted = df.join(F.broadcast(salt_counts), "cell").withColumn(
            salt_col, F.pmod(F.xxhash64(card_col), F.col(salt_col)) + 1
        )
        replicated = salted.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(1).cast("long"), F.col(replica_col))),
        )
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
        return replicated.toDF(*replicated.columns).groupBy("cell", "row", "column")

    # Safe to broadcast: one row per cell, and the depth limit bounds the number of cells.
    salt_counts = checkpoint(
        compute_salt_counts(queries, "row").join(
            compute_salt_counts(businesses, "column"), "cell"
        )
    )
    card_type = queries.schema[CARD_COL].dataType.simpleString()
    tiles = group_by_tile(queries, CARD_COL, "row", "column").cogroup(
        group_by_tile(businesses, "first_card", "column", "row")
    )
    schema = f"{CARD_COL} {card_type}, {_MATCH_COLUMN} {card_type}, distance double, visits long, comparisons long"
    return tiles.applyInArrow(
        lambda left, right: _find_nearest_in_tile(left, right, tolerance), schema
    )


def _find_nearest_in_tile(
    queries: pa.Table, businesses: pa.Table, tolerance: float
) -> pa.Table:
    """For each query, return a business closer than its current best ``distance``, or nulls if none is found."""
    queries = queries.sort_by(CARD_COL)
    businesses = businesses.sort_by("first_card")
    cards, first_cards, last_cards = (
        queries[CARD_COL],
        businesses["first_card"],
        businesses["last_card"],
    )
    self_indices = (
        pc.index_in(
            cards, pc.if_else(pc.equal(first_cards, last_cards), first_cards, None)
        )
        .fill_null(-1)
        .to_numpy()
    )
    query_points = arrow_to_matrix(queries["point"], _NUM_DIMENSIONS)
    target_points = arrow_to_matrix(businesses["point"], _NUM_DIMENSIONS)
    initial_distance = queries["distance"].fill_null(math.inf).to_numpy()
    nearest, distance, comparisons = _find_nearest_points(
        query_points, target_points, self_indices, initial_distance, tolerance
    )
    first_cards, last_cards = (
        column.take(pa.array(nearest, mask=nearest < 0))
        for column in (first_cards, last_cards)
    )
    matches = {
        _MATCH_COLUMN: pc.if_else(
            pc.equal(first_cards, cards), last_cards, first_cards
        ),
        "distance": pa.array(distance, mask=nearest < 0),
    }
    return pa.table(
        {
            CARD_COL: cards,
            **matches,
            "visits": np.ones_like(comparisons),
            "comparisons": comparisons,
        }
    )


def _find_nearest_points(
    queries: np.ndarray,
    targets: np.ndarray,
    self_indices: np.ndarray,
    initial_distance: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's approximate nearest target index, its distance, and the number of comparisons.

    A query never matches its entry in ``self_indices``. The index is -1 if nothing closer than ``initial_distance``
    is found.
    """
    nearest = np.full(len(queries), -1)
    distance = initial_distance.copy()
    comparisons = np.zeros(len(queries), dtype=np.int64)
    tree = KDTree.around(targets, (len(targets) // _LEAF_SIZE).bit_length())
    targets_by_leaf = _group_indices_by_value(tree.home(targets), 2**tree.depth)
    mins = np.array(
        [targets[indices].min(axis=0, initial=np.inf) for indices in targets_by_leaf]
    )
    maxs = np.array(
        [targets[indices].max(axis=0, initial=-np.inf) for indices in targets_by_leaf]
    )
    half_sq_norms = (targets**2).sum(axis=1) / 2

    def search_leaves(query_indices: np.ndarray, leaf_ids: np.ndarray) -> None:
        for target_indices, positions in zip(
            targets_by_leaf, _group_indices_by_value(leaf_ids, len(targets_by_leaf))
        ):
            if len(target_indices) and len(rows := query_indices[positions]):
                distance_proxy = (
                    half_sq_norms[target_indices]
                    - queries[rows] @ targets[target_indices].T
                )
                candidates = target_indices[
                    np.where(
                        self_indices[rows, None] == target_indices,
                        np.inf,
                        distance_proxy,
                    ).argmin(axis=1)
                ]
                candidate_distance = np.linalg.norm(
                    queries[rows] - targets[candidates], axis=1
                )
                is_closer = (candidate_distance < distance[rows]) & (
                    candidates != self_indices[rows]
                )
                nearest[rows[is_closer]], distance[rows[is_closer]] = (
                    candidates[is_closer],
                    candidate_distance[is_closer],
                )
                comparisons[rows] += len(target_indices)

    unmatched = np.flatnonzero(np.isinf(distance))
    search_leaves(unmatched, tree.home(queries[unmatched]))
    rows, candidate_leaves, box_distance = BoundingBoxes.of_cells(mins, maxs).within(
        queries, distance / tolerance
    )
    leaf_rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    for start, end in pairwise(_SEARCH_ROUND_BOUNDS):
        in_round = (
            (start <= leaf_rank)
            & (leaf_rank < end)
            & (box_distance < distance[rows] / tolerance)
        )
        search_leaves(rows[in_round], candidate_leaves[in_round])
    return nearest, distance, comparisons


def _group_indices_by_value(values: np.ndarray, num_groups: int) -> list[np.ndarray]:
    return np.split(
        np.argsort(values, kind="stable"),
        np.bincount(values, minlength=num_groups).cumsum()[:-1],
    )
