"""A k-d tree partitioner that recursively splits space into cells with roughly equal numbers of points."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Maximum number of point-box pairs compared in one batch, to bound memory use.
_PAIRS_PER_STEP = 2**14


@dataclass(frozen=True)
class KDTree:
    """Splits in level order. Node ``i`` routes a point to ``2i + 2`` if above its ``border``, else to ``2i + 1``."""

    depth: int
    axis: np.ndarray
    border: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, depth: int) -> KDTree:
        """Build a tree of ``depth`` levels from a sample of distinct points, splitting on the highest-variance axis."""
        num_splits = 2**depth - 1
        axis = np.zeros(num_splits, dtype=int)
        threshold = np.full(num_splits, np.inf)
        node_points = {0: sample}
        for node in range(num_splits):
            points = node_points.pop(node)
            if len(points) > 1:
                axis[node] = points.var(axis=0).argmax()
                coords = points[:, axis[node]]
                median = np.median(coords)
                threshold[node] = median if median < coords.max() else coords.mean()
            goes_right = points[:, axis[node]] > threshold[node]
            node_points[2 * node + 1], node_points[2 * node + 2] = (
                points[~goes_right],
                points[goes_right],
            )
        return cls(depth, axis, threshold)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf cell that contains each point."""
        rows = np.arange(len(points))
        node = np.zeros(len(points), dtype=int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[rows, self.axis[node]] > self.border[node])
        return node - len(self.axis)


@dataclass(frozen=True)
class BoundingBoxes:
    """The minimum and maximum corners of each tree node's bounding box, by level from the root to the leaf cells."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of_cells(cls, low: np.ndarray, high: np.ndarray) -> BoundingBoxes:
        """Build the hierarchy by merging the cells' boxes pairwise. An empty cell has corners of +inf and -inf."""
        levels = [(low, high)]
        while len(low) > 1:
            low = np.minimum(low[::2], low[1::2])
            high = np.maximum(high[::2], high[1::2])
            levels.insert(0, (low, high))
        return cls(levels)

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the cells whose bounding box is closer to each point than that point's radius.

        Returns row indices, cell indices and distances, sorted by row and then by distance.
        """
        matches = []
        stack = [(0, np.arange(len(points)), np.zeros(len(points), dtype=int))]
        while stack:
            level, rows, nodes = stack.pop()
            if len(rows) > _PAIRS_PER_STEP:
                stack += [
                    (level, *batch)
                    for batch in zip(np.array_split(rows, 2), np.array_split(nodes, 2))
                ]
                continue
            (low, high), coords = self.levels[level], points[rows]
            axis_distances = np.maximum(
                np.maximum(low[nodes] - coords, coords - high[nodes]), 0
            )
            distances = np.sqrt((axis_distances * axis_distances).sum(axis=1))
            in_range = distances < radius[rows]
            if level == len(self.levels) - 1:
                matches.append((rows[in_range], nodes[in_range], distances[in_range]))
            else:
                stack.append(
                    (
                        level + 1,
                        rows[in_range].repeat(2),
                        (2 * nodes[in_range, None] + (0, 1)).ravel(),
                    )
                )
        rows, cells, distances = map(np.concatenate, zip(*matches))
        order = np.lexsort((cells, distances, rows))
        return rows[order], cells[order], distances[order]
