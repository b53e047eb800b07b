"""KD-trees for spatial partitioning and for range queries over expanding distance shells."""

from collections.abc import Iterator

import numpy as np

GRID = 2.0**-16


class KdTree:
    """KD-tree that splits at the median of the highest-variance axis.

    Node n has children 2n and 2n + 1. The leaf bounding boxes cover the entire space, so the tree
    can also assign points that it was not built on.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.leaves = depth, 1 << depth
        self._axes, self._cuts = np.zeros(self.leaves, np.int64), np.zeros(self.leaves)
        lows = np.full((2 * self.leaves, points.shape[1]), -np.inf)
        highs, node_points = -lows, {1: points}
        for node in range(1, self.leaves):
            subset = node_points.pop(node)
            axis = subset.var(axis=0).argmax() if len(subset) else 0
            split = np.median(subset[:, axis]) if len(subset) else 0.0
            self._axes[node], self._cuts[node] = axis, split
            left, right = 2 * node, 2 * node + 1
            node_points[left], node_points[right] = (
                subset[subset[:, axis] <= split],
                subset[subset[:, axis] > split],
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = lows[right, axis] = split
        self._lows, self._highs = lows[self.leaves :], highs[self.leaves :]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        node = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + (points[rows, self._axes[node]] > self._cuts[node])
        return node - self.leaves

    def distances_to_leaves(self, target: np.ndarray) -> np.ndarray:
        """Return the squared distance from `target` to each leaf's bounding box."""
        return squared_norms(np.clip(target, self._lows, self._highs) - target)


class KdIndex:
    """KD-tree that stores its points. Queries are batched so each leaf is read once per batch."""

    def __init__(
        self, points: np.ndarray, leaf_size: int = 256, rows: np.ndarray | None = None
    ):
        rows = np.arange(len(points)) if rows is None else rows
        subset = points[rows]
        self._low = subset.min(axis=0)
        self._high = subset.max(axis=0)
        self._children = []
        if len(rows) > leaf_size:
            halves = np.array_split(
                rows[np.argsort(subset[:, subset.var(axis=0).argmax()])], 2
            )
            self._children = [KdIndex(points, leaf_size, half) for half in halves]
        else:
            self._rows, self._points = rows, subset

    def first_radius(self, targets: np.ndarray, count: int) -> np.ndarray:
        """Return the squared radius around each target that covers `count` points of its leaf."""
        if not self._children:
            return np.sort(self._to_points(targets))[:, :count][:, -1]
        left, right = self._children
        goes_left = left._to_box(targets) <= right._to_box(targets)
        radii = np.empty(len(targets))
        radii[goes_left] = left.first_radius(targets[goes_left], count)
        radii[~goes_left] = right.first_radius(targets[~goes_left], count)
        return radii

    def shell(
        self,
        targets: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
        active: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, the (target, row) pairs with squared distance in (`inner`, `outer`]."""
        active = active[self._to_box(targets[active]) <= outer[active]]
        if not self._children:
            distances = self._to_points(targets[active])
            in_shell = (distances > inner[active, None]) & (
                distances <= outer[active, None]
            )
            target_idx, row_idx = np.divmod(np.flatnonzero(in_shell), len(self._rows))
            yield active[target_idx], self._rows[row_idx]
        elif len(active):
            for child in self._children:
                yield from child.shell(targets, inner, outer, active)

    def _to_box(self, targets: np.ndarray) -> np.ndarray:
        return squared_norms(np.clip(targets, self._low, self._high) - targets)

    def _to_points(self, targets: np.ndarray) -> np.ndarray:
        augmented = np.column_stack(
            [-2 * targets, squared_norms(targets), np.ones(len(targets))]
        )
        points = self._points
        return (
            augmented
            @ np.column_stack([points, np.ones(len(points)), squared_norms(points)]).T
        )


def snap_to_grid(points: np.ndarray) -> np.ndarray:
    """Quantize coordinates so that distances are exact and each pair falls in exactly one shell."""
    return np.round(points / GRID) * GRID


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)
