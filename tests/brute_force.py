"""Brute-force reference implementations used to verify the production algorithms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """A merge tree (dendrogram). Node ids are list indexes: leaf points first, then merges in creation order."""

    members: list[list[int]]
    children: list[tuple[int, ...]]
    sse: list[float]

    @property
    def n(self) -> int:
        return len(self.members[-1])

    def alive_after(self, node: int) -> list[int]:
        """Return the active clusters immediately after `node` was created."""
        merged = {child for pair in self.children[: node + 1] for child in pair}
        return [other for other in range(node + 1) if other not in merged]

    def cut_into(self, count: int) -> list[int]:
        return self.alive_after(max(len(self.members) - count, self.n - 1))

    def auto_cut(self, truncate: bool = False) -> list[int]:
        if self.n == 1:
            return [0]
        left, right = self.children[-1]
        if left < self.n and not truncate:
            return [left, right]
        parent = {
            child: node for node, pair in enumerate(self.children) for child in pair
        }
        return sorted(
            self.alive_after(left), key=lambda node: (node != left, parent[node], node)
        )

    def spread(self, nodes: list[int], values: list | None = None) -> list:
        """Return, for each point, the value of the node containing it. Defaults to the node's index in `nodes`."""
        values = range(len(nodes)) if values is None else values
        value_by_point = {
            point: value
            for node, value in zip(nodes, values)
            for point in self.members[node]
        }
        return [value_by_point.get(point) for point in range(self.n)]

    def labels(self, truncate: bool = False) -> list[int | None]:
        return self.spread(self.auto_cut(truncate))

    def depths(self) -> list[int]:
        depth = [0] * len(self.members)
        for node in reversed(range(len(depth))):
            for child in self.children[node]:
                depth[child] = depth[node] + 1
        return depth


def build_merge_tree(
    points: np.ndarray,
    union: bool = True,
    sizes: np.ndarray | None = None,
    errors: np.ndarray | None = None,
) -> Tree:
    """Build a tree by repeatedly merging the lowest-cost pair of clusters, choosing the first pair on ties."""
    centroids = list(np.asarray(points, float))
    node_sizes = (
        [1.0] * len(centroids) if sizes is None else [float(value) for value in sizes]
    )
    tree = Tree(
        [[index] for index in range(len(centroids))],
        [()] * len(centroids),
        [0.0] * len(centroids),
    )
    if errors is not None:
        tree.sse = list(errors)
    active = list(range(len(centroids)))
    while len(active) > 1:
        n = np.take(node_sizes, active)
        active_sse = np.take(tree.sse, active)
        sse_increase = (
            np.outer(n, n)
            / np.add.outer(n, n)
            * squared_distances(np.array([centroids[node] for node in active]))
        )
        merged_sse = np.add.outer(active_sse, active_sse) + sse_increase
        cost = np.where(
            np.tri(len(active)), np.inf, merged_sse if union else sse_increase
        )
        i, j = np.unravel_index(cost.argmin(), cost.shape)
        a, b = active[i], active[j]
        active = [node for node in active if node not in (a, b)] + [len(centroids)]
        node_sizes.append(node_sizes[a] + node_sizes[b])
        centroids.append(
            centroids[a]
            + (centroids[b] - centroids[a]) * node_sizes[b] / node_sizes[-1]
        )
        tree.members.append(tree.members[a] + tree.members[b])
        tree.children.append((a, b))
        tree.sse.append(float(merged_sse[i, j]))
    return tree


def squared_distances(
    points: np.ndarray, other_points: np.ndarray | None = None
) -> np.ndarray:
    other_points = points if other_points is None else other_points
    return sum(np.subtract.outer(x, y) ** 2 for x, y in zip(points.T, other_points.T))


def sse(points: np.ndarray) -> float:
    return float(((points - points.mean(axis=0)) ** 2).sum())


def single_linkage_labels(points: np.ndarray, max_distance: float) -> np.ndarray:
    """Label each point with the lowest index in its connected component, linking points within `max_distance`."""
    adjacency = squared_distances(points) <= max_distance**2
    labels = np.arange(len(points))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(points)).min(axis=1)
    ):
        labels = min_labels
    return labels


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    distances = np.sqrt(squared_distances(points))
    scores = []
    for row, label in zip(distances, labels):
        same_cluster = labels == label
        a = row[same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        b = min(
            row[labels == other].mean() for other in np.unique(labels[~same_cluster])
        )
        scores.append(
            0.0 if same_cluster.sum() == 1 or a == b == 0 else (b - a) / max(a, b)
        )
    return float(np.mean(scores))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]
