"""In-memory search for the lowest-cost merge partners within one task, without evaluating every pair."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortree.clustering.linkage import Linkage

MAX_COST = 1e308
"""Costs that overflow are clamped to this value so that they remain comparable."""

TOLERANCE_FACTOR = 1 - 1e-12
"""Lower bounds are scaled by this factor so that rounding error never prunes a valid partner."""

CHAIN_TOLERANCE_FACTOR = 0.99
"""A cluster from a pending merge must be the more expensive partner by this margin, to allow for rounding error."""

_BOX_SLOTS = 8
_QUERY_BATCH_SIZE = 4096
_MAX_OPEN_BOXES = 32_768
"""Query batches with more candidate boxes than this are halved, as happens with high-dimensional data."""


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per feature."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).T.copy()


def as_vectors(matrix: np.ndarray, is_valid: np.ndarray) -> pa.ListArray:
    """Invert `as_matrix`, returning nulls for the columns where `is_valid` is false."""
    offsets = np.append(0, np.cumsum(is_valid) * len(matrix))
    return pa.ListArray.from_arrays(
        offsets, matrix.T[is_valid].ravel(), mask=pa.array(~is_valid)
    )


@dataclass
class Clusters:
    """Clusters from several tiles, stored as parallel arrays. Only clusters in the same tile can be partners."""

    linkage: Linkage
    tile: np.ndarray
    key: np.ndarray
    first_id: np.ndarray
    size: np.ndarray
    sse: np.ndarray
    centre: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, linkage: Linkage) -> Clusters:
        """Build the clusters from a task's input table."""
        tile, key, first_id, size, sse = (
            table[c].to_numpy() for c in ("tile", "key", "first_id", "size", "sse")
        )
        return cls(
            linkage,
            tile,
            key,
            first_id,
            size.astype(float),
            sse,
            as_matrix(table["centre"]),
        )

    def take(self, indices: np.ndarray) -> Clusters:
        """Return a copy of the clusters at the given indices."""
        columns = (self.tile, self.key, self.first_id, self.size, self.sse, self.centre)
        return Clusters(
            self.linkage, *(column.take(indices, axis=-1) for column in columns)
        )

    def base(self, a: np.ndarray) -> np.ndarray:
        """Return the base cost that each cluster in `a` contributes to any merge."""
        return self.sse[a] if self.linkage == Linkage.UNION else np.zeros(a.shape)

    def increase(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the increase in squared error from merging `a` with `b`, element-wise."""
        size_a, size_b = self.size[a], self.size[b]
        return (
            size_a
            * size_b
            / (size_a + size_b)
            * sum((x[a] - x[b]) ** 2 for x in self.centre)
        )

    def cost(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the cost of merging `a` with `b`, element-wise."""
        return np.minimum(self.base(a) + self.base(b) + self.increase(a, b), MAX_COST)

    def cost_with_union(
        self, a: np.ndarray, b: np.ndarray, c: np.ndarray
    ) -> np.ndarray:
        """Return the cost of merging `a` with the union of `b` and `c`, using the Lance-Williams formula."""
        ab = self.increase(a, b)
        ac = self.increase(a, c)
        bc = self.increase(b, c)
        size_a = self.size[a]
        size_b = self.size[b]
        size_c = self.size[c]
        increase = ((size_a + size_b) * ab + (size_a + size_c) * ac - size_a * bc) / (
            size_a + size_b + size_c
        )
        return increase + (
            self.sse[a] + self.cost(b, c) if self.linkage == Linkage.UNION else 0
        )

    def cheaper_than_beyond(self, a: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Return a strict lower bound on the cost of merging each `a` with any cluster at least `distance` away."""
        lower_bound = np.minimum(
            self.base(a) + self.size[a] / (self.size[a] + 1) * distance**2, MAX_COST
        )
        return np.where(
            np.isinf(distance),
            np.inf,
            np.nextafter(lower_bound * TOLERANCE_FACTOR, -np.inf),
        )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run of consecutive equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(
        np.where(values != np.roll(values, 1), indices, 0)
    )


class PartnerSearch:
    """A k-d tree of bounding boxes over each tile's clusters, with batched queries.

    Each box stores its bounds and the minimum size and base cost of its clusters. These give a lower
    bound on the cost of merging with any cluster in the box, which prunes all but a few boxes.
    """

    def __init__(self, clusters: Clusters, members: np.ndarray):
        self.clusters = clusters
        counts = np.bincount(clusters.tile[members])
        self.height = np.ceil(np.log2(np.maximum(counts / _BOX_SLOTS, 1))).astype(int)
        tallest_first = np.argsort(-self.height)
        leaf_counts = 1 << self.height[tallest_first]
        self.first_box = np.empty_like(leaf_counts)
        self.first_box[tallest_first] = np.cumsum(leaf_counts) - leaf_counts
        self.slots = np.full(leaf_counts.sum() * _BOX_SLOTS, -1)
        self.slot_of = np.empty(len(clusters.tile), int)
        num_stats = 2 * len(clusters.centre) + 2
        # One array per level, one column per box: the minima of the centroids, negated centroids, sizes and base costs.
        # Each tile's boxes form a complete binary tree, where the parent of box b is box b >> 1 on the next level.
        self.floors = [
            np.full((num_stats, (leaf_counts.sum() >> h) + 2), np.inf)
            for h in range(self.height.max() + 1)
        ]
        self.put(*self._arrange(members))

    def _arrange(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bisect each tile along its widest feature until every part fits in a leaf box. Return (slots, members)."""
        members = members[np.argsort(self.first_box[self.clusters.tile[members]])]
        tile = self.clusters.tile[members]
        centre = self.clusters.centre[:, members]
        box = self.first_box[tile]
        height = self.height[tile]
        indices = np.arange(len(members))
        rank = centre.argsort(axis=1).argsort(axis=1)
        order = indices
        for level in reversed(range(height.max())):
            starts = np.flatnonzero(np.diff(box, prepend=-1))
            lengths = np.diff(starts, append=len(box))
            values = centre.take(order, axis=1)
            extent = np.maximum.reduceat(values, starts, axis=1) - np.minimum.reduceat(
                values, starts, axis=1
            )
            order = order[
                np.argsort(
                    box * len(box) + rank[extent.argmax(axis=0).repeat(lengths), order]
                )
            ]
            box = box + (
                (
                    (indices >= (starts + lengths // 2).repeat(lengths))
                    & (height > level)
                )
                << level
            )
        return box * _BOX_SLOTS + run_offsets(box), members[order]

    def put(self, slots: np.ndarray, members: np.ndarray) -> None:
        """Assign members to slots and update the enclosing bounding boxes. A member of -1 clears its slot."""
        self.slots[slots] = members
        self.slot_of[members[members >= 0]] = slots[members >= 0]
        boxes = np.flatnonzero(np.bincount(slots // _BOX_SLOTS))
        box_members = self._inside(boxes)
        centre = self.clusters.centre.take(box_members, axis=1)
        stats = np.concatenate(
            [
                centre,
                -centre,
                [self.clusters.size[box_members], self.clusters.base(box_members)],
            ]
        )
        self.floors[0][:, boxes] = np.where(box_members >= 0, stats, np.inf).min(axis=1)
        for children, parents in zip(self.floors, self.floors[1:]):
            boxes = boxes >> 1
            boxes = boxes[np.diff(boxes, prepend=-1) > 0]
            parents[:, boxes] = np.minimum(
                children.take(2 * boxes, axis=1), children.take(2 * boxes + 1, axis=1)
            )

    def cheapest(
        self,
        queries: np.ndarray,
        ceiling: np.ndarray,
        count: int = 1,
        leads: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Return each query's `count` cheapest partners costing at most its `ceiling`, as (query, partner, cost).

        Ties are broken by lowest key. `leads` gives a search hint for each query: a member of its tile
        that is likely to be near low-cost partners. It defaults to the query itself.
        """
        leads = queries if leads is None else leads
        occupied = np.flatnonzero(self.slots >= 0)
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        start, batch_size = 0, _QUERY_BATCH_SIZE
        while start < len(queries):
            batch = slice(start, start + batch_size)
            limit = np.minimum(
                ceiling[batch],
                self._first_guess(queries[batch], leads[batch], occupied, count),
            )
            candidates = self._within(queries[batch], limit)
            if candidates is None:
                batch_size = len(limit) // 2
            else:
                results.append(self._lowest(*candidates, count))
                start += batch_size
        return tuple(np.concatenate(column) for column in zip(*results))

    def _inside(self, boxes: np.ndarray) -> np.ndarray:
        return self.slots[boxes * _BOX_SLOTS + np.arange(_BOX_SLOTS)[:, None]]

    def _first_guess(
        self, queries: np.ndarray, leads: np.ndarray, occupied: np.ndarray, count: int
    ) -> np.ndarray:
        """Return an upper bound on each query's `count`-th lowest cost, using the slots around its hint in `leads`."""
        indices = (
            np.searchsorted(occupied, self.slot_of[leads])
            + np.arange(-count - 4, count + 5)[:, None]
        )
        candidates = self.slots[occupied.take(indices, mode="clip")]
        is_valid = (indices >= 0) & (indices < len(occupied)) & (candidates != queries)
        is_valid &= self.clusters.tile[candidates] == self.clusters.tile[queries]
        costs = np.where(is_valid, self.clusters.cost(queries, candidates), np.inf)
        return costs.min(axis=0) if count == 1 else np.sort(costs, axis=0)[count - 1]

    def _within(
        self, queries: np.ndarray, limit: np.ndarray
    ) -> tuple[np.ndarray, ...] | None:
        """Return all partners within each query's cost limit, or None if a multi-query batch visits too many boxes."""
        clusters = self.clusters
        dims = len(self.clusters.centre)
        batch_stats = np.vstack(
            [
                clusters.centre[:, queries],
                clusters.size[queries],
                clusters.base(queries),
                limit,
            ]
        )
        height = self.height[clusters.tile[queries]]
        leaf = self.slot_of[queries] // _BOX_SLOTS
        # Traverse top-down. At each level, a query expands its unpruned boxes and adds the sibling of its own box.
        query_idx = box = np.empty(0, int)
        for level in reversed(range(height.max())):
            active = np.flatnonzero(height > level)
            query_idx = np.concatenate([query_idx, query_idx, active])
            box = np.concatenate([2 * box, 2 * box + 1, (leaf[active] >> level) ^ 1])
            query_stats = batch_stats.take(query_idx, axis=1)
            box_stats = self.floors[level].take(box, axis=1)
            gap = np.maximum(
                np.maximum(
                    box_stats[:dims] - query_stats[:dims],
                    box_stats[dims:-2] + query_stats[:dims],
                ),
                0,
            )
            size, base, max_cost = query_stats[dims:]
            lower_bound = (
                base
                + box_stats[-1]
                + size
                * box_stats[-2]
                / (size + box_stats[-2])
                * (gap * gap).sum(axis=0)
            )
            unpruned = np.flatnonzero(
                np.minimum(lower_bound * TOLERANCE_FACTOR, MAX_COST) <= max_cost
            )
            if len(unpruned) > _MAX_OPEN_BOXES and len(queries) > 1:
                return None
            query_idx = query_idx[unpruned]
            box = box[unpruned]
        query_idx = np.concatenate([query_idx, np.arange(len(queries))])
        query = queries[query_idx]
        candidates = self._inside(np.concatenate([box, leaf]))
        costs = clusters.cost(query, candidates)
        slot, hit = np.nonzero(
            (costs <= limit[query_idx]) & (candidates >= 0) & (candidates != query)
        )
        return query[hit], candidates[slot, hit], costs[slot, hit]

    def _lowest(
        self, query: np.ndarray, partner: np.ndarray, cost: np.ndarray, count: int
    ) -> tuple[np.ndarray, ...]:
        """Keep each query's `count` lowest-cost partners, comparing keys only to break ties."""
        rank = query * len(cost) + np.unique(cost, return_inverse=True)[1]
        order = np.argsort(rank)
        num_cheaper = run_offsets(query[order]) - run_offsets(rank[order])
        order = order[num_cheaper < count]
        tied = np.diff(rank[order], prepend=-1) == 0
        tied |= np.roll(tied, -1)
        by_key = order[tied][np.argsort(self.clusters.key[partner[order[tied]]])]
        order[tied] = by_key[np.argsort(rank[by_key], kind="stable")]
        order = order[run_offsets(query[order]) < count]
        return query[order], partner[order], cost[order]
