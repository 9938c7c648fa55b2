"""Task-local clustering: apply the merges that can be determined from a single task's tiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cohortree.clustering.keys import merge_key
from cohortree.clustering.linkage import Linkage
from cohortree.clustering.search import (
    CHAIN_TOLERANCE_FACTOR,
    MAX_COST,
    Clusters,
    PartnerSearch,
    as_matrix,
    run_offsets,
)

_SEARCHES_PER_MERGE = 4
_MIN_SEARCHES = 64
_FEWEST_SLOW_STEPS = 32


class Forest:
    """Merge trees built over the input clusters. Nodes are array indices, and merge nodes are appended."""

    def __init__(self, clusters: Clusters):
        self.count = len(clusters.tile)
        self.origin = np.tile(np.arange(self.count), 2)
        """Index of the input cluster that contains each node's lowest point id."""
        self.nodes = clusters.take(self.origin)
        self.parent = np.full(2 * self.count, -1)
        self.children = np.array([self.origin, self.origin])
        """Older and younger child of each merge node. Input clusters point to themselves."""
        self.steps: list[np.ndarray] = []
        """Batches of merge node indices, in creation order."""

    @classmethod
    def grown(
        cls,
        clusters: Clusters,
        low: np.ndarray | float = -np.inf,
        high: np.ndarray | float = np.inf,
    ) -> Forest:
        """Build a forest with all guaranteed merges applied. `low` and `high` are each cluster's tile bounds."""
        forest, previous_count = cls(clusters), None
        bounds = [
            np.broadcast_to(bound, clusters.centre.shape) for bound in (low, high)
        ]
        with np.errstate(over="ignore", invalid="ignore"):
            forest._merge_copies()
            # Rounding can create cycles among cached partners, so stop only when a fresh search finds no merges.
            while forest.count != previous_count:
                previous_count = forest.count
                should_merge_chains = forest._merge_mutual_partners(*bounds)
                while should_merge_chains:
                    should_merge_chains = forest._merge_chains(*bounds)
        return forest

    @classmethod
    def of_tiles(cls, table: pa.Table, linkage: Linkage) -> Forest:
        """Build a forest from a task's tiles, with all guaranteed merges applied."""
        return cls.grown(
            Clusters.of(table, linkage),
            as_matrix(table["low"]),
            as_matrix(table["high"]),
        )

    def layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's root, position (the number of points to its left in the tree) and depth."""
        root = np.arange(self.count)
        position, depth = np.zeros((2, self.count), int)
        for merged in reversed(self.steps):
            older, younger = self.children[:, merged]
            root[older] = root[younger] = root[merged]
            depth[older] = depth[younger] = depth[merged] + 1
            position[older] = position[merged]
            position[younger] = position[merged] + self.nodes.size[older]
        return root, position, depth

    def _merge_copies(self) -> None:
        """Merge duplicate points. They all tie at zero cost, so they are paired repeatedly, oldest first."""
        nodes = self.nodes
        points = np.flatnonzero(nodes.sse[: self.count] == 0)
        locations = np.vstack([nodes.centre[:, points], nodes.tile[points]])
        order = np.lexsort(locations)
        location_id = np.zeros(self.count, int)
        location_id[points[order]] = np.cumsum(
            (np.diff(locations[:, order], prepend=np.nan) != 0).any(axis=0)
        )
        queue = points[np.bincount(location_id)[location_id[points]] > 1]
        queue = queue[np.argsort(nodes.key[queue])]
        while True:
            queue = queue[np.argsort(location_id[self.origin[queue]], kind="stable")]
            pair_ends = np.flatnonzero(run_offsets(location_id[self.origin[queue]]) % 2)
            if not len(pair_ends):
                return
            merged = self._merge(queue[pair_ends - 1], queue[pair_ends])
            queue = np.concatenate([queue[self.parent[queue] < 0], merged])

    def _merge_mutual_partners(self, low: np.ndarray, high: np.ndarray) -> bool:
        """Merge mutual nearest neighbours (by merge cost) while guaranteed pairs remain.

        A partner is guaranteed if it costs less than a single point just outside the tile would.
        Costs never decrease, so a cluster without a guaranteed partner is deferred to a later pass.

        When merges depend on each other, high-cost clusters would have their partner invalidated
        repeatedly. To limit this, the search budget scales with the number of merges, low-cost clusters
        are queried first, and each search starts near the cluster that absorbed the previous partner.
        Returns True early once iterations with few merges have cost as much as a chain search would.
        """
        nodes = self.nodes
        partner = np.full(len(self.parent), -1)
        last_cost = np.zeros(len(self.parent))
        search_hint = np.arange(len(self.parent))
        active = unmatched = np.flatnonzero(self.parent[: self.count] < 0)
        search = PartnerSearch(nodes, active)
        indexed_count = len(active)
        search_budget = len(active)
        slow_steps = 0
        while len(unmatched):
            if slow_steps > _FEWEST_SLOW_STEPS + len(active) / _MIN_SEARCHES:
                return True
            if 2 * len(active) < indexed_count:
                search = PartnerSearch(nodes, active)
                indexed_count = len(active)
            if search_budget < len(unmatched):
                unmatched = unmatched[
                    np.argpartition(last_cost[unmatched], search_budget)
                ]
            queries = unmatched[:search_budget]
            deferred = unmatched[search_budget:]
            start_nodes = np.where(
                self.parent[search_hint[queries]] < 0, search_hint[queries], queries
            )
            a, b, cost = search.cheapest(
                queries, self._certain_below(queries, low, high), leads=start_nodes
            )
            partner[a], last_cost[a] = b, cost

            a = np.unique(np.minimum(a, b)[partner[b] == a])
            b = partner[a]
            merged = self._merge(a, b)
            last_cost[merged] = np.nextafter(last_cost[a], np.inf)
            search.put(
                search.slot_of[np.concatenate([a, b])],
                np.concatenate([merged, np.full(len(b), -1)]),
            )
            active = search.slots[search.slots >= 0]
            stale = active[(partner[active] >= 0) & (self.parent[partner[active]] >= 0)]
            search_hint[stale], partner[stale] = self.parent[partner[stale]], -1
            unmatched = np.concatenate([merged, stale, deferred])
            search_budget = max(_SEARCHES_PER_MERGE * len(merged), _MIN_SEARCHES)
            slow_steps += search_budget == _MIN_SEARCHES
        return False

    def _merge_chains(self, low: np.ndarray, high: np.ndarray) -> bool:
        """Merge every other link of each chain in one batch (see `chains`). Return whether most clusters merged."""
        nodes = self.nodes
        active = np.flatnonzero(self.parent[: self.count] < 0)
        queries, partner, cost = PartnerSearch(nodes, active).cheapest(
            active, self._certain_below(active, low, high), count=2
        )
        # The two extra entries are sentinels for "guaranteed" and, at index -1, "no partner".
        neighbours = np.full((2, self.count + 2), -1)
        neighbour_costs = np.zeros((2, self.count + 2))
        (
            neighbours[run_offsets(queries), queries],
            neighbour_costs[run_offsets(queries), queries],
        ) = (partner, cost)
        (nearest, second_nearest), guaranteed_sentinel = neighbours, self.count

        follower = active[second_nearest[nearest[active]] == active]
        leader = nearest[follower]
        leader_nearest = nearest[nearest[follower]]
        post_merge_cost = nodes.cost_with_union(
            leader, leader_nearest, nearest[leader_nearest]
        )
        is_eligible = (
            (nearest[leader_nearest] != leader)
            & (post_merge_cost * CHAIN_TOLERANCE_FACTOR > neighbour_costs[1, leader])
            & (post_merge_cost < MAX_COST)
        )
        depends_on = np.full(len(nearest), -1)
        depends_on[follower[is_eligible]] = leader_nearest[is_eligible]
        depends_on[
            np.append(active[nearest[nearest[active]] == active], guaranteed_sentinel)
        ] = guaranteed_sentinel
        for _ in range(len(active).bit_length()):
            depends_on = depends_on[depends_on]
        follower = active[
            (depends_on[active] == guaranteed_sentinel)
            & ((nearest[nearest[active]] != active) | (nearest[active] < active))
        ]
        return 4 * len(self._merge(nearest[follower], follower)) > len(active)

    def _certain_below(
        self, clusters: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the cost of merging each cluster with any cluster outside its tile."""
        centroid = self.nodes.centre[:, clusters]
        origin = self.origin[clusters]
        boundary_distance = np.minimum(
            centroid - low[:, origin], high[:, origin] - centroid
        ).min(axis=0)
        return self.nodes.cheaper_than_beyond(clusters, boundary_distance)

    def _merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        nodes = self.nodes
        older, younger = np.where(nodes.key[a] < nodes.key[b], [a, b], [b, a])
        merged = np.arange(self.count, self.count + len(a))
        nodes.key[merged] = np.frompyfunc(merge_key, 3, 1)(
            nodes.cost(a, b), nodes.key[older], nodes.key[younger]
        )
        nodes.sse[merged] = nodes.sse[a] + nodes.sse[b] + nodes.increase(a, b)
        nodes.size[merged] = nodes.size[a] + nodes.size[b]
        # Update the centroid incrementally so that merging identical points introduces no rounding error.
        delta = (
            (nodes.centre[:, younger] - nodes.centre[:, older])
            * nodes.size[younger]
            / nodes.size[merged]
        )
        nodes.centre[:, merged] = nodes.centre[:, older] + np.where(
            np.isfinite(delta), delta, 0
        )
        lowest_id_child = np.where(nodes.first_id[a] < nodes.first_id[b], a, b)
        for column in (nodes.tile, nodes.first_id, self.origin):
            column[merged] = column[lowest_id_child]
        self.parent[a] = self.parent[b] = merged
        self.children[:, merged] = older, younger
        self.count += len(merged)
        self.steps.append(merged)
        return merged
