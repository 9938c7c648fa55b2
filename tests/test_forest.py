"""Tests for cluster merging and nearest-neighbour search within a single task."""

import itertools
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortree.clustering.forest import Forest
from cohortree.clustering.keys import MAX_KEY, upper_bound_key, merge_key
from cohortree.clustering.linkage import Linkage
from cohortree.clustering.search import Clusters, PartnerSearch
from tests import brute_force

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

# Low-cardinality coordinates make ties and duplicate points common.
lattice_points = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 3)), min_size=1, max_size=70
)


def make_singleton_clusters(points, linkage=Linkage.UNION, tile=None):
    count = len(points)
    keys = np.array([b"\x00" + i.to_bytes(8) for i in range(count)], object)
    tile = np.zeros(count, int) if tile is None else tile
    return Clusters(
        linkage,
        tile,
        keys,
        np.arange(count),
        np.ones(count),
        np.zeros(count),
        np.array(points, float).T,
    )


def merged_sets(forest):
    """Return the set of point indices in each merged cluster, ordered by merge key."""
    leaf_count = len(forest.parent) // 2
    members = [{node} if node < leaf_count else set() for node in range(forest.count)]
    for node in range(forest.count):
        if forest.parent[node] >= 0:
            members[forest.parent[node]] |= members[node]
    return [
        members[node]
        for node in np.argsort(forest.nodes.key[: forest.count])
        if node >= leaf_count
    ]


def expected_sets(points, linkage=Linkage.UNION):
    tree = brute_force.build_merge_tree(
        np.array(points), union=linkage == Linkage.UNION
    )
    return [set(members) for members in tree.members[tree.n :]]


@deterministic_settings
@given(lattice_points)
def test_tie_breaking_matches_sequential_merging(points):
    assert merged_sets(Forest.grown(make_singleton_clusters(points))) == expected_sets(
        points
    )


@deterministic_settings
@given(
    st.integers(0, 10**6),
    st.integers(1, 120),
    st.integers(1, 4),
    st.sampled_from(Linkage),
)
def test_long_tailed_points_with_duplicates(seed, count, dims, linkage):
    rng = np.random.default_rng(seed)
    points = rng.lognormal(0, 2, (count, dims))[rng.integers(0, count, count)]
    assert merged_sets(
        Forest.grown(make_singleton_clusters(points, linkage))
    ) == expected_sets(points, linkage)


@deterministic_settings
@given(st.integers(0, 10**6), st.sampled_from(Linkage))
def test_tile_merges_are_subset_of_global_merges(seed, linkage):
    points = np.random.default_rng(seed).random((120, 2))
    in_tile = ((points >= 0.1) & (points < 0.8)).all(axis=1)
    global_merges = expected_sets(
        np.vstack([points[in_tile], points[~in_tile]]), linkage
    )
    tile_merges = merged_sets(
        Forest.grown(make_singleton_clusters(points[in_tile], linkage), 0.1, 0.8)
    )
    assert tile_merges and all(merge in global_merges for merge in tile_merges)


@deterministic_settings
@given(
    st.lists(
        st.tuples(*[st.floats(allow_nan=False, allow_infinity=False)] * 2),
        min_size=1,
        max_size=40,
    )
)
def test_any_finite_values_give_a_complete_ordered_tree(points):
    for linkage in Linkage:
        forest = Forest.grown(make_singleton_clusters(points, linkage))
        children = np.flatnonzero(forest.parent >= 0)
        assert forest.count == 2 * len(points) - 1
        assert (
            forest.nodes.key[children] < forest.nodes.key[forest.parent[children]]
        ).all()


@deterministic_settings
@given(lattice_points, st.integers(1, 4))
def test_search_finds_nearest_neighbours_within_each_tile(points, k):
    point_ids = np.arange(len(points))
    tile = np.arange(len(points)) % 3 // 2
    with np.errstate(invalid="ignore"):
        search = PartnerSearch(
            make_singleton_clusters(points, Linkage.INCREASE, tile), point_ids
        )
        query_ids, neighbour_ids, _ = search.cheapest(
            point_ids, np.full(len(points), np.inf), k
        )
    for i, distances in enumerate(brute_force.squared_distances(np.array(points))):
        expected = [
            j
            for j in np.argsort(distances, kind="stable")
            if j != i and tile[j] == tile[i]
        ]
        assert list(neighbour_ids[query_ids == i]) == expected[:k]


def test_a_lattice_in_id_order_needs_few_searches_per_point(monkeypatch):
    query_counts = []
    original_cheapest = PartnerSearch.cheapest

    def spy_cheapest(search, queries, *args, **kwargs):
        query_counts.append(len(queries))
        return original_cheapest(search, queries, *args, **kwargs)

    monkeypatch.setattr(PartnerSearch, "cheapest", spy_cheapest)
    points = list(itertools.product(range(200), repeat=2))
    assert Forest.grown(make_singleton_clusters(points)).count == 2 * len(points) - 1
    assert sum(query_counts) < 6 * len(points)


@deterministic_settings
@given(st.integers(0, 10**6), st.sampled_from(Linkage), st.booleans())
def test_chain_merging_matches_sequential_merging(seed, linkage, with_ties):
    rng = np.random.default_rng(seed)
    gaps = (
        rng.choice([1, 1, 1, 1, 1, 2, 5], 90)
        if with_ties
        else np.cumprod(rng.uniform(0.97, 1.2, 90))
    )
    points = np.column_stack([np.cumsum(gaps), np.zeros(90)])
    with patch("cohortree.clustering.forest._FEWEST_SLOW_STEPS", np.inf):
        sequential_forest = Forest.grown(make_singleton_clusters(points, linkage))
    with patch("cohortree.clustering.forest._FEWEST_SLOW_STEPS", 0):
        assert merged_sets(
            Forest.grown(make_singleton_clusters(points, linkage))
        ) == merged_sets(sequential_forest)
    assert with_ties or merged_sets(sequential_forest) == expected_sets(points, linkage)


def test_a_long_chain_takes_few_steps():
    forest = Forest.grown(make_singleton_clusters([(i, 0) for i in range(20_000)]))
    assert forest.count == 39_999 and len(forest.steps) < 500


def test_merge_key_sorts_after_children_despite_rounding_error():
    a, b, c = (b"\x00" + i.to_bytes(8) for i in range(3))
    child_key = merge_key(1.0, b, c)
    assert (
        c
        < child_key
        < upper_bound_key(1.0)
        < merge_key(1.0 - 1e-16, a, child_key)
        < MAX_KEY
    )
