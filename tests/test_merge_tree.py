"""Merge trees on Spark: cases worked by hand, and groups too large for one task."""

import logging
import threading
from functools import partial
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from cohortree.clustering import cuts, passes, tree
from cohortree.clustering.labels import cluster
from cohortree.clustering.linkage import Linkage
from cohortree.clustering.partners import find_cheapest_pairs, nearest_peers
from cohortree.clustering.proximity import proximity_groups
from cohortree.clustering.tiles import Sample, Tiling, as_clusters, map_tiles
from cohortree.clustering.tree import MergeTree
from cohortree.clustering.variants import cluster_with_confidence, split_random_halves
from cohortree.concurrency import run_concurrently
from cohortree.operators.features import standardise
from cohortree.panel import FEATURES
from cohortree.session import TASK_ROWS_CONF, settings, task_rows
from tests import brute_force
from tests.support import assert_same_rows, make_df, records

SCHEMA = "id long, part string, x double, y double"
XY = ("x", "y")

# Points, their labels, and their labels when the cut is taken literally.
HAND_COMPUTED_CASES = {
    "spread": (
        [(0, 0), (2, 0), (5, 0), (20, 0), (25, 0)],
        [2, 2, 1, 0, 0],
        [2, 2, 1, 0, 0],
    ),
    "ties": ([(0, 0), (1, 0), (0, 1), (1, 1)], [0, 0, 1, 2], [0, 0, 1, 2]),
    "outlier": ([(0, 0), (1, 0), (100, 0), (3, 0)], [1, 1, 0, 1], [1, 2, 0, None]),
    "two": ([(0, 0), (1, 0)], [0, 1], [0, None]),
    None: ([(7, 0)], [0], [0]),
}


def table(spark, groups):
    """Ids start below zero, so that their sign matters."""
    rows = [
        (at - 2, part, float(x), float(y))
        for part, points in groups.items()
        for at, (x, y) in enumerate(points)
    ]
    return make_df(spark, rows[::-1], SCHEMA)


def labels(labelled):
    found = {}
    for _, part, label in sorted(
        records(labelled.select("id", "part", "label")), key=lambda row: row[0]
    ):
        found.setdefault(part, []).append(label)
    return found


def large_groups():
    random = np.random.default_rng(3)
    crowded = random.normal(size=(170, 2))
    crowded[random.permutation(170)[:101]] = (0.0, 0.25)
    crowded[::9] = (-0.0, 0.25)
    return {
        "tail": random.lognormal(0, 2, (130, 2)),
        "lattice": random.integers(0, 8, (120, 2)).astype(float),
        "crowded": crowded,
        "equal": np.ones((70, 2)),
        None: random.random((9, 2)),
        "alone": np.zeros((1, 2)),
    }


def test_cases_worked_by_hand(spark):
    rows = table(spark, {name: case[0] for name, case in HAND_COMPUTED_CASES.items()})
    assert labels(cluster(rows, ["part"], XY, "id")) == {
        name: case[1] for name, case in HAND_COMPUTED_CASES.items()
    }
    literal = cluster(rows, ["part"], XY, "id", truncate=True)
    assert labels(literal) == {
        name: case[2] for name, case in HAND_COMPUTED_CASES.items()
    }
    assert labels(cluster(rows, ["part"], XY, "id", Linkage.INCREASE))["spread"] == [
        0,
        0,
        0,
        1,
        2,
    ]


@pytest.mark.parametrize("truncate", [False, True])
def test_cutting_a_stored_tree_equals_cutting_in_the_task(spark, truncate):
    rows = table(
        spark,
        large_groups() | {name: case[0] for name, case in HAND_COMPUTED_CASES.items()},
    )
    stored = MergeTree.build(rows, ["part"], XY, "id")
    in_task = cluster(rows, ["part"], XY, "id", truncate=truncate)
    assert_same_rows(stored.assign(cuts.auto_cut(stored, truncate), "label"), in_task)


def test_merges_worked_by_hand(spark):
    merges = MergeTree.build(
        table(spark, {"spread": HAND_COMPUTED_CASES["spread"][0]}), [], XY, "id"
    ).merges()
    assert_same_rows(
        merges,
        [
            (5, 0, 1, 2, 2.0),
            (6, 3, 4, 2, 12.5),
            (7, 2, 5, 3, 38 / 3),
            (8, 6, 7, 5, 513.2),
        ],
    )


@pytest.mark.parametrize("value", [None, nan, inf])
def test_a_feature_that_is_not_finite_is_refused(spark, value):
    with pytest.raises(PySparkException, match="cannot cluster rows"):
        MergeTree.build(
            make_df(spark, [(0, "a", 1.0, 1.0), (1, "a", value, 1.0)], SCHEMA),
            ["part"],
            XY,
            "id",
        )


def test_split_groups_give_the_exact_tree(cramped, caplog, monkeypatch):
    monkeypatch.setattr(tree, "_SCANNED_BLOCK", 16)
    monkeypatch.setattr(tree, "_WIDE_BLOCK", 64)
    monkeypatch.setattr(passes, "_STALLED_SHARE", 0.6)
    with caplog.at_level(logging.INFO, passes.__name__):
        trees = [
            partial(check_split_groups, cramped, caplog, linkage) for linkage in Linkage
        ]
        run_concurrently(cramped, *trees, partial(check_split_labels, cramped))


def check_split_groups(spark, caplog, linkage):
    groups = large_groups()
    built = MergeTree.build(table(spark, groups), ["part"], XY, "id", linkage)
    logged = [
        record.getMessage()
        for record in caplog.records
        if record.thread == threading.get_ident()
    ]
    assert {message.split()[-1] for message in logged} == {"space", "copies", "partner"}

    expected = {
        name: brute_force.build_merge_tree(points, linkage == Linkage.UNION)
        for name, points in groups.items()
    }
    merges = [
        (name, node, t)
        for name, t in expected.items()
        for node in range(t.n, len(t.members))
    ]
    assert_same_rows(
        built.merges(),
        [
            (name, node, *t.children[node], len(t.members[node]), t.sse[node])
            for name, node, t in merges
        ],
    )
    assert_same_rows(
        built.leaves_under_merges().select("part", "node", "id"),
        [
            (name, node, point - 2)
            for name, node, t in merges
            for point in t.members[node]
        ],
    )
    assert_same_rows(
        built.leaf_order().select("part", "id", "leaf_position", "leaf_depth"),
        [
            (name, p - 2, at, t.depths()[p])
            for name, t in expected.items()
            for at, p in enumerate(t.members[-1])
        ],
    )
    assert labels(built.assign(cuts.auto_cut(built), "label")) == {
        name: t.labels() for name, t in expected.items()
    }


def test_a_long_chain_needs_few_passes(spark, caplog):
    def passes_for(count):
        rows = spark.range(count).selectExpr("id", "double(id) AS x", "0d AS y")
        whole = records(MergeTree.build(rows, [], XY, "id").merges())
        caplog.clear()
        with settings(spark, {TASK_ROWS_CONF: "500"}), caplog.at_level(
            logging.INFO, passes.__name__
        ):
            assert_same_rows(MergeTree.build(rows, [], XY, "id").merges(), whole)
        return len(caplog.records)

    assert passes_for(8000) <= min(passes_for(4000) + 2, 6)


def test_standardised_labels_do_not_depend_on_extreme_units(spark):
    points, expected, _ = HAND_COMPUTED_CASES["spread"]
    groups = {
        str(unit): [(x * unit, y) for x, y in points]
        for unit in (1, 1e160, 1e-170, 7e306, 5e-324)
    }
    labelled = cluster(
        standardise(table(spark, groups), ["part"], XY), ["part"], XY, "id"
    )
    assert labels(labelled) == dict.fromkeys(groups, expected)


def check_split_labels(spark):
    expected = {
        name: brute_force.build_merge_tree(points).labels()
        for name, points in large_groups().items()
    }
    assert labels(cluster(table(spark, large_groups()), ["part"], XY, "id")) == expected


@pytest.mark.parametrize("truncate", [False, True])
def test_split_groups_get_the_same_labels_with_or_without_their_whole_tree(
    spark, truncate
):
    random = np.random.default_rng(4)
    bulk = random.lognormal(0, 1, (900, 2))
    groups = {
        "plain": bulk,
        "crowded": np.vstack([np.ones((500, 2)), bulk[:500]]),
        "outlier": np.vstack([bulk[:300], [(1e4, 0)], bulk[300:]]),
        "early cut": np.vstack([bulk, [(1e4, 0), (1e4, 0.1)]]),
        "equal": np.ones((500, 2)),
        "few equal": np.ones((180, 2)),
        None: bulk[:9],
    }
    in_one_task = labels(
        cluster(table(spark, groups), ["part"], XY, "id", truncate=truncate)
    )
    with settings(spark, {TASK_ROWS_CONF: "400"}):
        assert (
            labels(cluster(table(spark, groups), ["part"], XY, "id", truncate=truncate))
            == in_one_task
        )
    assert len(set(in_one_task["early cut"])) > 100


@pytest.fixture
def all_points(spark, large_tables):
    return spark.read.parquet(f"{large_tables}/panel_points.parquet").where(
        "abs(co2) + abs(gdp) < 1e300"
    )


def test_a_large_tree_is_the_same_split_or_in_one_task(spark, all_points):
    whole = MergeTree.build(all_points, [], FEATURES, "row_id").nodes
    with settings(spark, {TASK_ROWS_CONF: "8000"}):
        split = MergeTree.build(all_points, [], FEATURES, "row_id").nodes
    assert split.count() == whole.count() > 100_000
    assert split.exceptAll(whole).isEmpty()


def test_an_ordinary_large_group_is_labelled_without_its_tree(
    spark, all_points, monkeypatch
):
    monkeypatch.delattr(MergeTree, "build")
    ordinary = all_points.where("gdp < 100")
    in_one_task = cluster(ordinary, [], FEATURES, "row_id")
    with settings(spark, {TASK_ROWS_CONF: "4000"}):
        assert_same_rows(cluster(ordinary, [], FEATURES, "row_id"), in_one_task)


def test_no_tile_exceeds_a_task_even_after_several_levels(cramped):
    points = np.random.default_rng(0).lognormal(0, 3, (3000, 2))
    points[:1000, 0] = 1.0
    clusters = as_clusters(table(cramped, {"a": points}), ["part"], XY, "id")
    tiling = Tiling.fit(Sample.of(clusters), 2)
    sizes = [
        size for _, size in records(tiling.locate(clusters).groupBy("tile").count())
    ]
    assert len(tiling.levels) > 1
    assert sum(sizes) == len(points) and max(sizes) <= task_rows(cramped)


def test_tiles_that_meet_in_a_bundle_are_worked_on_in_turns(cramped):
    limit = task_rows(cramped)
    sizes = [limit, 1, 2, 3, limit - 6, limit + 5, limit - 1, 2]
    members = [(group, 0) for group, size in enumerate(sizes) for _ in range(size)]
    tiled = make_df(cramped, members, "group int, tile long")

    def describe(rows):
        return pa.table(
            {"groups": [np.unique(rows["group"].to_numpy())], "rows": [len(rows)]}
        )

    # An understated total puts all tiles into one bundle.
    calls = map_tiles(tiled, 1, describe, "groups array<int>, rows long")
    assert_same_rows(
        calls,
        [
            ([0], limit),
            ([1, 2, 3, 4], limit),
            ([5], limit + 5),
            ([6], limit - 1),
            ([7], 2),
        ],
    )


def test_neighbours_are_found_across_tiles(cramped):
    groups, peers, pairs = large_groups(), [], []
    for name, points in groups.items():
        distances = brute_force.squared_distances(points).tolist()
        for at, row in enumerate(distances):
            nearest = sorted(
                (distance, other) for other, distance in enumerate(row) if other != at
            )[:3]
            peers += [
                (name, at - 2, rank, other - 2, distance)
                for rank, (distance, other) in enumerate(nearest, 1)
            ]
        costs = sorted(
            (row[b] / 2, a - 2, b - 2)
            for a, row in enumerate(distances)
            for b in range(a + 1, len(row))
        )
        for scope, among in (
            ("all", costs),
            ("distinct", [pair for pair in costs if pair[0] > 0]),
        ):
            pairs += [(name, scope, a, b, cost) for cost, a, b in among[:1]]
    assert_same_rows(
        nearest_peers(table(cramped, groups), ["part"], XY, "id", 3), peers
    )
    assert_same_rows(
        find_cheapest_pairs(table(cramped, groups), ["part"], XY, "id"), pairs
    )


def test_proximity_is_exact_where_witnesses_miss_the_only_link(cramped):
    along = np.random.default_rng(1).random(300) / 4
    line = np.column_stack([along, along])
    across = np.array([1, -1]) / np.sqrt(2)
    apart = np.vstack([line, line + 0.251 * across])
    groups = {
        "apart": apart,
        "bridged": np.vstack([apart, line[7] + 0.0011 * across]),
        "exact": np.array([(0.0, 0.0), (0.25, 0.0), (0.25, -0.25), (0.51, 0.0)]),
        "huge": np.array([(1e300, 0.1), (1e300, 0.3), (-1e300, 0)]),
        "chain": np.column_stack(
            [np.random.default_rng(2).permutation(200) * 0.2, np.zeros(200)]
        ),
    }
    rows, expected = [], []
    for name, points in groups.items():
        with np.errstate(over="ignore"):
            first, start = brute_force.single_linkage_labels(
                points, 0.25
            ).tolist(), len(rows)
        rows += [(start + at, name, *point) for at, point in enumerate(points.tolist())]
        expected += [
            (start + at, start + lowest, first.count(lowest))
            for at, lowest in enumerate(first)
        ]
    found = proximity_groups(make_df(cramped, rows, SCHEMA), ["part"], XY, "id", 0.25)
    assert_same_rows(found.select("id", "group_id", "group_size"), expected)


def test_confidence_is_lowest_for_a_point_halfway_between_mirror_images(spark):
    blob = np.random.default_rng(5).normal(0, 0.3, (40, 2))
    points = np.vstack(
        [[(0, 0)], blob + (10, 0), -blob - (10, 0), blob + (200, 0), blob + (205, 0)]
    )
    rows = table(spark, {"a": points})
    rated = (
        cluster_with_confidence(rows, ["part"], XY, "id")
        .toPandas()
        .set_index("id")
        .sort_index()
        .confidence
    )
    assert rated.idxmin() == -2 and rated.min() < 0.8 < rated.median()

    home = np.array(brute_force.build_merge_tree(points).labels())
    scores = [[] for _ in points]
    for _, drawn in split_random_halves(rows, "id", 10).toPandas().groupby("resample"):
        at = np.sort(drawn.id) + 2
        again = np.array(brute_force.build_merge_tree(points[at]).labels())
        for point, label in zip(at, again):
            before = (home[at] == home[point]) & (at != point)
            after = (again == label) & (at != point)
            scores[point].append((before & after).sum() / (before | after).sum())
    assert list(rated) == pytest.approx([np.mean(score) for score in scores])
