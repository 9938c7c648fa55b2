"""Find cluster pairs that are guaranteed to merge, regardless of tile boundaries.

Mutual nearest neighbours (by merge cost) always merge. A cluster also merges with its second-nearest
neighbour if it is that cluster's nearest neighbour, and its own nearest neighbour is guaranteed to merge
elsewhere and then cost more. In a chain, such as evenly spaced points, every other link therefore depends
on the previous one. Connected components resolve these dependencies in a few iterations, so a single
pass halves a chain of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.clustering.linkage import Linkage
from cohortree.clustering.partners import find_cheapest_partners
from cohortree.clustering.search import CHAIN_TOLERANCE_FACTOR, MAX_COST
from cohortree.clustering.tiles import Tiling
from cohortree.operators.components import connected_components
from cohortree.scratch import stage


def find_guaranteed_merges(
    active_clusters: DataFrame, tiling: Tiling, total: int, linkage: Linkage
) -> DataFrame:
    """Return the `group` and the `leader` and `follower` ids of each guaranteed merge. Pairs are disjoint."""
    neighbours = find_cheapest_partners(
        active_clusters, tiling, total, linkage, count=2
    )
    cluster_stats = active_clusters.select(
        "group",
        "first_id",
        F.expr("struct(double(size) AS size, sse, centre) AS cluster"),
    )
    candidates = stage(neighbours.join(cluster_stats, ["group", "first_id"]))
    followers = candidates.filter("rank = 1").selectExpr(
        "group", "partner_id AS leader", "first_id AS follower", "cluster"
    )
    leaders = candidates.withColumnsRenamed(
        {"first_id": "leader", "partner_id": "follower", "cluster": "led"}
    )
    # Mutual pairs get negative node ids, so any pair that depends on one gets a negative component id.
    node_id = F.expr("if(rank = 1, -1, 1) * (monotonically_increasing_id() + 1)")
    pairs = leaders.join(followers, ["group", "leader", "follower"])
    pairs = stage(
        pairs.withColumns(
            {
                "node": node_id,
                "cluster": _merged_cluster(F.col("led"), F.col("cluster")),
            }
        )
    )

    nearest_neighbours = followers.selectExpr(
        "group", "follower AS leader", "leader AS rival"
    )
    competing_pairs = pairs.selectExpr(
        "group", "follower AS rival", "leader AS taker", "node AS b", "cluster AS grown"
    )
    dependent_pairs = (
        pairs.filter("rank = 2")
        .join(nearest_neighbours, ["group", "leader"])
        .join(competing_pairs, ["group", "rival"])
    )
    post_merge_cost = _merge_cost(F.col("led"), F.col("grown"), linkage)
    is_costlier = (post_merge_cost * CHAIN_TOLERANCE_FACTOR > F.col("cost")) & (
        post_merge_cost < MAX_COST
    )
    eligible_pairs = dependent_pairs.filter("taker != leader").filter(is_costlier)
    components = connected_components(
        eligible_pairs.selectExpr(
            "struct(group, led.centre) AS place", "node AS a", "b"
        )
    )
    guaranteed_pairs = pairs.join(components, "node", "left").filter(
        "if(rank = 1, leader < follower, component < 0)"
    )
    return guaranteed_pairs.select("group", "leader", "follower")


def _sse_increase(a: Column, b: Column) -> Column:
    squared_distance = F.aggregate(
        F.zip_with(a.centre, b.centre, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return a["size"] * b["size"] / (a["size"] + b["size"]) * squared_distance


def _merge_cost(a: Column, b: Column, linkage: Linkage) -> Column:
    return _sse_increase(a, b) + (a.sse + b.sse if linkage == Linkage.UNION else 0.0)


def _merged_cluster(a: Column, b: Column) -> Column:
    size = a["size"] + b["size"]
    centroid = F.zip_with(
        a.centre, b.centre, lambda x, y: x + (y - x) * b["size"] / size
    )
    return F.struct(
        size.alias("size"),
        _merge_cost(a, b, Linkage.UNION).alias("sse"),
        centroid.alias("centre"),
    )
