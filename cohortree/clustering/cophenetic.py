"""Measure how well a merge tree preserves pairwise distances, without materialising the pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.clustering.tree import MergeTree
from cohortree.functions.geometry import squared_length
from cohortree.functions.moments import mean
from cohortree.operators.joins import join_summary
from cohortree.scratch import stage


def cophenetic_correlation(tree: MergeTree, features: Sequence[str]) -> DataFrame:
    """Return n_points and the `correlation` between pairwise squared distances and merge heights per group.

    A pair's height is the SSE of its lowest common ancestor. The pairwise squared distances within a cluster
    sum to its size times its SSE, which gives the sum over the pairs added by each merge. The sum of their
    squares is derived from the points' second and fourth moments.
    """
    child_stats = tree.nodes.groupBy("group", F.col("parent").alias("key")).agg(
        F.expr("double(min(size)) * max(size) AS pairs"),
        F.expr("sum(size * sse) AS within"),
    )
    merges = tree.nodes.join(child_stats, ["group", "key"])
    merges = stage(
        merges.selectExpr(
            "group", "pairs", "sse AS height", "size * sse - within AS distances"
        )
    )
    centroids = tree.points.groupBy("group").agg(
        F.array(*[mean(f"row.{name}") for name in features]).alias("centre")
    )
    # Normalise by the group's total SSE to keep fourth powers within floating-point range.
    scales = merges.groupBy("group").agg(
        F.expr("nullif(max(height), 0) AS unit"),
        F.expr("sum(pairs * height) / sum(pairs) AS mean_height"),
    )
    group_stats = stage(centroids.join(scales, "group", "left"))

    height_deviation = (F.col("height") - F.col("mean_height")) / F.col("unit")
    height_stats = join_summary(merges, group_stats, ["group"]).groupBy("group")
    height_stats = height_stats.agg(
        F.sum(height_deviation * height_deviation * F.col("pairs")).alias(
            "height_spread"
        ),
        F.sum(height_deviation * F.col("distances") / F.col("unit")).alias(
            "joint_spread"
        ),
    )
    offsets = [
        (F.col(f"row.{name}") - F.col("centre")[axis]) / F.sqrt("unit")
        for axis, name in enumerate(features)
    ]
    count = F.count("*")
    squared_norm = squared_length(offsets)
    squared_scatter_norm = squared_length(
        [F.sum(x * y) for x in offsets for y in offsets]
    )
    sum_of_squares = (
        count * F.sum(squared_norm * squared_norm)
        + F.sum(squared_norm) ** 2
        + 2 * squared_scatter_norm
    )
    distance_spread = sum_of_squares - F.try_divide(
        2 * count * F.sum(squared_norm) ** 2, count - 1
    )
    distance_stats = join_summary(tree.points, group_stats, ["group"]).groupBy("group")
    distance_stats = distance_stats.agg(
        count.alias("n_points"), distance_spread.alias("distance_spread")
    )

    spread_product = F.col("height_spread") * F.col("distance_spread")
    correlation = F.when(
        (F.col("n_points") > 2) & (spread_product > 0),
        F.col("joint_spread") / F.sqrt(spread_product),
    )
    joined_stats = distance_stats.join(height_stats, "group", "left")
    return joined_stats.select(
        *tree.group_columns, "n_points", correlation.alias("correlation")
    )
