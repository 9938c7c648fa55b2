"""Cut a merge tree into flat clusters.

A cut is a threshold in the merge order. Its clusters are the nodes created at or before the threshold
whose parent is created after it, so every cut is a filter on `key <= threshold < parent`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortree.clustering.keys import upper_bound_key, is_point
from cohortree.clustering.tree import MergeTree
from cohortree.operators.joins import join_lookup
from cohortree.operators.ordering import top_n_per_group
from cohortree.scratch import stage


def auto_cut(tree: MergeTree, truncate: bool = False) -> DataFrame:
    """Return the nodes of the automatic cut, each with its `label`.

    The cut crosses the root's longer branch, using the key of the root's older child as the threshold.
    That child gets label 0, and the other clusters are labelled in merge order.

    If that child is a single point (an outlier that merges last), the threshold precedes all merges.
    The outlier then gets label 0 and the rest of the group label 1. `truncate` disables this special
    case: each point up to the outlier becomes its own cluster, and later points get a null label.
    """
    top_nodes = tree.nodes.filter("depth <= 1").groupBy("group")
    older = F.min("key")
    younger = F.coalesce(F.max(F.when(F.col("depth") == 1, F.col("key"))), F.min("key"))
    threshold = older if truncate else F.when(is_point(older), younger).otherwise(older)
    nodes = join_lookup(
        tree.nodes.drop("row"),
        top_nodes.agg(older.alias("older"), threshold.alias("moment")),
        ["group"],
    )
    key = F.col("key")
    cut = nodes.filter(
        ((key <= nodes.moment) | is_point(key)) & (nodes.parent > nodes.moment)
    )
    cut = cut.withColumns({"lost": key > nodes.moment, "follows": key != nodes.older})
    numbered = tree.number(
        stage(cut) if tree.has_large_groups else cut,
        "label",
        ["lost", "follows", "parent", "key"],
    )
    labelled = numbered.withColumn(
        "label", F.when(~F.col("lost"), F.col("label").cast("int"))
    )
    return labelled.drop("older", "moment", "lost", "follows")


def describe_auto_cut(tree: MergeTree) -> DataFrame:
    """Return the `by` columns, label, root_node, n_points, sse and cluster_count for each `auto_cut` cluster."""
    cut = auto_cut(tree)
    cluster_counts = cut.groupBy("group").agg(
        F.count("*").cast("int").alias("cluster_count")
    )
    node_ids = tree.numbered().select("group", "key", F.col("node").alias("root_node"))
    return (
        cut.join(node_ids, ["group", "key"])
        .join(cluster_counts, "group")
        .select(
            *tree.group_columns,
            "label",
            "root_node",
            F.col("size").alias("n_points"),
            "sse",
            "cluster_count",
        )
    )


def cut_by_cost(tree: MergeTree, max_cost: float) -> DataFrame:
    """Return the nodes that remain when merging stops before the first merge whose cost exceeds `max_cost`."""
    if max_cost < 0:
        raise ValueError(f"a cost limit cannot be negative: {max_cost}")
    threshold = F.lit(upper_bound_key(max_cost))
    return tree.nodes.filter(
        (F.col("key") <= threshold) & (F.col("parent") > threshold)
    )


def cut_by_count(tree: MergeTree, k_values: Sequence[int]) -> DataFrame:
    """For each `k` in `k_values`, return each group's k cluster nodes, or its points if it has fewer than k."""
    if min(k_values) < 1:
        raise ValueError(f"a cut needs at least one cluster: {list(k_values)}")
    max_k = max(k_values)
    # Only the root and the children of the last merges can appear in these cuts.
    candidates = tree.nodes.drop("row").filter(F.col("depth") < max_k)
    top_nodes = top_n_per_group(
        candidates, 2 * max_k - 1, "rank", [F.desc("parent"), "key"], ["group"]
    )
    reverse_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("key"))
    )
    k_ranges = top_nodes.withColumns(
        {
            "from_k": F.expr("rank DIV 2 + 1"),
            "to_k": F.when(is_point(F.col("key")), max_k).otherwise(reverse_rank),
        }
    )
    cuts = k_ranges.withColumn("k", F.explode(F.lit(sorted(set(k_values))))).filter(
        "k BETWEEN from_k AND to_k"
    )
    return cuts.drop("rank", "from_k", "to_k")


def nested_clusters(tree: MergeTree, k_values: Sequence[int]) -> DataFrame:
    """Return the input rows with a cluster_<k> column per k, holding the lowest point id in the row's cluster."""
    # This ordering puts each node after all its ancestors and before any cluster to its right.
    preorder_window = Window.partitionBy("group").orderBy("position", "k")
    cluster_columns = {
        f"cluster_{k}": F.last(
            F.when(F.col("k") == k, F.col("first_id")), ignorenulls=True
        ).over(preorder_window)
        for k in k_values
    }
    finest_cut = (
        cut_by_count(tree, k_values)
        .withColumns(cluster_columns)
        .filter(F.col("k") == max(k_values))
    )
    return tree.assign(finest_cut, *cluster_columns)


def elbow_curve(tree: MergeTree, max_k: int) -> DataFrame:
    """Return within_sse, unexplained_share (of total SSE) and largest_cluster per group and `k` up to `max_k`."""
    cuts = cut_by_count(tree, range(1, max_k + 1)).groupBy("group", "k")
    curve = cuts.agg(
        F.count("*").alias("clusters"),
        F.sum("sse").alias("within_sse"),
        F.max("size").alias("largest_cluster"),
    ).filter("clusters = k")
    total_sse = F.first("within_sse").over(Window.partitionBy("group").orderBy("k"))
    unexplained_share = F.try_divide("within_sse", total_sse).alias("unexplained_share")
    return curve.select(
        *tree.group_columns, "k", "within_sse", unexplained_share, "largest_cluster"
    )
