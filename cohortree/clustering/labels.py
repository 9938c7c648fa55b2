"""Assign cluster labels to rows without materialising the merge tree.

Labels depend only on the top of the tree, so each pass records only which cluster each cluster was
merged into. A group is cut in the task that completes it, and its labels are propagated back through
the earlier passes. Throughout, a cluster is represented by its first point and carries that point's row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortree.clustering.cuts import auto_cut
from cohortree.clustering.forest import Forest
from cohortree.clustering.keys import is_point
from cohortree.clustering.linkage import Linkage
from cohortree.clustering.passes import merge_in_passes
from cohortree.clustering.search import as_vectors, run_offsets
from cohortree.clustering.tiles import (
    ClusterCounts,
    as_clusters,
    as_unranked_clusters,
    extend_schema,
    map_tiles,
)
from cohortree.clustering.tree import MergeTree
from cohortree.operators.joins import LookupTable, join_lookup
from cohortree.scratch import stage
from cohortree.session import task_rows

_PASSTHROUGH_COLUMNS = ("group", "first_id", "row", "whole")
_OUTCOME_SCHEMA = "has_members boolean, label int, absorbed_into long, key binary, size long, sse double, centre array<double>"
_LABEL_COLUMNS = ("group", "first_id", "row", "has_members", "label")


def cluster(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    order: str | Sequence[str],
    linkage: Linkage = Linkage.UNION,
    truncate: bool = False,
) -> DataFrame:
    """Cluster the rows within each `by` group and add a `label` column. See `MergeTree.build` and `auto_cut`.

    Requires only one shuffle if every group fits in a single task.
    """
    cluster_counts, linkage = ClusterCounts.of_counts(df.groupBy(*by).count()), Linkage(
        linkage
    )
    can_skip_sort = not isinstance(order, str) and cluster_counts.largest <= task_rows(
        df.sparkSession
    )
    points = (as_unranked_clusters if can_skip_sort else as_clusters)(
        df.drop("label"), by, features, order
    )

    def merge_tiles(table: pa.Table) -> pa.Table:
        return _compute_merge_outcomes(table, Forest.of_tiles(table, linkage), truncate)

    def build_pass_outcomes(tiled: DataFrame, total: int, _: int) -> DataFrame:
        return map_tiles(
            tiled,
            total,
            merge_tiles,
            extend_schema(tiled, _PASSTHROUGH_COLUMNS, _OUTCOME_SCHEMA),
        )

    *earlier_passes, final_pass = merge_in_passes(
        points, cluster_counts, len(features), linkage, build_pass_outcomes
    )
    if not earlier_passes:
        return final_pass.select("row.*", "label")

    labelled = cut = stage(final_pass.select(*_LABEL_COLUMNS))
    for outcomes in reversed(earlier_passes):
        completed = outcomes.filter("whole").select(*_LABEL_COLUMNS)
        root_labels = labelled.filter("has_members").selectExpr(
            "group", "first_id AS absorbed_into", "label"
        )
        absorbed = join_lookup(
            outcomes.filter("absorbed_into IS NOT NULL").drop("label"),
            root_labels,
            ["group", "absorbed_into"],
        )
        labelled = labelled.union(completed).union(absorbed.select(*_LABEL_COLUMNS))
        cut = cut.union(completed)

    # In rare cases the cut splits a cluster from an earlier pass. Fall back to the full tree for those groups.
    unresolved_groups = LookupTable(
        cut.filter("label IS NULL").select("group").distinct()
    )
    if unresolved_groups.table.isEmpty():
        return labelled.select("row.*", "label")
    unresolved_rows = unresolved_groups.join(points, ["group"], "left_semi").select(
        "row.*"
    )
    tree = MergeTree.build(unresolved_rows, by, features, order, linkage)
    resolved_rows = unresolved_groups.join(labelled, ["group"], "left_anti").select(
        "row.*", "label"
    )
    return resolved_rows.union(tree.assign(auto_cut(tree, truncate), "label"))


def _compute_merge_outcomes(
    clusters: pa.Table, forest: Forest, truncate: bool
) -> pa.Table:
    """Return each input cluster's label, its `absorbed_into` id, or the active cluster it now represents."""
    is_whole_group = clusters["whole"].to_numpy()
    first_id = clusters["first_id"].to_numpy()
    roots = forest.nodes.take(forest.layout()[0][: len(clusters)])
    is_active = ~is_whole_group & (roots.first_id == first_id)
    labels = _auto_labels(forest, truncate)[: len(clusters)]
    return pa.table(
        {
            **{name: clusters[name] for name in _PASSTHROUGH_COLUMNS},
            "has_members": clusters["size"].to_numpy() > 1,
            "label": pa.array(labels, pa.int32(), mask=~is_whole_group | (labels < 0)),
            "absorbed_into": pa.array(roots.first_id, mask=is_whole_group | is_active),
            "key": pa.array(roots.key, pa.binary(), mask=~is_active),
            "size": pa.array(roots.size.astype(np.int64), mask=~is_active),
            "sse": pa.array(roots.sse, mask=~is_active),
            "centre": as_vectors(roots.centre, is_active),
        }
    )


def _auto_labels(forest: Forest, truncate: bool) -> np.ndarray:
    """Return the `auto_cut` label for each node of a complete tree, or -1 for nodes that are not below the cut."""
    key, tile = forest.nodes.key, forest.nodes.tile
    roots = np.flatnonzero(forest.parent[: forest.count] < 0)
    older, younger = np.zeros((2, tile.max() + 1), int)
    older[tile[roots]], younger[tile[roots]] = forest.children[:, roots]
    threshold = key[
        older if truncate else np.where(is_point(key[older]), younger, older)
    ]

    # Flag nodes created at or before the threshold. The trailing False is a sentinel for parent index -1.
    is_below_cut = np.append(
        key[: forest.count] <= threshold[tile[: forest.count]], False
    )
    is_below_cut[roots] = is_point(key[roots])
    cut = np.flatnonzero(
        is_below_cut[:-1] & ~is_below_cut[forest.parent[: forest.count]]
    )
    # Sort within each tile: the root's older child first, then by parent key, then by node key.
    ranks = [
        np.unique(key[nodes], return_inverse=True)[1]
        for nodes in (cut, forest.parent[cut])
    ]
    cut = cut[np.lexsort([*ranks, cut != older[tile[cut]], tile[cut]])]
    labels = np.full(forest.count, -1)
    labels[cut] = run_offsets(tile[cut])
    for merged in reversed(forest.steps):
        merges_below_cut = merged[is_below_cut[merged]]
        labels[forest.children[:, merges_below_cut]] = labels[merges_below_cut]
    return labels
