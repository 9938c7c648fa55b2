"""Build the full merge trees, recording each node with its position and depth."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.clustering.forest import Forest
from cohortree.clustering.keys import MAX_KEY
from cohortree.clustering.linkage import Linkage
from cohortree.clustering.passes import merge_in_passes
from cohortree.clustering.search import as_vectors
from cohortree.clustering.tiles import ClusterCounts, extend_schema, map_tiles
from cohortree.scratch import stage

_PASSTHROUGH_COLUMNS = ("group", "row", "made_in")
_NODES_AT_ONCE = 10_000


def agglomerate(
    clusters: DataFrame, cluster_counts: ClusterCounts, dims: int, linkage: Linkage
) -> DataFrame:
    """Merge each group into a single cluster and return all tree nodes. See `MergeTree` for the schema."""
    initial_clusters = clusters.withColumn("made_in", F.lit(0))
    *earlier_passes, final_pass = merge_in_passes(
        initial_clusters,
        cluster_counts,
        dims,
        linkage,
        partial(_build_pass_nodes, linkage),
    )
    return _combine_passes(earlier_passes, stage(final_pass))


def _build_pass_nodes(
    linkage: Linkage, tiled: DataFrame, total: int, number: int
) -> DataFrame:
    """Return one row per input cluster and per merge, positioned relative to `top`, its subtree root in this pass.

    Unmerged nodes have a null parent unless their tile contains the entire group (`whole`). New merge
    nodes have `made_in` set to the pass `number`.
    """

    def merge_tiles(table: pa.Table) -> Iterator[pa.Table]:
        return _iter_node_chunks(table, Forest.of_tiles(table, linkage))

    node_schema = (
        "whole boolean, key binary, parent binary, top binary, first_id long, size long, sse double, "
        "centre array<double>, position long, depth int"
    )
    nodes = map_tiles(
        tiled,
        total,
        merge_tiles,
        extend_schema(tiled, _PASSTHROUGH_COLUMNS, node_schema),
    )
    return nodes.fillna(number, "made_in")


def _iter_node_chunks(clusters: pa.Table, forest: Forest) -> Iterator[pa.Table]:
    """Yield nodes in chunks. With three keys per row, a single table would use as much memory as the forest."""
    passthrough = clusters.select(_PASSTHROUGH_COLUMNS).combine_chunks()
    whole_group_flags = clusters["whole"].to_numpy()
    root, position, depth = forest.layout()
    keys = pa.array(np.append(forest.nodes.key[: forest.count], MAX_KEY), pa.binary())
    for start in range(0, forest.count, _NODES_AT_ONCE):
        indices = np.arange(start, min(start + _NODES_AT_ONCE, forest.count))
        nodes = forest.nodes.take(indices)
        origin = forest.origin[indices]
        parent = forest.parent[indices]
        is_whole_group = whole_group_flags[origin]
        is_active = (parent < 0) & ~is_whole_group
        input_indices = pa.array(indices, mask=indices >= len(clusters))
        yield pa.table(
            {
                "group": passthrough["group"].take(origin),
                "row": passthrough["row"].take(input_indices),
                "made_in": passthrough["made_in"].take(input_indices),
                "whole": is_whole_group,
                "key": keys.take(indices),
                "parent": keys.take(pa.array(parent % len(keys), mask=is_active)),
                "top": keys.take(pa.array(root[indices], mask=is_whole_group)),
                "first_id": nodes.first_id,
                "size": nodes.size.astype(np.int64),
                "sse": nodes.sse,
                "centre": as_vectors(nodes.centre, is_active),
                "position": position[indices],
                "depth": depth[indices].astype(np.int32),
            }
        )


def _combine_passes(
    earlier_passes: list[DataFrame], final_pass: DataFrame
) -> DataFrame:
    """Union all passes with absolute positions and depths, working down from the roots in the final pass."""
    columns = [
        "group",
        "key",
        "parent",
        "first_id",
        "size",
        "sse",
        "position",
        "depth",
        "row",
        "made_in",
    ]
    offset_exprs = {
        "position": F.expr("position + top_position"),
        "depth": F.expr("depth + top_depth"),
    }
    combined = final_pass.select(*columns)
    for pass_number, nodes in reversed(list(enumerate(earlier_passes, start=1))):
        roots = combined.filter(F.col("made_in") == pass_number)
        roots = roots.selectExpr(
            "group", "key AS top", "position AS top_position", "depth AS top_depth"
        )
        shifted = (
            nodes.filter("parent IS NOT NULL AND NOT whole")
            .join(stage(roots), ["group", "top"])
            .withColumns(offset_exprs)
        )
        combined = combined.union(stage(shifted.select(*columns))).union(
            nodes.filter("whole").select(*columns)
        )
    return combined.drop("made_in")
