"""Exact multi-pass agglomerative clustering on Spark.

A group that fits in one task is merged in a single pass. A larger group is reduced over several
passes until it fits. Each pass partitions the active clusters into tiles using one of three strategies:

    space    the default: tasks apply the merges guaranteed within their tile, which is nearly all of them
    copies   a point with too many duplicates for one task is split into complete subtrees of its merge tree
    partner  when tile boundaries block most merges, mutual nearest neighbours and chains are found across tiles

Every merge is one that the sequential algorithm, which merges the lowest-cost pair at each step,
would also make. The result is therefore independent of the tiling.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.clustering.chains import find_guaranteed_merges
from cohortree.clustering.linkage import Linkage
from cohortree.clustering.tiles import ClusterCounts, Sample, Tiling, unbounded_corners
from cohortree.operators.joins import LookupTable, join_lookup
from cohortree.operators.ordering import number_rows
from cohortree.scratch import stage
from cohortree.session import task_rows

_log = logging.getLogger(__name__)

MergeTiles = Callable[[DataFrame, int, int], DataFrame]
"""Callback that merges clusters within each tile and records the merge details its caller needs.

It takes the clusters, their count and the pass number. Each cluster has its `tile`, the tile's bounds
`low` and `high`, and a `whole` flag for tiles that contain the entire group. Output rows with a
non-null `centre` are the clusters that remain active.
"""

_DUPLICATE_KEY_COLUMNS = ("group", "centre", "sse")
"""Columns that identify duplicates of a point."""
_STALLED_SHARE = 0.8
"""If more than this fraction of the clusters remains after a space pass, a partner pass follows."""
_HALVED_SHARE = 0.55
"""If at most this fraction remains after a partner pass, it found chains and another partner pass follows."""


def merge_in_passes(
    clusters: DataFrame,
    counts: ClusterCounts,
    dims: int,
    linkage: Linkage,
    merge_tiles: MergeTiles,
) -> list[DataFrame]:
    """Merge each group into one cluster and return every pass's result. All but the last are staged."""
    results: list[DataFrame] = []
    active, use_partner_pass = clusters, False
    while counts.largest > task_rows(clusters.sparkSession):
        pass_number = len(results) + 1
        sample = Sample.of(active, seed=pass_number)
        skewed = _find_skewed_points(sample)
        if skewed:
            strategy = "copies"
            tiled = _partition_duplicates(
                skewed.join(active, _DUPLICATE_KEY_COLUMNS, "left_semi")
            )
        elif use_partner_pass:
            strategy = "partner"
            tiled = _partition_by_partner(
                active, Tiling.fit(sample, dims), counts, linkage
            )
        else:
            strategy = "space"
            tiled = _partition_by_space(active, Tiling.fit(sample, dims))
        _log.info(
            "pass %d starts with %d clusters and deals them by %s",
            pass_number,
            counts.total,
            strategy,
        )
        results.append(stage(merge_tiles(tiled, counts.total, pass_number)))
        remaining = stage(
            results[-1].filter("centre IS NOT NULL").select(*active.columns)
        )
        active = (
            remaining.unionByName(
                skewed.join(active, _DUPLICATE_KEY_COLUMNS, "left_anti")
            )
            if skewed
            else remaining
        )
        previous_counts = counts
        counts = ClusterCounts.of(active)
        share = counts.total / previous_counts.total
        use_partner_pass = (
            share > _STALLED_SHARE
            if strategy == "space"
            else strategy == "partner" and share <= _HALVED_SHARE
        )
    return [
        *results,
        merge_tiles(
            _partition_by_space(active, Tiling(dims)), counts.total, len(results) + 1
        ),
    ]


def _partition_by_space(clusters: DataFrame, tiling: Tiling) -> DataFrame:
    return tiling.locate(clusters).withColumn("whole", F.col("tile") == 0)


def _find_skewed_points(sample: Sample) -> LookupTable | None:
    """Return the heavily duplicated points, or None if no point has too many duplicates for one task.

    Points above a quarter of the limit are included too, so that sampling noise does not flag more
    of them in the next pass.
    """
    duplicate_counts = (
        sample.rows.filter("sse = 0").groupBy(*_DUPLICATE_KEY_COLUMNS).count()
    )
    if duplicate_counts.filter(F.col("count") > sample.per_tile).isEmpty():
        return None
    return LookupTable(
        duplicate_counts.filter(F.col("count") > sample.per_tile / 4).drop("count")
    )


def _partition_duplicates(crowded: DataFrame) -> DataFrame:
    """Partition the duplicates of skewed points into zero-width tiles, so that only duplicates merge.

    Duplicates merge pairwise in FIFO order, forming a complete binary tree. With heap indexing, duplicate
    t of m is node 2m - 1 - t, and the leading bits of that index identify its subtree at any depth.
    """
    duplicates = number_rows(crowded, "copy", ["key"], _DUPLICATE_KEY_COLUMNS)
    duplicates = join_lookup(
        duplicates,
        duplicates.groupBy(*_DUPLICATE_KEY_COLUMNS).agg(F.count("*").alias("copies")),
        _DUPLICATE_KEY_COLUMNS,
    )
    depth = f"greatest(ceil(log2(2 * copies / {task_rows(crowded.sparkSession)})), 0)"
    subtree = F.expr(f"shiftright(heap_no, int(length(bin(heap_no)) - 1 - {depth}))")
    tile = F.xxhash64("centre").bitwiseXOR(subtree).alias("tile")
    tiled = duplicates.withColumn("heap_no", F.expr("2 * copies - 1 - copy")).select(
        *crowded.columns, tile
    )
    return tiled.withColumns(
        {"low": F.col("centre"), "high": F.col("centre"), "whole": F.lit(False)}
    )


def _partition_by_partner(
    clusters: DataFrame, tiling: Tiling, counts: ClusterCounts, linkage: Linkage
) -> DataFrame:
    """Assign a shared tile to each pair guaranteed to merge, and a singleton tile to every other cluster."""
    assignments = find_guaranteed_merges(clusters, tiling, counts.total, linkage).toDF(
        "group", "tile", "first_id"
    )
    tiled = clusters.join(assignments, ["group", "first_id"], "left").withColumn(
        "tile", F.coalesce("tile", "first_id")
    )
    return tiled.withColumns({**unbounded_corners(tiling.dims), "whole": F.lit(False)})
