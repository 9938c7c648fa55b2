"""Exact nearest-neighbour search within groups of any size, without a cross join."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.clustering.linkage import Linkage
from cohortree.clustering.search import (
    MAX_COST,
    TOLERANCE_FACTOR,
    Clusters,
    PartnerSearch,
)
from cohortree.clustering.tiles import (
    CLUSTER_COLUMNS,
    ClusterCounts,
    Sample,
    Tiling,
    as_clusters,
    extend_schema,
    map_tiles,
)
from cohortree.operators.joins import join_lookup
from cohortree.operators.ordering import top_n_per_group
from cohortree.scratch import stage
from cohortree.session import task_rows


def find_cheapest_partners(
    clusters: DataFrame, tiling: Tiling, total: int, linkage: Linkage, count: int = 1
) -> DataFrame:
    """Return each cluster's `count` lowest-cost merge partners within its group.

    The output columns are group, first_id, rank, cost, partner_key and partner_id.

    Each cluster's own tile is searched first. The result bounds the distance to any better partner,
    so only the other tiles within that radius need to be searched.
    """
    located = tiling.locate(clusters.select(*CLUSTER_COLUMNS)).withColumn(
        "home", F.col("tile")
    )
    margins = [
        F.expr(f"least(centre[{d}] - low[{d}], high[{d}] - centre[{d}])")
        for d in range(tiling.dims)
    ]
    located = located.withColumn("clearance", F.array_min(F.array(*margins))).drop(
        "low", "high"
    )
    local_queries = located.withColumns(
        {"ceiling": F.lit(math.inf), "visitor": F.lit(False)}
    )
    local_matches = _search_tiles(local_queries, total, linkage, count)
    if not tiling.levels:
        return _explode_partners(local_matches)

    max_cost = F.coalesce(F.get("partners", count - 1)["cost"], F.lit(math.inf))
    max_increase = max_cost / TOLERANCE_FACTOR - (
        F.col("sse") if linkage == Linkage.UNION else 0.0
    )
    squared_radius = F.when(
        max_cost < MAX_COST, max_increase * (1 + 1 / F.col("size"))
    ).otherwise(math.inf)
    is_resolved = squared_radius < F.col("clearance") * F.col("clearance")
    local_matches = stage(local_matches)
    replicas = tiling.reach(local_matches.filter(~is_resolved), squared_radius).filter(
        "tile != home"
    )
    members = local_matches.select(
        *CLUSTER_COLUMNS, F.col("home").alias("tile"), F.lit(False).alias("visitor")
    )
    remote_queries = replicas.select(
        *CLUSTER_COLUMNS,
        "tile",
        F.lit(True).alias("visitor"),
        max_cost.alias("ceiling"),
    )
    remote_matches = _search_tiles(
        remote_queries.unionByName(members, allowMissingColumns=True),
        total,
        linkage,
        count,
    )
    candidates = _explode_partners(local_matches.filter(~is_resolved)).unionByName(
        _explode_partners(remote_matches)
    )
    best = top_n_per_group(
        candidates, count, "rank", ["cost", "partner_key"], ["group", "first_id"]
    )
    return _explode_partners(local_matches.filter(is_resolved)).unionByName(best)


def nearest_peers(
    rows: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    point_id: str,
    count: int,
) -> DataFrame:
    """Return each row's `count` nearest other rows within its group, breaking ties by lowest id.

    The output has the `by` and id columns, peer_rank, peer_id and squared_distance. Only the first
    `count + 1` duplicates of a point can be selected as peers, so the rest are left out of the search.
    """
    point_columns = [*by, *features]
    rows = rows.select(*point_columns, point_id)
    candidates = stage(
        top_n_per_group(rows, count + 1, "_copy", [point_id], point_columns)
    )
    neighbours = _find_nearest_neighbours(
        candidates.drop("_copy"), by, features, point_id, count
    )

    candidate_ids = candidates.groupBy(*point_columns).agg(
        F.sort_array(F.collect_list(point_id)).alias("_heads")
    )
    duplicates = join_lookup(
        rows, candidate_ids.filter(F.size("_heads") > count), point_columns
    )
    dup_peers = duplicates.filter(F.col(point_id) > F.get("_heads", count)).select(
        *by,
        point_id,
        F.posexplode(F.slice("_heads", 1, count)).alias("peer_rank", "peer_id"),
    )
    return neighbours.unionByName(
        dup_peers.withColumns(
            {"peer_rank": dup_peers.peer_rank + 1, "squared_distance": F.lit(0.0)}
        )
    )


def find_cheapest_pairs(
    rows: DataFrame, by: Sequence[str], features: Sequence[str], point_id: str
) -> DataFrame:
    """Return each group's lowest-cost pair of rows to merge, among `all` pairs and among pairs of `distinct` points.

    The output has the `by` columns, scope, left_id, right_id and cost. Ties are broken by lowest ids.
    """
    candidates = top_n_per_group(
        rows.select(*by, *features, point_id), 2, "_copy", [point_id], [*by, *features]
    )
    points = stage(
        candidates.groupBy(*by, *features).agg(
            F.min(point_id).alias("_first"), F.max(point_id).alias("_second")
        )
    )
    distinct_pairs = _find_nearest_neighbours(points, by, features, "_first", 1).select(
        *by,
        (F.col("squared_distance") / 2).alias("cost"),
        F.least("_first", "peer_id").alias("left_id"),
        F.greatest("_first", "peer_id").alias("right_id"),
        F.explode(F.lit(["all", "distinct"])).alias("scope"),
    )
    dup_pairs = points.filter("_first < _second").select(
        *by, F.lit(0.0), "_first", "_second", F.lit("all")
    )
    best = (
        distinct_pairs.union(dup_pairs)
        .groupBy(*by, "scope")
        .agg(F.min(F.struct("cost", "left_id", "right_id")).alias("pair"))
    )
    return best.select(*by, "scope", "pair.left_id", "pair.right_id", "pair.cost")


def _find_nearest_neighbours(
    rows: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    point_id: str,
    count: int,
) -> DataFrame:
    """Find nearest neighbours with the partner search, since merging two points costs half their squared distance."""
    points = as_clusters(rows, by, features, point_id)
    cluster_counts = ClusterCounts.of(points)
    fits_in_task = cluster_counts.largest <= task_rows(rows.sparkSession)
    tiling = (
        Tiling(len(features))
        if fits_in_task
        else Tiling.fit(Sample.of(points), len(features))
    )
    return find_cheapest_partners(
        points, tiling, cluster_counts.total, Linkage.INCREASE, count
    ).select(
        *[f"group.{name}" for name in by],
        F.col("first_id").alias(point_id),
        F.col("rank").alias("peer_rank"),
        F.col("partner_id").alias("peer_id"),
        (F.col("cost") * 2).alias("squared_distance"),
    )


def _explode_partners(matches: DataFrame) -> DataFrame:
    exploded = matches.select("group", "first_id", F.posexplode("partners"))
    return exploded.select(
        "group", "first_id", (F.col("pos") + 1).alias("rank"), "col.*"
    )


def _search_tiles(
    tiled: DataFrame, total: int, linkage: Linkage, count: int
) -> DataFrame:
    """Find `partners` within the tile for each cluster that has a `ceiling` (maximum cost).

    Rows flagged as `visitor` are query-only and are never returned as partners.
    """
    passthrough_columns = [
        name for name in tiled.columns if name not in ("tile", "ceiling", "visitor")
    ]

    def search_chunk(table: pa.Table) -> pa.Table:
        clusters = Clusters.of(table, linkage)
        max_cost = table["ceiling"].to_numpy()
        queries = np.flatnonzero(~np.isnan(max_cost))
        replicas = np.flatnonzero(table["visitor"].to_numpy())
        with np.errstate(over="ignore", invalid="ignore"):
            search = PartnerSearch(clusters, np.arange(len(table)))
            search.put(search.slot_of[replicas], np.full(len(replicas), -1))
            query, partner, cost = search.cheapest(queries, max_cost[queries], count)
        matches = pa.StructArray.from_arrays(
            [
                cost,
                pa.array(clusters.key[partner], pa.binary()),
                clusters.first_id[partner],
            ],
            ["cost", "partner_key", "partner_id"],
        )
        partners = pa.ListArray.from_arrays(
            np.append(np.searchsorted(query, queries), len(query)), matches
        )
        return (
            table.select(passthrough_columns)
            .take(queries)
            .append_column("partners", partners)
        )

    partners_ddl = (
        "partners array<struct<cost: double, partner_key: binary, partner_id: long>>"
    )
    return map_tiles(
        tiled,
        total,
        search_chunk,
        extend_schema(tiled, passthrough_columns, partners_ddl),
    )
