"""Spatial partitioning of cluster groups into tiles: boxes of feature space that each fit in one task.

DataFrames in this module have one row per cluster, with the columns in `CLUSTER_COLUMNS`:

    group      struct of the grouping columns; each group is clustered independently
    key        see `keys`
    first_id   the lowest point id in the cluster, which also identifies the cluster within its group
    size, sse  the number of points and their sum of squared errors
    centre     the centroid, an array with one element per feature
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortree.clustering.keys import point_key
from cohortree.clustering.search import as_matrix
from cohortree.functions.geometry import squared_length
from cohortree.functions.numbers import all_finite, all_of, hashed_uniform
from cohortree.operators.joins import LookupTable
from cohortree.operators.ordering import with_monotonic_id
from cohortree.operators.skew import repartition_and_group
from cohortree.scratch import stage
from cohortree.session import get_max_tasks, task_rows, get_task_count

CLUSTER_COLUMNS = ("group", "key", "first_id", "size", "sse", "centre")

TileFunction = Callable[[pa.Table], pa.Table | Iterable[pa.Table]]
"""Maps complete tiles to a table or an iterable of tables, with columns in the order of the output schema."""

_SAMPLES_PER_TILE = 128
_FAN_OUT = 64
"""Maximum number of child tiles per split. Children that are still too large are split again."""
_MIN_BUNDLE_ROWS = 2_000
_WAVES = 8
"""Partitions vary in size, so allow this many tasks per concurrent task slot."""


def as_clusters(
    rows: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    order: str | Sequence[str],
) -> DataFrame:
    """Convert each row to a singleton cluster, keeping the original row in the `row` struct.

    `order` ranks the points for tie-breaking. It is either the name of an integer column that is
    unique within a group, or a list of arbitrary columns, which requires a sort.
    """
    ranked, point_id = (
        (rows, order)
        if isinstance(order, str)
        else (with_monotonic_id(rows, "_rank", order), "_rank")
    )
    # Adding zero normalises -0.0 to 0.0, so that equal points have identical representations.
    centre = F.array(*[F.col(name).cast("double") + 0.0 for name in features])
    non_finite_error = F.raise_error(
        F.lit(f"cannot cluster rows with null, NaN or infinite {' or '.join(features)}")
    )
    return ranked.select(
        F.struct(*(by or [F.lit(0).alias("_all")])).alias("group"),
        point_key(F.col(point_id)).alias("key"),
        F.col(point_id).cast("long").alias("first_id"),
        F.lit(1).cast("long").alias("size"),
        F.lit(0.0).alias("sse"),
        F.when(all_finite(features), centre)
        .otherwise(non_finite_error)
        .alias("centre"),
        F.struct(*rows.columns).alias("row"),
    )


def as_unranked_clusters(
    rows: DataFrame, by: Sequence[str], features: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like `as_clusters` without the sort, for single-tile groups. `map_tiles` ranks the points by `order`."""
    clusters = as_clusters(rows.withColumn("_rank", F.lit(0)), by, features, "_rank")
    order = F.struct(*[F.col("row")[name] for name in order])
    return clusters.withColumns(
        {"order": order, "row": F.col("row").dropFields("_rank")}
    )


@dataclass(frozen=True)
class ClusterCounts:
    """The number of clusters in total and in the largest group."""

    total: int
    largest: int

    @classmethod
    def of(cls, clusters: DataFrame) -> ClusterCounts:
        """Count the clusters."""
        return cls.of_counts(clusters.groupBy("group").count())

    @classmethod
    def of_counts(cls, groups: DataFrame) -> ClusterCounts:
        """Aggregate a precomputed per-group `count` column."""
        total, largest = groups.agg(F.sum("count"), F.max("count")).first()
        return cls(total or 0, largest or 0)


@dataclass(frozen=True)
class Sample:
    """A deterministic sample of cluster centroids, in which `per_tile` rows correspond to one task's row limit."""

    rows: DataFrame
    per_tile: int

    @classmethod
    def of(cls, clusters: DataFrame, seed: int = 0) -> Sample:
        """Sample the clusters using a seeded hash."""
        limit = task_rows(clusters.sparkSession)
        per_tile = min(_SAMPLES_PER_TILE, limit)
        uniform = hashed_uniform("group", "first_id", F.lit(seed))
        candidates = clusters.select(
            "group", "centre", "sse", (uniform * limit / per_tile).alias("draw")
        )
        return cls(stage(candidates.filter("draw <= 1").hint("rebalance")), per_tile)


@dataclass(frozen=True)
class Tiling:
    """A partitioning of each large group's feature space into tiles. An unsplit group has the single tile 0.

    Each level is a lookup table that maps a group and tile to its child tiles.
    """

    dims: int
    levels: tuple[LookupTable, ...] = ()

    @classmethod
    def fit(cls, sample: Sample, dims: int) -> Tiling:
        """Split tiles until each one fits in a task or contains only identical points."""
        tiling = cls(dims)
        while True:
            located = tiling.locate(sample.rows)
            tile_stats = located.groupBy("group", "tile").agg(
                F.count("*").alias("sampled"),
                (F.min("centre") < F.max("centre")).alias("divisible"),
            )
            oversized = LookupTable(
                tile_stats.filter(
                    F.col("divisible") & (F.col("sampled") > sample.per_tile)
                )
            )
            if oversized.table.isEmpty():
                return tiling
            child_tiles = _split_oversized_tiles(
                oversized.join(located, ["group", "tile"]), sample.per_tile
            )
            tiling = cls(dims, (*tiling.levels, LookupTable(child_tiles)))

    def locate(self, clusters: DataFrame) -> DataFrame:
        """Add the `tile` that contains each cluster's centroid, and the tile's bounds `low` and `high`."""
        axes = range(self.dims)
        in_bounds = all_of(
            F.expr(f"centre[{d}] >= part_low[{d}] AND centre[{d}] < part_high[{d}]")
            for d in axes
        )
        bounds = {
            "low": F.array(
                *[F.expr(f"greatest(low[{d}], part_low[{d}])") for d in axes]
            ),
            "high": F.array(
                *[F.expr(f"least(high[{d}], part_high[{d}])") for d in axes]
            ),
        }
        return self._descend(
            clusters.withColumns(unbounded_corners(self.dims)), in_bounds, bounds
        )

    def reach(self, clusters: DataFrame, squared_radius: Column) -> DataFrame:
        """Return one row for each cluster and each `tile` within the given radius of its centroid."""
        gaps = [
            f"greatest(part_low[{d}] - centre[{d}], centre[{d}] - part_high[{d}], 0d)"
            for d in range(self.dims)
        ]
        return self._descend(
            clusters,
            squared_length([F.expr(gap) for gap in gaps]) <= squared_radius,
            {},
        )

    def _descend(
        self, clusters: DataFrame, predicate: Column, updates: dict[str, Column]
    ) -> DataFrame:
        rows = clusters.withColumn("tile", F.lit(0).cast("long"))
        for level in self.levels:
            matched = level.join(rows, ["group", "tile"], "left").filter(
                F.col("part").isNull() | predicate
            )
            rows = matched.withColumns(
                {"tile": F.coalesce("part", "tile"), **updates}
            ).select(*rows.columns)
        return rows


def unbounded_corners(dims: int) -> dict[str, Column]:
    """Return the `low` and `high` bounds of a tile that covers the entire feature space."""
    return {"low": F.lit([-math.inf] * dims), "high": F.lit([math.inf] * dims)}


def map_tiles(
    tiled: DataFrame, total: int, func: TileFunction, schema: StructType
) -> DataFrame:
    """Apply `func` to chunks of complete tiles, with `tile` renumbered to be unique across the groups in a chunk.

    Small tiles share a partition (`bundle`), so a million tiny groups cost no more than a few large ones. Large
    tiles may hash to the same partition, but a chunk exceeds the per-task row limit only if it is a single tile.
    Each partition is streamed through Python, which holds one chunk and its result in memory at a time.
    """
    spark = tiled.sparkSession
    limit = task_rows(tiled.sparkSession)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total // _MIN_BUNDLE_ROWS
    )
    max_partitions = max(_WAVES * get_max_tasks(spark), get_task_count(spark, total))
    num_partitions = min(
        max(math.ceil(2 * total / limit), min_partitions, 1), max_partitions
    )
    partitioned = tiled.withColumn(
        "bundle", F.pmod(F.hash("group", "tile"), F.lit(num_partitions))
    )
    partitioned = partitioned.repartitionById(num_partitions, "bundle")
    window = Window.partitionBy("bundle")
    if "order" in tiled.columns:
        ranked = partitioned.withColumn(
            "first_id", F.row_number().over(window.orderBy("order")).cast("long")
        )
        partitioned = ranked.withColumn("key", point_key(F.col("first_id"))).drop(
            "order"
        )
    numbered = partitioned.withColumn(
        "number", F.dense_rank().over(window.orderBy("group", "tile"))
    )
    sorted_rows = numbered.sortWithinPartitions("bundle", "group", "tile")
    renumbered = sorted_rows.withColumn("tile", F.col("number")).drop(
        "bundle", "number"
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_by_tile(batches, limit):
            yield from _to_record_batches(func(chunk))
            # Arrow's pool would otherwise retain freed memory, on top of what NumPy allocates for the next chunk.
            pa.default_memory_pool().release_unused()

    return renumbered.mapInArrow(process_partition, schema)


def extend_schema(rows: DataFrame, kept: Sequence[str], extra_ddl: str) -> StructType:
    """Return a schema with the `kept` columns of `rows`, followed by the columns defined in `extra_ddl`."""
    return StructType(
        [
            *(StructField(name, rows.schema[name].dataType) for name in kept),
            *StructType.fromDDL(extra_ddl),
        ]
    )


def _chunk_by_tile(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Split rows sorted by tile into chunks of as many complete tiles as fit in `limit` rows, and at least one."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        while len(rows) > limit and rows["tile"][0] != rows["tile"][-1]:
            tiles = rows["tile"].to_numpy()
            end = np.searchsorted(tiles, max(tiles[limit], tiles[0] + 1))
            yield rows.slice(0, end)
            rows = rows.slice(end)
        buffered = rows.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _to_record_batches(
    result: pa.Table | Iterable[pa.Table],
) -> Iterator[pa.RecordBatch]:
    for table in [result] if isinstance(result, pa.Table) else result:
        yield from table.to_batches()


def _split_oversized_tiles(sampled: DataFrame, per_tile: int) -> DataFrame:
    """Split each oversized tile into child tiles, using a bounded subsample of its sampled rows."""

    def split_tile(table: pa.Table) -> pa.Table:
        subsample_fraction = len(table) / table["sampled"][0].as_py()
        low, high = _split_space(
            as_matrix(table["centre"]), per_tile * subsample_fraction
        )
        parent = table.select(["group", "tile"]).take(np.zeros(len(low), int))
        child_ids = parent["tile"].to_numpy() * _FAN_OUT + np.arange(1, len(low) + 1)
        return pa.table(
            [*parent.columns, child_ids, low, high],
            ["group", "tile", "part", "part_low", "part_high"],
        )

    schema = extend_schema(
        sampled,
        ["group", "tile"],
        "part long, part_low array<double>, part_high array<double>",
    )
    subsampled = sampled.filter(
        F.col("draw") * F.col("sampled") <= _SAMPLES_PER_TILE * _FAN_OUT
    )
    return repartition_and_group(
        subsampled.drop("low", "high"), ["group", "tile"]
    ).applyInArrow(split_tile, schema)


def _split_space(
    points: np.ndarray, capacity: float
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Partition the entire space by repeatedly splitting the box with the most points, and return the boxes' bounds."""
    boxes = [(points, np.full(len(points), -np.inf), np.full(len(points), np.inf))]
    while len(boxes) < _FAN_OUT:
        splittable_counts = [
            members.shape[1] * (members != members[:, :1]).any()
            for members, _, _ in boxes
        ]
        if max(splittable_counts) <= capacity:
            break
        members, low, high = boxes.pop(np.argmax(splittable_counts))
        axis, split_value = _find_best_split(members)
        is_below = members[axis] < split_value
        axis_mask = np.arange(len(points)) == axis
        boxes.append(
            (members[:, is_below], low, np.where(axis_mask, split_value, high))
        )
        boxes.append(
            (members[:, ~is_below], np.where(axis_mask, split_value, low), high)
        )
    return [low for _, low, _ in boxes], [high for _, _, high in boxes]


def _find_best_split(points: np.ndarray) -> tuple[int, float]:
    """Return the axis and split value of the widest gap near the median.

    Clusters next to a tile boundary cannot merge, so boundaries should fall in sparse regions. This also
    keeps each pass's boundaries away from the clusters left unmerged by the previous pass's boundaries.
    """
    sorted_values = np.sort(points, axis=1)
    gaps = (
        np.diff(sorted_values / 2, axis=1)
        + (sorted_values[:, 1:] > sorted_values[:, :-1]) * np.finfo(float).tiny
    )
    imbalance = np.abs(np.arange(1, points.shape[1]) / points.shape[1] - 0.5)
    max_imbalance = max(0.15, imbalance[gaps.any(axis=0)].min())
    axis, index = np.unravel_index(
        np.argmax(gaps * (imbalance <= max_imbalance)), gaps.shape
    )
    lower, upper = sorted_values[axis, index : index + 2]
    return axis, max(lower / 2 + upper / 2, np.nextafter(lower, np.inf))
