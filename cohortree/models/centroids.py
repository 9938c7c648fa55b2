"""Centroid models: nearest-centroid labelling and k-means.

Full scans run in Spark. Initial centroids are fitted locally, using only a weighted summary of
all rows whose size is independent of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.functions.geometry import log_grid_cell
from cohortree.functions.numbers import hashed_uniform
from cohortree.operators.cluster_metrics import (
    cluster_moments,
    collect_clusters_by_group,
    with_nearest_cluster,
)
from cohortree.operators.joins import LookupTable, join_lookup, join_summary
from cohortree.operators.skew import repartition_and_group
from cohortree.scratch import stage

_RESTARTS = 12
_GRID_BITS, _REFINING_BITS = 4, 0
_GRID_CORE = 1 / 16
"""Distance from the mean at which cells stop shrinking, as a fraction of the points' RMS distance from it."""
_MAX_QUANTISATION_ERROR = 0.03
"""Maximum acceptable within-cell error, as a fraction of the total clustering error."""
_SEEDING_PASSES, _SEEDS_PER_PASS = 3, 200


def label_by_nearest(
    rows: DataFrame, centroids: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Assign each row the `label` of the nearest centroid in its group; ties go to the lowest label."""
    group_centroids = collect_clusters_by_group(
        centroids.select(*by, "label", *features), by
    )
    scored = with_nearest_cluster(join_summary(rows, group_centroids, by), features)
    return scored.select(
        *rows.drop("label").columns, F.col("nearest_label").alias("label")
    )


def refine(
    rows: DataFrame, by: Sequence[str], features: Sequence[str], steps: int
) -> DataFrame:
    """Run `steps` Lloyd iterations within each group, starting from the existing `label` assignments.

    Each iteration scans the input once. Only centroids are kept between iterations, and rows are not shuffled.
    """
    labelled = rows
    for _ in range(steps):
        labelled = label_by_nearest(
            rows, cluster_moments(labelled, features, by), by, features
        )
    return labelled


def approximate_clusters(
    rows: DataFrame, by: Sequence[str], features: Sequence[str], count: int
) -> DataFrame:
    """Split each group into `count` compact clusters in a few scans, adding a `label` ordered by cluster mean.

    Each group is quantised to a grid centred on its mean, and k-means runs on the cells. If the grid
    is too coarse, the cells with the highest quantisation error are subdivided. Identical points
    get the same label.
    """

    def label_cells(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(list(features))
        centres, labels, error = _local_k_means(
            cells[list(features)].to_numpy(), cells["n_points"].to_numpy(float), count
        )
        quantisation_error = cells["sse"].sum()
        too_coarse = (
            quantisation_error > _MAX_QUANTISATION_ERROR * (error + quantisation_error)
            or len(centres) < count
        )
        return cells.assign(
            label=labels,
            coarse=too_coarse & (cells["sse"] > quantisation_error / len(cells) / 4),
        )

    cell_keys = [*by, "_cell"]
    gridded = rows.withColumns({"_cell": F.lit(0).cast("long"), "label": F.lit(0)})
    coarse_cells = cluster_moments(gridded, features, cell_keys)
    bits = _GRID_BITS
    prev_cell_count = 0
    while True:
        grid_params = coarse_cells.select(
            *cell_keys,
            F.struct(*features, F.expr("sqrt(sse / n_points) AS _spread")).alias(
                "_frame"
            ),
        )
        with_grid_params = join_summary(gridded, grid_params, cell_keys, "left")
        gridded = with_grid_params.withColumn(
            "_cell", _finer_cell(features, bits)
        ).drop("_frame")
        cells = cluster_moments(gridded, features, cell_keys).withColumn(
            "coarse", F.lit(False)
        )
        cell_labels = LookupTable(
            repartition_and_group(cells, by).applyInPandas(
                label_cells, cells.schema.toNullable()
            )
        )
        coarse_cells = cell_labels.table.where("coarse")
        if cell_labels.count == prev_cell_count or coarse_cells.isEmpty():
            labelled = join_lookup(
                gridded.drop("label"),
                cell_labels.table.select(*cell_keys, "label"),
                cell_keys,
            )
            return labelled.select(*rows.columns, "label")
        bits = _REFINING_BITS
        prev_cell_count = cell_labels.count


def _finer_cell(features: Sequence[str], bits: int) -> Column:
    grid_params = F.col("_frame")
    # Fall back to a grid centred on zero if the mean or spread overflowed.
    is_finite = grid_params["_spread"] < np.inf
    offsets = [
        F.col(name) - F.when(is_finite, grid_params[name]).otherwise(0.0)
        for name in features
    ]
    subcell = log_grid_cell(
        offsets, bits, F.when(is_finite, grid_params["_spread"] * _GRID_CORE)
    )
    return F.when(grid_params.isNull(), F.col("_cell")).otherwise(
        F.xxhash64("_cell", subcell)
    )


def k_means(
    rows: DataFrame, features: Sequence[str], count: int, tolerance: float = 0.01
) -> DataFrame:
    """Add a `label` assigning all rows to `count` non-empty clusters, or fewer if there are fewer distinct points.

    Converges once the fraction of rows closer to another cluster's mean is at most `tolerance`.
    """
    by = ["_all"]
    rows = stage(rows.withColumn("_all", F.lit(0)))
    seeds = pd.DataFrame(_init_centres(rows.select(*features), count), columns=features)
    schema = ", ".join(
        [*[f"`{name}` double" for name in features], "_all int", "label int"]
    )
    centroids = rows.sparkSession.createDataFrame(
        seeds.assign(_all=0, label=seeds.index), schema
    )
    while True:
        labelled = label_by_nearest(rows, centroids, by, features)
        means = stage(cluster_moments(labelled, features, by))
        centroids = means.select(*centroids.columns)
        scored = with_nearest_cluster(
            join_summary(labelled, collect_clusters_by_group(centroids, by), by),
            features,
        )
        used_labels, reassigned_fraction, max_distance = scored.selectExpr(
            "collect_set(label)",
            "avg(int(label != nearest_label))",
            "max(nearest_distance)",
        ).first()
        if len(used_labels) < count and max_distance:
            # Reseed an empty cluster with the row farthest from its nearest centroid.
            farthest_row = scored.orderBy(F.desc("nearest_distance"), *features).limit(
                1
            )
            unused_label = min(set(range(count)) - set(used_labels))
            centroids = centroids.union(
                farthest_row.withColumn("label", F.lit(unused_label)).select(
                    *centroids.columns
                )
            )
        elif not reassigned_fraction or reassigned_fraction <= tolerance:
            return labelled.drop("_all")


def _init_centres(points: DataFrame, count: int) -> np.ndarray:
    """Initialise with k-means|| (Bahmani et al., 2012): sample distant points, weight by assigned rows, then cluster.

    Sampling is based on hashes of the points, so the centres do not depend on how the rows are partitioned.
    """
    features = points.columns
    candidates = points.orderBy(F.xxhash64(*features)).limit(1).toPandas().to_numpy()
    if not len(candidates):
        return candidates
    for iteration in range(_SEEDING_PASSES):
        scored = _with_nearest_centre(points, candidates)
        error = scored.agg(F.sum("_distance")).first()[0]
        sampled = scored.where(
            hashed_uniform(*features, F.lit(iteration)) * error
            < F.col("_distance") * _SEEDS_PER_PASS
        )
        candidates = np.unique(
            np.vstack(
                [
                    candidates,
                    sampled.select(*features).distinct().toPandas().to_numpy(float),
                ]
            ),
            axis=0,
        )
    cluster_sizes = (
        _with_nearest_centre(points, candidates)
        .groupBy("_nearest")
        .count()
        .toPandas()
        .sort_values("_nearest")
    )
    return _local_k_means(
        candidates[cluster_sizes["_nearest"]],
        cluster_sizes["count"].to_numpy(float),
        count,
    )[0]


def _with_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    def assign_nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distances = _distances(batch.to_numpy(), centres)
            yield batch.assign(
                _nearest=distances.argmin(axis=0), _distance=distances.min(axis=0)
            )

    return points.mapInPandas(
        assign_nearest, f"{points.schema.toDDL()}, _nearest long, _distance double"
    )


def _local_k_means(
    points: np.ndarray, weights: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run weighted k-means with restarts on distinct points; return the best run's sorted centres, labels and error."""
    rng = np.random.default_rng(0)
    runs = (
        _run_lloyd(points, weights, _k_means_plus_plus(points, weights, count, rng))
        for _ in range(_RESTARTS)
    )
    centres, labels, error = min(runs, key=lambda run: run[2])
    order = np.lexsort(centres.T[::-1])
    return centres[order], np.argsort(order)[labels], error


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum((centre[:, None] - x) ** 2 for centre, x in zip(centres.T, points.T))


def _k_means_plus_plus(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed with greedy k-means++ (Arthur and Vassilvitskii, 2007), adding the candidate that most reduces the error."""
    seeds = [rng.choice(len(points), p=weights / weights.sum())]
    min_distances = _distances(points, points[seeds])[0]
    while len(seeds) < count and 0 < (error := min_distances @ weights) < np.inf:
        candidates = rng.choice(len(points), size=3, p=min_distances * weights / error)
        candidate_distances = np.minimum(
            min_distances, _distances(points, points[candidates])
        )
        best = np.argmin(candidate_distances @ weights)
        seeds.append(candidates[best])
        min_distances = candidate_distances[best]
    return points[seeds]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run Lloyd's algorithm until the error stops decreasing or a cluster would become empty."""
    labels, error = _distances(points, centres).argmin(axis=0), np.inf
    while True:
        prev_labels, prev_error = labels, error
        centres = np.column_stack(
            [
                np.bincount(labels, x * weights) / np.bincount(labels, weights)
                for x in points.T
            ]
        )
        error = float(((points - centres[prev_labels]) ** 2).sum(axis=1) @ weights)
        labels = _distances(points, centres).argmin(axis=0)
        if not (
            error < prev_error
            and (labels != prev_labels).any()
            and np.bincount(labels, minlength=len(centres)).all()
        ):
            return centres, prev_labels, error
