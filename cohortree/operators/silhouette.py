"""Approximate the standard silhouette score, whose exact value requires all pairwise distances.

Each cluster is binned on a grid centred on its median, fine in the middle and coarse in the tails.
Distances are then computed between cells instead of points. Unlike sampling, binning keeps every
outlier, which can dominate a mean distance, and the cell count depends on the range of the values
rather than on the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.functions.geometry import log_grid_cell
from cohortree.operators.cluster_metrics import CLUSTER_KEY, cluster_moments
from cohortree.operators.joins import join_summary
from cohortree.operators.skew import repartition_and_group
from cohortree.panel import FEATURES

_GRID_BITS = 3
_QUARTILE_ACCURACY = 100
_DISTANCES_PER_BATCH = 4_000_000


def approximate_silhouette(
    points_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return n_points, n_clusters and the approximate mean silhouette for each year with at least two clusters."""
    quartiles = [
        F.percentile_approx(name, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY).alias(name)
        for name in features
    ]
    quartiles_df = points_df.groupBy(*CLUSTER_KEY).agg(
        F.struct(*quartiles).alias("_quartiles")
    )
    offsets = [F.col(name) - F.col("_quartiles")[name][1] for name in features]
    iqrs = [
        F.col("_quartiles")[name][2] - F.col("_quartiles")[name][0] for name in features
    ]
    cell = log_grid_cell(offsets, _GRID_BITS, core=F.array_max(F.array(*iqrs)) / 2)
    binned_df = join_summary(points_df, quartiles_df, CLUSTER_KEY).withColumn(
        "_cell", cell
    )
    cells_df = cluster_moments(binned_df, features, ["year", "_cell"])

    def score_year(year_pdf: pd.DataFrame) -> pd.DataFrame:
        score = _compute_mean_silhouette(year_pdf.sort_values("label"), features)
        return pd.DataFrame(
            [
                (
                    year_pdf["year"].iloc[0],
                    year_pdf["n_points"].sum(),
                    year_pdf["label"].nunique(),
                    score,
                )
            ]
        )

    schema = "year int, n_points long, n_clusters int, silhouette double"
    return (
        repartition_and_group(cells_df.drop("_cell"), ["year"])
        .applyInPandas(score_year, schema)
        .where("n_clusters > 1")
    )


def _compute_mean_silhouette(cells_pdf: pd.DataFrame, features: Sequence[str]) -> float:
    """Compute the weighted mean silhouette of one year's grid cells, which must be sorted by label."""
    centroids = cells_pdf[list(features)].to_numpy().T
    weights = cells_pdf["n_points"].to_numpy(float)
    variances = cells_pdf["sse"].to_numpy() / weights
    _, cluster_starts, labels = np.unique(
        cells_pdf["label"], return_index=True, return_inverse=True
    )
    cluster_sizes = np.add.reduceat(weights, cluster_starts)
    scores = np.zeros(len(cells_pdf))
    for batch in np.array_split(
        np.arange(len(cells_pdf)), len(cells_pdf) ** 2 // _DISTANCES_PER_BATCH + 1
    ):
        distances = np.sqrt(
            sum((x[batch, None] - x) ** 2 for x in centroids)
            + variances[batch, None]
            + variances
        )
        distance_sums = np.add.reduceat(distances * weights, cluster_starts, axis=1)
        is_own_cluster = labels[batch, None] == np.arange(len(cluster_sizes))
        intra_distance = distance_sums[is_own_cluster] / np.maximum(
            cluster_sizes[labels[batch]] - 1, 1
        )
        inter_distance = np.where(
            is_own_cluster, np.inf, distance_sums / cluster_sizes
        ).min(axis=1)
        denominator = np.maximum(intra_distance, inter_distance)
        is_valid = (
            (cluster_sizes[labels[batch]] > 1)
            & (denominator > 0)
            & np.isfinite(denominator)
        )
        scores[batch[is_valid]] = (inter_distance - intra_distance)[
            is_valid
        ] / denominator[is_valid]
    return float(np.average(scores, weights=weights))
