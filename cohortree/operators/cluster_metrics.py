"""Cluster metrics for a labelled panel, where each cluster is keyed by year and label.

All metrics derive from cluster sizes, centroids and squared errors, so each needs one aggregation
with a map-side combine, plus one more scan when individual rows are scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortree.functions.display import period_caption
from cohortree.functions.geometry import (
    squared_distance,
    squared_distances,
    squared_length,
)
from cohortree.functions.moments import mean, squared_error
from cohortree.operators.joins import join_summary
from cohortree.operators.ordering import top_n_per_group
from cohortree.panel import FEATURES

CLUSTER_KEY = ("year", "label")

_TYPICAL_DECIMALS = 9
"""Distances are rounded to this many decimals, so that floating-point error does not break ties."""


def cluster_moments(
    points: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ("year",)
) -> DataFrame:
    """Compute n_points, the centroid (in columns named after the features) and sse per group and label."""
    return points.groupBy(*by, "label").agg(
        F.count("*").alias("n_points"),
        *[mean(name).alias(name) for name in features],
        squared_error(features).alias("sse"),
    )


def collect_clusters_by_group(
    clusters: DataFrame, by: Sequence[str] = ("year",)
) -> DataFrame:
    """Collect each group into a `clusters` array with one struct per label, so rows can be scored in one scan."""
    cluster = F.struct(
        "label", *[name for name in clusters.columns if name not in (*by, "label")]
    )
    return clusters.groupBy(*by).agg(
        F.sort_array(F.collect_list(cluster)).alias("clusters")
    )


def with_nearest_cluster(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the nearest_label among the row's `clusters` and the squared nearest_distance. Ties use the lowest label."""
    with_distances = df.withColumn(
        "_distances", squared_distances(features, "clusters")
    )
    label_sql = "clusters[int(array_position(_distances, array_min(_distances))) - 1].label AS nearest_label"
    return with_distances.selectExpr(
        "*", label_sql, "array_min(_distances) AS nearest_distance"
    ).drop("_distances")


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Count the rows in each cluster as n_rows."""
    return labelled.groupBy(*CLUSTER_KEY).agg(F.count("*").alias("n_rows"))


def cluster_members(labelled: DataFrame, label: int) -> DataFrame:
    """Return the rows with the given label across all years."""
    return labelled.filter(F.col("label") == label)


def cluster_counts(labelled: DataFrame) -> DataFrame:
    """Return each year's cluster_count (the highest label plus one) and chart caption."""
    count = F.max("label") + 1
    caption = period_caption(F.col("year"), count)
    return labelled.groupBy("year").agg(
        count.alias("cluster_count"), caption.alias("caption")
    )


def top_label_rows(labelled: DataFrame) -> DataFrame:
    """Return the first row, by row_id, with the highest label in each year."""
    return top_n_per_group(
        labelled, 1, "_rank", [F.desc("label"), "row_id"], ["year"]
    ).drop("_rank")


def label_summary(labelled: DataFrame) -> DataFrame:
    """Return each year's cluster_count, labels_used, first row with the highest label, and caption."""
    first_rows = labelled.groupBy(*CLUSTER_KEY).agg(
        F.min(F.struct("row_id", "country")).alias("first")
    )
    count = F.max("label") + 1
    top_row = F.max_by("first", "label")
    return first_rows.groupBy("year").agg(
        count.alias("cluster_count"),
        F.count("*").cast("int").alias("labels_used"),
        top_row["row_id"].alias("top_row_id"),
        top_row["country"].alias("top_country"),
        period_caption(F.col("year"), count).alias("caption"),
    )


def cluster_profiles(
    points: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each cluster's n_points, year_share, feature means and sse."""
    share = F.col("n_points") / F.sum("n_points").over(Window.partitionBy("year"))
    means = [F.col(name).alias(f"{name}_mean") for name in features]
    return cluster_moments(points, features).select(
        *CLUSTER_KEY, "n_points", share.alias("year_share"), *means, "sse"
    )


def candidate_pairs(clusters: DataFrame) -> DataFrame:
    """Self-join on year to return each cluster pair as `left` and `right` structs. Expects one row per cluster."""
    cluster = F.struct(*[name for name in clusters.columns if name != "year"])
    pairs = clusters.select("year", cluster.alias("left")).join(
        clusters.select("year", cluster.alias("right")), "year"
    )
    return pairs.filter(F.col("left.label") < F.col("right.label"))


def pair_merge_costs(
    points: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return n_points, merged SSE (`cost`) and SSE `increase` per cluster pair. is_next flags each year's cheapest."""
    left, right = F.col("left"), F.col("right")
    sq_distance = squared_length([left[name] - right[name] for name in features])
    sse_increase = (
        left.n_points.cast("double")
        * right.n_points
        / (left.n_points + right.n_points)
        * sq_distance
    )
    merge_costs = candidate_pairs(cluster_moments(points, features)).select(
        "year",
        left.label.alias("left_label"),
        right.label.alias("right_label"),
        (left.n_points + right.n_points).alias("n_points"),
        (left.sse + right.sse + sse_increase).alias("cost"),
        sse_increase.alias("increase"),
    )
    cost_window = Window.partitionBy("year").orderBy(
        "cost", "left_label", "right_label"
    )
    return merge_costs.withColumn("is_next", F.row_number().over(cost_window) == 1)


def centroid_distances(
    points: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add squared_distance to the assigned centroid, nearest_label, and misplaced (another centroid is closer)."""
    distance = squared_distance(features, F.col("own"))
    is_misplaced = F.col("nearest_distance") < distance
    return with_nearest_cluster(
        _with_cluster_moments(points, features), features
    ).select(
        *points.columns,
        distance.alias("squared_distance"),
        F.when(is_misplaced, F.col("nearest_label"))
        .otherwise(F.col("label"))
        .alias("nearest_label"),
        is_misplaced.alias("misplaced"),
    )


def cluster_exemplars(
    points: DataFrame, count: int, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return up to `count` rows of each cluster that are nearest its centroid, with their member_rank."""
    centroids = cluster_moments(points, features).select(
        *CLUSTER_KEY, F.struct(*features).alias("_centre")
    )
    distance = F.round(squared_distance(features, F.col("_centre")), _TYPICAL_DECIMALS)
    scored = join_summary(points, centroids, CLUSTER_KEY).select(
        *points.columns, distance.alias("_distance")
    )
    return top_n_per_group(
        scored, count, "member_rank", ["_distance", "row_id"], CLUSTER_KEY
    ).drop("_distance")


def variance_explained(
    points: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each year's total, within-cluster and between-cluster SSE, explained_share and variance_ratio."""
    window = Window.partitionBy("year")
    # Shift by the minimum centroid coordinates, so that identical centroids give exactly zero.
    shifted = cluster_moments(points, features).withColumns(
        {f: F.col(f) - F.min(f).over(window) for f in features}
    )
    size = F.col("n_points")
    deviations = [
        F.col(f) - F.sum(size * F.col(f)).over(window) / F.sum(size).over(window)
        for f in features
    ]
    by_year = shifted.withColumn("between", size * squared_length(deviations)).groupBy(
        "year"
    )
    sums = by_year.agg(
        F.sum(size).alias("n_points"),
        F.count("*").cast("int").alias("n_clusters"),
        (F.sum("sse") + F.sum("between")).alias("total_sse"),
        F.sum("sse").alias("within_sse"),
        F.sum("between").alias("between_sse"),
    )
    between = F.expr("try_divide(between_sse, n_clusters - 1)")
    within = F.expr("try_divide(within_sse, n_points - n_clusters)")
    return sums.withColumns(
        {
            "explained_share": F.try_divide("between_sse", "total_sse"),
            "variance_ratio": F.try_divide(between, within),
        }
    )


def compute_squared_silhouette(
    points: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute n_points, mean squared-distance silhouette and n_negative per cluster, skipping single-cluster years.

    A point's mean squared distance to a cluster's rows equals its squared distance to their centroid
    plus their variance, so the result is exact without computing pairwise distances.
    """
    assigned = F.col("own")

    def mean_distance(cluster: Column) -> Column:
        return squared_distance(features, cluster) + cluster.sse / cluster.n_points

    inter_cluster = F.transform(
        "clusters", lambda c: F.when(c.label != assigned.label, mean_distance(c))
    )
    intra_cluster = F.try_divide(
        mean_distance(assigned) * assigned.n_points, assigned.n_points - 1
    )
    with_moments = _with_cluster_moments(points, features).filter(
        F.size("clusters") > 1
    )
    distances = with_moments.select(
        *CLUSTER_KEY, intra_cluster.alias("a"), F.array_min(inter_cluster).alias("b")
    )
    scores = distances.withColumn(
        "score", F.expr("coalesce(try_divide(b - a, greatest(a, b)), 0)")
    )
    return scores.groupBy(*CLUSTER_KEY).agg(
        F.count("*").alias("n_points"),
        F.avg("score").alias("silhouette"),
        F.count_if(F.col("score") < 0).alias("n_negative"),
    )


def sample_clusters(points: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Sample up to `count` rows per cluster, adding sample_no and a `weight` that sums to the cluster size.

    Rows are selected by a hash of row_id, so the sample does not depend on row order or partitioning.
    """
    sample = top_n_per_group(
        points,
        count,
        "sample_no",
        [F.xxhash64("row_id", F.lit(seed)), "row_id"],
        CLUSTER_KEY,
    )
    numbered = sample.withColumn(
        "sample_no",
        F.row_number().over(Window.partitionBy(*CLUSTER_KEY).orderBy("row_id")),
    )
    weight = F.col("n_rows") / F.least("n_rows", F.lit(count))
    return (
        numbered.join(cluster_sizes(points), list(CLUSTER_KEY))
        .withColumn("weight", weight)
        .drop("n_rows")
    )


def _with_cluster_moments(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the moments of all the year's clusters (`clusters`) and of the row's assigned cluster (`own`)."""
    joined = join_summary(
        points, collect_clusters_by_group(cluster_moments(points, features)), ["year"]
    )
    return joined.withColumn(
        "own", F.expr("clusters[int(array_position(clusters.label, label)) - 1]")
    )
