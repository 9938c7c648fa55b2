"""Queries for saved cluster metrics: size, dispersion, separation and year-over-year changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortree.functions.numbers import is_finite
from cohortree.operators import cluster_history as history
from cohortree.operators import cluster_metrics as metrics
from cohortree.operators.cleaning import drop_incomplete_rows
from cohortree.operators.cluster_metrics import CLUSTER_KEY
from cohortree.operators.silhouette import approximate_silhouette
from cohortree.panel import FEATURES, deduplicate_panel, filter_labelled_points
from cohortree.sources.tables import read_table

EXEMPLARS_PER_CLUSTER = 5


def cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's cluster count, distinct label count, caption and first row with the highest label."""
    return metrics.label_summary(_read_labelled_rows(spark, folder))


def top_label_row(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first row with the highest label in each year."""
    return metrics.top_label_rows(_read_labelled_rows(spark, folder))


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's rows in cluster 0, the branch that the automatic cut separates from all others."""
    return metrics.cluster_members(_read_labelled_rows(spark, folder), 0)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each cluster, including those with null or non-finite features."""
    return metrics.cluster_sizes(_read_labelled_rows(spark, folder))


def cluster_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean CO2 and GDP of each cluster."""
    return metrics.cluster_moments(_read_points(spark, folder)).select(
        *CLUSTER_KEY, *FEATURES
    )


def cluster_sse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sum of squared distances to the centroid (SSE) for each cluster."""
    return metrics.cluster_moments(_read_points(spark, folder)).select(
        *CLUSTER_KEY, "sse"
    )


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's size, share of the year's points, centroid and SSE."""
    return metrics.cluster_profiles(_read_points(spark, folder))


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's candidate cluster pairs for the next merge."""
    pairs_df = metrics.candidate_pairs(
        _read_points(spark, folder).select(*CLUSTER_KEY).distinct()
    )
    return pairs_df.selectExpr(
        "year", "left.label AS left_label", "right.label AS right_label"
    )


def pair_merge_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the merge cost of each cluster pair within a year and flag the lowest-cost pair."""
    return metrics.pair_merge_costs(_read_points(spark, folder))


def squared_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each row's squared distance to its centroid and flag rows closer to another centroid."""
    return metrics.centroid_distances(_read_points(spark, folder)).drop(
        "country", *FEATURES
    )


def cluster_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five members of each cluster closest to its centroid."""
    exemplars_df = metrics.cluster_exemplars(
        _read_points(spark, folder), EXEMPLARS_PER_CLUSTER
    )
    return exemplars_df.select(
        *CLUSTER_KEY, "member_rank", "row_id", "country", *FEATURES
    )


def variance_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each year's variance into between-cluster and within-cluster components."""
    return metrics.variance_explained(_read_points(spark, folder))


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's exact silhouette score using squared Euclidean distance."""
    return metrics.compute_squared_silhouette(_read_points(spark, folder))


def approx_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each year's silhouette score using Euclidean distance."""
    return approximate_silhouette(_read_points(spark, folder))


def cluster_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count country transitions between clusters in consecutive years, including entries and exits."""
    return history.cluster_transitions(
        deduplicate_panel(_read_labelled_rows(spark, folder))
    )


def cluster_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the clusterings of consecutive years using Rand indices, which ignore label numbering."""
    return history.cluster_stability(
        deduplicate_panel(_read_labelled_rows(spark, folder))
    )


def cluster_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Find each cluster's predecessor and origin so that its colour can stay consistent across years."""
    return history.cluster_lineage(
        deduplicate_panel(_read_labelled_rows(spark, folder))
    )


def tier_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each country's runs of consecutive years in the low, middle or high emission tier."""
    return history.tier_spells(
        deduplicate_panel(_read_labelled_rows(spark, folder).filter(is_finite("co2")))
    )


def lifelong_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Group countries that have the same cluster assignment in every year."""
    return history.lifelong_peers(deduplicate_panel(_read_labelled_rows(spark, folder)))


def _read_labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    return drop_incomplete_rows(read_table(spark, folder, "saved_results"), CLUSTER_KEY)


def _read_points(spark: SparkSession, folder: str) -> DataFrame:
    return filter_labelled_points(read_table(spark, folder, "saved_results"))
