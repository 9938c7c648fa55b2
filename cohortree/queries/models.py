"""Queries that fit models to the panel and to saved results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.models import centroids, mixture, regression
from cohortree.panel import (
    CLUSTERED_YEARS,
    FEATURES,
    KEY,
    filter_labelled_points,
    points,
    filter_positive_points,
)
from cohortree.plans import learning
from cohortree.scratch import new_scratch_location
from cohortree.sources.tables import read_table

APPROXIMATE_CLUSTERS = 5
REFINING_STEPS = 10
MIXTURE_STEPS = 5


def approx_cluster_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate five compact clusters per year in a few scans, for use when no dendrogram is needed."""
    points_df = points(read_table(spark, folder, "panel_points"), CLUSTERED_YEARS)
    labelled_df = centroids.approximate_clusters(
        points_df, ["year"], FEATURES, APPROXIMATE_CLUSTERS
    )
    return labelled_df.select("row_id", "year", "label")


def refine_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the saved clusters with ten iterations of nearest-centroid reassignment."""
    points_df = filter_labelled_points(
        read_table(spark, folder, "saved_results")
    ).withColumn("saved_label", F.col("label"))
    return centroids.refine(points_df, ["year"], FEATURES, REFINING_STEPS).select(
        "row_id", "year", "saved_label", "label"
    )


def soft_cluster_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's most likely Gaussian mixture cluster and its probability; low values are borderline."""
    points_df = filter_labelled_points(read_table(spark, folder, "saved_results"))
    membership_df = mixture.soft_membership(
        points_df, ["year"], FEATURES, MIXTURE_STEPS
    )
    return membership_df.select("row_id", "year", "best_label", "membership")


def predict_cluster_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a label for every saved point, including unlabelled ones, using stored decision rules."""
    predictions_df = learning.run_label_prediction(
        read_table(spark, folder, "saved_results"),
        new_scratch_location(spark, "labels"),
    )
    return predictions_df.select("row_id", "year", "role", "predicted_label")


def fit_emission_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each year's curve of emissions against income; negative curvature means that emissions level off."""
    return regression.fit_emission_curve(
        filter_positive_points(read_table(spark, folder, "panel_points"))
    )


def impute_missing_co2(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing CO2 from GDP and the country's other years, and predict held-out values for validation."""
    imputed_df = learning.run_co2_imputation(
        read_table(spark, folder, "panel_points"),
        new_scratch_location(spark, "imputed"),
    )
    return imputed_df.select("row_id", *KEY, "role", "co2_estimate")


def trajectory_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster countries into six groups by their development trajectories over five decades."""
    return learning.run_trajectory_clustering(
        read_table(spark, folder, "panel_points"), new_scratch_location(spark, "paths")
    )
