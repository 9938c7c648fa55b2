"""Jobs that train a model, save or evaluate it, and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortree.functions.numbers import is_finite, nan_to_null
from cohortree.models.centroids import k_means
from cohortree.models.label_rules import (
    RULES_SCHEMA,
    apply_label_rules,
    fit_label_rules,
)
from cohortree.models.regression import estimate_co2
from cohortree.operators.cleaning import drop_incomplete_rows
from cohortree.operators.cluster_metrics import cluster_moments
from cohortree.panel import FEATURES, KEY, points, filter_positive_points
from cohortree.scratch import stage
from cohortree.sources.text_files import write_report

TRAJECTORY_YEARS = range(1970, 2020)
_DECADE = 10


def run_label_prediction(
    results_df: DataFrame, output_path: str, test_every: int = 5
) -> DataFrame:
    """Fit label rules for each year, and return every point with its `role` and predicted_label.

    The role is `test` for labelled rows whose row_id is divisible by `test_every`, `train` for other labelled
    rows, and `unlabelled` otherwise. Writes the `model` and an `accuracy` report under `output_path`.
    """
    is_holdout = F.col("row_id") % test_every == 0
    role = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    points_df = points(results_df).withColumn("role", role)
    fit_label_rules(points_df.filter("role = 'train'"), FEATURES).write.parquet(
        f"{output_path}/model", "overwrite"
    )
    predictions_df = apply_label_rules(
        points_df,
        results_df.sparkSession.read.schema(RULES_SCHEMA).parquet(
            f"{output_path}/model"
        ),
        FEATURES,
    )
    test_df = predictions_df.filter("role = 'test'")
    write_report(
        test_df.selectExpr(
            "count(*) AS n_test", "avg(int(label <=> predicted_label)) AS accuracy"
        ),
        f"{output_path}/accuracy",
    )
    return predictions_df


def run_co2_imputation(
    panel_df: DataFrame, output_path: str, test_every: int = 10
) -> DataFrame:
    """Impute CO2, and return the `missing` and held-out `test` rows with their `role` and co2_estimate.

    Rows with valid CO2 and a row_id divisible by `test_every` are held out. Writes an `error` report under `output_path`.
    """
    has_valid_co2 = is_finite("co2") & (F.col("co2") > 0)
    is_holdout = F.col("row_id") % test_every == 0
    role = (
        F.when(nan_to_null("co2").isNull(), "missing")
        .when(has_valid_co2 & is_holdout, "test")
        .when(has_valid_co2, "train")
    )
    eligible_df = (
        drop_incomplete_rows(panel_df, KEY)
        .filter(is_finite("gdp") & (F.col("gdp") > 0))
        .withColumn("role", role)
    )
    estimates_df = stage(
        estimate_co2(
            eligible_df.filter("role = 'train'"), eligible_df.filter("role != 'train'")
        )
    )
    error_sql = (
        "percentile_approx(abs(co2_estimate - co2) / co2, 0.5) AS median_relative_error"
    )
    write_report(
        estimates_df.filter("role = 'test'").selectExpr(
            "count(*) AS n_test", error_sql
        ),
        f"{output_path}/error",
    )
    return estimates_df


def run_trajectory_clustering(
    panel_df: DataFrame,
    output_path: str,
    count: int = 6,
    years: range = TRAJECTORY_YEARS,
) -> DataFrame:
    """Cluster countries with data in every decade by trajectory, and return country, n_rows and label.

    A trajectory is the mean logarithm of each feature per decade. Labels are ordered by each cluster's
    alphabetically first country. Writes each cluster's mean trajectory to `<output_path>/mean_paths`.
    """
    decade_means = {
        f"log_{feature}_{start_year}s": F.avg(
            F.when(
                F.col("year").between(start_year, start_year + _DECADE - 1),
                F.log(feature),
            )
        )
        for feature in FEATURES
        for start_year in years[::_DECADE]
    }
    by_country = filter_positive_points(panel_df, years).groupBy("country")
    trajectories_df = by_country.agg(
        F.count("*").alias("n_rows"),
        *[mean.alias(name) for name, mean in decade_means.items()],
    )
    clustered_df = k_means(
        drop_incomplete_rows(trajectories_df), list(decade_means), count
    ).withColumnRenamed("label", "cluster")
    first_countries_df = clustered_df.groupBy("cluster").agg(
        F.min("country").alias("first")
    )
    # At most `count` rows, so the unpartitioned window and the broadcast are safe.
    labels_df = F.broadcast(
        first_countries_df.select(
            "cluster", (F.row_number().over(Window.orderBy("first")) - 1).alias("label")
        )
    )
    labelled_df = stage(clustered_df.join(labels_df, "cluster"))
    cluster_moments(labelled_df, list(decade_means), by=[]).write.parquet(
        f"{output_path}/mean_paths", "overwrite"
    )
    return labelled_df.select("country", "n_rows", "label")
