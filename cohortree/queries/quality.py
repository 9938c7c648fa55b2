"""Input data quality checks and descriptive statistics for the unlabelled panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortree.operators import quality, statistics
from cohortree.panel import (
    CLUSTERED_YEARS,
    FEATURES,
    GRID,
    KEY,
    deduplicate_panel,
    points,
    filter_positive_points,
)
from cohortree.plans.validation import run_validation
from cohortree.scratch import new_scratch_location
from cohortree.sources.tables import read_table

OUTLIERS_PER_YEAR = 10
PERCENTILES = (1, 25, 50, 75, 99)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in both wide tables, per column and in total."""
    tables = {
        name: read_table(spark, folder, name).drop("line_id")
        for name in ("co2_wide", "gdp_wide")
    }
    return quality.null_profile(tables)


def indicator_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which wide tables contain each country and how many years are observed in both."""
    return quality.indicator_coverage(
        read_table(spark, folder, "co2_wide"), read_table(spark, folder, "gdp_wide")
    )


def validate_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid panel rows, quarantine the rest, and return the rejected rows with their reasons."""
    return run_validation(
        _read_panel(spark, folder), new_scratch_location(spark, "validated")
    ).select("row_id", *KEY, "reason")


def period_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, countries, points and distinct points per year, including years with no data."""
    return quality.period_row_counts(_read_panel(spark, folder), CLUSTERED_YEARS)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (country, year) keys and report whether their values conflict."""
    return quality.duplicate_keys(_read_panel(spark, folder))


def scatter_density(spark: SparkSession, folder: str) -> DataFrame:
    """Bin each year's points into grid cells so that they can be plotted at any data volume."""
    return statistics.scatter_density(points(_read_panel(spark, folder)), GRID)


def year_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten points that contribute most to each year's variance."""
    outliers_df = statistics.year_outliers(
        points(_read_panel(spark, folder)), OUTLIERS_PER_YEAR
    )
    return outliers_df.select(
        "year", "outlier_rank", "row_id", "country", "squared_distance", "sse_share"
    )


def co2_gdp_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between CO2 and GDP for each year."""
    return statistics.compute_feature_correlation(
        points(_read_panel(spark, folder)), *FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly CO2 and GDP percentiles for setting axis limits and detecting unit errors."""
    return statistics.estimate_feature_quantiles(
        _read_panel(spark, folder), PERCENTILES
    )


def country_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's long-run CO2 and GDP growth rates and flag whether they have decoupled."""
    return statistics.country_trends(
        deduplicate_panel(filter_positive_points(_read_panel(spark, folder)))
    )


def _read_panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "panel_points")
