"""Descriptive statistics for yearly feature distributions and per-country trends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.functions.geometry import squared_distance
from cohortree.functions.moments import correlation, mean, slope, squared_error
from cohortree.functions.numbers import all_of, is_finite
from cohortree.operators.features import with_grid_cells
from cohortree.operators.joins import join_lookup, join_summary
from cohortree.operators.ordering import top_n_per_group, preceding_sum, with_running
from cohortree.panel import FEATURES
from cohortree.scratch import stage

_MAX_PLOTTED_VALUE = 1e15
_QUANTILE_ACCURACY = 2_000
"""Accuracy for `percentile_approx`: the rank error is at most the number of values divided by this."""


def scatter_density(points_df: DataFrame, cell_sizes: Mapping[str, float]) -> DataFrame:
    """Compute n_points, year_share and the mean of each feature per year and grid cell."""
    plottable_df = points_df.filter(
        all_of(F.abs(name) < _MAX_PLOTTED_VALUE for name in cell_sizes)
    )
    cell_cols = [
        F.col(f"{name}_cell").cast("long").alias(f"{name}_cell") for name in cell_sizes
    ]
    cells = with_grid_cells(plottable_df, cell_sizes).groupBy("year", *cell_cols)
    cells = cells.agg(
        F.count("*").alias("n_points"),
        *[mean(name).alias(f"{name}_mean") for name in cell_sizes],
    )
    return join_summary(cells, plottable_df.groupBy("year").count(), ["year"]).select(
        "year",
        *cell_cols,
        "n_points",
        F.expr("n_points / count AS year_share"),
        *[f"{name}_mean" for name in cell_sizes],
    )


def year_outliers(
    points_df: DataFrame, count: int, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the `count` points farthest from each year's centroid, with outlier_rank, squared_distance and sse_share."""
    centroid = F.struct(*[mean(name).alias(name) for name in features])
    yearly_stats_df = points_df.groupBy("year").agg(
        centroid.alias("_centre"), squared_error(features).alias("_sse")
    )
    distance = squared_distance(features, F.col("_centre"))
    scored_df = join_summary(points_df, yearly_stats_df, ["year"]).withColumn(
        "squared_distance", distance
    )
    outliers_df = top_n_per_group(
        scored_df,
        count,
        "outlier_rank",
        [F.desc("squared_distance"), "row_id"],
        ["year"],
    )
    return outliers_df.withColumn(
        "sse_share", F.try_divide("squared_distance", "_sse")
    ).drop("_centre", "_sse")


def compute_feature_correlation(points_df: DataFrame, x: str, y: str) -> DataFrame:
    """Compute n_points and the Pearson and Spearman correlations of two features per year."""
    ranked_df = points_df.select("row_id", "year", x, y)
    all_ranks_df = stage(
        _compute_mean_ranks(ranked_df.unpivot("year", [x, y], "feature", "value"))
    )
    for name in (x, y):
        feature_ranks_df = (
            all_ranks_df.filter(F.col("feature") == name)
            .drop("feature")
            .toDF("year", name, f"{name}_rank")
        )
        ranked_df = join_lookup(ranked_df, feature_ranks_df, ["year", name])
    return ranked_df.groupBy("year").agg(
        F.count("*").alias("n_points"),
        correlation(x, y).alias("pearson"),
        correlation(f"{x}_rank", f"{y}_rank").alias("spearman"),
    )


def _compute_mean_ranks(values_df: DataFrame) -> DataFrame:
    """Rank each distinct value within its year and feature, assigning ties their average rank."""
    counts_df = stage(values_df.groupBy("year", "feature", "value").count())
    cumulative_df = with_running(
        counts_df, ["value"], ["year", "feature"], lower=preceding_sum(F.col("count"))
    )
    return cumulative_df.selectExpr(
        *values_df.columns, "lower + (count - 1) / 2 AS rank"
    )


def estimate_feature_quantiles(
    panel: DataFrame, percentiles: Sequence[int], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the approximate percentile and the number of finite values (n_values) per year, feature and pct."""
    values_df = panel.filter("year IS NOT NULL").unpivot(
        "year", list(features), "feature", "value"
    )
    values_df = values_df.filter(is_finite("value"))
    quantiles = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    quantiles_df = values_df.groupBy("year", "feature").agg(
        F.count("*").alias("n_values"), quantiles.alias("estimate")
    )
    estimates = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "estimate")
    exploded_df = quantiles_df.select(
        "year", "feature", "n_values", F.inline(estimates)
    )
    return exploded_df.select("year", "feature", "pct", "n_values", "estimate")


def country_trends(series_df: DataFrame) -> DataFrame:
    """Compute n_years, annual growth rates and `decoupled` per country with at least two years of positive values.

    A growth rate is the least-squares slope of the log values. A country is decoupled if GDP rose while CO2 fell.
    """
    growth_rates = [
        slope("year", F.log(name)).alias(f"{name}_growth") for name in FEATURES
    ]
    trends_df = (
        series_df.groupBy("country")
        .agg(F.count("*").cast("int").alias("n_years"), *growth_rates)
        .filter("n_years > 1")
    )
    return trends_df.withColumn(
        "decoupled", F.expr("gdp_growth > 0 AND co2_growth < 0")
    )
