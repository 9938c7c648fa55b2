"""Least-squares models of emissions, solved from covariances aggregated in Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortree.functions.moments import covariance, mean, slope
from cohortree.operators.joins import join_lookup, join_summary
from cohortree.scratch import stage


def fit_emission_curve(points: DataFrame) -> DataFrame:
    """Fit a quadratic regression of log CO2 on log GDP for each year with at least three distinct GDP values.

    Returns n_points, intercept, slope, curvature and r_squared. Log GDP is centred on the year's mean
    first, because its square would otherwise be nearly collinear with it.
    """
    log_points = points.select(
        "year", "gdp", F.log("gdp").alias("x"), F.log("co2").alias("y")
    )
    year_stats = log_points.groupBy("year").agg(
        F.avg("x").alias("centre"),
        F.min("gdp").alias("least"),
        F.max("gdp").alias("most"),
    )
    centred = join_summary(log_points, year_stats, ["year"]).selectExpr(
        "*", "x - centre AS u", "u * u AS v"
    )
    moments = centred.groupBy("year", "centre").agg(
        F.count("*").alias("n_points"),
        F.expr("bool_or(gdp > least AND gdp < most) AS determined"),
        *[mean(name).alias(name) for name in "uvy"],
        *[
            covariance(a, b).alias(a + b)
            for a, b in ("uu", "uv", "vv", "uy", "vy", "yy")
        ],
    )
    coefficients = moments.filter("determined").selectExpr(
        "*",
        "try_divide(uy * vv - vy * uv, uu * vv - uv * uv) AS tilt",
        "try_divide(vy * uu - uy * uv, uu * vv - uv * uv) AS curvature",
    )
    return coefficients.selectExpr(
        "year",
        "n_points",
        "y - tilt * (u + centre) + curvature * (centre * centre - v) AS intercept",
        "tilt - 2 * curvature * centre AS slope",
        "curvature",
        "try_divide(tilt * uy + curvature * vy, yy) AS r_squared",
    )


def estimate_co2(train_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add co2_estimate to `target_df` using a model fitted on `train_df`. All values must be positive and finite.

    Estimates are interpolated in log space between the country's nearest observed years, then adjusted
    for the row's GDP using the elasticity fitted on year-over-year changes. Countries with no
    observations fall back to a cross-country regression of CO2 on GDP. Estimates are clipped to the
    training range, and are null if there is no training data.
    """
    observed = train_df.groupBy("country", "year").agg(
        F.avg(F.log("co2")).alias("y"), F.avg(F.log("gdp")).alias("x")
    )
    target_keys = (
        target_df.select("country", "year").distinct().withColumn("asked", F.lit(True))
    )
    country_window = Window.partitionBy("country").orderBy("year")
    observation = F.when(
        F.col("y").isNotNull(),
        F.struct(F.col("year").cast("double").alias("year"), "x", "y"),
    )
    window_cols = {
        "before": F.last(observation, ignorenulls=True).over(country_window),
        "after": F.last(observation, ignorenulls=True).over(
            Window.partitionBy("country").orderBy(F.desc("year"))
        ),
        "dx": F.col("x") - F.lag("x").over(country_window),
        "dy": F.col("y") - F.lag("y").over(country_window),
    }
    panel = stage(
        observed.join(target_keys, ["country", "year"], "full").withColumns(window_cols)
    )
    slopes = F.zeroifnull(slope("dx", "dy")), F.zeroifnull(slope("x", "y"))
    params = panel.agg(*slopes, F.avg("x"), F.avg("y"), F.min("y"), F.max("y")).first()
    elasticity, pooled_slope, mean_x, mean_y, min_y, max_y = (
        F.lit(value).cast("double") for value in params
    )

    def interpolate(name: str) -> Column:
        before, after = F.col("before"), F.col("after")
        fraction = F.try_divide(F.col("year") - before.year, after.year - before.year)
        return F.coalesce(
            before[name] + (after[name] - before[name]) * fraction,
            before[name],
            after[name],
        )

    baseline = panel.filter("asked").select(
        "country", "year", interpolate("x").alias("_x"), interpolate("y").alias("_y")
    )
    country_estimate = F.col("_y") + elasticity * (F.log("gdp") - F.col("_x"))
    log_estimate = F.coalesce(
        country_estimate, mean_y + pooled_slope * (F.log("gdp") - mean_x)
    )
    clipped = F.exp(F.least(F.greatest(log_estimate, min_y), max_y))
    return join_lookup(target_df, baseline, ["country", "year"]).select(
        *target_df.columns, clipped.alias("co2_estimate")
    )
