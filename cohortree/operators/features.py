"""Feature transformations for clustering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortree.functions.moments import variance
from cohortree.functions.numbers import round_down
from cohortree.operators.joins import join_summary


def standardise(df: DataFrame, by: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Divide each feature by its standard deviation within the group. A constant feature becomes 0."""
    # Prescaling by a power of two loses no precision and keeps the variance from overflowing or underflowing.
    scales = [
        F.pow(F.lit(2.0), F.floor(F.log2(F.max(F.abs(name))) - 0.5)).alias(name)
        for name in features
    ]
    with_scales = join_summary(
        df, df.groupBy(*by).agg(F.struct(*scales).alias("_unit")), by
    )
    df = with_scales.withColumns(
        {name: F.try_divide(name, f"_unit.{name}") for name in features}
    ).select(*df.columns)
    stddevs = F.struct(*[F.sqrt(variance(name)).alias(name) for name in features])
    group_stddevs = df.groupBy(*by).agg(stddevs.alias("_spread"))
    scaled_cols = {
        name: F.coalesce(F.try_divide(name, f"_spread.{name}"), F.lit(0.0))
        for name in features
    }
    return (
        join_summary(df, group_stddevs, by).withColumns(scaled_cols).select(*df.columns)
    )


def with_changes(
    df: DataFrame, entity_col: str, period_col: str, features: Sequence[str], lag: int
) -> DataFrame:
    """Add <feature>_change, the difference from exactly `lag` periods earlier, or null if that row is missing.

    `df` must have at most one row per entity and period, which bounds the window size.
    """
    lag_window = (
        Window.partitionBy(entity_col)
        .orderBy(F.col(period_col).cast("long"))
        .rangeBetween(-lag, -lag)
    )
    return df.withColumns(
        {
            f"{name}_change": F.col(name) - F.first(name).over(lag_window)
            for name in features
        }
    )


def with_grid_cells(df: DataFrame, cell_sizes: Mapping[str, float]) -> DataFrame:
    """Add <feature>_cell, the row's grid cell index (as a double) for the given cell sizes."""
    return df.withColumns(
        {
            f"{name}_cell": round_down(F.col(name) / size)
            for name, size in cell_sizes.items()
        }
    )
