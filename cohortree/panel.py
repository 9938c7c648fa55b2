"""Shared definitions for the panel dataset: features, units, year ranges and row filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.functions.numbers import all_finite
from cohortree.operators.cleaning import drop_incomplete_rows, filter_periods, keep_last

FEATURES = ("co2", "gdp")
KEY = ("country", "year")

GDP_UNIT = 10_000
"""GDP per capita is stored in units of this amount, which puts it on a similar scale to CO2."""

GRID = {"co2": 0.5, "gdp": 0.125}
"""Grid cell size per feature, used to bin points."""

PANEL_YEARS = range(1960, 2021)
CLUSTERED_YEARS = range(1965, 2019)
GROUP_YEARS = range(1990, 2014)
"""The years clustered when the panel includes groups of countries."""
REPORTED_YEARS = range(1964, 2019)


def points(
    panel: DataFrame, years: range | None = None, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return rows with finite features and a non-null year, restricted to `years` if given."""
    filtered_df = (
        panel.filter(F.col("year").isNotNull())
        if years is None
        else filter_periods(panel, years)
    )
    return filtered_df.filter(all_finite(features))


def filter_positive_points(panel: DataFrame, years: range | None = None) -> DataFrame:
    """Keep points with strictly positive features, which can be log-transformed."""
    return points(panel, years).filter("co2 > 0 AND gdp > 0")


def filter_labelled_points(
    results_df: DataFrame, years: range | None = None
) -> DataFrame:
    """Keep points that have a cluster label."""
    return drop_incomplete_rows(points(results_df, years), ["label"])


def deduplicate_panel(panel: DataFrame) -> DataFrame:
    """Deduplicate by country and year, keeping the row with the highest row_id."""
    return keep_last(drop_incomplete_rows(panel, KEY), KEY, "row_id")
