"""Mean, variance and related aggregates that are exact for constant values.

Summing identical doubles accumulates rounding error, so the built-in aggregates can return a slightly
wrong mean and a variance such as 1e-33. Ratios and tie-breaks based on those would be noise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortree.functions.numbers import total


def has_multiple_values(value: Column | str) -> Column:
    """Check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def mean(value: Column | str) -> Column:
    """Return the group's mean."""
    return F.when(has_multiple_values(value), F.avg(value)).otherwise(F.min(value))


def variance(value: Column | str) -> Column:
    """Return the group's population variance."""
    return F.when(has_multiple_values(value), F.var_pop(value)).otherwise(0.0)


def covariance(x: Column | str, y: Column | str) -> Column:
    """Return the group's population covariance."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y), F.covar_pop(x, y)
    ).otherwise(0.0)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    return F.try_divide(covariance(x, y), F.sqrt(variance(x)) * F.sqrt(variance(y)))


def slope(x: Column | str, y: Column | str) -> Column:
    """Return the least-squares slope of y against x, or null if x is constant."""
    return F.try_divide(covariance(x, y), variance(x))


def squared_error(features: Sequence[str]) -> Column:
    """Return the group's SSE: the sum of squared distances from its rows to their mean."""
    return F.count("*") * total(variance(name) for name in features)
