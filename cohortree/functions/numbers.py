"""Validation and cleaning helpers for floating-point columns."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52
"""Doubles at or above this magnitude have no fractional part."""


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right."""
    return reduce(add, terms)


def is_finite(col_name: str) -> Column:
    """Check that a value is not null, NaN or infinite. Uses a range test to allow Parquet predicate pushdown."""
    value = F.col(col_name)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def all_finite(col_names: Iterable[str]) -> Column:
    """Check whether all the given columns are finite."""
    return all_of(is_finite(col_name) for col_name in col_names)


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(F.col(col_name), F.lit(None).cast("double"))


def round_down(value: Column) -> Column:
    """Return the floor as a double, so values outside the 64-bit integer range remain distinct."""
    return F.when(
        F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(value).cast("double")
    ).otherwise(value)


def hashed_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1]. Unlike `rand`, this is deterministic across task retries."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5
