"""Unpivot wide tables with one column per year into long format."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.functions.numbers import nan_to_null


def get_year_columns(wide_df: DataFrame) -> dict[int, str]:
    """Map each year to its column name (y1960, y1961, ...)."""
    year_cols = {
        int(name[1:]): name for name in wide_df.columns if re.fullmatch("y[0-9]+", name)
    }
    if not year_cols:
        raise ValueError(f"no year columns among {wide_df.columns}")
    return year_cols


def unpivot_periods(wide_df: DataFrame) -> DataFrame:
    """Unpivot the year columns into (line_id, year, country, amount) rows. Missing values get a null amount."""
    # `unpivot` generates a projection per year, too much code for the JVM to compile; exploding one array is twice as fast.
    year_cols = get_year_columns(wide_df)
    explode_sql = f"posexplode(array({', '.join(year_cols.values())})) AS (at, amount)"
    long_df = wide_df.selectExpr("line_id", "country_name AS country", explode_sql)
    year = F.expr(f"array({', '.join(map(str, year_cols))})[at] AS year")
    return long_df.select(
        "line_id", year, "country", nan_to_null("amount").alias("amount")
    )


def unpivot_indicators(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union several wide tables, using each mapping key as the `indicator_name`."""
    long_dfs = (
        unpivot_periods(df).select(F.lit(name).alias("indicator_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, long_dfs)
