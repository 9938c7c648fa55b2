"""Row filtering, column cleaning and deduplication."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.functions.csv_text import parse_as, unquote
from cohortree.functions.numbers import all_of


def fields_to_columns(df: DataFrame, array_col: str, names: Sequence[str]) -> DataFrame:
    """Replace an array of CSV fields with string columns. Missing fields are null and extra fields are ignored."""
    return df.withColumns(
        {name: unquote(F.get(array_col, i)) for i, name in enumerate(names)}
    ).drop(array_col)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Malformed values become null instead of failing the job."""
    return df.withColumns(
        {name: parse_as(F.col(name), data_type) for name, data_type in types.items()}
    )


def filter_periods(
    df: DataFrame, periods: Collection[int], column: str = "year"
) -> DataFrame:
    """Keep rows where `column` is in `periods`."""
    if isinstance(periods, range) and periods.step == 1:
        return df.filter(F.col(column).between(periods.start, periods.stop - 1))
    return df.filter(F.col(column).isin(list(periods)))


def drop_missing_names(df: DataFrame, column: str = "country") -> DataFrame:
    """Drop rows where `column` is null or empty."""
    return df.filter(F.col(column) != "")


def drop_zero_values(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where `column` is zero, the sentinel for "not measured". Null and negative values are kept."""
    return df.filter(~F.col(column).eqNullSafe(0))


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns` (all columns by default).

    Unlike `dropna`, the null checks are pushed down to the scan.
    """
    columns = df.columns if columns is None else columns
    float_cols = [
        name
        for name, dtype in df.dtypes
        if name in columns and dtype in ("float", "double")
    ]
    return df.filter(
        all_of(
            [
                *(F.col(name).isNotNull() for name in columns),
                *(~F.isnan(name) for name in float_cols),
            ]
        )
    )


def rescale_measure(df: DataFrame, column: str, unit: float) -> DataFrame:
    """Divide `column` by `unit`."""
    return df.withColumn(column, F.col(column) / unit)


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by the unique `order_col`. Aggregates map-side before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(*[F.max_by(name, order_col).alias(name) for name in value_cols])
        .select(*df.columns)
    )
