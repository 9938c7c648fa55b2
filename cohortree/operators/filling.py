"""Forward fill and linear interpolation for missing values in a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortree.operators.ordering import last_non_null, with_running


def forward_fill(
    df: DataFrame,
    column: str,
    order_cols: Sequence[str],
    by: Sequence[str] = (),
    trace: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls in `column` with the last non-null value in each `by` group, or in the whole table if `by` is empty.

    For each column in `trace`, donor_<name> holds its value in the source row that the fill came from.
    """
    if not trace:
        return with_running(
            df, order_cols, by, **{column: last_non_null(F.col(column))}
        )
    donor = F.when(F.col(column).isNotNull(), F.struct(column, *trace))
    filled_cols = {
        column: F.col("_donor")[column],
        **{f"donor_{name}": F.col("_donor")[name] for name in trace},
    }
    return (
        with_running(df, order_cols, by, _donor=last_non_null(donor))
        .withColumns(filled_cols)
        .drop("_donor")
    )


def first_filled_rows(
    df: DataFrame, column: str, order_cols: Sequence[str], count: int
) -> DataFrame:
    """Return the first `count` non-null rows after a table-wide forward fill, numbered from 1 in `row_no`.

    The result starts at the first non-null input row, so it takes two scans and no global sort.
    """
    sort_key = F.struct(*order_cols)
    start_key = df.filter(F.col(column).isNotNull()).agg(F.min(sort_key)).scalar()
    head = df.filter(sort_key >= start_key).orderBy(*order_cols).limit(count)
    window = Window.orderBy(*order_cols)
    return head.withColumns(
        {
            "row_no": F.row_number().over(window),
            column: F.last(column, True).over(window),
        }
    )


def interpolate_gaps(
    df: DataFrame, entity: str, period: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return every period from each entity's first to its last, linearly interpolating the missing ones.

    `df` must have at most one row per entity and period, which bounds the window size.
    """
    next_row = F.lead(F.struct(period, *value_cols)).over(
        Window.partitionBy(entity).orderBy(period)
    )
    segments = df.withColumn("_next", next_row)
    n_steps = F.coalesce(F.col("_next")[period] - F.col(period), F.lit(1))
    exploded = segments.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), n_steps - 1))
    )
    step = F.col("_step")

    def interpolate(name: str) -> Column:
        start, end = F.col(name), F.col("_next")[name]
        return (
            F.when(step == 0, start)
            .otherwise(start + (end - start) * step / n_steps)
            .alias(name)
        )

    return exploded.select(
        entity,
        (F.col(period) + step).alias(period),
        *map(interpolate, value_cols),
        (step > 0).alias("interpolated"),
    )
