"""Running aggregates and row numbering for groups of any size, up to a whole table.

A standard window processes each group in a single task. Here the table is range-partitioned into
evenly sized slices, so a group may span several of them. Each slice is processed independently, and
state from a group's earlier or later slices is carried over as one summary row per slice boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cohortree.functions.numbers import all_of
from cohortree.operators.joins import join_summary
from cohortree.scratch import freeze, stage
from cohortree.session import get_max_tasks, task_rows

SLICE_COL = "_slice"

_POSITION_COL = "_at"
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class RunningAggregate:
    """A window calculation split into three phases so that it can run across slices.

    `summary` is the partial aggregate of a group's rows in one slice. `carry` merges the group's partial
    aggregates into each slice's carry-over value. `value` combines that with a window over the slice's rows.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(_preceding_frame(window)), F.lit(0))


def last_non_null(value: Column) -> RunningAggregate:
    """Forward-fill with the last non-null value at or before the current row."""
    return RunningAggregate(
        F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION_COL))),
        lambda summary, slice_window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(slice_window)
        ),
        lambda carry, window: F.coalesce(
            value, F.last(value, ignorenulls=True).over(_preceding_frame(window)), carry
        ),
    )


def preceding_sum(value: Column) -> RunningAggregate:
    """Compute the cumulative sum, excluding the current row."""
    return RunningAggregate(
        F.sum(value),
        _sum_preceding,
        lambda carry, window: F.zeroifnull(carry) + _sum_preceding(value, window),
    )


def lag_value(value: Column) -> RunningAggregate:
    """Get the previous row's value, or null for a group's first row."""
    return _adjacent_value(value, F.max_by(value, _POSITION_COL), F.lag)


def lead_value(value: Column) -> RunningAggregate:
    """Get the next row's value, or null for a group's last row."""
    return _adjacent_value(value, F.min_by(value, _POSITION_COL), F.lead)


def _adjacent_value(
    value: Column, boundary_value: Column, shift: Callable[[Column], Column]
) -> RunningAggregate:
    return RunningAggregate(
        boundary_value,
        lambda summary, slice_window: shift(summary).over(slice_window),
        lambda carry, window: F.when(
            shift(F.lit(True)).over(window), shift(value).over(window)
        ).otherwise(carry),
    )


@dataclass(frozen=True)
class RangeSlices:
    """Range partitions of a sort key with roughly equal row counts. `cuts` holds the boundary keys as JSON.

    Spark resamples a sort's range boundaries on every evaluation. These are fixed, so a row's slice is known
    before the shuffle, and partial aggregates can be computed from the unsorted rows.
    """

    key: StructType
    cuts: Sequence[str]

    @classmethod
    def fit(cls, rows: DataFrame, key_cols: Sequence[str]) -> RangeSlices:
        """Estimate slice boundaries from a sample whose size depends only on the number of tasks."""
        spark = rows.sparkSession
        row_count = rows.count()
        key_schema = rows.select(*key_cols).schema
        n_slices = max(
            min(row_count * _SLICES_PER_TASK // task_rows(spark), get_max_tasks(spark)),
            2,
        )
        sample_df = rows.select(*key_cols).sample(
            min(_SAMPLES_PER_SLICE * n_slices / max(row_count, 1), 1.0), seed=0
        )
        keys_df = sample_df.agg(
            F.sort_array(
                F.collect_list(F.from_json(F.to_json(F.struct(*key_cols)), key_schema))
            ).alias("keys")
        )
        bounds_sql = f"transform(sequence(1L, {n_slices - 1}), at -> to_json(get(keys, int(at * size(keys) DIV {n_slices}))))"
        return cls(
            key_schema, keys_df.selectExpr(f"array_compact({bounds_sql})").first()[0]
        )

    def with_running(
        self,
        rows: DataFrame,
        order: Sequence[str],
        by: Sequence[str],
        **columns: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregates and `SLICE_COL`, with each row's partition ID equal to its slice ID.

        The slice key must be the `by` columns, followed by some or all of `order`.
        """
        sliced_df = self._assign(rows)
        partition_key = F.struct(SLICE_COL, *by).alias("_part")
        boundary_groups_df = sliced_df.filter(self._cuts_through(by)).withColumn(
            _POSITION_COL, F.struct(*order)
        )
        summary_df = boundary_groups_df.groupBy(partition_key).agg(
            *[agg.summary.alias(name) for name, agg in columns.items()]
        )
        slice_window = Window.partitionBy(*[f"_part.{name}" for name in by]).orderBy(
            f"_part.{SLICE_COL}"
        )
        # Only a slice's first and last groups can span a boundary, so this holds at most two rows per slice.
        carry_df = summary_df.select(
            "_part",
            *[
                agg.carry(F.col(name), slice_window).alias(f"_carried_{name}")
                for name, agg in columns.items()
            ],
        )
        row_window = Window.partitionBy(SLICE_COL, *by).orderBy(*order)
        return (
            sliced_df.repartitionById(len(self.cuts) + 1, SLICE_COL)
            .select("*", partition_key)
            .join(F.broadcast(carry_df), "_part", "left")
            .withColumns(
                {
                    name: agg.value(F.col(f"_carried_{name}"), row_window)
                    for name, agg in columns.items()
                }
            )
            .drop(*carry_df.columns)
        )

    def _assign(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice ID by binary search over the boundaries."""
        rows = rows.withColumn(SLICE_COL, F.lit(0))
        for level in reversed(range(len(self.cuts).bit_length())):
            in_upper_half = F.struct(*self.key.names) >= F.get(
                self._keys(self.cuts[2**level - 1 :: 2 ** (level + 1)]), SLICE_COL
            )
            rows = rows.withColumn(
                SLICE_COL, 2 * F.col(SLICE_COL) + F.when(in_upper_half, 1).otherwise(0)
            )
        # The generator blocks predicate pushdown. A filter on the slice ID would otherwise inline the search
        # expression, which doubles in size with each level.
        return rows.withColumn(SLICE_COL, F.explode(F.array(SLICE_COL)))

    def _cuts_through(self, by: Sequence[str]) -> Column:
        """Check whether either boundary of the row's slice falls within the row's group."""
        bounds = [
            F.get(self._keys(self.cuts), F.col(SLICE_COL) - offset) for offset in (0, 1)
        ]
        spans_upper, spans_lower = (
            all_of([F.lit(True), *(F.col(name).eqNullSafe(bound[name]) for name in by)])
            for bound in bounds
        )
        return spans_upper | spans_lower

    def _keys(self, bounds: Sequence[str]) -> Column:
        return F.from_json(F.lit(f"[{','.join(bounds)}]"), ArrayType(self.key))


def with_running(
    rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, computed in `order` within each `by` group, or over the whole table.

    The input is shuffled once but scanned up to four times, so stage it if it is expensive to compute.
    """
    return (
        RangeSlices.fit(rows, [*by, *order])
        .with_running(rows, order, by, **columns)
        .drop(SLICE_COL)
    )


def with_running_in_windows(
    rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add the same columns as `with_running` using a standard window, which is cheaper for small groups."""
    window = Window.partitionBy(*by).orderBy(*order)
    return rows.withColumns(
        {name: agg.value(F.lit(None), window) for name, agg in columns.items()}
    )


def number_rows(
    rows: DataFrame, output_col: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number in `order` within each `by` group, using a single shuffle.

    Without `by`, the result stays partitioned and sorted in that order, ready to be written.
    """
    return number_sorted_rows(rows.orderBy(*by, *order), output_col, by)


def number_sorted_rows(
    rows: DataFrame, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Like `number_rows`, but without a shuffle, for input already sorted within and across partitions."""
    # A sort's partitioning can change between evaluations, so materialise it before use.
    materialise = stage if by else freeze
    indexed_df = rows.withColumns(
        {
            SLICE_COL: F.spark_partition_id(),
            _POSITION_COL: F.monotonically_increasing_id(),
        }
    )
    sliced_df = materialise(indexed_df).withColumn("_part", F.struct(SLICE_COL, *by))
    slice_stats_df = sliced_df.groupBy("_part").agg(
        F.count("*").alias("rows"), F.min(_POSITION_COL).alias("start")
    )
    slice_window = Window.partitionBy(*[f"_part.{column}" for column in by]).orderBy(
        f"_part.{SLICE_COL}"
    )
    offsets_df = slice_stats_df.select(
        "_part",
        (_sum_preceding(F.col("rows"), slice_window) - F.col("start")).alias("_shift"),
    )
    # Without groups there is only one offset per slice, so broadcasting is safe.
    joined_df = (
        join_summary(sliced_df, offsets_df, ["_part"])
        if by
        else sliced_df.join(F.broadcast(offsets_df), "_part")
    )
    return joined_df.select(
        *rows.columns, (F.col(_POSITION_COL) + F.col("_shift")).alias(output_col)
    )


def with_monotonic_id(
    rows: DataFrame, output_col: str, order: Sequence[str]
) -> DataFrame:
    """Add a unique ID that increases in `order`. It may have gaps, but is cheaper than consecutive numbering."""
    return stage(
        rows.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )


def top_n_per_group(
    rows: DataFrame,
    count: int,
    rank_col: str,
    order: Sequence[Column | str],
    by: Sequence[str],
) -> DataFrame:
    """Return the first `count` rows of each group, with a one-based rank in `rank_col`.

    For counts below 1000 Spark also applies the limit before the shuffle, so a large group shuffles
    only `count` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= count)
