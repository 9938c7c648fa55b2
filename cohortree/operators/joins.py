"""Skew-resistant joins that stay balanced across tasks when one key holds most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cohortree.functions.numbers import all_of
from cohortree.scratch import stage
from cohortree.session import (
    get_broadcast_threshold,
    get_max_tasks,
    task_rows,
    get_task_count,
)

_SAMPLE_STEP = 32
_SPLITS_PER_TASK = 4
"""Keys producing less than 1/_SPLITS_PER_TASK of a task's row pairs are not salted, which bounds the salted key count."""
_SUMMARY_ROWS, _SUMMARY_ROW_BYTES = 1024, 16 << 10


class LookupTable:
    """A lookup table that is materialised and sized once, for use as the right side of joins.

    It is broadcast only if its uncompressed size is within the session's broadcast threshold. Otherwise
    both sides are shuffled using `ManyToManyJoin`.
    """

    def __init__(self, lookup_df: DataFrame):
        self.table = stage(lookup_df)
        self.count, size_bytes = self.table.agg(
            F.count("*"), F.zeroifnull(F.sum(_estimate_row_bytes(lookup_df)))
        ).first()
        self._fits_broadcast = size_bytes <= get_broadcast_threshold(
            lookup_df.sparkSession
        )

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join `df`, as the left side, to the lookup table. `how` is inner, left, left_semi or left_anti."""
        if self._fits_broadcast:
            return df.join(F.broadcast(self.table), list(on), how)
        # Force a sort-merge join, or Spark might broadcast the table based on its compressed size.
        return ManyToManyJoin(df, self.table, on).join(
            df, self.table.hint("merge"), how
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that is used only once. See `LookupTable`."""
    return LookupTable(lookup_df).join(df, on, how)


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate that is expected to be tiny, such as one row per year.

    Collects a bounded number of size-limited rows to the driver. If they cover the whole aggregate and
    fit the broadcast threshold, they are broadcast without staging. Otherwise falls back to `join_lookup`.
    """
    schema = summary_df.schema.toNullable()
    bounded_row = F.when(
        _estimate_row_bytes(summary_df) <= _SUMMARY_ROW_BYTES,
        F.struct("*").cast(schema),
    ).alias("row")
    head = summary_df.select(bounded_row).limit(_SUMMARY_ROWS + 1).toArrow()
    if (
        len(head) > _SUMMARY_ROWS
        or head["row"].null_count
        or head.nbytes > get_broadcast_threshold(df.sparkSession)
    ):
        return join_lookup(df, summary_df, on, how)
    collected_df = df.sparkSession.createDataFrame(
        head.flatten().rename_columns(summary_df.columns), schema
    )
    return df.join(F.broadcast(collected_df), list(on), how)


class ManyToManyJoin:
    """A salted join for keys that may repeat on either or both sides, causing a large fan-out.

    Keys whose estimated output is too large for one task are salted on a two-dimensional grid: each row
    is hashed to one salt bucket on its own side and replicated across all buckets of the other side.
    Estimates come from a sample of the constructor's DataFrames, which only need the same join keys as
    those passed to `join`. The sample also determines whether the join needs more tasks than the
    session has shuffle partitions.
    """

    def __init__(self, left: DataFrame, right: DataFrame, on: Sequence[str]):
        spark = left.sparkSession
        self._on = list(on)
        rows_per_task = task_rows(spark)
        sample_step = min(_SAMPLE_STEP, -(-rows_per_task // _SAMPLE_STEP))
        non_null_right = right.filter(all_of(F.col(name).isNotNull() for name in on))
        keys_df = left.select(*on, F.lit(True).alias("_is_left")).union(
            non_null_right.select(*on, F.lit(False))
        )
        sample_by_key = keys_df.sample(1 / sample_step, seed=0).groupBy(
            F.struct(*on).alias("_key")
        )
        key_counts_df = sample_by_key.agg(
            F.expr(
                f"greatest((count_if(_is_left) - 1) * {sample_step} + 1, 1d) AS _left"
            ),
            F.expr(
                f"greatest((count_if(NOT _is_left) - 1) * {sample_step} + 1, 1d) AS _right"
            ),
            F.expr(f"count(*) * {sample_step} AS _rows"),
        )
        pair_count = F.col("_left") * F.col("_right")
        total_pairs, max_pairs, total_rows = key_counts_df.agg(
            F.sum(pair_count), F.max(pair_count), F.sum("_rows")
        ).first()
        self._tasks = max(get_max_tasks(spark), get_task_count(spark, total_rows or 0))
        skew_threshold = max(
            rows_per_task, (total_pairs or 0) / self._tasks / _SPLITS_PER_TASK
        )
        splits_sql = f"least(_left * _right / {rows_per_task}, {self._tasks})"
        left_buckets_sql = (
            f"ceil(least(sqrt({splits_sql} * _left / _right), {splits_sql}))"
        )
        buckets_df = key_counts_df.filter(pair_count > skew_threshold).selectExpr(
            "_key",
            f"{left_buckets_sql} AS _left_strips",
            f"ceil({splits_sql} / {left_buckets_sql}) AS _right_strips",
        )
        self._grids = stage(buckets_df) if (max_pairs or 0) > skew_threshold else None

    @property
    def splits_keys(self) -> bool:
        """Whether any key produces too many row pairs for one task and needs salting."""
        return self._grids is not None

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join the two sides, salting any skewed keys. `how` is inner, left, left_semi or left_anti."""
        if not self.splits_keys:
            if self._tasks > get_max_tasks(left.sparkSession):
                left, right = (
                    side.repartition(self._tasks, *self._on) for side in (left, right)
                )
            return left.join(right, self._on, how)
        buckets_df, salted_key = self._grids, [*self._on, "_left", "_right"]
        if how in ("left_semi", "left_anti"):
            right = right.select(*self._on).distinct()
            buckets_df = buckets_df.selectExpr(
                "_key",
                "_left_strips * _right_strips AS _left_strips",
                "1L AS _right_strips",
            )

        def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
            with_buckets_df = df.withColumn("_key", F.struct(*self._on)).join(
                F.broadcast(buckets_df), "_key", "left"
            )
            hashable_cols = [
                f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype
            ]
            salted_df = with_buckets_df.fillna(
                1, ["_left_strips", "_right_strips"]
            ).select(
                *df.columns,
                f"{other_salt_col}_strips",
                F.pmod(F.xxhash64(*hashable_cols), F.col(f"{salt_col}_strips")).alias(
                    salt_col
                ),
                F.expr(
                    f"explode(sequence(0, {other_salt_col}_strips - 1)) AS {other_salt_col}"
                ),
            )
            return salted_df.repartition(self._tasks, *salted_key)

        joined_df = add_salt(left, "_left", "_right").join(
            add_salt(right, "_right", "_left").hint("merge"), salted_key, how
        )
        if how == "left":
            # A key salted on the right always has a match, so drop unmatched rows caused by empty salt buckets.
            joined_df = joined_df.filter(
                "_right_strips = 1 OR _left_strips IS NOT NULL"
            )
        return joined_df.drop("_left", "_right", "_left_strips", "_right_strips")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's uncompressed in-memory size in bytes."""
    return _estimate_value_bytes(F.struct("*"), df.schema)


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    slot_bytes = F.lit(8).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return slot_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            slot_bytes,
        )
    if isinstance(dtype, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
            ),
            slot_bytes,
        )
    if isinstance(dtype, MapType):
        key_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(dtype.keyType))
        return key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(dtype.valueType)
        )
    return slot_bytes
