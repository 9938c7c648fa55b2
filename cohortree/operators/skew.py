"""Detect data skew and balance work across tasks when groups differ in size or compute cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortree.session import get_max_tasks, task_rows

_SAMPLES_PER_TASK = 32


def find_skewed_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find groups too large for one task, returning the `_key` struct and the estimated number of `_tasks` needed."""
    fraction = min(1.0, _SAMPLES_PER_TASK / task_rows(df.sparkSession))
    sample_df = df.select(F.struct(*by).alias("_key")).sample(fraction, seed=0)
    n_tasks = F.ceil(F.count("*") / (fraction * task_rows(df.sparkSession)))
    return sample_df.groupBy("_key").agg(n_tasks.alias("_tasks")).filter("_tasks > 1")


def repartition_and_group(df: DataFrame, by: Sequence[str]) -> GroupedData:
    """Repartition before grouping so that AQE does not coalesce small but compute-heavy groups into one task."""
    return df.repartition(get_max_tasks(df.sparkSession), *by).groupBy(*by)
