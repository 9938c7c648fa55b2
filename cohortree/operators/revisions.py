"""Process the change feed of new, revised and withdrawn figures.

A figure is keyed by country, indicator and year. Its latest update takes precedence, ordered by
published_at with update_id as the tiebreaker. Taking the maximum makes the result independent of
replays and arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortree.functions.dates import utc_month
from cohortree.functions.numbers import nan_to_null
from cohortree.operators.cleaning import drop_incomplete_rows, rescale_measure
from cohortree.operators.joins import LookupTable
from cohortree.operators.ordering import (
    RunningAggregate,
    lead_value,
    lag_value,
    preceding_sum,
    with_running,
    with_running_in_windows,
)
from cohortree.operators.skew import find_skewed_groups
from cohortree.panel import FEATURES, GDP_UNIT, KEY
from cohortree.scratch import stage
from cohortree.session import get_task_count

FIGURE_KEY = ("country", "indicator_name", "year")

_SKETCH_BITS = 14
"""HyperLogLog precision, which keeps the standard error of distinct counts below 1%."""


def filter_valid_updates(feed_df: DataFrame) -> DataFrame:
    """Keep updates that have a country, a year and one of the panel's indicators."""
    return drop_incomplete_rows(feed_df, KEY).filter(
        F.col("indicator_name").isin(*FEATURES)
    )


def effective_amount() -> Column:
    """Return the update's amount, or null if it is withdrawn, missing or zero."""
    return F.when(~F.col("withdrawn") & (F.col("amount") != 0), nan_to_null("amount"))


def get_latest_updates(feed_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return published_at, update_id and `columns` from each figure's latest update. Supports streaming input."""
    latest = F.max(F.struct("published_at", "update_id", *columns)).alias("latest")
    return (
        filter_valid_updates(feed_df)
        .groupBy(*FIGURE_KEY)
        .agg(latest)
        .select(*FIGURE_KEY, "latest.*")
    )


def pivot_latest_updates(feed_df: DataFrame) -> DataFrame:
    """Pivot the latest updates to one row per country and year, with co2 and gdp in panel units.

    co2_at and gdp_at hold the publication timestamps, and are null for an indicator with no updates.
    Supports streaming input.
    """
    update = F.struct("published_at", "update_id", effective_amount().alias("amount"))
    latest = {
        name: F.max(F.when(F.col("indicator_name") == name, update))
        for name in FEATURES
    }
    pivoted_df = (
        filter_valid_updates(feed_df)
        .groupBy(*KEY)
        .agg(
            *[latest[name]["amount"].alias(name) for name in FEATURES],
            *[latest[name]["published_at"].alias(f"{name}_at") for name in FEATURES],
        )
    )
    return rescale_measure(pivoted_df, "gdp", GDP_UNIT)


def apply_panel_changes(panel: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert the output of `pivot_latest_updates` into a panel with one row per key and a `status`.

    New keys are marked inserted and keep that status; other changed rows are marked updated. Rows left
    with no feature values are deleted. The merge is idempotent.
    """
    source_df = changes_df.select(
        *KEY, F.struct(*changes_df.drop(*KEY).columns).alias("change")
    )
    change = F.col("change")
    values = {
        name: F.when(change[f"{name}_at"].isNull(), F.col(name)).otherwise(change[name])
        for name in FEATURES
    }
    status = F.expr(
        "if(status = 'kept' AND change IS NOT NULL, 'updated', coalesce(status, 'inserted'))"
    )
    merged_df = panel.join(source_df, list(KEY), "full").withColumns(
        {**values, "status": status}
    )
    return merged_df.drop("change").dropna(how="all", subset=list(FEATURES))


def revision_history(feed_df: DataFrame) -> DataFrame:
    """Build each figure's SCD Type 2 history: version_no, amount, n_updates, valid_from and valid_to.

    A version is a run of consecutive updates with the same amount. Most figures have few updates and
    need a single shuffle, with the partition count scaled to the feed's row count. Skewed keys are
    processed with range-sliced windows instead.
    """
    updates_df = filter_valid_updates(feed_df).select(
        *FIGURE_KEY, "published_at", "update_id", effective_amount().alias("amount")
    )
    skewed_keys = LookupTable(
        find_skewed_groups(updates_df, FIGURE_KEY).select("_key.*")
    )
    n_partitions = get_task_count(feed_df.sparkSession, feed_df.count())
    non_skewed_df = (
        skewed_keys.join(updates_df, FIGURE_KEY, "left_anti")
        if skewed_keys.count
        else updates_df
    )
    history_df = _build_versions(
        non_skewed_df.repartition(n_partitions, *FIGURE_KEY), with_running_in_windows
    )
    if not skewed_keys.count:
        return history_df

    def with_running_in_slices(
        df: DataFrame, *keys: Sequence[str], **columns: RunningAggregate
    ) -> DataFrame:
        return with_running(stage(df), *keys, **columns)

    return history_df.union(
        _build_versions(
            skewed_keys.join(updates_df, FIGURE_KEY, "left_semi"),
            with_running_in_slices,
        )
    )


def _build_versions(
    updates_df: DataFrame, add_running: Callable[..., DataFrame]
) -> DataFrame:
    amount = F.col("amount")
    ordered_df = add_running(
        updates_df.distinct(),
        ["published_at", "update_id"],
        FIGURE_KEY,
        position=preceding_sum(F.lit(1)),
        before=lag_value(amount),
        after=lead_value(F.struct("published_at", "amount")),
    )
    # A version is defined by its first and last updates, so filter out the ones in between.
    boundaries_df = ordered_df.select(
        *FIGURE_KEY,
        "position",
        "amount",
        F.col("published_at").alias("valid_from"),
        F.col("after.published_at").alias("next_published_at"),
        ((F.col("position") == 0) | ~amount.eqNullSafe(F.col("before"))).alias("opens"),
        (F.col("after").isNull() | ~amount.eqNullSafe(F.col("after.amount"))).alias(
            "closes"
        ),
    ).filter("opens OR closes")
    boundary = F.struct("position", "next_published_at")
    n_prior_versions = preceding_sum(F.col("opens").cast("int"))
    versions_df = add_running(
        boundaries_df,
        ["position"],
        FIGURE_KEY,
        earlier=n_prior_versions,
        next_end=lead_value(boundary),
    )
    version_end = F.when(F.col("closes"), boundary).otherwise(F.col("next_end"))
    return versions_df.filter("opens").select(
        *FIGURE_KEY,
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "amount",
        (version_end["position"] - F.col("position") + 1).alias("n_updates"),
        "valid_from",
        version_end["next_published_at"].alias("valid_to"),
    )


def get_figures_as_of(history_df: DataFrame, timestamp: Column) -> DataFrame:
    """Return the figures with a non-null amount as of `timestamp`, from the output of `revision_history`."""
    is_valid = (F.col("valid_from") <= timestamp) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    )
    return history_df.filter(is_valid & F.col("amount").isNotNull()).select(
        *FIGURE_KEY, "amount", "version_no"
    )


def estimate_reporting_countries(feed_df: DataFrame) -> DataFrame:
    """Estimate distinct reporting countries per indicator and month_start: countries_in_month and countries_to_date."""
    by_month = filter_valid_updates(feed_df).groupBy(
        "indicator_name", utc_month("published_at").alias("month_start")
    )
    sketches_df = by_month.agg(
        F.hll_sketch_agg(F.xxhash64("country"), _SKETCH_BITS).alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("indicator_name").orderBy("month_start")
    )
    return sketches_df.select(
        "indicator_name",
        "month_start",
        F.hll_sketch_estimate("sketch").alias("countries_in_month"),
        F.hll_sketch_estimate(cumulative_sketch).alias("countries_to_date"),
    )
