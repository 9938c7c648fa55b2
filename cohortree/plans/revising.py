"""Incremental updates to a stored panel and its clusters, by year partition."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.functions.numbers import nan_to_null
from cohortree.operators.revisions import (
    pivot_latest_updates,
    get_latest_updates,
    apply_panel_changes,
)
from cohortree.panel import FEATURES, deduplicate_panel
from cohortree.plans.clustering import cluster_by_period
from cohortree.scratch import stage, staging_scope
from cohortree.sources.partitioned import PartitionedTable
from cohortree.sources.tables import create_empty_df

_VALUES = "country string, year int, co2 double, gdp double"
_APPLIED = (
    "country string, indicator_name string, year int, published_at timestamp, update_id bigint, amount double, "
    "withdrawn boolean"
)


class PanelStore:
    """Three year-partitioned tables under one root: the `panel`, its `results`, and the latest update `applied` to each value."""

    def __init__(self, spark: SparkSession, root: str):
        self.panel = PartitionedTable(
            spark, f"{root}/panel", f"{_VALUES}, status string", "year"
        )
        self.results = PartitionedTable(
            spark, f"{root}/results", f"{_VALUES}, label int, run_no int", "year"
        )
        self.applied = PartitionedTable(spark, f"{root}/applied", _APPLIED, "year")

    def load(self, panel_df: DataFrame) -> None:
        """Overwrite the panel with the last row per country and year, all with status `kept`, and clear applied updates."""
        feature_exprs = {name: nan_to_null(name) for name in FEATURES}
        self.panel.overwrite(
            deduplicate_panel(panel_df).withColumns(
                {**feature_exprs, "status": F.lit("kept")}
            )
        )
        self.applied.overwrite(create_empty_df(panel_df.sparkSession, _APPLIED))

    def upsert(self, updates_df: DataFrame) -> list[int]:
        """Apply the latest inserts, updates and deletes from a change feed, and return the years in the feed.

        Only those year partitions are rewritten, plus any loaded with rows where both co2 and gdp are null.
        An update older than the one already applied to the same value is ignored, so feeds may arrive out of order.
        """
        with staging_scope():
            incoming_df = stage(get_latest_updates(updates_df, "amount", "withdrawn"))
            incoming_years = self.applied.partitions_of(incoming_df)
            latest_df = stage(
                get_latest_updates(
                    self.applied.read(incoming_years).unionByName(incoming_df),
                    "amount",
                    "withdrawn",
                )
            )
            years = {
                *incoming_years,
                *self.panel.partitions_of(
                    self.panel.read().filter("co2 IS NULL AND gdp IS NULL")
                ),
            }
            self.applied.replace(incoming_years, latest_df)
            self.panel.replace(
                years,
                stage(
                    apply_panel_changes(
                        self.panel.read(years), pivot_latest_updates(latest_df)
                    )
                ),
            )
        return incoming_years

    def recluster(self, run_no: int, years: Collection[int] | None = None) -> None:
        """Recompute and overwrite the results for `years` (all years by default), tagging the new rows with `run_no`."""
        with staging_scope():
            labelled_df = stage(
                cluster_by_period(self.panel.read(years), ["country"]).withColumn(
                    "run_no", F.lit(run_no)
                )
            )
            if years is None:
                self.results.overwrite(labelled_df)
            else:
                self.results.replace(years, labelled_df)
