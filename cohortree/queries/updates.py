"""Batch and streaming queries that process new and revised data."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.operators import revisions
from cohortree.panel import FEATURES
from cohortree.plans.revising import PanelStore
from cohortree.scratch import new_scratch_location
from cohortree.sources.tables import read_table
from cohortree.streaming import figures, panels
from cohortree.streaming.replay import replay

LATEST_MONTH = datetime(2022, 12, 1, tzinfo=UTC)


def upsert_indicator_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the update feed into the stored panel and return the panel."""
    store = _load_panel_store(spark, folder)
    store.upsert(_read_updates(spark, folder))
    return store.panel.read()


def recluster_revised_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored clusters after reclustering only the years affected by the latest month's revisions."""
    store = _load_panel_store(spark, folder)
    updates = _read_updates(spark, folder)
    is_latest_month = F.col("published_at") >= LATEST_MONTH
    store.upsert(updates.filter(~is_latest_month))
    store.recluster(run_no=1)
    store.recluster(run_no=2, years=store.upsert(updates.filter(is_latest_month)))
    return store.results.read()


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every published version of each figure, with its validity interval, to Parquet and read it back."""
    history = revisions.revision_history(_read_updates(spark, folder))
    location = new_scratch_location(spark, "history")
    history.write.parquet(location)
    return spark.read.schema(history.schema).parquet(location)


def figures_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the figures as of the start of the latest month from their revision history."""
    return revisions.get_figures_as_of(
        revisions.revision_history(_read_updates(spark, folder)), F.lit(LATEST_MONTH)
    )


def approx_reporting_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct countries reporting each indicator."""
    return revisions.estimate_reporting_countries(_read_updates(spark, folder))


def stream_latest_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the update feed as a stream and return the current figures."""
    return replay(
        _read_updates(spark, folder),
        figures.latest_figures,
        new_scratch_location(spark, "stream"),
    )


def stream_join_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the update feed as a stream and return the panel of joined CO2 and GDP figures."""
    return replay(
        _read_updates(spark, folder),
        figures.live_panel,
        new_scratch_location(spark, "stream"),
    )


def stream_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the update feed as a stream and return each country's forward-filled series."""
    return replay(
        _read_updates(spark, folder),
        figures.filled_series,
        new_scratch_location(spark, "stream"),
    )


def stream_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the update feed as a stream and return daily counts of withdrawn, missing, zero and late figures."""
    return replay(
        _read_updates(spark, folder),
        figures.feed_quality,
        new_scratch_location(spark, "stream"),
    )


def stream_panel_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw panel lines as a stream and return the typed rows."""
    return replay(
        read_table(spark, folder, "panel_lines"),
        panels.ingest_lines,
        new_scratch_location(spark, "stream"),
    )


def stream_assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the panel points as a stream and assign each to the nearest saved cluster."""
    job = partial(
        panels.assign_clusters, saved_results=read_table(spark, folder, "saved_results")
    )
    return replay(
        read_table(spark, folder, "panel_points"),
        job,
        new_scratch_location(spark, "stream"),
    )


def stream_cluster_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the panel points as a stream and return the yearly clusters."""
    points = read_table(spark, folder, "panel_points")
    return replay(
        points, panels.live_clusters, new_scratch_location(spark, "stream")
    ).drop(*FEATURES)


def _read_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "indicator_updates")


def _load_panel_store(spark: SparkSession, folder: str) -> PanelStore:
    store = PanelStore(spark, new_scratch_location(spark, "store"))
    store.load(read_table(spark, folder, "panel_points"))
    return store
