"""Streaming jobs over raw panel lines and parsed panel rows. Each job maintains `<root>/table`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.functions.numbers import all_of
from cohortree.operators.cluster_metrics import (
    cluster_moments,
    collect_clusters_by_group,
    with_nearest_cluster,
)
from cohortree.panel import (
    CLUSTERED_YEARS,
    FEATURES,
    KEY,
    filter_labelled_points,
    points,
)
from cohortree.plans.clustering import cluster_by_period
from cohortree.scratch import stage
from cohortree.sources.panel_csv import parse_panel_lines
from cohortree.sources.partitioned import PartitionedTable
from cohortree.sources.revised import MergeOnReadTable
from cohortree.sources.tables import PANEL, RESULTS_SCHEMA
from cohortree.streaming.job import StreamJob, build_append_writer, build_upsert_writer


def ingest_lines(lines: DataFrame, root: str) -> StreamJob:
    """Parse panel lines and append complete rows, partitioned by year. Write the rest to `<root>/quarantine`."""
    parsed_df = parse_panel_lines(lines)
    is_complete = all_of(F.col(name).isNotNull() for name in (*KEY, *FEATURES))
    valid_df = parsed_df.filter(is_complete).drop("file_name", "line_text")
    rejected_df = parsed_df.filter(~is_complete).select(*lines.columns)
    writers = [
        build_append_writer(
            valid_df, f"{root}/table", f"{root}/checkpoint/table", ["year"]
        ),
        build_append_writer(
            rejected_df, f"{root}/quarantine", f"{root}/checkpoint/quarantine"
        ),
    ]
    return StreamJob(writers, lambda: _read_appended(valid_df, f"{root}/table"))


def assign_clusters(rows: DataFrame, root: str, saved_results: DataFrame) -> StreamJob:
    """Assign each incoming point to the nearest saved centroid, recording its label and squared_distance.

    Centroids come from model_year, the latest saved year at or before the point's year.
    """
    centroids_df = cluster_moments(filter_labelled_points(saved_results)).select(
        "year", "label", *FEATURES
    )
    # Stage the models to avoid recomputing them per batch and to let Spark pick a join strategy from their actual size.
    models_df = stage(
        collect_clusters_by_group(centroids_df).withColumnRenamed("year", "model_year")
    )
    model_years = F.lit(models_df.agg(F.collect_set("model_year")).first()[0]).cast(
        "array<int>"
    )
    model_year = F.array_max(F.filter(model_years, lambda year: year <= F.col("year")))
    points_df = points(rows).withColumn("model_year", model_year)
    scored_df = with_nearest_cluster(points_df.join(models_df, "model_year", "left"))
    labelled_df = scored_df.selectExpr(
        "row_id",
        "year",
        "model_year",
        "nearest_label AS label",
        "nearest_distance AS squared_distance",
    )
    writer = build_append_writer(labelled_df, f"{root}/table", f"{root}/checkpoint")
    return StreamJob([writer], lambda: _read_appended(labelled_df, f"{root}/table"))


def live_clusters(
    rows: DataFrame, root: str, years: range = CLUSTERED_YEARS
) -> StreamJob:
    """Upsert incoming points into `<root>/points` and recluster each affected year."""
    spark = rows.sparkSession
    points_table = MergeOnReadTable(spark, f"{root}/points", PANEL, "year", ["row_id"])
    results_table = PartitionedTable(spark, f"{root}/table", RESULTS_SCHEMA, "year")

    def recluster(affected_years: list[int]) -> None:
        results_table.replace(
            affected_years,
            stage(cluster_by_period(points_table.read(affected_years), years=years)),
        )

    incoming_df = points(rows, years).withColumn("removed", F.lit(False))
    writer = build_upsert_writer(
        incoming_df, points_table, f"{root}/checkpoint", afterwards=recluster
    )
    return StreamJob([writer], results_table.read)


def _read_appended(stream_df: DataFrame, location: str) -> DataFrame:
    return (
        stream_df.sparkSession.read.schema(stream_df.schema)
        .parquet(location)
        .select(*stream_df.columns)
    )
