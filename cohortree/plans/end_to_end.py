"""End-to-end pipelines. Each of the three stages reads the previous stage's output, so it can be rerun independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortree.concurrency import run_concurrently
from cohortree.operators.cleaning import filter_periods
from cohortree.panel import CLUSTERED_YEARS, GROUP_YEARS
from cohortree.plans.clustering import cluster_by_period
from cohortree.plans.preparation import run_preparation
from cohortree.plans.reporting import Atlas, run_map_report, run_scatter_report
from cohortree.scratch import stage, staging_scope
from cohortree.sources.result_folders import ResultFolders


def run_for_countries(
    spark: SparkSession,
    co2_path: str,
    gdp_path: str,
    geo_tables: Atlas,
    output_root: str,
    years: range = CLUSTERED_YEARS,
) -> DataFrame:
    """Run preparation, clustering and reporting for recognised countries, and return the map layer.

    Writes `prepared`, `results`, `scatter` and `map` under `output_root`. The panel's row_index is renamed to row_id.
    """
    panel_df = run_preparation(
        spark, co2_path, gdp_path, f"{output_root}/prepared", geo_tables.registry
    )
    results_path = _write_clusters(panel_df, output_root, years)
    layer_df, _ = run_concurrently(
        spark,
        lambda: run_map_report(
            spark, results_path, geo_tables, f"{output_root}/map", years
        ),
        lambda: run_scatter_report(
            spark, results_path, f"{output_root}/scatter", years
        ),
    )
    return layer_df


def run_with_groups(
    spark: SparkSession,
    co2_path: str,
    gdp_path: str,
    output_root: str,
    years: range = GROUP_YEARS,
) -> DataFrame:
    """Run the pipeline including country groups and return the labelled results. Groups cannot be mapped, so no map is written."""
    results_path = _write_clusters(
        run_preparation(spark, co2_path, gdp_path, f"{output_root}/prepared"),
        output_root,
        years,
    )
    run_scatter_report(spark, results_path, f"{output_root}/scatter", years)
    return ResultFolders(spark, results_path).read()


def _write_clusters(panel_df: DataFrame, output_root: str, years: range) -> str:
    """Cluster the panel, write one folder per year, and return the results path."""
    results_path = f"{output_root}/results"
    with staging_scope():
        staged_df = stage(
            filter_periods(panel_df, years).withColumnRenamed("row_index", "row_id")
        )
        labelled_df = cluster_by_period(staged_df, years=years)
        ResultFolders(panel_df.sparkSession, results_path).overwrite(
            labelled_df, gathered=True
        )
    return results_path
