"""Queries that read and write the three CSV formats: wide indicators, panels and yearly results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.operators import cleaning
from cohortree.operators.cleaning import (
    drop_incomplete_rows,
    drop_missing_names,
    filter_periods,
)
from cohortree.operators.ordering import number_rows
from cohortree.panel import CLUSTERED_YEARS, FEATURES, GROUP_YEARS, KEY
from cohortree.plans.preparation import ingest_wide_lines
from cohortree.scratch import new_scratch_location
from cohortree.sources import panel_csv
from cohortree.sources.result_folders import ResultFolders
from cohortree.sources.tables import read_table


def read_wide_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw wide files into typed cells using each file's header, and quarantine malformed lines."""
    return ingest_wide_lines(
        read_table(spark, folder, "wide_lines"),
        new_scratch_location(spark, "quarantine"),
    )


def read_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw panel lines into named, typed columns, with null for unparseable values."""
    return panel_csv.parse_panel_lines(read_table(spark, folder, "panel_lines")).drop(
        "file_name", "line_text"
    )


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw panel lines into string columns named by position."""
    return panel_csv.split_panel_lines(read_table(spark, folder, "panel_lines")).drop(
        "file_name", "line_text"
    )


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the year and features of each raw panel line, keeping the original strings alongside them."""
    numeric_types = {name: panel_csv.COLUMN_TYPES[name] for name in ("year", *FEATURES)}
    raw_df = rename_columns(spark, folder).select(
        "line_id", *[F.col(c).alias(f"{c}_text") for c in numeric_types], *numeric_types
    )
    return cleaning.cast_columns(raw_df, numeric_types)


def write_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Sort, index and write the panel as input for the clustering job, then read it back."""
    valid_keys_df = drop_missing_names(
        drop_incomplete_rows(read_table(spark, folder, "panel_points"), KEY)
    )
    indexed_df = drop_incomplete_rows(
        number_rows(valid_keys_df, "row_index", [*KEY, "row_id"]), FEATURES
    )
    location = new_scratch_location(spark, "panel")
    panel_csv.write_panel_csv(indexed_df, location, in_order=True)
    return panel_csv.read_panel_csv(spark, location)


def write_period_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write the saved results to one CSV folder per year, then read them back."""
    result_folders = ResultFolders(spark, new_scratch_location(spark, "results"))
    result_folders.overwrite(read_table(spark, folder, "saved_results"))
    return result_folders.read()


def overwrite_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write all clustered years, overwrite with labelled rows from a narrower range, and read the result."""
    saved_df = read_table(spark, folder, "saved_results")
    result_folders = ResultFolders(spark, new_scratch_location(spark, "results"))
    result_folders.overwrite(filter_periods(saved_df, CLUSTERED_YEARS))
    result_folders.overwrite(
        drop_incomplete_rows(filter_periods(saved_df, GROUP_YEARS), ["label"])
    )
    return result_folders.read()
