"""Queries that prepare the panel from the wide indicator tables, end to end and as individual steps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree import panel
from cohortree.concurrency import run_concurrently
from cohortree.operators import cleaning, filling, reshape
from cohortree.operators.countries import keep_known_codes
from cohortree.operators.ordering import number_rows
from cohortree.plans import preparation
from cohortree.scratch import new_scratch_location
from cohortree.sources.tables import read_table, get_table_location
from cohortree.sources.wide_csv import write_wide_csv

PREVIEW_ROWS = 5


def prepare_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full preparation job, reading wide CSV files and writing the panel of recognised countries."""
    return _prepare_from_csv(
        spark, folder, read_table(spark, folder, "country_registry")
    )


def prepare_panel_with_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full preparation job without filtering out country groups."""
    return _prepare_from_csv(spark, folder, None)


def prepare_panel_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the panel, including country groups, from raw lines of wide files covering different years."""
    lines_location = get_table_location(folder, "wide_lines")
    return preparation.run_preparation_from_files(
        spark, lines_location, new_scratch_location(spark, "panel")
    )


def prepare_panel_own_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the panel of recognised countries, forward-filling only within each country."""
    cells_df = preparation.unpivot_wide_tables(
        *_wide(spark, folder), read_table(spark, folder, "country_registry")
    )
    return preparation.build_panel(cells_df, within_country=True)


def preparation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count input cells by preparation outcome for each indicator and year."""
    return preparation.preparation_funnel(
        *_wide(spark, folder), read_table(spark, folder, "country_registry")
    )


def panel_variant_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find where including country groups adds panel rows or changes a country's forward-filled GDP."""
    return preparation.compare_preparations(
        *_wide(spark, folder), read_table(spark, folder, "country_registry")
    )


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of the cleaned, sorted and forward-filled GDP series."""
    gdp_df = keep_known_codes(
        read_table(spark, folder, "gdp_wide"),
        read_table(spark, folder, "country_registry"),
    )
    cells_df = preparation.filter_usable_cells(reshape.unpivot_periods(gdp_df))
    preview_df = filling.first_filled_rows(
        cells_df, "amount", preparation.CELL_ORDER, PREVIEW_ROWS
    )
    return cleaning.rescale_measure(preview_df, "amount", panel.GDP_UNIT).selectExpr(
        "row_no", *panel.KEY, "amount AS gdp"
    )


def unpivot_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot both wide tables into one long table with a row per cell, including missing values."""
    return preparation.unpivot_wide_tables(*_wide(spark, folder))


def drop_zero_values(spark: SparkSession, folder: str) -> DataFrame:
    """Drop zeros from the unpivoted series, keeping missing and negative values."""
    return cleaning.drop_zero_values(unpivot_periods(spark, folder), "amount")


def rescale_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Rescale the unpivoted GDP series to the panel's unit."""
    cells_df = reshape.unpivot_periods(
        read_table(spark, folder, "gdp_wide")
    ).withColumnRenamed("amount", "gdp")
    return cleaning.rescale_measure(cells_df, "gdp", panel.GDP_UNIT)


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill CO2 across the whole table and flag values filled from another country."""
    cells_df = preparation.filter_usable_cells(
        reshape.unpivot_periods(read_table(spark, folder, "co2_wide"))
    )
    filled_df = filling.forward_fill(
        cells_df, "amount", preparation.CELL_ORDER, trace=panel.KEY
    )
    is_cross_country_fill = F.expr("coalesce(donor_country != country, false)")
    return filled_df.withColumnRenamed("amount", "co2").withColumn(
        "borrowed", is_cross_country_fill
    )


def join_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Join CO2 and GDP cells on country and year without filling missing values."""
    return preparation.join_indicators(
        preparation.filter_usable_cells(unpivot_periods(spark, folder))
    )


def interpolate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Linearly interpolate each country's series between its observed years."""
    observed_df = panel.points(
        read_table(spark, folder, "panel_points"), panel.PANEL_YEARS
    ).filter("co2 != 0 AND gdp != 0")
    return filling.interpolate_gaps(
        panel.deduplicate_panel(observed_df), "country", "year", panel.FEATURES
    )


def filter_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the panel to the years used for clustering."""
    return cleaning.filter_periods(
        read_table(spark, folder, "panel_points"), panel.CLUSTERED_YEARS
    )


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop panel rows with any missing value."""
    return cleaning.drop_incomplete_rows(read_table(spark, folder, "panel_points"))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the panel columns used for clustering."""
    return read_table(spark, folder, "panel_points").select(
        "row_id", "year", *panel.FEATURES
    )


def sort_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the panel by country and year."""
    return read_table(spark, folder, "panel_points").orderBy(*panel.KEY, "row_id")


def period_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point a zero-based index within its year, used as its dendrogram node ID."""
    points_df = panel.points(
        read_table(spark, folder, "panel_points"), panel.CLUSTERED_YEARS
    )
    return number_rows(points_df, "point_id", ["row_id"], ["year"])


def global_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each panel row a zero-based index ordered by country and year, nulls first."""
    return number_rows(
        read_table(spark, folder, "panel_points"), "row_index", [*panel.KEY, "row_id"]
    )


def _wide(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "co2_wide"), read_table(spark, folder, "gdp_wide")


def _prepare_from_csv(
    spark: SparkSession, folder: str, registry: DataFrame | None
) -> DataFrame:
    root = new_scratch_location(spark, "panel")
    locations = f"{root}/co2", f"{root}/gdp"
    run_concurrently(
        spark,
        *[
            partial(write_wide_csv, *write_args)
            for write_args in zip(_wide(spark, folder), locations)
        ],
    )
    return preparation.run_preparation(
        spark, *locations, f"{root}/prepared", registry, infinite=True
    )
