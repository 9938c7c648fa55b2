"""Schemas and readers for the standard tables, stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
PANEL = "row_id bigint, country string, year int, co2 double, gdp double"
RESULTS_SCHEMA = f"{PANEL}, label int"
UPDATES_SCHEMA = (
    "update_id bigint, country string, indicator_name string, year int, amount double, withdrawn boolean, "
    "published_at timestamp, received_at timestamp, footnote string"
)

# The wide tables, co2_wide and gdp_wide, have no fixed schema: they have a column for each year they cover.
SCHEMAS = {
    "wide_lines": LINES_SCHEMA,
    "panel_lines": LINES_SCHEMA,
    "panel_points": PANEL,
    "saved_results": RESULTS_SCHEMA,
    "indicator_updates": UPDATES_SCHEMA,
    "country_registry": "alpha_3 string, name string, common_name string",
    "country_aliases": "alias_name string, alpha_3 string",
    "world_shapes": "shape_id bigint, iso_a3 string, name string, continent string, pop_est double, geometry binary",
}


def get_table_location(folder: str, table_name: str) -> str:
    """Return the location of a standard table."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a standard table."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(get_table_location(folder, table_name))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as an empty relation."""
    return spark.sql(
        f"SELECT CAST(NULL AS struct<{schema}>) AS row WHERE false"
    ).select("row.*")
