"""Read and write panel CSV files: one line per country and year, with index, country, year, CO2 and GDP fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortree.functions.csv_text import split_record
from cohortree.operators.cleaning import cast_columns, fields_to_columns
from cohortree.sources.csv_records import read_records, with_fields
from cohortree.sources.text_files import POSITION_COLUMNS, WRITE_OPTIONS

COLUMN_TYPES = {
    "row_index": "bigint",
    "country": "string",
    "year": "int",
    "co2": "double",
    "gdp": "double",
}

# The header of a panel file. The index column is unnamed.
HEADINGS = ("", "Country Name", "Year", "Co2", "Gdp")


def split_panel_lines(lines: DataFrame) -> DataFrame:
    """Add the five fields of `line_text` as string columns, mapped to names by position."""
    return fields_to_columns(
        lines.withColumn("_fields", split_record(F.col("line_text"))),
        "_fields",
        list(COLUMN_TYPES),
    )


def parse_panel_lines(lines: DataFrame) -> DataFrame:
    """Add the five fields of `line_text` as typed columns; unparseable values become null. Supports streaming."""
    typed = cast_columns(split_panel_lines(lines), COLUMN_TYPES)
    # The generator blocks predicate pushdown. Without it, each filter on a field would reparse the line.
    return typed.select(*lines.columns, F.inline(F.array(F.struct(*COLUMN_TYPES))))


def write_panel_csv(panel: DataFrame, location: str, in_order: bool = False) -> None:
    """Write a panel as CSV so that reading the files in name order yields rows sorted by `row_index`.

    Set `in_order` to skip the sort when the panel is already sorted, such as right after row numbering.
    """
    sorted_df = (
        panel.select(*COLUMN_TYPES)
        if in_order
        else panel.select(*COLUMN_TYPES).orderBy("row_index")
    )
    sorted_df.toDF(*HEADINGS).write.csv(
        location, mode="overwrite", emptyValue="", **WRITE_OPTIONS
    )


def read_panel_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read back the output of `write_panel_csv` losslessly. For external files, use `parse_panel_lines`."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items())
    )
    _, records = read_records(spark, location)
    return with_fields(records, schema).drop(*POSITION_COLUMNS)
