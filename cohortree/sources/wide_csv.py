"""Read and write wide-format indicator files: one row per country, with name, optional code and one column per year.

The corresponding table has the columns line_id, country_name, code (optional), and y1960, y1961, ...
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.functions.csv_text import parse_as, split_record, unquote
from cohortree.operators.joins import join_lookup
from cohortree.operators.reshape import get_year_columns
from cohortree.sources.csv_records import read_records
from cohortree.sources.tables import LINES_SCHEMA, create_empty_df
from cohortree.sources.text_files import (
    POSITION_COLUMNS,
    WRITE_OPTIONS,
    number_in_file_order,
    is_parquet_table,
)

COUNTRY_HEADING = "Country Name"
CODE_HEADING = "Code"
_YEAR_HEADING = "[0-9]{4}"
_INFINITIES = ("Infinity", "-Infinity")


@dataclass(frozen=True)
class WideInput:
    """A wide table and the input lines rejected during parsing."""

    table: DataFrame
    rejected: DataFrame
    """Columns: line_id, file_name, line_text, reason."""


def read_wide(spark: SparkSession, location: str, infinite: bool = False) -> WideInput:
    """Read a wide table from Parquet if the location ends in `.parquet`, otherwise with `read_wide_csv`."""
    if is_parquet_table(location):
        return WideInput(
            spark.read.parquet(location),
            create_empty_df(spark, f"{LINES_SCHEMA}, reason string"),
        )
    return read_wide_csv(spark, location, infinite)


def read_wide_csv(
    spark: SparkSession, location: str, infinite: bool = False
) -> WideInput:
    """Read a CSV file, or a directory of files with the same header, inferring year columns from the header.

    Lines with malformed quoting or the wrong field count are rejected. Values that are not plain, finite numbers
    become null; set `infinite` to also accept infinities as written by `write_wide_csv`. For files with different
    headers, see `parse_wide_lines`.
    """
    header, records_df = read_records(spark, location, wary=True)

    def parse_amount(cell: Column) -> Column:
        number = parse_as(cell, "double")
        return (
            F.when(cell.isin(*_INFINITIES), cell.cast("double")).otherwise(number)
            if infinite
            else number
        )

    def parse_text(index: int) -> Column:
        return F.when(F.get("fields", index) == '""', "").otherwise(
            _get_field(F.lit(index))
        )

    reason = F.when(F.col("fields").isNull(), "bad_quoting").when(
        F.size("fields") != len(header), "field_count"
    )
    id_columns = {"country_name": parse_text(0)}
    if CODE_HEADING in header:
        id_columns["code"] = parse_text(header.index(CODE_HEADING))
    split_df = records_df.withColumn(
        "fields", split_record(F.col("line_text"))
    ).withColumn("reason", reason)
    parsed_df = split_df.select(
        *POSITION_COLUMNS,
        F.when(
            F.col("reason").isNotNull(), F.struct("file_name", "line_text", "reason")
        ).alias("fault"),
        F.transform(F.transform("fields", unquote), parse_amount).alias("amounts"),
        *[column.alias(name) for name, column in id_columns.items()],
    )
    lines_df = number_in_file_order(parsed_df, "line_id")
    years = [
        name for name in dict.fromkeys(header) if re.fullmatch(_YEAR_HEADING, name)
    ]
    amount_exprs = [f"amounts[{header.index(year)}] AS y{year}" for year in years]
    return WideInput(
        lines_df.filter("fault IS NULL").selectExpr(
            "line_id", *id_columns, *amount_exprs
        ),
        lines_df.filter("fault IS NOT NULL").select("line_id", "fault.*"),
    )


def write_wide_csv(wide: DataFrame, location: str) -> None:
    """Write a wide table to CSV files, ordered by line_id."""
    header_names = {"country_name": COUNTRY_HEADING, "code": CODE_HEADING}
    header_names.update(
        {column: str(year) for year, column in get_year_columns(wide).items()}
    )
    output_df = wide.orderBy("line_id").drop("line_id").withColumnsRenamed(header_names)
    output_df.write.csv(location, mode="overwrite", **WRITE_OPTIONS)


@dataclass(frozen=True)
class ParsedLines:
    """The result of parsing raw wide-format lines: unpivoted cells and rejected lines."""

    cells: DataFrame
    """Columns: line_id, year, indicator_name, country, code, amount. One row per accepted line and year column."""
    rejected: DataFrame
    """Columns: line_id, file_name, line_text, reason."""


def parse_wide_lines(lines_df: DataFrame) -> ParsedLines:
    """Parse raw lines (line_id, file_name, line_text) from multiple wide files, using each file's own header.

    The indicator name is the part of the file name before the first underscore.
    """
    data_df = join_lookup(
        lines_df, _parse_header_layouts(lines_df), ["file_name"]
    ).filter("line_id != header_id")
    parsed_df = data_df.withColumn(
        "fields", split_record(F.col("line_text"))
    ).withColumn("country", _get_field(F.lit(0)))
    reason = (
        F.when(F.col("width").isNull(), "bad_header")
        .when(F.col("line_text").isNull(), "null_line")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.col("country").isNull(), "no_country")
        .when(F.array_size("fields") != F.col("width"), "field_count")
    )

    def extract_cell(year_column: Column) -> Column:
        return F.struct(
            year_column.year.alias("year"), _get_field(year_column.at).alias("text")
        )

    accepted_df = parsed_df.select(
        "line_id",
        F.substring_index("file_name", "_", 1).alias("indicator_name"),
        "country",
        _get_field(F.col("code_at")).alias("code"),
        F.when(reason.isNull(), F.transform("year_columns", extract_cell)).alias(
            "cells"
        ),
    )
    cells_df = accepted_df.select("*", F.inline_outer("cells")).filter(
        F.col("year").isNotNull()
    )
    amount = parse_as(F.col("text"), "double").alias("amount")
    rejected_df = parsed_df.select(
        "line_id", "file_name", "line_text", reason.alias("reason")
    ).filter("reason IS NOT NULL")
    return ParsedLines(
        cells_df.select("line_id", "year", "indicator_name", "country", "code", amount),
        rejected_df,
    )


def _get_field(index: Column) -> Column:
    return unquote(F.get("fields", index))


def _parse_header_layouts(lines_df: DataFrame) -> DataFrame:
    """Return the code and year column indexes for each file. Duplicate header names use the first occurrence."""
    headers_df = lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        F.min_by("line_text", "line_id").alias("header"),
    )

    def get_index(name: Column | str) -> Column:
        return (F.array_position("headings", name) - 1).cast("int")

    years = F.array_distinct(
        F.filter("headings", lambda name: name.rlike(rf"\A{_YEAR_HEADING}\z"))
    )
    columns = F.transform(
        years,
        lambda year: F.struct(
            year.cast("int").alias("year"), get_index(year).alias("at")
        ),
    )
    return headers_df.withColumn(
        "headings", F.transform(split_record(F.col("header")), unquote)
    ).select(
        "file_name",
        "header_id",
        F.array_size("headings").alias("width"),
        get_index(CODE_HEADING).alias("code_at"),
        columns.alias("year_columns"),
    )
