"""Shared helpers for CSV readers and writers: dialect options, raw line reading, line numbering and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortree.operators.joins import join_summary
from cohortree.scratch import stage
from cohortree.sources.tables import LINES_SCHEMA

_log = logging.getLogger(__name__)

# RFC 4180. Spark's defaults would escape quotes with backslashes and trim the spaces around names.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With a null sentinel that never occurs in the data, quoted empty fields stay empty and only unquoted ones are null.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\x00null"}

POSITION_COLUMNS = ("_split", "_at")
"""Columns identifying a line's source position: its file split and an ID that increases within that split."""


def is_parquet_table(location: str) -> bool:
    """Return whether the location names a Parquet table rather than the text files it was loaded from."""
    return location.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, location: str, numbered: bool = False) -> DataFrame:
    """Read raw lines from a file, folder or table as file_name, line_text and, if `numbered`, line_id."""
    if is_parquet_table(location):
        return spark.read.schema(LINES_SCHEMA).parquet(location)
    lines = scan_lines(spark, location)
    return (
        number_in_file_order(lines, "line_id")
        if numbered
        else lines.drop(*POSITION_COLUMNS)
    )


def scan_lines(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Read lines as `POSITION_COLUMNS`, file_name and line_text. `options` are passed to Spark's text reader."""
    return spark.read.text(location, **options).select(
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"),
        "_metadata.file_name",
        F.col("value").alias("line_text"),
    )


def number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Stage the rows and replace `POSITION_COLUMNS` with a leading line number ordered by file path, then line."""
    staged_df = stage(df)
    split_stats = staged_df.groupBy("_split").agg(
        F.min("_at").alias("first"), (F.max("_at") - F.min("_at") + 1).alias("lines")
    )
    # The unpartitioned window holds one row per file split, no more than the scan's own split list.
    offset = (
        F.sum("lines").over(Window.orderBy("_split")) - F.col("lines") - F.col("first")
    )
    with_offsets = join_summary(
        staged_df,
        split_stats.coalesce(1).select("_split", offset.alias("_shift")),
        ["_split"],
    )
    return with_offsets.select(
        (F.col("_at") + F.col("_shift")).alias(output_col),
        *staged_df.drop(*POSITION_COLUMNS).columns,
    )


def write_report(summary: DataFrame, location: str) -> None:
    """Write a small job summary as a human-readable CSV report."""
    summary.write.csv(location, mode="overwrite", **WRITE_OPTIONS)
    _log.info("report written to %s", location)
