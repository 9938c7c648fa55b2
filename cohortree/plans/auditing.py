"""Data quality audit: line-level validation and per-file statistics for raw wide or panel CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.functions.csv_text import parse_as, split_record, unquote
from cohortree.operators.joins import join_summary
from cohortree.scratch import staging_scope
from cohortree.sources.text_files import number_in_file_order, scan_lines

LINE_STATUSES = ("blank", "bad_quote", "short", "long", "sound")

_NUMERIC_HEADING = r"\A([0-9]{4}|Co2|Gdp)\z"


def run_audit(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Validate each line at `input_path` as one record against its file's header, and return a summary.

    For each file_name, the summary has n_lines (excluding the header), a count for each of the `LINE_STATUSES`,
    the line_no of the first malformed line (first_damaged), and n_bad_numbers in the well-formed lines. Under
    `output_path`, writes the summary to `account` and the malformed lines to `quarantine`.
    """
    with staging_scope():
        lines_df = _classify_lines(
            number_in_file_order(scan_lines(spark, input_path), "line_id")
        )
        is_malformed = F.col("reason") != "sound"
        quarantine_df = lines_df.filter(is_malformed).select(
            "file_name", "line_no", "reason", "line_text"
        )
        quarantine_df.write.parquet(f"{output_path}/quarantine", "overwrite")
        summary_df = lines_df.groupBy("file_name").agg(
            F.count("reason").alias("n_lines"),
            *[
                F.count_if(F.col("reason") == status).alias(f"n_{status}")
                for status in LINE_STATUSES
            ],
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_damaged"),
            F.zeroifnull(F.sum(F.when(~is_malformed, F.col("bad_numbers")))).alias(
                "n_bad_numbers"
            ),
        )
        summary_df.write.parquet(f"{output_path}/account", "overwrite")
    return spark.read.schema(summary_df.schema).parquet(f"{output_path}/account")


def _classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add line_no, the line status as `reason` (null for headers), and the unparseable number count as bad_numbers."""
    header_fields = split_record(F.min_by("line_text", "line_id"))
    numeric_flags = F.transform(
        header_fields, lambda field: unquote(field).rlike(_NUMERIC_HEADING)
    )
    headers_df = lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"), numeric_flags.alias("numeric")
    )

    def is_invalid_number(field: Column, index: Column) -> Column:
        return (
            F.get("numeric", index)
            & unquote(field).isNotNull()
            & parse_as(unquote(field), "double").isNull()
        )

    reason_sql = """CASE WHEN line_id = header_id THEN NULL WHEN line_text = '' THEN 'blank'
                     WHEN fields IS NULL OR numeric IS NULL THEN 'bad_quote'
                     WHEN size(fields) < size(numeric) THEN 'short' WHEN size(fields) > size(numeric) THEN 'long'
                     ELSE 'sound' END"""
    split_df = join_summary(lines_df, headers_df, ["file_name"]).withColumn(
        "fields", split_record(F.col("line_text"))
    )
    return split_df.withColumns(
        {
            "line_no": F.col("line_id") - F.col("header_id") + 1,
            "reason": F.expr(reason_sql),
            "bad_numbers": F.array_size(F.filter("fields", is_invalid_number)),
        }
    )
