"""A splittable CSV reader that supports line breaks in quoted fields.

Spark's multi-line mode reads each file in a single task, and lets an unclosed quote consume the
following lines. This module reads the files line by line instead. Only a line with an odd number of
quotes can start or end a multi-line record, so those few lines are paired across splits, and each
span is concatenated. An unmatched line remains a separate record for the caller to reject.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortree.concurrency import run_concurrently
from cohortree.functions.csv_text import (
    closes_quoted_field,
    is_valid_record,
    opens_quoted_field,
    split_record,
)
from cohortree.operators.joins import join_lookup
from cohortree.operators.ordering import (
    lead_value,
    last_non_null,
    number_rows,
    with_running,
)
from cohortree.sources.text_files import (
    POSITION_COLUMNS,
    number_in_file_order,
    scan_lines,
)

_MAX_RECORD_LINES = 10_000
"""Opening and closing quotes that span more lines than this are treated as two malformed lines."""
_BLOCK_BITS = 6


def read_records(
    spark: SparkSession, location: str, wary: bool = False, **options: str
) -> tuple[list[str], DataFrame]:
    """Return the files' shared header names and their data records: file_name, line_text and `POSITION_COLUMNS`.

    Blank lines are skipped. Set `wary` for potentially malformed files: a quoted span is then left unmerged
    if any of its lines is a complete record by itself. `options` are passed to Spark's text reader.
    """
    lines = scan_lines(spark, location, lineSep="\n", **options)
    non_empty_lines = _lines_to_records(lines)
    header_hash = F.min_by(
        F.when(F.col("_split.file_block_start") == 0, F.xxhash64("line_text")), "_at"
    )
    split_stats = non_empty_lines.groupBy("_split").agg(
        header_hash.alias("header"), F.bool_or(_has_odd_quotes()).alias("odd")
    )
    (headers_differ, has_unbalanced_lines), header_row = run_concurrently(
        spark,
        # There is only one row per file split, so coalesce to avoid another shuffle.
        split_stats.coalesce(1)
        .agg(F.min("header") < F.max("header"), F.bool_or("odd"))
        .first,
        non_empty_lines.filter("_split.file_block_start = 0").select("line_text").first,
    )
    if headers_differ:
        raise ValueError(f"the files at {location} have different headers")
    header = header_row.line_text if header_row else ""
    column_names = next(csv.reader([header]))
    records = (
        _lines_to_records(_join_quoted_lines(lines, len(column_names) if wary else 0))
        if has_unbalanced_lines
        else non_empty_lines
    )
    return column_names, records.filter(F.col("line_text") != header)


def with_fields(records: DataFrame, schema: StructType, **options: str) -> DataFrame:
    """Parse records into typed fields, keeping `POSITION_COLUMNS`. `options` are passed to Spark's CSV parser."""
    fields = F.from_csv("line_text", schema.toDDL(), {"escape": '"', **options})
    # The generator blocks predicate pushdown. Without it, each filter on a field would reparse the record.
    return records.select(*POSITION_COLUMNS, F.inline(F.array(fields)))


def _has_odd_quotes() -> Column:
    return F.expr(
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
    )


def _strip_line_ending(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _lines_to_records(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_text", _strip_line_ending(F.col("line_text"))).filter(
        "line_text != ''"
    )


def _join_quoted_lines(lines: DataFrame, field_count: int) -> DataFrame:
    """Concatenate each quoted span's lines if they form a valid record and no single line has `field_count` fields."""
    numbered = number_in_file_order(
        lines.withColumn("line", F.struct(*lines.columns)).select(
            *POSITION_COLUMNS, "line"
        ),
        "number",
    )
    spans = _find_quoted_spans(
        numbered.select("number", "line._split.file_path", "line.line_text")
    )
    blocks = F.explode(
        F.sequence(F.shiftright("start", _BLOCK_BITS), F.shiftright("end", _BLOCK_BITS))
    )
    by_block = spans.withColumn("block", blocks).groupBy("block")
    span_lookup = by_block.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    with_spans = join_lookup(
        numbered.withColumn("block", F.shiftright("number", _BLOCK_BITS)),
        span_lookup,
        ["block"],
        "left",
    )
    with_spans = with_spans.withColumn(
        "span", F.expr("get(filter(spans, s -> number BETWEEN s.start AND s.end), 0)")
    )

    span_lines = (
        with_spans.filter("span IS NOT NULL")
        .groupBy("span")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )
    text = F.array_join("lines.line_text", "\n")
    contains_full_record = F.exists(
        "lines.line_text",
        lambda line: F.array_size(split_record(line)).eqNullSafe(field_count),
    )
    merged_record = F.array(F.col("lines")[0].withField("line_text", text))
    valid_record = F.when(
        is_valid_record(_strip_line_ending(text)) & ~contains_full_record, merged_record
    )
    return (
        with_spans.filter("span IS NULL")
        .select("line.*")
        .union(span_lines.select(F.inline(F.coalesce(valid_record, "lines"))))
    )


def _find_quoted_spans(lines: DataFrame) -> DataFrame:
    """Return the `start` and `end` line numbers of every multi-line record.

    Most lines with unbalanced quotes unambiguously open or close a field. An ambiguous line, such
    as a lone quote, is taken to do the opposite of the previous unbalanced line.
    """
    text = F.col("line_text")
    unbalanced_lines = lines.filter(_has_odd_quotes()).withColumns(
        {"opens": opens_quoted_field(text), "closes": closes_quoted_field(text)}
    )
    unambiguous_boundary = F.expr("if(opens AND closes, NULL, struct(turn, opens))")
    paired = with_running(
        number_rows(
            unbalanced_lines.drop("line_text"), "turn", ["number"], ["file_path"]
        ),
        ["number"],
        ["file_path"],
        plain=last_non_null(unambiguous_boundary),
        after=lead_value(F.struct("number", "closes")),
    )
    ends_inside_quotes = (
        "(turn - nvl(plain.turn, -1) + int(nvl(plain.opens, false))) % 2 = 1"
    )
    span_starts = paired.filter(
        f"{ends_inside_quotes} AND after.closes AND after.number - number < {_MAX_RECORD_LINES}"
    )
    return span_starts.selectExpr("number AS start", "after.number AS end")
