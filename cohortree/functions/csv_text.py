"""Strict parsing of CSV records and numeric fields.

Spark's CSV parser repairs malformed quoting, and its casts accept text such as `inf` or `1d`.
These expressions follow RFC 4180 strictly so that malformed raw lines can be detected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid recursion on very long lines.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'"{_QUOTED_PATTERN}"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def is_valid_record(text: Column) -> Column:
    """Check whether the text is a single, correctly quoted CSV record."""
    return text.rlike(_RECORD_PATTERN)


def opens_quoted_field(line: Column) -> Column:
    """Check whether the line could start a record and end inside a quoted field."""
    return line.rlike(rf'\A(?:(?:{_FIELD_PATTERN}),)*+"{_QUOTED_PATTERN}\z')


def closes_quoted_field(line: Column) -> Column:
    """Check whether the line could start inside a quoted field and end a record."""
    return line.rlike(rf'\A{_QUOTED_PATTERN}"(?:,(?:{_FIELD_PATTERN}))*+\r?\z')


def split_record(line: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the line is null or incorrectly quoted."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_valid_record(line), fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Return null if it is empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as string, int, bigint or double. Malformed, non-finite or out-of-range numbers become null."""
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if data_type == "double":
        number = text.try_cast("double")
        return F.when((F.abs(number) < math.inf) & text.rlike(_DECIMAL_PATTERN), number)
    raise ValueError(f"cannot parse text as {data_type}")
