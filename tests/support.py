"""Test helpers for comparing results and building input data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortree.sources.tables import SCHEMAS, get_table_location

TABLES = ("co2_wide", "gdp_wide", *SCHEMAS)

Rows = DataFrame | pa.Table | pd.DataFrame | Iterable[tuple]
Query = Callable[[SparkSession, str], DataFrame]


def parametrize_queries(*queries: Query) -> pytest.MarkDecorator:
    """Parametrize a test to run once per query."""
    return pytest.mark.parametrize(
        "query", queries, ids=[query.__name__ for query in queries]
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def run_sql(folder: str, statement: str, tables: Iterable[str] = TABLES) -> pa.Table:
    """Run a SQL statement in DuckDB with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_location(folder, name)}'"
            )
        return pa.table(connection.sql(statement))


def records(rows: Rows) -> list[tuple]:
    """Convert any supported table type to a list of tuples, normalizing timestamps to UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    elif isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(_normalize_value(value) for value in row) for row in rows]


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that both tables contain the same rows in any order, comparing floats within the tolerance."""
    actual, expected = (
        sorted(records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under a folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def _normalize_value(value: Any) -> Any:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _is_close(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
