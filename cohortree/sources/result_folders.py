"""Labelled results stored as one folder of CSV files per year: `<location>/csv_<year>/*.csv`.

Each file has a header and includes the year as a column. A `_SUCCESS` file marks a year as complete.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortree.files import Location, ManagedFolder
from cohortree.scratch import stage
from cohortree.sources.csv_records import read_records, with_fields
from cohortree.sources.partitioned import repartition_for_write
from cohortree.sources.tables import RESULTS_SCHEMA, create_empty_df
from cohortree.sources.text_files import (
    KEEP_EMPTY_STRING_OPTIONS,
    POSITION_COLUMNS,
    WRITE_OPTIONS,
    number_in_file_order,
)

_FOLDER_PREFIX = "csv_"
_SUCCESS_MARKER = "_SUCCESS"
_PARTITION_COL = "folder_year"
_PARALLEL_RENAMES = 8


class ResultFolders:
    """Reader and writer for the yearly result folders under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._root = Location(spark, location)

    def folder(self, year: int) -> Location:
        """Return the location of a year's folder, which may not exist."""
        return self._root / f"{_FOLDER_PREFIX}{year}"

    def years(self) -> list[int]:
        """List the years that have a folder."""
        return _list_years(self._root, _FOLDER_PREFIX)

    def finished_years(self) -> list[int]:
        """List the years whose folder has a `_SUCCESS` marker."""
        return [
            year
            for year in self.years()
            if (self.folder(year) / _SUCCESS_MARKER).exists()
        ]

    def read(
        self, years: Collection[int] | None = None, schema_ddl: str = RESULTS_SCHEMA
    ) -> DataFrame:
        """Read the given years, or all by default. Missing years and files not ending in .csv are skipped.

        Columns come from the files' header; those not listed in `schema_ddl` are read as strings. An
        empty name is read as null.
        """
        return self._scan(years, schema_ddl).drop(*POSITION_COLUMNS)

    def read_identified(self, years: Collection[int] | None = None) -> DataFrame:
        """Like `read`, but stage the rows so that they are parsed only once, and preserve names exactly as written.

        If the files have no row_id column, one is generated in file order.
        """
        df = self._scan(years, RESULTS_SCHEMA, **KEEP_EMPTY_STRING_OPTIONS)
        return (
            stage(df.drop(*POSITION_COLUMNS))
            if "row_id" in df.columns
            else number_in_file_order(df, "row_id")
        )

    def overwrite(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the entire location with the rows that have a non-null year. All other years are deleted.

        Set `gathered` to skip the shuffle when each input partition holds few years, such as after clustering.
        """
        self._move_in(self._root, _write_years(df, self._root, gathered))

    def replace_years(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the folders of the years in `df` and leave all others untouched."""
        staging_folder = ManagedFolder(self._spark, self._root.uri, "incoming")
        try:
            written_years = set(_write_years(df, staging_folder, gathered))
            existing_years = set(self.years())
            self._move_in(staging_folder, written_years - existing_years)
            for year in sorted(written_years & existing_years):
                _, records = read_records(
                    self._spark, f"{staging_folder.uri}/{_PARTITION_COL}={year}"
                )
                year_df = with_fields(
                    records, df.schema, **KEEP_EMPTY_STRING_OPTIONS
                ).drop(*POSITION_COLUMNS)
                year_df.write.csv(
                    self.folder(year).uri, mode="overwrite", **WRITE_OPTIONS
                )
                (self.folder(year) / _SUCCESS_MARKER).touch()
        finally:
            staging_folder.remove()

    def _scan(
        self, years: Collection[int] | None, schema_ddl: str, **options: str
    ) -> DataFrame:
        selected_years = [
            str(year) for year in self.years() if years is None or year in years
        ]
        if not selected_years:
            return create_empty_df(self._spark, schema_ddl)
        folder_glob = f"{self._root.uri}/{_FOLDER_PREFIX}{{{','.join(selected_years)}}}"
        column_names, records = read_records(
            self._spark, folder_glob, pathGlobFilter="*.csv"
        )
        known_fields = {field.name: field for field in StructType.fromDDL(schema_ddl)}
        schema = StructType(
            [
                known_fields.get(name, StructField(name, StringType()))
                for name in column_names or known_fields
            ]
        )
        return with_fields(records, schema, **options)

    def _move_in(self, source: Location, years: Collection[int]) -> None:
        """Rename newly written partitions to their yearly folders and add `_SUCCESS` markers."""

        def commit_year(year: int) -> None:
            folder = self.folder(year)
            (source / f"{_PARTITION_COL}={year}").rename(folder)
            (folder / _SUCCESS_MARKER).touch()

        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(pool.map(commit_year, years))


def _write_years(df: DataFrame, target: Location, gathered: bool) -> list[int]:
    """Write one partition per year in a single job and return the years written."""
    valid_df = df.filter(F.col("year").isNotNull()).withColumn(
        _PARTITION_COL, F.col("year")
    )
    writer = (
        valid_df if gathered else repartition_for_write(valid_df, _PARTITION_COL)
    ).write.partitionBy(_PARTITION_COL)
    writer.option("partitionOverwriteMode", "static").csv(
        target.uri, mode="overwrite", **WRITE_OPTIONS
    )
    return _list_years(target, f"{_PARTITION_COL}=")


def _list_years(parent: Location, prefix: str) -> list[int]:
    matches = (
        re.fullmatch(f"{prefix}(0|-?[1-9][0-9]*)", name) for name in parent.names()
    )
    return sorted(int(match[1]) for match in matches if match)
