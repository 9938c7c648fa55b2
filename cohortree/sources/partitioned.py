"""Parquet tables partitioned by one column, where updates rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortree.files import Location
from cohortree.session import get_max_tasks
from cohortree.sources.tables import create_empty_df


def repartition_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Range-partition the rows to write few files per partition, while splitting large partitions evenly.

    The rows are evaluated an extra time to sample the range boundaries.
    """
    return rows.repartitionByRange(
        get_max_tasks(rows.sparkSession), partition_col, F.xxhash64(*rows.columns)
    )


def write_partitioned(rows: DataFrame, location: str, partition_col: str) -> None:
    """Overwrite the entire location with the rows, partitioned by `partition_col`."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        location, mode="overwrite", partitionBy=partition_col
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with a fixed schema. Its partition column must be a non-null integer or date."""

    spark: SparkSession
    location: str
    schema: str
    column: str

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Return an empty DataFrame if the table does not exist."""
        df = create_empty_df(self.spark, self.schema)
        if Location(self.spark, self.location).exists():
            df = (
                self.spark.read.schema(self.schema)
                .parquet(self.location)
                .select(*df.columns)
            )
        return (
            df
            if partitions is None
            else df.filter(F.col(self.column).isin(list(partitions)))
        )

    def partitions_of(self, rows: DataFrame) -> list[Any]:
        """Return the sorted distinct partition values in `rows`."""
        return sorted(rows.agg(F.collect_set(self.column)).first()[0])

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        write_partitioned(self._arranged(rows), self.location, self.column)

    def replace(self, partitions: Collection[Any], rows: DataFrame) -> None:
        """Overwrite the given partitions with `rows`, truncating any that receive no rows.

        `rows` are evaluated twice and must not be read from this table, so stage them first.
        """
        writer = self._arranged(rows).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location, mode="overwrite", partitionBy=self.column)
        for value in set(partitions) - set(self.partitions_of(rows)):
            stale_partition = Location(
                self.spark, f"{self.location}/{self.column}={value}"
            )
            if stale_partition.exists():
                write_partitioned(
                    create_empty_df(self.spark, self.schema),
                    stale_partition.uri,
                    self.column,
                )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return repartition_for_write(
            rows.select(*StructType.fromDDL(self.schema).names), self.column
        )
