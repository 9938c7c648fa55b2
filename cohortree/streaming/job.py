"""Shared streaming utilities: a Parquet file source, a job runner, and append and upsert sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cohortree.scratch import stage, staging_scope
from cohortree.sources.revised import MergeOnReadTable

RevisionFn = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes the stored rows and a micro-batch of changes, and returns the full set of changes to apply."""


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a directory, processing at most `files_per_batch` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(location)
    )


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that maintain a stored table. The queries resume from their checkpoints on each start."""

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]
    """Reads the current contents of the stored table."""

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        """Start the queries with a trigger such as `processingTime="1 minute"`."""
        return [writer.trigger(**trigger).start() for writer in self.writers]

    def drain(self) -> None:
        """Process all available input, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def build_append_writer(
    df: DataFrame, location: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a writer that appends a stream to a Parquet table with exactly-once semantics."""
    writer = df.writeStream.format("parquet").partitionBy(*partition_by)
    return writer.options(path=location, checkpointLocation=checkpoint)


def build_upsert_writer(
    changes_df: DataFrame,
    table: MergeOnReadTable,
    checkpoint: str,
    revision_fn: RevisionFn | None = None,
    afterwards: Callable[[list[Any]], None] | None = None,
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch into `table` by key and deletes rows flagged as `removed`.

    If `revision_fn` is given, its output is applied instead of the batch. The optional `afterwards`
    callback then receives the partitions affected by the batch, if any.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            # Materialize the batch even if it was already written, or the streaming state is not committed.
            batch_df = stage(batch_df)
            table.apply(
                batch_id,
                lambda stored_df: (
                    revision_fn(stored_df, batch_df) if revision_fn else batch_df
                ),
            )
            if afterwards and (
                affected_partitions := table.settled.partitions_of(batch_df)
            ):
                afterwards(affected_partitions)

    return (
        changes_df.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint)
    )
