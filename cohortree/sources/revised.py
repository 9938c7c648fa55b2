"""A keyed merge-on-read table, where the cost of writing a batch of changes depends only on the batch size."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.files import Location
from cohortree.operators.cleaning import keep_last
from cohortree.sources.partitioned import PartitionedTable
from cohortree.sources.tables import create_empty_df

BATCHES_PER_CYCLE = 32
"""Number of batches per compaction cycle. Must not change during the lifetime of a table."""

_COMMIT_MARKER_PREFIX = "_batch_"


class MergeOnReadTable:
    """A partitioned base table (`settled`) and batches of changes (`recent`) that are merged with it on read.

    Batches are numbered from 0 and rotate through a fixed set of folders. The last batch of each cycle
    compacts them all into the base table, after which the folders can be reused. A batch can be retried
    after a crash at any point: each step ends by writing a commit marker, and committed steps are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        column: str,
        key: Sequence[str],
    ):
        self.settled = PartitionedTable(spark, f"{location}/settled", schema, column)
        self._spark = spark
        self._root = Location(spark, location)
        self._key = list(key)
        self._change_schema = f"{schema}, removed boolean, batch_id long"

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions, or of all partitions by default."""
        file_names = [
            name
            for slot in (self._root / "recent").names()
            for name in self._folder(int(slot)).names()
        ]
        batch_ids = [
            int(name.removeprefix(_COMMIT_MARKER_PREFIX))
            for name in file_names
            if name.startswith(_COMMIT_MARKER_PREFIX)
        ]
        cycle = max(batch_ids, default=0) // BATCHES_PER_CYCLE
        snapshot = self._overlaid(
            self._changes(
                [
                    batch_id
                    for batch_id in batch_ids
                    if batch_id // BATCHES_PER_CYCLE == cycle
                ]
            )
        )
        return (
            snapshot
            if partitions is None
            else snapshot.filter(F.col(self.settled.column).isin(list(partitions)))
        )

    def apply(
        self, batch_id: int, compute_changes: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Commit a batch of upserts and deletes.

        `compute_changes` takes the previous snapshot and returns at most one row per key; `removed` marks deletes.
        """
        prior_batch_ids = range(batch_id - batch_id % BATCHES_PER_CYCLE, batch_id)
        folder = self._folder(batch_id)

        def build_batch() -> DataFrame:
            changes = compute_changes(
                self._overlaid(self._changes(prior_batch_ids))
            ).withColumn("batch_id", F.lit(batch_id))
            return changes.to(create_empty_df(self._spark, self._change_schema).schema)

        _write_batch_once(folder, batch_id, build_batch)
        if len(prior_batch_ids) == BATCHES_PER_CYCLE - 1:
            self._settle(batch_id, self._changes([*prior_batch_ids, batch_id]))

    def _settle(self, batch_id: int, changes: DataFrame) -> None:
        """Compact the changes into the base table.

        The new partitions are staged first, so that a retried batch never builds on a partially overwritten table.
        """
        affected_partitions = self.settled.partitions_of(changes)
        staging_folder = self._root / "pending"
        _write_batch_once(
            staging_folder,
            batch_id,
            lambda: self._overlaid(changes).filter(
                F.col(self.settled.column).isin(affected_partitions)
            ),
        )
        self.settled.replace(
            affected_partitions,
            self._spark.read.schema(self.settled.schema).parquet(staging_folder.uri),
        )

    def _folder(self, batch_id: int) -> Location:
        return self._root / f"recent/{batch_id % BATCHES_PER_CYCLE}"

    def _changes(self, batch_ids: Collection[int]) -> DataFrame:
        if not batch_ids:
            return create_empty_df(self._spark, self._change_schema)
        return self._spark.read.schema(self._change_schema).parquet(
            *[self._folder(batch_id).uri for batch_id in batch_ids]
        )

    def _overlaid(self, changes: DataFrame) -> DataFrame:
        base_df = self.settled.read()
        upserts = keep_last(
            changes, sorted({*self._key, self.settled.column}), "batch_id"
        ).filter("NOT removed")
        return upserts.select(*base_df.columns).unionByName(
            base_df.join(changes, self._key, "left_anti")
        )


def _write_batch_once(
    folder: Location, batch_id: int, rows: Callable[[], DataFrame]
) -> None:
    marker = folder / f"{_COMMIT_MARKER_PREFIX}{batch_id}"
    if not marker.exists():
        rows().write.parquet(folder.uri, "overwrite")
        marker.touch()
