"""Staging of intermediate results in the cluster's shared folder, so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortree.files import ManagedFolder

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[ManagedFolder]] = ContextVar("staged_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_CONF, None)
    if not sc.getCheckpointDir():
        if configured_dir:
            sc.setCheckpointDir(configured_dir)
        elif re.fullmatch(r"local(\[.*\])?", sc.master):
            temp_dir = ManagedFolder(
                spark, Path(tempfile.gettempdir()).as_uri(), "cohortree"
            )
            sc.setCheckpointDir(temp_dir.uri)
            temp_dir.remove_at_exit()
        else:
            raise ValueError(
                f"set {SHARED_FOLDER_CONF} to a folder that all executors share"
            )
    return configured_dir or sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return an unused location in the shared folder."""
    return ManagedFolder(spark, get_shared_folder(spark), prefix).uri


def stage(rows: DataFrame) -> DataFrame:
    """Materialise the rows as Parquet and read them back. By default, the files last until the application exits.

    Unlike a checkpoint, the staged copy gives the optimiser accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_shared_folder(spark), "staged")
    rows.write.parquet(folder.uri)
    folder.remove_at_exit()
    _staged_in_scope.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def freeze(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows, preserving their partitioning and the order within each partition."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so that they do not accumulate in long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _staged_in_scope.set(folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in folders:
            folder.remove()
