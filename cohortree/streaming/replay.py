"""Replay a stored table through a streaming job, for backfills or to test a job before its feed exists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.session import get_max_tasks, clone_session, task_rows
from cohortree.streaming.job import StreamJob, read_parquet_stream


def replay(
    df: DataFrame, build_job: Callable[[DataFrame, str], StreamJob], root: str
) -> DataFrame:
    """Stream all rows of `df` through a job under `root` and return the job's output table.

    The rows arrive out of order in two batches. The job stops after the first and resumes from
    its checkpoint for the second, as a scheduled job would.
    """
    spark = df.sparkSession
    input_dir = f"{root}/inbox"
    # Streaming shuffle partitions are not resized at runtime, and each state partition costs one commit per batch.
    num_partitions = max(
        df.count() // task_rows(spark), spark.sparkContext.defaultParallelism
    )
    in_first_batch = F.xxhash64(*df.columns) < 0
    job_session = clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                min(num_partitions, get_max_tasks(spark))
            )
        },
    )
    for batch_df in (df.filter(in_first_batch), df.filter(~in_first_batch)):
        batch_df.write.parquet(input_dir, "append")
        build_job(read_parquet_stream(job_session, input_dir, df.schema), root).drain()
    return build_job(read_parquet_stream(spark, input_dir, df.schema), root).read()
