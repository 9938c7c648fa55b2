"""Fault injection helpers that simulate executor loss in a local session."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from cohortree.session import settings
from tests.support import assert_same_rows

_POLL_SECONDS = 0.01


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister every other map output of each new shuffle, once, and yield the affected shuffle ids.

    Spark reruns only those map tasks, which drops or duplicates rows unless the tasks are deterministic.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    address = spark_env.blockManager().shuffleServerId()
    statuses = tracker.shuffleStatuses()
    stop_event = Event()
    lost_ids = set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, statuses.keys().mkString(" ").split()))

    def drop_map_outputs(existing_ids: set[int]) -> None:
        completed = {}
        while not stop_event.wait(_POLL_SECONDS):
            # Drop outputs one poll after the shuffle completes, so the scheduler has already read its statistics.
            for shuffle_id, status in completed.items():
                for map_index in range(0, status.numAvailableMapOutputs(), 2):
                    status.removeMapOutput(map_index, address)
                tracker.incrementEpoch()
                lost_ids.add(shuffle_id)
            candidates = {
                shuffle_id: statuses.get(shuffle_id)
                for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids
            }
            active = {
                shuffle_id: status.get()
                for shuffle_id, status in candidates.items()
                if status.isDefined()
            }
            completed = {
                shuffle_id: status
                for shuffle_id, status in active.items()
                if status.findMissingPartitions().isEmpty()
            }

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield lost_ids
        finally:
            stop_event.set()
    future.result()


def assert_survives_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert that the job returns the same rows with and without partial loss of shuffle output."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        expected = job().toArrow()
        with losing_shuffles(spark) as lost_ids:
            actual = job().toArrow()
    assert lost_ids and len(expected)
    assert_same_rows(actual, expected)
