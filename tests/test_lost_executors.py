"""Check that jobs return the same rows when some shuffle outputs are lost and recomputed."""

import time

import pytest
from pyspark.sql import functions as F

from cohortree.queries import clustering, preparation
from tests.faults import assert_survives_shuffle_loss, losing_shuffles
from tests.support import records


def test_only_lost_shuffle_outputs_are_recomputed(spark):
    timestamped_df = spark.range(0, 4, 1, 4).withColumn(
        "stamp", F.expr("java_method('java.lang.System', 'nanoTime')")
    )
    with losing_shuffles(spark) as lost_shuffles:
        shuffled_df = timestamped_df.repartition(2, "id")
        # The first action runs the shuffle, and the second reads it again.
        first = dict(records(shuffled_df))
        time.sleep(0.5)
        second = dict(records(shuffled_df))
    assert len(lost_shuffles) == 1
    assert min(second[0], second[2]) > max(first[1], first[3]) and (
        second[1],
        second[3],
    ) == (first[1], first[3])


@pytest.mark.parametrize(
    "query",
    [
        preparation.prepare_panel,
        preparation.global_row_index,
        clustering.cluster_by_period,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_recover_from_shuffle_loss(spark, small_tables, query):
    assert_survives_shuffle_loss(spark, lambda: query(spark, small_tables))
