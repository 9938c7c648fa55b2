"""Verify that per-task memory usage stays bounded as the input table grows."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortree.clustering import agglomerate, search, tiles, variants
from cohortree.clustering.forest import Forest
from cohortree.clustering.labels import cluster
from cohortree.clustering.linkage import Linkage
from cohortree.operators.joins import join_lookup
from cohortree.queries import updates, updates_sql
from cohortree.session import TASK_ROWS_CONF, get_max_tasks, settings
from cohortree.sources.tables import get_table_location
from tests.support import assert_same_rows, records, run_sql

LIMIT = 200


@pytest.fixture
def small_tasks(spark):
    with settings(
        spark,
        {TASK_ROWS_CONF: str(LIMIT), "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield spark


def partition_row_counts(df):
    return [
        row_count
        for _, row_count in records(df.groupBy(F.spark_partition_id()).count())
    ]


def test_resampling_and_confidence_scoring_use_bounded_partitions(
    small_tasks, monkeypatch
):
    df = small_tasks.range(3000).selectExpr(
        "id", "id % 30 AS part", "sin(id) AS x", "cos(3 * id) AS y"
    )
    with settings(small_tasks, {TASK_ROWS_CONF: "100000"}):
        expected = records(
            variants.cluster_with_confidence(df, ["part"], ["x", "y"], "id", splits=3)
        )
    cluster_inputs = []

    def spy_on_cluster(input_df, *args):
        cluster_inputs.append(input_df)
        return cluster(input_df, *args)

    monkeypatch.setattr(variants, "cluster", spy_on_cluster)
    scored_df = variants.cluster_with_confidence(
        df, ["part"], ["x", "y"], "id", splits=3
    )
    resampled_row_counts = partition_row_counts(cluster_inputs[-1])
    assert sum(resampled_row_counts) == 9000 and max(resampled_row_counts) <= 3 * LIMIT
    assert max(partition_row_counts(scored_df)) <= 3 * LIMIT
    assert_same_rows(scored_df, expected)


@pytest.mark.parametrize("key", ["id % 2000", "if(id % 2 = 0, 0, id % 2000)"])
def test_shuffle_lookup_join_scales_partitions_with_row_count(small_tasks, key):
    row_count = 8 * LIMIT * get_max_tasks(small_tasks)
    df = small_tasks.range(row_count).selectExpr("id", f"{key} AS key")
    joined_df = join_lookup(
        df, small_tasks.range(2000).selectExpr("id AS key", "-id AS fact"), ["key"]
    )
    assert max(partition_row_counts(joined_df)) <= 6 * LIMIT
    assert_same_rows(
        joined_df.select("id", "key", "fact"), df.selectExpr("id", "key", "-key")
    )


def test_map_tiles_scales_partitions_with_tile_count(small_tasks, monkeypatch):
    monkeypatch.setattr(tiles, "_WAVES", 1)
    row_count = 6 * LIMIT * get_max_tasks(small_tasks)
    tiled_df = small_tasks.range(row_count).selectExpr(
        "id DIV 2 AS group", "0L AS tile"
    )
    sizes = partition_row_counts(
        tiles.map_tiles(
            tiled_df,
            row_count,
            lambda chunk: pa.table({"group": chunk["group"]}),
            "group long",
        )
    )
    assert sum(sizes) == row_count and max(sizes) <= 3 * LIMIT


def test_map_tiles_releases_results_of_previous_chunks(small_tasks):
    tiled_df = small_tasks.range(20 * LIMIT).selectExpr(
        f"id DIV {LIMIT} AS group", "0L AS tile"
    )
    megabyte = 1 << 20

    def measure_and_allocate(_):
        return pa.table(
            {"held": [pa.total_allocated_bytes()], "bulk": [bytes(megabyte)]}
        )

    # Understate the row count to force all tiles into a single bundle.
    allocated_bytes = [
        size
        for size, in records(
            tiles.map_tiles(
                tiled_df, 1, measure_and_allocate, "held long, bulk binary"
            ).select("held")
        )
    ]
    assert (
        len(allocated_bytes) == 20
        and max(allocated_bytes) - min(allocated_bytes) < 4 * megabyte
    )


def test_chunk_by_tile_consumes_batches_lazily():
    batches = iter(pa.table({"tile": np.arange(1000) // 10 + 1}).to_batches(8))
    assert len(next(tiles._chunk_by_tile(batches, 25))) == 20
    assert sum(map(len, batches)) == 1000 - 32


def test_nodes_are_emitted_in_bounded_chunks(spark, monkeypatch):
    df = spark.range(300).selectExpr("id", "id % 2 AS part", "sin(id) AS x")
    tile_metadata = {
        "low": F.lit([-1.0]),
        "high": F.lit([1.0]),
        "whole": F.lit(False),
        "made_in": F.lit(0),
    }
    input_table = (
        tiles.as_clusters(df, ["part"], ["x"], "id")
        .withColumns({"tile": F.col("group.part"), **tile_metadata})
        .toArrow()
    )
    forest = Forest.of_tiles(input_table, Linkage.UNION)
    (single_chunk,) = agglomerate._iter_node_chunks(input_table, forest)
    monkeypatch.setattr(agglomerate, "_NODES_AT_ONCE", 64)
    chunks = list(agglomerate._iter_node_chunks(input_table, forest))
    assert max(map(len, chunks)) == 64 and pa.concat_tables(chunks).equals(single_chunk)


@pytest.fixture
def long_feed(small_tasks, tmp_path):
    """Return a directory with a synthetic update feed several times the row capacity of the session's tasks."""
    feed_df = small_tasks.range(8 * LIMIT * get_max_tasks(small_tasks)).selectExpr(
        "id AS update_id",
        "string(id DIV 40) AS country",
        "'co2' AS indicator_name",
        "int(2000 + id % 10) AS year",
        "double(id DIV 20 + 1) AS amount",
        "false AS withdrawn",
        "timestamp_seconds(id) AS published_at",
        "timestamp_seconds(id) AS received_at",
        "string(null) AS footnote",
    )
    pq.write_table(
        feed_df.toArrow(), get_table_location(str(tmp_path), "indicator_updates")
    )
    return str(tmp_path)


def test_figures_as_of_uses_bounded_partitions(small_tasks, long_feed):
    figures_df = updates.figures_as_of(small_tasks, long_feed)
    updates_per_figure = 4
    assert updates_per_figure * max(partition_row_counts(figures_df)) <= 3 * LIMIT
    assert_same_rows(
        figures_df, run_sql(long_feed, updates_sql.PAST_FIGURES, ["indicator_updates"])
    )


def test_revision_history_is_written_by_tasks_of_bounded_size(small_tasks, long_feed):
    history_df = updates.revision_history(small_tasks, long_feed)
    updates_per_file_df = (
        history_df.select(F.input_file_name().alias("file"), "n_updates")
        .groupBy("file")
        .sum("n_updates")
    )
    assert max(count for _, count in records(updates_per_file_df)) <= 3 * LIMIT
    assert_same_rows(
        history_df, run_sql(long_feed, updates_sql.VERSIONS, ["indicator_updates"])
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10mb"])
def test_revision_history_is_complete_for_hot_keys_exceeding_task_limit(
    small_tasks, long_feed, broadcast_limit
):
    location = get_table_location(long_feed, "indicator_updates")
    column_overrides = {
        "country": F.expr("if(update_id < 6000, 'busy', country)"),
        "year": F.expr("if(update_id < 6000, 2000 + year % 2, year)"),
        "amount": F.expr(
            "if(update_id BETWEEN 1000 AND 4000, 7d, pmod(hash(update_id DIV 5), 3))"
        ),
        "published_at": F.expr("timestamp_seconds(update_id DIV 16)"),
    }
    skewed_df = small_tasks.read.parquet(location).withColumns(column_overrides)
    pq.write_table(
        skewed_df.union(skewed_df.filter("update_id % 7 = 0")).toArrow(), location
    )
    with settings(
        small_tasks, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        history_df = updates.revision_history(small_tasks, long_feed)
    assert_same_rows(
        history_df, run_sql(long_feed, updates_sql.VERSIONS, ["indicator_updates"])
    )


def test_high_dimensional_search_computes_pair_costs_in_bounded_batches(monkeypatch):
    n_points = 4096
    centroids = np.random.default_rng(0).normal(size=(6, n_points))
    indices = np.arange(n_points)
    keys = np.array([i.to_bytes(9) for i in range(n_points)], object)
    points = search.Clusters(
        Linkage.UNION,
        0 * indices,
        keys,
        indices,
        np.ones(n_points),
        np.zeros(n_points),
        centroids,
    )
    batch_sizes = []
    original_cost = search.Clusters.cost

    def spy_on_cost(clusters, a, b):
        batch_sizes.append(b.size)
        return original_cost(clusters, a, b)

    monkeypatch.setattr(search.Clusters, "cost", spy_on_cost)
    with np.errstate(invalid="ignore"):
        query_indices, nearest_indices, _ = search.PartnerSearch(
            points, indices
        ).cheapest(indices, np.full(n_points, np.inf))
    assert max(batch_sizes) <= 2**18
    assert list(query_indices) == list(indices)
    assert list(nearest_indices) == [
        np.argsort(((centroids - centroids[:, [i]]) ** 2).sum(axis=0))[1]
        for i in indices
    ]
