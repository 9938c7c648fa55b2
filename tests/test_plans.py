"""Tests for the physical plan properties and staging behaviour needed to scale to large inputs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortree.clustering.labels import cluster
from cohortree.operators.joins import join_lookup
from cohortree.operators.regions import join_regions
from cohortree.panel import FEATURES, points
from cohortree.plans.preparation import (
    join_indicators,
    sorted_pairs,
    unpivot_wide_tables,
)
from cohortree.queries import (
    clustering,
    clusters,
    files,
    models,
    preparation,
    quality,
    reports,
    updates,
)
from cohortree.scratch import get_shared_folder, stage, staging_scope
from cohortree.session import settings
from cohortree.sources.tables import read_table
from tests.support import make_df, records


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return plan_text.count("Exchange") - plan_text.count("BroadcastExchange")


def test_yearly_clustering_pushes_down_filters_and_shuffles_once(
    spark, sample_tables, plan
):
    plan_text = plan(clustering.cluster_by_period(spark, sample_tables))
    assert count_shuffles(plan_text) == 1
    assert (
        "GreaterThanOrEqual(year,1965)" in plan_text
        and "LessThan(co2,Infinity)" in plan_text
    )


def test_revision_history_shuffles_once(spark, small_tables, plan):
    assert count_shuffles(plan(updates.figures_as_of(spark, small_tables))) == 1


def test_cluster_profiles_prunes_unused_columns(spark, small_tables, plan):
    plan_text = plan(clusters.cluster_profiles(spark, small_tables))
    assert "ReadSchema: struct<year:int,co2:double,gdp:double,label:int>" in plan_text


@pytest.mark.parametrize(
    "query",
    [
        files.read_panel_csv,
        files.read_wide_csv,
        reports.resolve_entity_code,
        clusters.squared_distance,
        models.approx_cluster_by_period,
    ],
)
def test_plan_has_no_shuffles_python_udfs_or_cross_joins(
    spark, sample_tables, plan, query
):
    plan_text = plan(query(spark, sample_tables))
    assert count_shuffles(plan_text) == 0
    assert not any(
        operator in plan_text
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "query", [quality.year_outliers, clusters.cluster_exemplars, reports.scatter_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, plan, query):
    plan_lines = plan(query(spark, small_tables)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


def test_lookup_join_respects_broadcast_threshold(spark, plan):
    df = spark.range(10**6)
    lookup_df = spark.range(10**5).withColumn("fact", F.xxhash64("id"))
    assert "BroadcastHashJoin" in plan(join_lookup(df, lookup_df, ["id"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100kb"}):
        assert "Broadcast" not in plan(join_lookup(df, lookup_df, ["id"]))


def test_join_indicators_uses_aqe_skew_join_for_hot_key(spark, plan):
    cells_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id < 100, 'gdp', 'co2') AS indicator_name",
        "id AS line_id",
        "1990 AS year",
        "string(if(id < 200, id % 100, 0)) AS country",
        "double(id) AS amount",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_indicators(cells_df)
        assert len(joined_df.toArrow()) == 59_900
        assert "skew=true" in plan(joined_df)


def test_large_compressible_geometries_are_not_broadcast(spark, plan):
    shapes_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "string(id) AS iso_a3", "binary(repeat('x', 50000)) AS geometry"
    )
    assert "Broadcast" not in plan(
        join_regions(spark.range(10**7).selectExpr("string(id) AS iso_a3"), shapes_df)
    )


def test_join_regions_distributes_hot_key_across_partitions(cramped):
    shapes_df = cramped.range(600).selectExpr(
        "if(id < 590, 'MANY', string(id)) AS iso_a3", "id AS shape_id"
    )
    joined_df = join_regions(
        make_df(cramped, [("MANY",), ("595",)], "iso_a3 string"), shapes_df
    )
    partition_sizes = [
        size for _, size in records(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 591 and max(partition_sizes) < 300


@pytest.mark.parametrize(
    "query",
    [quality.year_outliers, clusters.squared_distance, clustering.cluster_standardised],
)
def test_yearly_aggregates_are_joined_without_staging(spark, small_tables, query):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert (
        query(spark, small_tables).count()
        and set(checkpoint_dir.iterdir()) == paths_before
    )


def test_cells_are_forward_filled_and_paired_in_one_shuffle(
    cramped, small_tables, plan
):
    cells_df = unpivot_wide_tables(
        *(read_table(cramped, small_tables, f"{name}_wide") for name in ("co2", "gdp"))
    )
    for df in (sorted_pairs(cells_df), preparation.forward_fill(cramped, small_tables)):
        main_plan, _, broadcast_plan = plan(df).partition("BroadcastExchange")
        assert count_shuffles(main_plan) == 1 and "partial_max_by" in broadcast_plan


def test_small_groups_are_sorted_without_extra_shuffle(spark, small_tables, plan):
    points_df = points(read_table(spark, small_tables, "panel_points"))
    plan_text = plan(cluster(points_df, ["year"], FEATURES, ["country", "row_id"]))
    assert count_shuffles(plan_text) == 1 and "panel_points" in plan_text


def test_staging_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = stage(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with staging_scope():
        stage(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
