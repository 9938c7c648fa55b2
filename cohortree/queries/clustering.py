"""Panel clustering queries: yearly clusters, their merge trees, and variants of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.clustering import cophenetic, cuts, partners, proximity, variants
from cohortree.clustering.labels import cluster
from cohortree.clustering.linkage import Linkage
from cohortree.clustering.tree import MergeTree
from cohortree.operators.cleaning import drop_incomplete_rows, filter_periods
from cohortree.operators.features import standardise, with_changes
from cohortree.operators.regions import with_continent
from cohortree.panel import (
    CLUSTERED_YEARS,
    FEATURES,
    GRID,
    KEY,
    deduplicate_panel,
    filter_labelled_points,
    points,
)
from cohortree.plans import clustering, end_to_end
from cohortree.plans.reporting import Atlas
from cohortree.scratch import new_scratch_location, stage
from cohortree.sources.tables import read_table, get_table_location

NESTED_COUNTS = (3, 5, 10)
ELBOW_CLUSTERS = 10
POOLED_CLUSTERS = 10
PEER_GROUP_SSE = 25.0
PEER_COUNT = 3
LINK_DISTANCE = 0.25
GROWTH_YEARS = 5

_LABELLED_COLUMNS = ("row_id", *KEY, "label")


def cluster_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each year's points, selecting the number of clusters automatically."""
    return clustering.cluster_by_period(_read_panel(spark, folder))


def cluster_panel_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full clustering job on raw panel lines, writing one labelled CSV folder per year."""
    return clustering.run_clustering(
        spark,
        get_table_location(folder, "panel_lines"),
        new_scratch_location(spark, "results"),
    )


def cluster_with_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare and cluster the panel including country groups, write its scatter series, and return the labelled rows."""
    co2_path = get_table_location(folder, "co2_wide")
    gdp_path = get_table_location(folder, "gdp_wide")
    results_df = end_to_end.run_with_groups(
        spark, co2_path, gdp_path, new_scratch_location(spark, "groups")
    )
    return results_df.withColumnRenamed("row_id", "row_index")


def cluster_by_period_truncated(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the truncated automatic cut, flagging rows left unlabelled when a single outlier merges last."""
    labelled_df = clustering.cluster_by_period(
        _read_panel(spark, folder), truncate=True
    )
    return labelled_df.select(*_LABELLED_COLUMNS, F.col("label").isNull().alias("lost"))


def cluster_by_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each year with Ward linkage, which minimises the increase in squared error at each merge."""
    return clustering.cluster_by_period(
        _read_panel(spark, folder), linkage=Linkage.INCREASE
    ).select(*_LABELLED_COLUMNS)


def cluster_standardised(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each year on standardised features, so that neither feature dominates."""
    scaled_df = standardise(_read_points(spark, folder), ["year"], FEATURES)
    return cluster(scaled_df, ["year"], FEATURES, "row_id").select(*_LABELLED_COLUMNS)


def cluster_with_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each year on four features: CO2, GDP and their five-year changes."""
    required_years = range(CLUSTERED_YEARS.start - GROWTH_YEARS, CLUSTERED_YEARS.stop)
    growth_df = with_changes(
        deduplicate_panel(points(_read_panel(spark, folder), required_years)),
        *KEY,
        FEATURES,
        GROWTH_YEARS,
    )
    feature_cols = [*FEATURES, *(f"{name}_change" for name in FEATURES)]
    return cluster(
        stage(points(growth_df, CLUSTERED_YEARS, feature_cols)),
        ["year"],
        feature_cols,
        "row_id",
    ).select(*_LABELLED_COLUMNS)


def cluster_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster countries separately for each year and continent."""
    geo_tables = Atlas.read(spark, folder)
    enriched_df = with_continent(
        geo_tables.with_codes(_read_points(spark, folder)), geo_tables.shapes
    )
    enriched_df = stage(enriched_df.select("row_id", "year", "continent", *FEATURES))
    return cluster(enriched_df, ["year", "continent"], FEATURES, "row_id").drop(
        *FEATURES
    )


def cluster_country_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each country's yearly observations into eras."""
    valid_df = drop_incomplete_rows(points(_read_panel(spark, folder)), ["country"])
    return cluster(valid_df, ["country"], FEATURES, ["year", "row_id"]).select(
        *_LABELLED_COLUMNS
    )


def cluster_pooled_years(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster grid cells pooled over all years, so that the ten labels are consistent across years."""
    return variants.cluster_grid_cells(
        _read_points(spark, folder), GRID, POOLED_CLUSTERS
    ).select(*_LABELLED_COLUMNS)


def cluster_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Score the confidence of each point's yearly cluster assignment, from 0 to 1, by clustering random resamples."""
    return variants.cluster_with_confidence(
        _read_points(spark, folder), ["year"], FEATURES, "row_id"
    ).drop(*FEATURES)


def verify_saved_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Recluster the saved results and count points by year, saved label and new label."""
    saved_df = filter_labelled_points(
        read_table(spark, folder, "saved_results")
    ).withColumnRenamed("label", "saved_label")
    reclustered_df = clustering.cluster_by_period(saved_df.drop("country"))
    return reclustered_df.groupBy(
        "year", "saved_label", F.col("label").alias("new_label")
    ).agg(F.count("*").alias("n_points"))


def build_dendrogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return every merge in each year's tree, with its children, size and cost."""
    return _build_tree(spark, folder).merges().withColumnRenamed("sse", "cost")


def expand_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaf points under each merge node, for drilling down into any subtree."""
    return (
        _build_tree(spark, folder)
        .leaves_under_merges()
        .select("year", "node", "row_id", "steps_down")
    )


def dendrogram_leaf_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's position and depth in its year's dendrogram."""
    return _build_tree(spark, folder).leaf_order().drop(*FEATURES)


def auto_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clusters selected by each year's automatic cut, with their root node, size and dispersion."""
    return cuts.describe_auto_cut(_build_tree(spark, folder))


def assign_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's cluster label, without the feature columns."""
    tree = _build_tree(spark, folder)
    return tree.assign(cuts.auto_cut(tree), "label").drop(*FEATURES)


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join labels to all rows in the clustered years. Rows that are not valid points get a null label."""
    panel_df = filter_periods(_read_panel(spark, folder), CLUSTERED_YEARS)
    return panel_df.join(assign_labels(spark, folder).drop("year"), "row_id", "left")


def cut_fixed_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's assignment when its year's tree is cut into three, five and ten clusters."""
    return cuts.nested_clusters(_build_tree(spark, folder), NESTED_COUNTS).drop(
        *FEATURES
    )


def cut_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Assign points to compact peer groups by cutting the tree so that no cluster's squared error exceeds 25."""
    tree = _build_tree(spark, folder)
    cluster_cols = F.col("first_id").alias("cluster_id"), F.col("size").alias(
        "cluster_size"
    )
    return tree.assign(cuts.cut_by_cost(tree, PEER_GROUP_SSE), *cluster_cols).drop(
        *FEATURES
    )


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each year's unexplained variance for one to ten clusters."""
    return cuts.elbow_curve(_build_tree(spark, folder), ELBOW_CLUSTERS)


def cophenetic_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between merge costs and pairwise point distances for each year's tree."""
    return cophenetic.cophenetic_correlation(_build_tree(spark, folder), FEATURES)


def best_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Find each year's pair of points with the lowest merge cost, both overall and among distinct points."""
    return partners.find_cheapest_pairs(
        _read_points(spark, folder), ["year"], FEATURES, "row_id"
    ).withColumnsRenamed({"left_id": "left_row_id", "right_id": "right_row_id"})


def nearest_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each point's three nearest neighbours within the same year."""
    peers_df = partners.nearest_peers(
        _read_points(spark, folder), ["year"], FEATURES, "row_id", PEER_COUNT
    )
    return peers_df.selectExpr(
        "row_id", "peer_rank", "year", "peer_id AS peer_row_id", "squared_distance"
    )


def proximity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group each year's points into connected components, linking points within `LINK_DISTANCE`."""
    groups_df = proximity.proximity_groups(
        _read_points(spark, folder), ["year"], FEATURES, "row_id", LINK_DISTANCE
    )
    return groups_df.select("row_id", "year", "group_id", "group_size")


def _read_panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "panel_points")


def _read_points(spark: SparkSession, folder: str) -> DataFrame:
    return points(_read_panel(spark, folder), CLUSTERED_YEARS)


def _build_tree(spark: SparkSession, folder: str) -> MergeTree:
    return MergeTree.build(
        _read_points(spark, folder).drop("country"), ["year"], FEATURES, "row_id"
    )
