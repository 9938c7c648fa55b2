"""Clustering variants that build merge trees from grid cells or random subsamples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortree.clustering.cuts import cut_by_count
from cohortree.clustering.labels import cluster
from cohortree.clustering.tree import MergeTree
from cohortree.functions.moments import mean, squared_error
from cohortree.functions.numbers import hashed_uniform
from cohortree.operators.features import with_grid_cells
from cohortree.operators.joins import join_lookup
from cohortree.scratch import stage
from cohortree.session import get_task_count


def cluster_grid_cells(
    rows: DataFrame, cell_sizes: Mapping[str, float], count: int
) -> DataFrame:
    """Aggregate rows into grid cells, cluster the cells as one group, and add a `label` to each row.

    `cell_sizes` maps each feature to its cell size. Merging stops at `count` clusters, numbered in centroid
    order. Merge costs are exact for the points because each cell carries its point count and squared error.
    """
    features = list(cell_sizes)
    cell_cols = [f"{name}_cell" for name in cell_sizes]
    gridded = with_grid_cells(rows, cell_sizes)
    cells = gridded.groupBy(*cell_cols).agg(
        F.count("*").alias("size"),
        squared_error(features).alias("sse"),
        *[mean(name).alias(name) for name in features],
    )
    tree = MergeTree.build(cells, [], features, cell_cols, summary=("size", "sse"))
    cells = tree.assign(cut_by_count(tree, [count]), F.col("first_id").alias("cluster"))
    centroids = cells.groupBy("cluster").agg(
        *[F.expr(f"sum({name} * size) / sum(size) AS {name}") for name in features]
    )
    label = F.row_number().over(Window.orderBy(*features, "cluster")) - 1
    # Safe to broadcast: at most `count` rows.
    labels = F.broadcast(centroids.select("cluster", label.alias("label")))
    return join_lookup(
        gridded, cells.join(labels, "cluster").select(*cell_cols, "label"), cell_cols
    ).select(*rows.columns, "label")


def split_random_halves(
    rows: DataFrame, point_id: str, splits: int, seed: int = 0
) -> DataFrame:
    """Generate `splits` reproducible random two-way splits of the rows, with a `resample` id for each half."""
    replicated = rows.withColumn(
        "resample", F.explode(F.sequence(F.lit(1), F.lit(splits)))
    )
    half = (hashed_uniform(point_id, "resample", F.lit(seed)) < 0.5).cast("int")
    return replicated.withColumn("resample", 2 * F.col("resample") + half)


def cluster_with_confidence(
    rows: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    point_id: str,
    splits: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster the rows and score the stability of each assignment. Adds label, n_resamples and confidence.

    The rows are randomly halved `splits` times, and each half is clustered independently within the
    same Spark jobs. A row's peers are the other rows in its cluster. Its confidence is the Jaccard
    similarity between its peers in a resample and its original peers present in that resample,
    averaged over the resamples that contain it. Losing or gaining peers lowers the score.
    """
    labelled = stage(cluster(rows, by, features, point_id))
    spark = rows.sparkSession
    row_count = labelled.count()
    point_keys = [*by, point_id]
    baseline = labelled.select(*point_keys, *features, F.col("label").alias("_home"))
    # Tasks buffer their shuffle output, so repartition before replicating the rows.
    baseline = baseline.repartitionByRange(
        get_task_count(spark, row_count * splits), *point_keys
    )
    resampled = split_random_halves(baseline, point_id, splits, seed)
    resample_keys = [*by, "resample"]
    reclustered = stage(
        cluster(resampled, resample_keys, features, point_id).drop(*features)
    )

    # Count peers from a contingency table of original and resampled labels to avoid enumerating pairs.
    overlaps = stage(reclustered.groupBy(*resample_keys, "_home", "label").count())
    for label_col in ("_home", "label"):
        sizes = overlaps.groupBy(*resample_keys, label_col).agg(
            F.sum("count").alias(f"{label_col}_size")
        )
        overlaps = overlaps.join(sizes, [*resample_keys, label_col])
    similarity = F.expr(
        "coalesce(try_divide(count - 1, _home_size + label_size - count - 1), 1d) AS similarity"
    )
    scored = join_lookup(
        reclustered,
        overlaps.select(*resample_keys, "_home", "label", similarity),
        [*resample_keys, "_home", "label"],
    )
    # A row's scores are spread across tasks, so map-side aggregation would buffer nearly all of them for little gain.
    num_partitions = get_task_count(spark, row_count)
    confidences = (
        scored.repartition(num_partitions, *point_keys)
        .groupBy(*point_keys)
        .agg(
            F.count("*").cast("int").alias("n_resamples"),
            F.avg("similarity").alias("confidence"),
        )
    )
    return (
        labelled.repartition(num_partitions, *point_keys)
        .join(confidences, point_keys)
        .select(*labelled.columns, "n_resamples", "confidence")
    )
