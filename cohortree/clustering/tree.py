"""DataFrame representation of agglomerative clustering merge trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortree.clustering.agglomerate import agglomerate
from cohortree.clustering.keys import MAX_KEY, is_point
from cohortree.clustering.linkage import Linkage
from cohortree.clustering.tiles import ClusterCounts, as_clusters
from cohortree.operators.joins import join_lookup
from cohortree.operators.ordering import number_rows
from cohortree.scratch import stage
from cohortree.session import task_rows

_NARROW_BLOCK = 32
_SCANNED_BLOCK = 4096
_WIDE_BLOCK = 65_536
_IN_SPAN_CONDITION = "position BETWEEN span_start AND span_end"


@dataclass(frozen=True)
class MergeTree:
    """Merge trees for all groups. `nodes` has one row per point and one per merge:

    group            struct of the `by` columns
    key, parent      keys of the node and its parent merge; keys sort in node creation order
    first_id         minimum point id in the node's subtree
    size, sse        number of points in the subtree and their sum of squared errors
    position, depth  offset of the subtree's first point in the group's leaf order (older child
                     first), and the node's depth; the root has depth 0
    row              the input row, for point nodes
    """

    nodes: DataFrame
    by: tuple[str, ...]
    largest_group: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        features: Sequence[str],
        order: str | Sequence[str],
        linkage: Linkage = Linkage.UNION,
        summary: tuple[str, str] | None = None,
    ) -> MergeTree:
        """Build a tree per `by` group by merging the lowest-cost pair of clusters until one remains.

        Features must be finite; see `as_clusters` for `order`. For pre-aggregated rows, the features
        are the means of the points and `summary` names the point count and squared error columns.
        """
        clusters = as_clusters(rows, by, features, order)
        if summary:
            size_col, sse_col = summary
            clusters = clusters.withColumns(
                {
                    "size": clusters.row[size_col].cast("long"),
                    "sse": clusters.row[sse_col],
                }
            )
        counts = ClusterCounts.of(clusters)
        return cls(
            agglomerate(clusters, counts, len(features), Linkage(linkage)),
            tuple(by),
            counts.largest,
        )

    @property
    def points(self) -> DataFrame:
        """The leaf nodes, one per input row."""
        return self.nodes.filter(is_point(F.col("key")))

    @property
    def has_large_groups(self) -> bool:
        """Whether any group is too large for a single task."""
        return self.largest_group > task_rows(self.nodes.sparkSession)

    @property
    def group_columns(self) -> list[Column]:
        """Expressions that extract the `by` columns from a node's `group` struct."""
        return [F.col("group")[name].alias(name) for name in self.by]

    def number(self, nodes: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
        """Add a zero-based row number within each group, using a window function if all groups are small."""
        if self.has_large_groups:
            return number_rows(nodes, name, order, ["group"])
        return nodes.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy("group").orderBy(*order))
            .cast("long")
            - 1,
        )

    def numbered(self) -> DataFrame:
        """Return the nodes with a per-group `node` id: 0 to n - 1 for the n points, then the merges in order."""
        return self.number(self.nodes.drop("row"), "node", ["key"])

    def merges(self) -> DataFrame:
        """Return the dendrogram, one row per merge: the `by` columns, node, left_id, right_id, n_points and sse."""
        # Emit each node under its own key and its parent's, so each merge is grouped with its two children.
        exploded = self.numbered().withColumn(
            "merge", F.explode(F.array("key", "parent"))
        )
        merge_members = exploded.filter(
            ~is_point(exploded["merge"]) & (exploded["merge"] != F.lit(MAX_KEY))
        )
        merges = merge_members.groupBy("group", "merge").agg(
            F.max("node").alias("node"),
            F.min("node").alias("left_id"),
            F.max(F.when(F.col("key") != F.col("merge"), F.col("node"))).alias(
                "right_id"
            ),
            F.max("size").alias("n_points"),
            F.max("sse").alias("sse"),
        )
        return merges.select(
            *self.group_columns, "node", "left_id", "right_id", "n_points", "sse"
        )

    def leaf_order(self) -> DataFrame:
        """Return the input rows with their leaf_position and leaf_depth in the dendrogram."""
        return self.points.selectExpr(
            "row.*", "position AS leaf_position", "depth AS leaf_depth"
        )

    def leaves_under_merges(self) -> DataFrame:
        """Return each input row once per ancestor merge, with its `node` id and the depth difference `steps_down`."""
        merges = self.numbered().filter(~is_point(F.col("key")))
        spans = _spans(merges, F.col("node"), F.col("depth").alias("node_depth"))
        # Split spans near the root in two passes with a shuffle in between, so no task explodes an entire group.
        if self.largest_group > _WIDE_BLOCK:
            spans = _split_spans_into_blocks(spans, _WIDE_BLOCK).repartition(
                "group", "block"
            )
        joined = _with_block(self.points, _NARROW_BLOCK).join(
            _split_spans_into_blocks(spans, _NARROW_BLOCK), ["group", "block"]
        )
        return joined.filter(_IN_SPAN_CONDITION).selectExpr(
            "row.*", "node", "depth - node_depth AS steps_down"
        )

    def assign(self, cut: DataFrame, *columns: Column | str) -> DataFrame:
        """Return each input row with `columns` from the single node of `cut` whose subtree contains it."""
        spans = _spans(cut, F.struct(*columns).alias("added"))
        width = _SCANNED_BLOCK
        if self.largest_group > width:
            # Using the mean cluster size as the block width keeps the lookup at about two rows per cluster.
            spans = stage(spans)
            width = int(spans.selectExpr("avg(span_end - span_start + 1)").first()[0])
        joined = join_lookup(
            _with_block(self.points, width),
            _split_spans_into_blocks(spans, width),
            ["group", "block"],
        )
        return joined.filter(_IN_SPAN_CONDITION).select("row.*", "added.*")


def _spans(nodes: DataFrame, *columns: Column) -> DataFrame:
    """Return the first and last leaf position of each node's subtree."""
    return nodes.select(
        "group",
        F.expr("position AS span_start"),
        F.expr("position + size - 1 AS span_end"),
        *columns,
    )


def _with_block(points: DataFrame, width: int) -> DataFrame:
    return points.withColumn("block", F.expr(f"position DIV {width}"))


def _split_spans_into_blocks(spans: DataFrame, width: int) -> DataFrame:
    """Split spans at every multiple of `width`, turning a range join into an equi-join on `block`."""
    exploded = spans.withColumn(
        "block",
        F.expr(f"explode(sequence(span_start DIV {width}, span_end DIV {width}))"),
    )
    return exploded.withColumns(
        {
            "span_start": F.expr(f"greatest(span_start, block * {width})"),
            "span_end": F.expr(f"least(span_end, (block + 1) * {width} - 1)"),
        }
    )
