"""Single-linkage clustering of points at a fixed distance threshold.

Points are bucketed into grid cells small enough that all points in a cell are linked, so only links
between neighbouring cells need to be checked. A few representative points per cell resolve almost
every pair of cells. An unresolved pair is subdivided only if linking it would merge two groups.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.functions.numbers import round_down
from cohortree.operators.components import connected_components
from cohortree.operators.joins import join_lookup
from cohortree.operators.ordering import top_n_per_group
from cohortree.scratch import stage

_MAX_REPRESENTATIVES = 16
_SUBDIVISION_FACTOR = 4
"""Number of subcells along each axis when a cell is refined."""

# SQL expressions that compare two cell summaries, `p` and `q`.
_GAP_X = "greatest(p.x_low - q.x_high, q.x_low - p.x_high, 0d)"
_GAP_Y = "greatest(p.y_low - q.y_high, q.y_low - p.y_high, 0d)"
_MIN_SQUARED_DISTANCE = f"{_GAP_X} * {_GAP_X} + {_GAP_Y} * {_GAP_Y}"
_REPRESENTATIVE_SQUARED_DISTANCE = (
    "(u.x - v.x) * (u.x - v.x) + (u.y - v.y) * (u.y - v.y)"
)


def proximity_groups(
    rows: DataFrame,
    by: Sequence[str],
    features: tuple[str, str],
    point_id: str,
    distance: float,
) -> DataFrame:
    """Add group_id and group_size for the connected components formed by links of at most `distance`.

    group_id is the lowest point id in the component. Only rows with the same `by` values are linked.
    `point_id` must be an integer column that is unique across the whole table.
    """
    if not 0 < distance < math.inf:
        raise ValueError(f"the distance must be positive and finite, not {distance}")
    cell_width = 2.0 ** math.floor(math.log2(distance / math.sqrt(2)))
    x, y = features
    location = F.struct(
        F.struct(*by).alias("group"), F.col(x).alias("x"), F.col(y).alias("y")
    )
    bucketed = rows.withColumn("cell", _grid_cell(location, cell_width))
    points = bucketed.select(
        "cell", location.alias("spot"), F.col(point_id).alias("id")
    )

    cells = stage(_summarise_cells(points))
    pairs = stage(
        _filter_cell_pairs(
            _find_neighbour_cells(cells, cell_width, math.ceil(distance / cell_width)),
            distance,
        )
    )
    groups = _merge(
        cells.selectExpr("cell", "id", "size", "id AS group_id"), pairs.filter("linked")
    )

    # From here on, columns a and b hold group ids instead of cell ids.
    unresolved_pairs = pairs.filter("NOT linked")
    for endpoint in ("a", "b"):
        group_ids = groups.select(F.col("id").alias(endpoint), "group_id")
        unresolved_pairs = (
            unresolved_pairs.join(group_ids, endpoint)
            .drop(endpoint)
            .withColumnRenamed("group_id", endpoint)
        )
    unresolved_pairs = stage(unresolved_pairs.filter("a != b"))
    if not unresolved_pairs.isEmpty():
        groups = _merge(
            groups,
            _refine_unresolved_pairs(points, unresolved_pairs, cell_width, distance),
        )

    group_sizes = groups.groupBy("group_id").agg(F.sum("size").alias("group_size"))
    cell_groups = join_lookup(
        groups.select("cell", "group_id"), group_sizes, ["group_id"]
    )
    return join_lookup(bucketed, cell_groups, ["cell"]).select(
        *rows.columns, "group_id", "group_size"
    )


def _grid_cell(location: Column, cell_width: float) -> Column:
    """Return the group and lower corner of a location's cell. Widths are powers of two, so corners are exact."""

    def snap_to_grid(value: Column) -> Column:
        return F.when(
            F.abs(value) < cell_width * 2.0**53,
            round_down(value / cell_width) * cell_width,
        ).otherwise(value)

    return F.struct(
        location["group"].alias("group"),
        snap_to_grid(location["x"]).alias("x"),
        snap_to_grid(location["y"]).alias("y"),
    )


def _summarise_cells(points: DataFrame) -> DataFrame:
    """Return each cell's lowest `id`, its `size`, and a `summary` of its bounding box and representative points."""
    bound_exprs = [
        "min(spot.x) AS x_low",
        "max(spot.x) AS x_high",
        "min(spot.y) AS y_low",
        "max(spot.y) AS y_high",
    ]
    bounds = points.groupBy("cell").agg(
        F.min("id").alias("id"), F.count("*").alias("size"), *map(F.expr, bound_exprs)
    )
    sampled = top_n_per_group(
        points, _MAX_REPRESENTATIVES, "draw", [F.xxhash64("id"), "id"], ["cell"]
    )
    representatives = sampled.groupBy("cell").agg(
        F.collect_set(F.struct("spot.x", "spot.y")).alias("witnesses")
    )
    complete_expr = f"size <= {_MAX_REPRESENTATIVES} OR (x_low = x_high AND y_low = y_high) AS complete"
    summary_expr = (
        f"struct(x_low, x_high, y_low, y_high, witnesses, {complete_expr}) AS summary"
    )
    return bounds.join(representatives, "cell").selectExpr(
        "cell", "id", "size", summary_expr
    )


def _find_neighbour_cells(
    cells: DataFrame, cell_width: float, radius: int
) -> DataFrame:
    """Return each unordered pair of cells that are at most `radius` cells apart along both axes."""
    offsets = [
        offset
        for offset in itertools.product(range(-radius, radius + 1), repeat=2)
        if offset > (0, 0)
    ]
    neighbour_keys = ", ".join(
        f"struct(cell.group, cell.x + {i * cell_width}d AS x, cell.y + {j * cell_width}d AS y)"
        for i, j in offsets
    )
    candidates = cells.selectExpr(
        "id AS a",
        "cell AS p_cell",
        "summary AS p",
        f"explode(array({neighbour_keys})) AS q_cell",
    )
    return candidates.join(
        cells.selectExpr("id AS b", "cell AS q_cell", "summary AS q"), "q_cell"
    )


def _filter_cell_pairs(pairs: DataFrame, distance: float) -> DataFrame:
    """Keep the cell pairs that are `linked` by their representative points or are still unresolved."""
    threshold = f"{distance * distance}d"
    is_linked = F.expr(
        f"exists(p.witnesses, u -> exists(q.witnesses, v -> {_REPRESENTATIVE_SQUARED_DISTANCE} <= {threshold}))"
    )
    # The explode blocks predicate pushdown, so the expensive check runs once per pair instead of once per reference.
    checked = pairs.filter(f"{_MIN_SQUARED_DISTANCE} <= {threshold}").withColumn(
        "linked", F.explode(F.array(is_linked))
    )
    return checked.filter("linked OR NOT (p.complete AND q.complete)").select(
        "a", "b", "p_cell", "q_cell", "linked"
    )


def _merge(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by the edges (a, b), keeping the lowest `group_id` of each component."""
    components = connected_components(edges.withColumn("place", F.col("p_cell"))).toDF(
        "group_id", "lowest"
    )
    relabelled = groups.join(components, "group_id", "left").withColumn(
        "group_id", F.coalesce("lowest", "group_id")
    )
    return stage(relabelled.drop("lowest"))


def _refine_unresolved_pairs(
    points: DataFrame, unresolved_pairs: DataFrame, cell_width: float, distance: float
) -> DataFrame:
    """Subdivide cells until every pair is resolved, and return the pairs that are linked."""
    linked_pairs = unresolved_pairs.limit(0)
    while not unresolved_pairs.isEmpty():
        cells_to_split = unresolved_pairs.select(
            F.explode(F.array("p_cell", "q_cell")).alias("cell")
        ).distinct()
        points = join_lookup(points, cells_to_split, ["cell"], "left_semi")
        points = stage(
            points.withColumn(
                "cell", _grid_cell(F.col("spot"), cell_width / _SUBDIVISION_FACTOR)
            )
        )
        subcells = stage(
            _summarise_cells(points).select(
                _grid_cell(F.col("cell"), cell_width).alias("outer"), "cell", "summary"
            )
        )
        subcell_pairs = unresolved_pairs.selectExpr(
            "a", "b", "p_cell AS p_outer", "q_cell AS q_outer"
        )
        for endpoint in ("p", "q"):
            subcell_pairs = subcell_pairs.join(
                subcells.toDF(f"{endpoint}_outer", f"{endpoint}_cell", endpoint),
                f"{endpoint}_outer",
            )
        checked = stage(_filter_cell_pairs(subcell_pairs, distance))
        linked_pairs = linked_pairs.unionByName(checked.filter("linked"))
        unresolved_pairs = checked.join(
            checked.filter("linked"), ["a", "b"], "left_anti"
        )
        cell_width /= _SUBDIVISION_FACTOR
    return linked_pairs
