"""Distances and grids in feature space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortree.functions.arrays import transform_unrolled
from cohortree.functions.numbers import total

_MIN_SCALE = 2.0**-1000


def squared_length(components: Sequence[Column]) -> Column:
    """Return the squared Euclidean norm of a vector."""
    return total(component * component for component in components)


def squared_distance(features: Sequence[str], centroid: Column) -> Column:
    """Return the squared Euclidean distance from a row's features to a centroid struct with matching field names."""
    return squared_length([F.col(name) - centroid[name] for name in features])


def squared_distances(features: Sequence[str], centroids: str) -> Column:
    """Return the squared distance to each centroid struct in an array column."""

    def build_distance_expr(centroid: str) -> str:
        offsets = (f"(`{name}` - {centroid}.`{name}`)" for name in features)
        return " + ".join(f"{offset} * {offset}" for offset in offsets)

    return transform_unrolled(centroids, build_distance_expr)


def log_grid_cell(
    offsets: Sequence[Column], bits: int, core: Column | None = None
) -> Column:
    """Return a point's cell in a logarithmic grid, where cell size doubles as the distance from the origin doubles.

    A cell's side is at most 2 ** -bits of that distance, so a dense centre and a long tail get the same
    relative resolution, and the number of cells depends on the value range rather than the row count.
    Cells stop shrinking within `core` of the origin.
    """
    min_scales = [F.lit(_MIN_SCALE)] if core is None else [F.lit(_MIN_SCALE), core]
    exponent = F.floor(
        F.log2(F.greatest(*[F.abs(offset) for offset in offsets], *min_scales))
    )
    cell_size = F.pow(F.lit(2.0), exponent - bits)
    return F.array(exponent, *[F.floor(offset / cell_size) for offset in offsets])
