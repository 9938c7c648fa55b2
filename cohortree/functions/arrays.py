"""Array expressions that use Spark code generation for short arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNROLL_LIMIT = 8


def transform_unrolled(array: str, build_expr: Callable[[str], str]) -> Column:
    """Transform an array, where `build_expr` maps the SQL for an element to the SQL for its result.

    Spark interprets `transform`, which is several times slower than generated code. The expression is
    therefore unrolled for short arrays, such as the clusters for one year.
    """
    unrolled = ", ".join(build_expr(f"get({array}, {i})") for i in range(_UNROLL_LIMIT))
    fast_path = f"slice(array({unrolled}), 1, array_size({array}))"
    fallback = f"transform({array}, e -> {build_expr('e')})"
    return F.expr(
        f"if(array_size({array}) <= {_UNROLL_LIMIT}, {fast_path}, {fallback})"
    )
