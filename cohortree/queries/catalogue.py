"""Discovery of the built-in queries by name, for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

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


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            preparation,
            files,
            quality,
            clustering,
            clusters,
            reports,
            models,
            updates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
