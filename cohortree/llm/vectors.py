"""Helpers for reading, validating and normalising embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.llm.arrays import flatten
from cohortree.llm.frames import deduplicate_by_key


def select_deduplicated_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding`, deduplicated by id."""
    return deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )


def is_valid_embedding() -> Column:
    """Return a predicate that checks `embedding` is non-null, non-zero and has only finite components."""
    all_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return F.expr(f"coalesce({all_finite} AND exists(embedding, x -> x != 0), false)")


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, width or 1


def as_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    components, lengths = flatten(embeddings)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = components.to_numpy()
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, avoiding overflow and underflow. Zero rows stay zero."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)
