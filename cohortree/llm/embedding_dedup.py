"""Near-duplicate detection for embeddings using p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

Unit vectors with high cosine similarity are close, so their Gaussian projections tend to fall into the
same intervals. A table's key combines several projections; vectors that share a key in any table are
compared exactly. Pairs are never shuffled: a task counts each pair only in the first table where it
collides, and emits one edge per vector, which is enough to recover the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.llm.arrays import rows_as_lists, mix64
from cohortree.llm.frames import map_groups
from cohortree.llm.vectors import (
    as_matrix,
    count_and_width,
    select_deduplicated_vectors,
    is_valid_embedding,
    normalise_rows,
)
from cohortree.operators.components import connected_components
from cohortree.operators.joins import join_lookup
from cohortree.scratch import stage

_INTERVAL_RADII = 4
"""Interval width, as a multiple of the Euclidean distance at the similarity threshold."""


class PStableHash:
    """LSH tables sized for `count` unit vectors.

    The key length is chosen so that about `bucket_rows` orthogonal vectors share a bucket, and the table
    count so that a pair with cosine similarity `threshold` is missed with probability at most `miss`.
    """

    def __init__(
        self,
        count: int,
        width: int,
        threshold: float,
        miss: float,
        bucket_rows: int,
        seed: int,
    ):
        interval = _INTERVAL_RADII * math.sqrt(2 - 2 * threshold)
        p_near = _collision_probability(_INTERVAL_RADII)
        p_far = _collision_probability(interval / math.sqrt(2))
        key_length = max(math.ceil(math.log(bucket_rows / max(count, 1), p_far)), 2)
        self.tables = math.ceil(math.log(miss, 1 - p_near**key_length))
        self.width = width
        rng = np.random.default_rng(seed)
        self._directions = _quantise(
            rng.normal(size=(width, self.tables * key_length)) / interval
        )
        self._shifts = _quantise(rng.random(self.tables * key_length))
        self._multipliers = mix64(np.arange(self.tables * key_length)).reshape(
            self.tables, key_length
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        cells = np.floor(
            _quantise(unit_vectors) @ self._directions + self._shifts
        ).astype(np.int64)
        return (
            cells.reshape(-1, *self._multipliers.shape)
            * self._multipliers.view(np.int64)
        ).sum(axis=2)


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss: float = 1e-4,
    bucket_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find near duplicates and return `vec_id`, `n_links`, `component_id` (the component's minimum id) and `kept`.

    Vectors are linked only if their cosine similarity is at least `threshold`. A pair exactly at the
    threshold is missed with probability `miss`, and closer pairs far less often. Identical vectors are
    hashed once. Counting links in a dense cluster of distinct vectors is quadratic work, spread over tiles.

    Vectors that are null, zero or contain a null or non-finite value are never linked, and shorter vectors
    are zero-padded. Rows with a null `vec_id` are dropped, and the rest are deduplicated by `vec_id`,
    keeping the greatest vector. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must be between 0 and 1, not {threshold}")
    vectors = select_deduplicated_vectors(embeddings)
    valid_vectors = vectors.filter(is_valid_embedding()).withColumn(
        "content",
        F.struct(*[F.xxhash64(F.lit(salt), "embedding") for salt in range(2)]),
    )
    distinct_vectors = stage(
        valid_vectors.groupBy("content").agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    hashing = PStableHash(
        *count_and_width(distinct_vectors), threshold, miss, bucket_rows, seed
    )
    compare = partial(_link_similar_vectors, hashing=hashing, threshold=threshold)
    tiles = _assign_tiles(distinct_vectors, hashing, 2 * bucket_rows)
    edges = stage(
        map_groups(
            tiles,
            ["table", "key", "low", "high"],
            compare,
            "node long, links long, lowest long",
        )
    )

    components = connected_components(
        edges.selectExpr("lowest AS place", "lowest AS a", "node AS b").distinct()
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    joined = distinct_vectors.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    content_stats = joined.selectExpr(
        "content",
        "copies - 1 + nvl(links, 0) AS links",
        "nvl(component, node) AS component",
    )
    duplicates = join_lookup(
        valid_vectors.select("vec_id", "content"),
        content_stats.filter("links > 0"),
        ["content"],
    )
    return (
        vectors.join(duplicates, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "nvl(links, 0) AS n_links",
            "nvl(component, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _assign_tiles(
    distinct_vectors: DataFrame, hashing: PStableHash, block_rows: int
) -> DataFrame:
    """Assign each vector to a bucket per table. Oversized buckets are split into blocks, with a tile per block pair."""

    @F.arrow_udf("array<long>")
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        return rows_as_lists(
            hashing.keys(normalise_rows(as_matrix(embeddings, hashing.width)))
        )

    keyed = stage(
        distinct_vectors.select(
            "node", "copies", "embedding", compute_keys("embedding").alias("keys")
        )
    )
    entries = keyed.select(
        "node", "copies", "embedding", F.posexplode("keys").alias("table", "key")
    )
    oversized_buckets = (
        entries.groupBy("table", "key")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    return (
        join_lookup(entries, oversized_buckets, ["table", "key"], "left")
        .fillna(1, "blocks")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .selectExpr(
            *entries.columns,
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _link_similar_vectors(
    batch: pa.RecordBatch, bounds: np.ndarray, hashing: PStableHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and minimum connected node id (`lowest`) for each vector with new links in its tile."""
    nodes, copies, table, block, low, high = (
        batch[name].to_numpy()
        for name in ("node", "copies", "table", "block", "low", "high")
    )
    unit_vectors = normalise_rows(as_matrix(batch["embedding"], hashing.width))
    link_counts = np.zeros_like(nodes)
    min_ids = nodes.copy()
    for start, stop in pairwise(bounds):
        if stop - start < 2:
            continue
        left, right = (
            start + np.flatnonzero(block[start:stop] == side[start])
            for side in (low, high)
        )
        is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if low[start] == high[start]:
            is_match = np.triu(is_match, 1)
        row_mask = is_match.any(axis=1)
        col_mask = is_match.any(axis=0)
        if not row_mask.any():
            continue
        left, right, is_match = (
            left[row_mask],
            right[col_mask],
            is_match[row_mask][:, col_mask],
        )
        for left_keys, right_keys in zip(
            *(
                hashing.keys(unit_vectors[side]).T[: table[start]]
                for side in (left, right)
            )
        ):
            is_match &= left_keys[:, None] != right_keys
        i, j = np.nonzero(is_match)
        src = np.concatenate([left[i], right[j]])
        dst = np.concatenate([right[j], left[i]])
        np.add.at(link_counts, src, copies[dst])
        while (min_ids[src] != min_ids[dst]).any():
            np.minimum.at(min_ids, src, min_ids[dst])
    yield pa.record_batch(
        {"node": nodes, "links": link_counts, "lowest": min_ids}
    ).filter(link_counts > 0)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share an interval whose width is `ratio` times their distance."""
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def _quantise(values: np.ndarray) -> np.ndarray:
    """Round values so that dot products are exact, making hash keys reproducible across machines and batches."""
    return np.round(values * 2.0**18) / 2.0**18
